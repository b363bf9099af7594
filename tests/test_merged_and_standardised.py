"""Merged partners, official province names, the sales cube, refreshed reports and purchase paths."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product as combinations_of

import pytest
from pyspark.sql import functions as F

from shopsmith.operators.catalogue import clean_product_catalogue
from shopsmith.operators.demographics import impute_age, nullify_birthday_outliers, with_exact_age
from shopsmith.operators.partner_groups import merge_duplicate_partners, orders_of_masters, resolve_duplicate_partners
from shopsmith.operators.provinces import official_province
from shopsmith.operators.purchase_paths import category_purchase_paths
from shopsmith.plans import jobs, pipeline
from shopsmith.plans.sales_model import sales_cube, sales_model_frame
from shopsmith.plans.shop import Shop
from shopsmith.sources.tables import read_current, table_path
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_partners_hold_all_details_and_orders(spark, folder):
    """Stored partners, many of whom are given a shared phone number and blank details for the test."""
    shop = Shop(spark, os.path.join(data_root(), folder))
    number = F.crc32("partner_id") % 50
    info = shop.info.withColumns(
        {
            "phone_number": F.when(number < 20, F.concat(F.lit("0900 "), number.cast("string"))).otherwise(F.col("phone_number")),
            "partner_name": F.when(F.crc32("email") % 2 == 0, F.lit("  ")).otherwise(F.col("partner_name")),
            "gender": F.when(F.crc32("email") % 3 > 0, F.col("gender")),
        }
    )
    groups = resolve_duplicate_partners(info)
    master = {r.partner_id: r.master_id for r in groups.collect()}
    details, orders = defaultdict(list), defaultdict(list)
    for r in sorted(info.collect(), key=lambda r: r.partner_id.encode()):
        details[master[r.partner_id]].append(r)
    stored = shop.orders.collect()
    for o in stored:
        if o.partner_id in master:
            orders[master[o.partner_id]].append(o)
    merged = merge_duplicate_partners(info, shop.orders, groups).collect()
    assert {r.partner_id for r in merged} == set(details) and len(merged) == len(details) < len(master)
    for r in merged:
        people, placed = details[r.partner_id], orders[r.partner_id]
        assert r.merged_partners == len(people) and r.orders == len(placed)
        for field in info.columns[1:]:
            values = [p[field] for p in people if p[field] is not None and str(p[field]).strip(" ")]
            assert r[field] == (values[0] if values else None)
        totals = [o.total for o in placed if o.total is not None]
        assert r.total_spent == (sum(totals) if totals else None)
        assert r.last_purchase_date == max((o.create_date for o in placed if o.create_date), default=None)
    moved = orders_of_masters(shop.orders, groups).collect()
    assert Counter((o.order_id, o.partner_id) for o in moved) == Counter((o.order_id, master.get(o.partner_id, o.partner_id)) for o in stored)


def test_merge_job_writes_partners_and_orders(spark, small_dir):
    merged = jobs.merge_duplicate_partners(spark, small_dir)
    written = read_current(spark, table_path(jobs.job_dir(spark, "merge_duplicate_partners"), "shop_order"))
    shop = Shop(spark, small_dir)
    assert merged.agg(F.sum("merged_partners")).first()[0] == shop.info.count() and written.count() == shop.orders.count()


def test_official_province_names(spark):
    cases = {
        "TP. Hồ  Chí Minh ": "Thành Phố Hồ Chí Minh",
        "hcm": "Thành Phố Hồ Chí Minh",
        "tp.hcm": "Thành Phố Hồ Chí Minh",
        "Sài Gòn": "Thành Phố Hồ Chí Minh",
        unicodedata.normalize("NFD", "đà nẵng"): "Thành Phố Đà Nẵng",
        "tỉnh\tLÀO CAI": "Tỉnh Lào Cai",
        "Tỉnh Hà Nội": "Thành Phố Hà Nội",
        "tỉnh tỉnh lào cai": None,
        "Paris": None,
        "": None,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "spelling string").select("spelling", official_province(F.col("spelling")).alias("name"))
    assert {r.spelling: r.name for r in rows.collect()} == cases


@pytest.mark.parametrize("folder", FOLDERS)
def test_standardised_tables_keep_every_row(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    shop = Shop(spark, tables_dir)
    found = {r.spelling: r for r in jobs.standardise_provinces(spark, tables_dir).collect()}
    partners = Counter(r.province_city for r in shop.info.collect())
    orders = Counter(r.shipping_province_city for r in shop.orders.collect())
    assert set(found) == (set(partners) | set(orders)) - {None}
    assert all((r.partners, r.orders) == (partners[s], orders[s]) and (r.region == "Khác") == (r.official_name is None) for s, r in found.items())
    written = read_current(spark, table_path(jobs.job_dir(spark, "standardise_provinces"), "shop_order"))
    expected = Counter()
    for spelling, n in orders.items():
        expected[spelling and (found[spelling].official_name or spelling)] += n
    assert Counter(r.shipping_province_city for r in written.collect()) == expected
    assert written.drop("shipping_province_city").exceptAll(shop.orders.drop("shipping_province_city")).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_cube_matches_brute_force(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    names = ("month", "region", "category", "customer_type")
    cells = defaultdict(list)
    for r in sales_model_frame(Shop(spark, tables_dir)).where("accepted").collect():
        values = (r.order_date and r.order_date.replace(day=1), r.region, r.category, r.customer_type)
        for kept in combinations_of((True, False), repeat=4):
            cells[(",".join(n for n, k in zip(names, kept) if k), *(v if k else None for v, k in zip(values, kept)))].append(r)

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    expected = {
        cell: (len(rows), len({r.order_id for r in rows}), len({r.partner_id for r in rows} - {None}), total(r.quantity for r in rows), total(r.revenue for r in rows))
        for cell, rows in cells.items()
    }
    found = jobs.dashboard_sales_cube(spark, tables_dir).collect()
    assert len(found) == len(expected) and {tuple(r[:5]): tuple(r[5:]) for r in found} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_refreshed_reports_use_cleaned_tables(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    shop = Shop(spark, tables_dir)
    customers = {r.partner_id: r for r in jobs.refresh_clean_reports(spark, tables_dir).collect()}
    cleaned = {r.partner_id: r for r in pipeline.clean_partner_info_frame(shop.info, shop.orders, shop.fixes).collect()}
    ages = {r.partner_id: r.age for r in impute_age(with_exact_age(nullify_birthday_outliers(shop.info))).collect()}
    flags = {r.partner_id for r in shop.partner.collect() if (r.is_customer, r.is_supplier) == (1, 0)}
    assert set(customers) == flags & set(cleaned)
    for partner, r in customers.items():
        assert all(r[f] == cleaned[partner][f] for f in ("partner_name", "email", "phone_number", "ward_commune", "province_city"))
        assert r.gender in (0, 1) and r.age == ages[partner] and r.age_group != "Unknown"
    regions = read_current(spark, os.path.join(jobs.job_dir(spark, "refresh_clean_reports"), "reports", "order_region"))
    assert regions.count() == shop.orders.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchase_paths_match_brute_force(spark, folder):
    shop = Shop(spark, os.path.join(data_root(), folder))
    category = {r.product_id: r.category for r in clean_product_catalogue(shop.product).collect() if r.category}
    orders = {o.order_id: o for o in shop.orders.collect() if o.partner_id is not None and o.create_date}
    days = defaultdict(lambda: defaultdict(set))
    for line in shop.order_lines.collect():
        if line.order_id in orders and line.product_id in category:
            order = orders[line.order_id]
            days[order.partner_id][category[line.product_id]].add(order.create_date.date())
    followed = Counter()
    for held in days.values():
        for length in (1, 2, 3):
            for path in combinations_of(held, repeat=length):
                at = min(held[path[0]])
                for step in path[1:]:
                    at = at and min((d for d in held[step] if d > at), default=None)
                followed[path] += at is not None
    expected = {p: (n, pytest.approx(n / len(days)), pytest.approx(n / followed[p[:-1]])) for p, n in followed.items() if len(p) > 1 and 100 * n >= len(days)}
    found = category_purchase_paths(shop.order_lines, shop.orders, shop.product).collect()
    assert len(expected) > 5 and len(found) == len(expected) and {tuple(r.path): tuple(r[1:]) for r in found} == expected


def test_cube_counts_orders_and_buyers_without_multiplying_lines(spark):
    day = dt.date(2024, 1, 5)
    lines = [
        ("o1", "p1", day, "North", "Shoes", None, 1, 5),
        ("o1", "p1", day, "North", "Bags", None, 2, 5),
        ("o2", "p1", dt.date(2024, 2, 1), "South", "Bags", "consumer", None, 5),
        ("o3", None, day, None, None, None, 1, None),
    ]
    schema = "order_id string, partner_id string, order_date date, region string, category string, customer_type string, quantity int, revenue decimal(18,2)"
    lines = [(*row[:7], row[7] and Decimal(row[7])) for row in lines]
    cube = sales_cube(spark.createDataFrame(lines, schema))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "order_id" in line]
    rows = cube.collect()
    figures = {(r.grouped_by, r.month, r.region, r.category, r.customer_type): tuple(r)[5:] for r in rows}
    assert len(figures) == len(rows)
    assert figures["", None, None, None, None] == (4, 3, 1, 4, 15)
    assert figures["category", None, None, "Bags", None] == (2, 2, 1, 2, 10)
    assert figures["customer_type", None, None, None, None] == (3, 2, 1, 4, 10)
    assert figures["region", None, None, None, None] == (1, 1, 0, 1, None)
    assert figures["customer_type", None, None, None, "consumer"] == (1, 1, 1, None, 5)
