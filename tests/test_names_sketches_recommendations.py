"""Similar partner names, mergeable sales summaries and product recommendations."""

import datetime as dt
import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsmith.operators import sales, similar_names
from shopsmith.operators.recommendations import product_recommendations
from shopsmith.operators.similar_names import similar_partner_names
from shopsmith.operators.sketches import daily_sales_sketches, sales_between
from shopsmith.plans import jobs
from shopsmith.plans.shop import Shop
from tests.conftest import data_root


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def typo(name, rng):
    at = rng.randrange(len(name) + 1)
    return name[:at] + rng.choice(["", "x", "ễ", "😀"]) + name[at + rng.randrange(2) :]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_similar_names_match_brute_force(spark, max_distance):
    """Made-up names of every length, changed at up to three random places."""
    rng = random.Random(5)
    names = {"a", "b", "ab", "cd", "abc", "xyz", "ễ"}
    for length in [3, 5, 9, 15, 27, 28, 29, 30, 31, 32, 33, 34, 40, 57, 300]:
        for _ in range(3):
            name = "".join(rng.choice("abcdễ") for _ in range(length))
            names.add(name)
            for _ in range(12):
                changed = name
                for _ in range(rng.randrange(1, 4)):
                    changed = typo(changed, rng)
                names.add(changed)
    names = sorted(names - {""})
    expected = {}
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if abs(len(a) - len(b)) <= max_distance and (d := distance(a, b)) <= max_distance:
                expected[tuple(sorted((a, b), key=str.encode))] = d
    rows = [(str(i), n) for i, n in enumerate(names)] + [("n", None), ("e", " \t ")]
    found = similar_partner_names(spark.createDataFrame(rows, "partner_id string, partner_name string"), max_distance).collect()
    assert len(expected) > 200 and len(found) == len(expected)
    assert {(r.name_a, r.name_b): r.distance for r in found} == expected


def test_similar_names_ignore_case_spaces_and_unicode_form(spark):
    rows = [("1", "Nguyễn  Thị Hoa "), ("2", "nguyễn thị\thoa"), ("3", "Nguyễn Thị Hao"), ("4", "Trần An")]
    info = spark.createDataFrame(rows, "partner_id string, partner_name string")
    assert [tuple(r) for r in similar_partner_names(info).collect()] == [("nguyễn thị hao", "nguyễn thị hoa", 2, 1, 2)]
    assert similar_partner_names(info.where("false")).count() == 0


def assert_estimates(row, orders):
    buyers = {o.partner_id for o in orders} - {None}
    totals = sorted(float(o.total) for o in orders if o.total is not None)
    assert row.orders == len(orders) and abs(row.buyers_estimate - len(buyers)) <= 0.05 * len(buyers)
    n = len(totals)
    for q, value in ((0.5, row.median_estimate), (0.9, row.p90_estimate)):
        if not n:
            assert value is None
            continue
        low, high = math.floor(math.ceil(q * n) - 0.02 * n), math.ceil(math.ceil(q * n) + 0.02 * n)
        assert totals[max(low, 1) - 1] <= value <= totals[min(high, n) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_summaries_answer_any_period(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    frame = sales.with_region(Shop(spark, tables_dir).clean_orders).where("create_date is not null")
    months = defaultdict(list)
    for o in frame.collect():
        months[o.region, o.create_date.year * 12 + o.create_date.month - 1].append(o)
    rows = jobs.mergeable_sales_sketches(spark, tables_dir).collect()
    assert sorted((r.region, r.period.year * 12 + r.period.month - 1) for r in rows) == sorted(months)
    for r in rows:
        month = r.period.year * 12 + r.period.month - 1
        assert_estimates(r, [o for m in range(month - 11, month + 1) for o in months.get((r.region, m), [])])
    for r in sales_between(daily_sales_sketches(frame), "2023-02-10", "2024-03-05").collect():
        held = [o for (region, _), some in months.items() if region == r.region for o in some]
        assert_estimates(r, [o for o in held if dt.date(2023, 2, 10) <= o.create_date.date() <= dt.date(2024, 3, 5)])


def test_sales_summary_without_buyers_or_totals(spark):
    orders = spark.createDataFrame([("Other", dt.datetime(2024, 1, 5), None, None)], "region string, create_date timestamp_ntz, partner_id string, total decimal(18,2)")
    assert [tuple(r) for r in sales_between(daily_sales_sketches(orders), "2024-01-01", "2024-01-31").collect()] == [("Other", 1, 0.0, None, None)]


def sold_products(shop):
    """Buyer, product and time of every line, from a plain join."""
    orders = shop.orders.where("partner_id is not null and create_date is not null").select("order_id", "partner_id", "create_date")
    return shop.order_lines.join(orders, "order_id").join(shop.product, "product_id").select("partner_id", "product_id", "create_date").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recommendations_reach_as_many_buyers_as_best_sellers(spark, folder):
    shop = Shop(spark, os.path.join(data_root(), folder))
    end = dt.datetime(2025, 1, 1)
    cutoff = end - dt.timedelta(days=180)
    before, after, lines = defaultdict(set), defaultdict(set), Counter()
    for partner, product, at in sold_products(shop):
        if at <= cutoff:
            before[partner].add(product)
            lines[product] += 1
        elif at <= end:
            after[partner].add(product)
    offered = defaultdict(list)
    rows = product_recommendations(shop.order_lines, shop.orders, shop.product, cutoff).orderBy("partner_id", "rank").collect()
    for r in rows:
        offered[r.partner_id].append(r)
    catalogue = shop.product.count()
    assert set(offered) == {p for p in before if len(before[p]) < catalogue}
    for partner, some in offered.items():
        assert [r.rank for r in some] == list(range(1, min(5, catalogue - len(before[partner])) + 1))
        assert len({r.product_id for r in some} - before[partner]) == len(some)
        assert all(a.score >= b.score for a, b in zip(some, some[1:]))
    best = [p for p, _ in lines.most_common()]
    back = [p for p in before if after[p] - before[p]]
    reached = sum(bool(after[p] & {r.product_id for r in offered[p]}) for p in back)
    baseline = sum(bool(after[p] & set([x for x in best if x not in before[p]][:5])) for p in back)
    assert back and reached >= 0.9 * baseline, (reached, baseline, len(back))


def test_recommendations_follow_what_is_bought_together(spark):
    """Tea and a cup always meet; sugar sells most; one buyer owns everything."""
    baskets = [["tea", "cup"]] * 30 + [["sugar"]] * 60 + [["pen"]] * 20
    lines = [(f"o{i}", p) for i, held in enumerate(baskets) for p in held] + [("new", "tea"), ("all", "tea"), ("late", "cup")]
    lines += [("all", p) for p in ("cup", "sugar", "pen", "unsold")]
    at = dt.datetime(2024, 5, 1)
    orders = [(f"o{i}", f"b{i}", at) for i in range(len(baskets))] + [("new", "n", at), ("all", "a", at), ("late", "n", dt.datetime(2025, 5, 1))]
    frames = (
        spark.createDataFrame(lines, "order_id string, product_id string"),
        spark.createDataFrame(orders, "order_id string, partner_id string, create_date timestamp_ntz"),
        spark.createDataFrame([(p,) for p in ("tea", "cup", "sugar", "pen", "unsold")], "product_id string"),
    )
    found = product_recommendations(*frames).where(F.col("partner_id").isin("n", "a")).orderBy("rank").collect()
    assert [(r.partner_id, r.product_id) for r in found] == [("n", "cup"), ("n", "sugar"), ("n", "pen"), ("n", "unsold")]


def test_candidates_reach_their_buyer_in_one_shuffle(spark, small_dir):
    """Not one by one: each bought product brings up to twenty."""
    plan = jobs.product_recommendations(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [x for x in plan.splitlines() if "Exchange hashpartitioning(partner_id#" in x]
    assert any("REPARTITION_BY_COL" in x for x in dealt)
    # Only the purchases themselves, once for each use.
    assert sum("product_id#" in x for x in dealt) == 2


def test_keys_of_names_are_not_broadcast(spark):
    """They are hundreds of times as many as the names, however small these look."""
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "names")
    spark.createDataFrame([("lan",), ("a long name of more than thirty letters",)], "name string").write.parquet(path)
    for candidates in (similar_names._short_candidates, similar_names._long_candidates):
        plan = candidates(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
