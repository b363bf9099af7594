"""Clean catalogue, products bought together, the dashboard's sales lines, and waits for the next purchase."""

import unicodedata
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopsmith.operators.catalogue import clean_product_catalogue, products_bought_together
from shopsmith.operators.cohorts import time_to_next_purchase
from shopsmith.plans.sales_model import read_sales_model, write_sales_model
from shopsmith.plans.shop import Shop
from shopsmith.sources.tables import VERSIONS, table_path
from tests.conftest import data_root


def fold(text):
    return " ".join(unicodedata.normalize("NFC", text or "").lower().replace("\t", " ").split(" ")).strip(" ") if text else ""


def single_spaced(text):
    return " ".join(w for w in fold(text).split(" ") if w)


def test_catalogue_takes_the_longest_category_of_the_name(spark, small_dir):
    made = [("x1", "Áo thun  basic đen", None), ("x2", "áo thunder", " "), ("x3", "ÁO", ""), ("x4", None, None), ("x5", "y", "Áo"), ("x6", "long " * 3000, None)]
    product = Shop(spark, small_dir).product
    product = product.union(spark.createDataFrame(made, product.schema))
    rows = product.collect()
    known = {single_spaced(r.category) for r in rows} - {""}
    expected = {}
    for r in rows:
        name, own = single_spaced(r.product_name), single_spaced(r.category)
        found = max((c for c in known if (name + " ").startswith(c + " ")), key=len, default=None)
        expected[r.product_id] = (r.product_name, own or found, not own and found is not None)
    clean = clean_product_catalogue(product)
    assert {r.product_id: (r.product_name, r.category, r.category_filled) for r in clean.collect()} == expected
    assert expected["x1"][1:] == ("áo thun", True) and expected["x2"][1:] == ("áo", True)
    again = clean_product_catalogue(clean.drop("category_filled"))
    assert again.drop("category_filled").exceptAll(clean.drop("category_filled")).isEmpty()
    assert clean_product_catalogue(product.where("false")).count() == 0


def test_products_bought_together_match_brute_force(spark):
    """One order holds every product; some lines repeat or name nothing."""
    orders = {f"o{i}": {f"p{(i * k) % 17}" for k in range(1 + i % 6)} for i in range(90)} | {"big": {f"p{i}" for i in range(400)}}
    rows = [(o, p, 1) for o, held in orders.items() for p in held] + [("o1", "p0", 2), (None, "p1", 1), ("o2", None, 1), ("o3", "unknown", 1)]
    lines = spark.createDataFrame(rows, "order_id string, product_id string, quantity int")
    product = spark.createDataFrame([(f"p{i}",) for i in range(400)], "product_id string")
    held = Counter(p for s in orders.values() for p in s)
    pairs = Counter(pair for s in orders.values() for pair in combinations(sorted(s), 2))
    expected = {
        pair: (n, n / held[pair[0]], n / held[pair[1]], pytest.approx(n * len(orders) / (held[pair[0]] * held[pair[1]])))
        for pair, n in pairs.items()
        if n >= 10
    }
    found = products_bought_together(lines, product).collect()
    assert len(expected) > 5 and {(r[0], r[1]): tuple(r[2:]) for r in found} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_line_is_in_one_of_both_sales_tables(spark, tmp_path, folder):
    tables_dir, out = f"{data_root()}/{folder}", str(tmp_path)
    shop = Shop(spark, tables_dir)
    write_sales_model(spark, tables_dir, out)
    names = {"order_id", "product_id", "quantity", "revenue"}
    sales, rejected = (read_sales_model(spark, out, accepted) for accepted in (True, False))
    both = sales.union(rejected).select("order_id", "product_id", "quantity", F.col("revenue").alias("total"))
    assert names <= set(sales.columns) and both.exceptAll(shop.lines).isEmpty() and shop.lines.exceptAll(both).isEmpty()
    known = shop.lines.join(shop.orders.select("order_id"), "order_id", "left_semi").join(shop.product, "product_id", "left_semi")
    assert sales.count() == known.count()
    # A run that breaks off before its commit leaves files that no reader sees.
    before = sales.count(), rejected.count()
    sales.limit(1).withColumn("accepted", F.lit(True)).write.partitionBy("accepted").parquet(f"{table_path(out, 'sales_model')}/{VERSIONS}/99999999-broken")
    assert (read_sales_model(spark, out).count(), read_sales_model(spark, out, False).count()) == before


def test_time_to_next_purchase_by_hand(spark):
    days = [("a", 1), ("a", 1), ("a", 4), ("a", 9), ("b", 2), ("b", 5), ("c", 3), ("d", 8), (None, 1), ("e", 20)]
    orders = spark.createDataFrame(days, "partner_id string, d int").select("partner_id", F.make_date(F.lit(2024), F.lit(1), "d").cast("timestamp_ntz").alias("create_date"))
    rows = time_to_next_purchase(orders, "2024-01-10 12:00:00").orderBy("purchase", "days").collect()
    # First waits: a 3, b 3, c 7 open, d 2 open. Later ones: a 5, a 1 open, b 5 open.
    assert [tuple(r) for r in rows] == [("first", 3, 3, 2, pytest.approx(1 / 3)), ("later", 5, 2, 1, pytest.approx(0.5))]
