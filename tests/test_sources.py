"""Loading, writing, views, profiling and generic deduplication."""

import os
import tempfile

from pyspark.sql import functions as F

from shopsmith.operators.dedupe import remove_duplicates
from shopsmith.operators.quality import table_count, table_list, table_profile
from shopsmith.operators.text_cleaning import lookup_by_key
from shopsmith.plans.pipeline import register_views
from shopsmith.sources.tables import SCHEMAS, load_tables, schema_mismatches, write_tables


def test_parquet_round_trip_and_csv_exports(spark, small_dir):
    tables = load_tables(spark, small_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = write_tables({"partner": tables["partner"]}, out)
    back = spark.read.parquet(paths["partner"])
    assert back.exceptAll(tables["partner"]).count() == 0 and back.count() == tables["partner"].count()
    csv_dir = os.path.join(out, "csv")
    tables["partner"].write.option("header", True).csv(os.path.join(csv_dir, "partner.csv"))
    from_csv = load_tables(spark, csv_dir, names=("partner",), fmt="csv")["partner"]
    assert from_csv.schema == SCHEMAS["partner"]
    assert from_csv.exceptAll(tables["partner"]).count() == 0


def test_views_are_queryable(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = write_tables({"product": load_tables(spark, small_dir, names=("product",))["product"]}, out)
    assert register_views(spark, paths) == ["product"]
    assert spark.sql("SELECT count(*) FROM product").first()[0] > 0


def test_profile_and_inventory(spark, small_dir):
    tables = load_tables(spark, small_dir)
    assert table_count(tables) == 6 and table_list(tables, exclude=("product",))[0] == "order_detail"
    rows = table_profile(tables).collect()
    assert [r.table_name for r in rows] == sorted(tables)
    assert {r.table_name: r.column_count for r in rows}["shop_order"] == 7


def test_schema_mismatch_is_reported(spark):
    df = spark.createDataFrame([("x", "1", 0)], "partner_id string, is_customer string, extra int")
    problems = schema_mismatches(df.schema, SCHEMAS["partner"])
    assert any("is_customer" in p for p in problems) and any("is_supplier" in p for p in problems)
    assert any("extra" in p for p in problems)


def test_remove_duplicates_and_lookup(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5), ("b", 5)], "k string, v int")
    assert remove_duplicates(df).count() == 3
    firsts = {r.k: r.v for r in remove_duplicates(df, ["k"], [F.col("v")]).collect()}
    assert firsts == {"a": 1, "b": 5}
    assert lookup_by_key(df, "k", "b", ["k"]).count() == 2
    assert lookup_by_key(df, "k", "B", ["k"]).count() == 0
