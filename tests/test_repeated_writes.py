"""Writes that are repeated after a crash or a rerun."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsmith.functions.text import normalize_email, proper_case
from shopsmith.operators import customers, dedupe, sales
from shopsmith.operators.purchase_paths import category_purchase_paths
from shopsmith.plans import jobs, pipeline
from shopsmith.plans.sales_model import with_customers
from shopsmith.plans.shop import Shop
from shopsmith.sources.tables import current_path, read_batches, read_table, table_path, write_batch, write_table
from shopsmith.streaming import orders as streams


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_replayed_batch_ignores_a_half_written_attempt(spark):
    root = scratch()
    rows = spark.range(3)
    write_batch(rows, root, 0)
    rows.write.parquet(os.path.join(root, "batch=1", "attempt=broken"))  # the crash came before the commit
    write_batch(rows, root, 1)
    write_batch(rows, root, 1)
    assert read_batches(spark, root).count() == 6


def test_missing_partner_state_is_an_error(spark, small_dir):
    orders = Shop(spark, small_dir).orders
    with pytest.raises(RuntimeError, match="missing"):
        streams._upsert_partner_state(spark, scratch(), orders, 5)


def test_order_stream_side_table_and_restart(spark, small_dir):
    source, out = scratch(), scratch()
    raw = read_table(spark, small_dir, "shop_order")
    raw.where("loaded_at < '2023-01-01'").write.parquet(os.path.join(source, "a"))
    streams.ingest_order_stream(spark, os.path.join(source, "*"), out)
    raw.where("loaded_at >= '2023-01-01'").write.parquet(os.path.join(source, "b"))
    got = streams.ingest_order_stream(spark, os.path.join(source, "*"), out)
    expected = Shop(spark, small_dir).orders
    assert got.count() == expected.count()
    late = read_batches(spark, os.path.join(out, "late"))
    assert late.count() == expected.where(streams.is_late()).count() > 0


def test_rerun_replaces_a_landed_table(spark, small_dir):
    out = scratch()
    for _ in range(2):
        pipeline.ingest_shop_tables(spark, small_dir, out)
    raw = read_table(spark, small_dir, "shop_order")
    landed = spark.read.parquet(current_path(spark, table_path(os.path.join(out, "landing"), "shop_order")))
    assert landed.columns == raw.columns and landed.count() == raw.count()


def test_profile_counts_stored_columns(spark, small_dir):
    out = scratch()
    for name, df in Shop(spark, small_dir).raw_tables().items():
        (df.withColumn("shelf", F.lit(1)) if name == "product" else df).write.parquet(table_path(out, name))
    assert {r.table_name: r.column_count for r in jobs.table_profile(spark, out).collect()}["product"] == 4


def test_cleaning_functions_in_sql(spark, small_dir):
    info = Shop(spark, small_dir).info
    want = info.select("partner_id", proper_case("partner_name"), normalize_email("email"))
    got = jobs.sql_cleaning_functions(spark, small_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    one = spark.sql("SELECT fn_ProperCase('cty tnhh  sao mai'), fn_NormalizeEmail(' An.NT @ Example.com')").first()
    assert tuple(one) == ("CTY TNHH Sao Mai", "an.nt@example.com")


@pytest.mark.parametrize("name", ["product_sales", "basket_size_stats", "order_line_mismatch", "product_monthly_rank"])
def test_lines_are_shuffled_once_before_they_meet_orders(spark, small_dir, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [x for x in plan.splitlines() if "Exchange hashpartitioning(order_id#" in x and "quantity#" in x]
    assert not dealt, dealt


def test_more_lines_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "LINES_PER_TASK", 10)
    lines = spark.range(400).selectExpr("if(id < 5, null, string(id div 2)) order_id", "'p' product_id")
    found = dedupe.dedupe_lines_by_order(lines)
    assert found.rdd.getNumPartitions() == 40
    assert sorted(int(r.order_id) for r in found.collect()) == list(range(2, 200))


def test_more_orders_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "LINES_PER_TASK", 10)
    orders = spark.range(400).selectExpr("string(id div 2) order_id", "timestamp_ntz '2024-01-01' + make_dt_interval(int(id)) loaded_at")
    found = dedupe.dedupe_shop_orders(orders)
    assert found.rdd.getNumPartitions() == 40
    assert sorted((int(r.order_id), r.loaded_at.toordinal() - 738886) for r in found.collect()) == [(i, 2 * i) for i in range(200)]


def test_orders_of_guests_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "LINES_PER_TASK", 10)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders = spark.range(200).selectExpr("string(id) order_id", "if(id < 150, null, string(id % 7)) partner_id")
        customers = spark.range(5).selectExpr("string(id) partner_id", "'B2C' customer_type")
        found = with_customers(orders, customers, 200).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len({r.task for r in found if r.partner_id is None}) > 10
    assert sorted((int(r.order_id), r.partner_id, r.customer_type) for r in found) == [
        (i, None if i < 150 else str(i % 7), "B2C" if i >= 150 and i % 7 < 5 else None) for i in range(200)
    ]


def test_more_sales_are_summed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "LINES_PER_TASK", 10)
    lines = spark.range(400).selectExpr("string(id) order_id", "string(id div 2 % 2) product_id", "1 quantity", "cast(2 as decimal(18,2)) total")
    orders = spark.range(400).selectExpr("string(id) order_id", "string(id div 2) partner_id", "string(id div 2 % 3) shipping_province_city")
    product = spark.createDataFrame([("0", "shirt"), ("1", "coat")], "product_id string, product_name string")
    found = sales.product_sales(lines, orders, F.broadcast(product), 400)
    assert found.rdd.getNumPartitions() == 40
    assert sorted((int(r.partner_id), r.total_quantity, int(r.total_revenue)) for r in found.collect()) == [(i, 2, 4) for i in range(200)]


def test_more_purchases_are_followed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "LINES_PER_TASK", 10)
    day = "timestamp_ntz '2024-01-01' + make_dt_interval(int(id % 3))"
    orders = spark.range(90).selectExpr("string(id) order_id", "string(id div 3) partner_id", f"{day} create_date")
    lines = spark.range(90).selectExpr("string(id) order_id", "string(id % 3) product_id")
    product = spark.createDataFrame([("0", "a", "coat"), ("1", "b", "shirt"), ("2", "c", "skirt")], "product_id string, product_name string, category string")
    found = category_purchase_paths(lines, orders, product)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((" ".join(r.path).lower(), r.buyers, r.share, r.next_share) for r in found.collect()) == [
        (path, 30, 1, 1) for path in ("coat shirt", "coat shirt skirt", "coat skirt", "shirt skirt")
    ]


@pytest.mark.parametrize("name", ["refresh_clean_reports", "publish_report_views", "clean_partner_info"])
def test_more_partners_are_cleaned_in_more_partitions(spark, small_dir, monkeypatch, name):
    monkeypatch.setattr(dedupe, "LINES_PER_TASK", 200)
    usual, seen = spark.conf.get("spark.sql.shuffle.partitions"), []

    def write(df, path, **options):
        seen.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return write_table(df, path, **options)

    monkeypatch.setattr(pipeline, "write_table", write)
    getattr(jobs, name)(spark, small_dir)
    lines = read_table(spark, small_dir, "order_detail").count()
    assert seen and set(seen) == {-(-lines // 200)} != {int(usual)}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
