"""Whole cleaning runs, landing and published report views."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsmith.functions.dates import is_birthday_outlier
from shopsmith.operators import text_cleaning
from shopsmith.operators.corrections import apply_corrections
from shopsmith.plans import jobs, pipeline
from shopsmith.plans.shop import Shop
from shopsmith.sources.tables import SHOP_TABLES, load_tables, read_current, table_path


def test_clean_partner_info_properties(spark, mid_dir):
    shop = Shop(spark, mid_dir)
    out = pipeline.clean_pipeline(shop.raw_tables())["partner_info"]
    assert out.count() == shop.info.count() == out.select("partner_id").distinct().count()
    assert out.where(is_birthday_outlier(F.col("birthday"))).count() == 0
    assert out.where(~F.col("gender").isin(0, 1)).count() == 0
    assert out.where(F.col("age").isNull()).count() == 0
    assert text_cleaning.email_audit(out).count() == 0
    assert out.where(F.col("partner_name").contains("\t") | F.col("partner_name").startswith(" ")).count() == 0


def test_clean_shop_orders_applies_fixes_as_logged(spark, mid_dir):
    shop = Shop(spark, mid_dir)
    out = pipeline.clean_shop_orders_frame(shop.orders, shop.fixes)
    assert out.count() == shop.orders.count()
    assert out.columns == shop.orders.columns


def test_apply_corrections_by_key(spark):
    df = spark.createDataFrame([("P9", "old@example.com"), ("P1", "a@example.com")], "partner_id string, email string")
    fixes = spark.createDataFrame([("P9", "USER@EXAMPLE.COM"), ("P404", "x@example.com")], "key string, value string")
    got = {r.partner_id: r.email for r in apply_corrections(df, "partner_id", "email", fixes).collect()}
    assert got == {"P9": "USER@EXAMPLE.COM", "P1": "a@example.com"}
    cleaned = text_cleaning.clean_emails(apply_corrections(df, "partner_id", "email", fixes))
    assert {r.partner_id: r.email for r in cleaned.collect()}["P9"] == "user@example.com"


def _copy_tables(spark, src, dst, override=None):
    for name, df in load_tables(spark, src).items():
        if override and name in override:
            df = override[name](df)
        df.write.parquet(table_path(dst, name))


def test_ingest_lands_quarantines_and_reruns(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.table_name: r for r in pipeline.ingest_shop_tables(spark, small_dir, out).collect()}
    again = {r.table_name: r for r in pipeline.ingest_shop_tables(spark, small_dir, out).collect()}
    assert first == again and sorted(first) == sorted(SHOP_TABLES)
    raw = load_tables(spark, small_dir)
    for name, r in first.items():
        assert r.rows_read == raw[name].count() == r.rows_written + r.rows_quarantined
    landed = read_current(spark, table_path(os.path.join(out, "landing"), "shop_order"))
    assert landed.count() == first["shop_order"].rows_written


def test_ingest_quarantines_rows_without_keys(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.table_name: r for r in pipeline.ingest_shop_tables(spark, odd, out).collect()}
    keys = {"product": ["product_id"], "partner": ["partner_id"], "partner_info": ["partner_id"],
            "shop_order": ["order_id"], "order_detail": ["order_id", "product_id"], "record_fixes": ["fix_id"]}
    quarantine = read_current(spark, os.path.join(out, "quarantine"))
    for name, df in load_tables(spark, odd).items():
        rows = df.select(*keys[name]).collect()
        bad = sum(1 for r in rows if any(v is None or (isinstance(v, str) and not v.strip(" ")) for v in r))
        assert (counts[name].rows_read, counts[name].rows_quarantined) == (len(rows), bad), name
        assert quarantine.where(F.col("table_name") == name).count() == bad, name
        landed = read_current(spark, table_path(os.path.join(out, "landing"), name))
        assert landed.count() == len(rows) - bad, name
    assert sum(r.rows_quarantined for r in counts.values()) > 0


def test_ingest_fails_on_schema_mismatch(spark, small_dir):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, small_dir, src, {"partner": lambda df: df.withColumn("is_customer", F.col("is_customer").cast("string"))})
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing-run")
    with pytest.raises(ValueError, match="is_customer"):
        pipeline.ingest_shop_tables(spark, src, out)
    assert not os.path.exists(out)


def test_publish_report_views(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.view_name: r.row_count for r in pipeline.publish_report_views(spark, small_dir, out).collect()}
    assert sorted(counts) == sorted(pipeline.REPORT_VIEWS)
    for name in pipeline.REPORT_VIEWS:
        expected = getattr(jobs, name)(spark, small_dir)
        published = spark.table(name)
        assert published.columns == expected.columns, name
        assert counts[name] == expected.count(), name
        assert published.exceptAll(expected).count() == 0 and expected.exceptAll(published).count() == 0, name
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == counts[name]
    again = {r.view_name: r.row_count for r in pipeline.publish_report_views(spark, small_dir, out).collect()}
    assert again == counts


def test_models_still_score_after_ingest_in_the_same_session(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipeline.ingest_shop_tables(spark, small_dir, out).collect()
    assert jobs.churn_propensity(spark, small_dir).count() > 0
