"""Whole cleaning runs: partner details, order headers, landing, and the
published report tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsmith.functions.bands import spending_band
from shopsmith.functions.dates import AsOf
from shopsmith.operators import address, corrections, customers, demographics, sales, text_cleaning
from shopsmith.operators.dedupe import enough_partitions
from shopsmith.plans.shop import Shop
from shopsmith.sources.checkpoints import materialize
from shopsmith.sources.csv_exports import read_csv_exports
from shopsmith.sources.tables import KEYS, SCHEMAS, SHOP_TABLES, schema_mismatches, table_path, write_table, write_tables

PARTNER_COLUMNS = list(SCHEMAS["partner_info"].fieldNames()) + ["age"]


def clean_partner_info_frame(
    info: DataFrame, raw_orders: DataFrame, fixes: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Repair deduplicated partner details in order: null implausible
    birthdays, derive and impute ages, null invalid genders and impute the
    mode, backfill addresses from order history, proper-case names, apply
    logged corrections, normalise emails, tidy name spacing."""
    df = demographics.nullify_birthday_outliers(info, as_of)
    df = demographics.with_exact_age(df, as_of)
    df = demographics.impute_age(df)
    df = demographics.nullify_invalid_gender(df)
    df = demographics.impute_gender(df)
    df = address.backfill_address(df, address.preferred_address(raw_orders))
    df = text_cleaning.clean_names(df)
    df = corrections.apply_fixes(df, corrections.winning_fixes(fixes), "partner_info")
    df = text_cleaning.clean_emails(df)
    df = text_cleaning.clean_whitespace(df)
    return df.select(*PARTNER_COLUMNS)


def clean_shop_orders_frame(orders: DataFrame, fixes: DataFrame) -> DataFrame:
    """Proper-case shipping addresses of deduplicated orders, then apply the
    logged corrections exactly as typed."""
    cleaned = address.clean_shipping_address(orders)
    return corrections.apply_fixes(cleaned, corrections.winning_fixes(fixes), "shop_order")


def clean_pipeline(tables: dict[str, DataFrame], as_of: AsOf = None) -> dict[str, DataFrame]:
    """Both cleaning runs over raw tables: deduplicated, repaired partner
    details (with ``age``) and order headers."""
    from shopsmith.operators.dedupe import dedupe_partner_info, dedupe_shop_orders

    orders = dedupe_shop_orders(tables["shop_order"])
    return {
        "partner_info": clean_partner_info_frame(
            dedupe_partner_info(tables["partner_info"]), orders, tables["record_fixes"], as_of
        ),
        "shop_order": clean_shop_orders_frame(orders, tables["record_fixes"]),
    }


def clean_partner_info(spark: SparkSession, tables_dir: str, out_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean partner details and write them to ``out_dir/partner_info.parquet``."""
    shop = Shop(spark, tables_dir)
    with enough_partitions(spark, shop.most_rows):
        frame = clean_partner_info_frame(shop.info, shop.orders, shop.fixes, as_of)
        return spark.read.parquet(write_table(frame, table_path(out_dir, "partner_info")))


def clean_shop_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean order headers and write them to ``out_dir/shop_order.parquet``."""
    shop = Shop(spark, tables_dir)
    frame = clean_shop_orders_frame(shop.orders, shop.fixes)
    return spark.read.parquet(write_table(frame, table_path(out_dir, "shop_order")))


def bad_key(table: str) -> F.Column:
    """A row that cannot be placed: a NULL key, or a text key blank after trimming."""
    cond = None
    for k in KEYS[table]:
        c = F.col(k)
        dtype = SCHEMA_TYPES[table][k]
        bad = c.isNull() | (F.trim(c) == "") if dtype == "string" else c.isNull()
        cond = bad if cond is None else cond | bad
    return cond


SCHEMA_TYPES = {t: {f.name: f.dataType.simpleString() for f in s.fields} for t, s in SCHEMAS.items()}


def ingest_shop_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Land the six raw tables as typed Parquet under ``out_dir``.

    Every file's columns and types are checked against the declared schema
    before anything is written; any difference fails the run. Rows without
    a key go to ``out_dir/quarantine`` (table name plus the row as JSON); all
    other rows are landed unchanged, repeats included. A rerun writes new
    current versions of the landing and quarantine tables (see
    ``write_table``).

    Each raw table is read in full once, for its landing write. The rows
    read and the rows without a key are counted first from the key columns
    alone (Parquet column pruning), and only a table that has rows without a
    key is scanned again for its quarantine rows. Returns one row per table
    with the three counts.
    """
    found = {t: spark.read.parquet(table_path(tables_dir, t)) for t in SHOP_TABLES}
    problems = {t: schema_mismatches(df.schema, SCHEMAS[t]) for t, df in found.items()}
    problems = {t: p for t, p in problems.items() if p}
    if problems:
        raise ValueError(f"schema mismatch: {problems}")
    landing = os.path.join(out_dir, "landing")
    quarantine = spark.createDataFrame([], "table_name string, row string")
    counts = []
    for t, df in found.items():
        read, bad = df.agg(F.count("*"), F.count_if(bad_key(t))).first()
        write_table(df.where(~bad_key(t)), table_path(landing, t))
        if bad:
            quarantine = quarantine.unionByName(
                df.where(bad_key(t)).select(F.lit(t).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"))
            )
        counts.append((t, read, read - bad, bad))
    write_table(quarantine, os.path.join(out_dir, "quarantine"), partition_by=("table_name",))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_written long, rows_quarantined long")


REPORT_VIEWS = (
    "customer_clean",
    "customer_spending",
    "customer_order_frequency",
    "order_region",
    "customer_monetary",
    "customer_recency",
    "product_sales",
)


def report_frames(shop: Shop, as_of: AsOf = None, age: Column | None = None) -> dict[str, DataFrame]:
    """The seven report tables of the dashboard.

    The four per-partner tables (spending, frequency, monetary, recency) are
    projections of one per-partner aggregate, checkpointed once, so the
    order headers are grouped by partner once rather than four times.
    """
    stats = materialize(customers.partner_order_stats(shop.orders, as_of))
    return {
        "customer_clean": customers.customer_clean(shop.info, shop.partner, as_of, age),
        "customer_spending": stats.select(
            "partner_id", F.col("monetary").alias("total_spent"), spending_band(F.col("monetary")).alias("spending_group")
        ),
        "customer_order_frequency": stats.select("partner_id", "order_frequency"),
        "order_region": address.order_region(shop.clean_orders),
        "customer_monetary": stats.select("partner_id", "monetary"),
        "customer_recency": stats.select("partner_id", "last_purchase_date", "recency_days"),
        "product_sales": sales.product_sales(shop.order_lines, shop.clean_orders, shop.product, shop.line_count),
    }


def register_views(spark: SparkSession, paths: dict[str, str]) -> list[str]:
    """Register written report tables as temporary views for SQL users."""
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return sorted(paths)


def publish_report_views(spark: SparkSession, tables_dir: str, out_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write the seven report tables under ``out_dir/reports``, register each
    as a view, and return one row per view with its row count."""
    shop = Shop(spark, tables_dir, materialized=True)
    paths = {}
    with enough_partitions(spark, shop.most_rows):
        for name, df in report_frames(shop, as_of).items():
            paths[name] = write_table(df, os.path.join(out_dir, "reports", name))
    register_views(spark, paths)
    out = None
    for name in REPORT_VIEWS:
        part = spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def refresh_clean_reports(spark: SparkSession, tables_dir: str, out_dir: str, as_of: AsOf = None) -> dict[str, str]:
    """Clean partner details and orders, write both under ``out_dir``, and write
    the seven report tables from them under ``out_dir/reports``; returns the
    folders of the reports. A rerun replaces all nine tables."""
    stored = Shop(spark, tables_dir, materialized=True)
    with enough_partitions(spark, stored.most_rows):
        details = clean_partner_info_frame(stored.info, stored.orders, stored.fixes, as_of)
        written = write_tables({"partner_info": details, "shop_order": clean_shop_orders_frame(stored.orders, stored.fixes)}, out_dir)
        cleaned = Shop(spark, tables_dir)
        cleaned.info = spark.read.parquet(written["partner_info"])
        cleaned.orders = cleaned.clean_orders = spark.read.parquet(written["shop_order"])
        reports = report_frames(cleaned, as_of, F.col("age"))
        return {name: write_table(df, os.path.join(out_dir, "reports", name)) for name, df in reports.items()}


def import_csv_exports(spark: SparkSession, paths: list[str], table: str, out_dir: str) -> DataFrame:
    """Load CSV exports of a shop table, in any column order, into ``out_dir``.

    Rows with a value that does not fit its column go to ``out_dir/rejected.parquet``
    with their file and raw text; all others are returned as stored.
    """
    rows, rejected = read_csv_exports(spark, paths, SCHEMAS[table])
    write_table(rejected, table_path(out_dir, "rejected"))
    return spark.read.parquet(write_table(rows, table_path(out_dir, table)))
