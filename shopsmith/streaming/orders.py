"""Streaming jobs over arriving order headers and order lines.

Every job reads Parquet files from a source folder as they appear, keeps its
progress in a checkpoint folder, and commits the output of each micro-batch
once (see ``sources.tables.write_batch``). A batch that is replayed after a
failure neither repeats nor loses rows: a stop and restart from the checkpoint gives the same tables
as one uninterrupted run.

Repeated order ids are dropped with per-order streaming state (first
arrival wins), kept by the RocksDB state store so that state lives on the
executors' disks and in the checkpoint, not in memory.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsmith.functions.bands import region_of, spending_band
from shopsmith.functions.text import proper_case
from shopsmith.sources.tables import SCHEMAS, batch_paths, last_batch, read_batches, write_batch

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves its changes; whole snapshots follow in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored keys costs one more lookup for every order.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Partitions of the state for each core.
STATES_PER_CORE = 2
DEFAULT_LATE_AFTER = dt.timedelta(days=7)
# Files taken per micro-batch: a backlog is worked off in bounded batches
# (and state checkpointed between them) instead of one batch of everything.
MAX_FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a shop table from ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def first_arrivals(orders: DataFrame) -> DataFrame:
    """Each order id once, as it first arrived (earliest loaded_at of the
    micro-batch that first contains it); later repeats are dropped however
    late they come.

    ``current_timestamp`` is one value per micro-batch, and a replayed batch
    gets the same again. An order whose rows all carry the present one is new.
    Write the result in update mode, which passes on only orders of the batch.
    """
    columns = orders.columns
    seen = orders.withColumn("_batch", F.current_timestamp()).groupBy("order_id").agg(
        F.min_by(F.struct(*columns), "loaded_at").alias("first"), F.min("_batch").alias("earliest"), F.max("_batch").alias("latest")
    )
    new = seen.where((F.col("earliest") == F.current_timestamp()) & (F.col("latest") == F.current_timestamp()))
    return new.select("first.*")


def is_late(late_after: dt.timedelta = DEFAULT_LATE_AFTER):
    """Loaded more than ``late_after`` after create_date, or undated."""
    micros = int(late_after.total_seconds() * 1_000_000)
    delay = F.timestamp_diff("MICROSECOND", F.col("create_date"), F.col("loaded_at"))
    return F.col("create_date").isNull() | (delay > F.lit(micros))


def _run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop.

    Every partition of the state is opened and saved once per micro-batch,
    however few orders it has. Their number follows the cores, not the shuffle
    partitions that the session uses for tables of this size. A stream keeps
    the number that it began with.
    """
    spark = stream.sparkSession
    for setting, value in STATE_STORE.items():
        spark.conf.set(setting, value)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(STATES_PER_CORE * spark.sparkContext.defaultParallelism))
    try:  # the stream takes a copy of the settings when it starts
        query = (
            stream.writeStream.foreachBatch(on_batch)
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Order ingest


def ingest_order_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    late_after: dt.timedelta = DEFAULT_LATE_AFTER,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append first arrivals to ``out_dir/orders`` with an ``is_late`` flag,
    copy late ones to ``out_dir/late``, and return the order table."""
    orders_root, late_root = os.path.join(out_dir, "orders"), os.path.join(out_dir, "late")
    stream = first_arrivals(read_stream(spark, source, "shop_order", max_files_per_trigger)).withColumn(
        "is_late", is_late(late_after)
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        path = write_batch(batch, orders_root, batch_id)
        write_batch(spark.read.parquet(path).where("is_late"), late_root, batch_id)

    _run(stream, on_batch, os.path.join(out_dir, "_checkpoint"))
    return read_batches(spark, orders_root)


# Aggregates maintained from the stream


def daily_sales_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    late_after: dt.timedelta = DEFAULT_LATE_AFTER,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Daily orders and revenue from first arrivals loaded within
    ``late_after`` of their order time; later ones go to ``out_dir/late``.
    Each batch writes its per-day partial sums; the table is their sum."""
    parts_root, late_root = os.path.join(out_dir, "daily_parts"), os.path.join(out_dir, "late")
    stream = first_arrivals(read_stream(spark, source, "shop_order", max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counted = F.col("create_date").isNotNull() & ~is_late(late_after)
        batch.persist()  # both tables come from it
        write_batch(batch.where(~counted), late_root, batch_id)
        daily = batch.where(counted).groupBy(F.to_date("create_date").alias("day")).agg(
            F.count("*").alias("orders"), F.sum("total").alias("revenue")
        )
        write_batch(daily, parts_root, batch_id)
        batch.unpersist()

    _run(stream, on_batch, os.path.join(out_dir, "_checkpoint"))
    return daily_sales_table(spark, parts_root)


def daily_sales_table(spark: SparkSession, parts_root: str) -> DataFrame:
    return (
        read_batches(spark, parts_root)
        .groupBy("day")
        .agg(F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


def region_sales_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Running orders and revenue per region of the proper-cased province."""
    parts_root = os.path.join(out_dir, "region_parts")
    arriving = read_stream(spark, source, "shop_order", max_files_per_trigger)
    stream = first_arrivals(arriving.select("order_id", "shipping_province_city", "total", "loaded_at"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        region = region_of(proper_case(F.col("shipping_province_city")))
        parts = batch.groupBy(region.alias("region")).agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
        write_batch(parts, parts_root, batch_id)

    _run(stream, on_batch, os.path.join(out_dir, "_checkpoint"))
    return (
        read_batches(spark, parts_root)
        .groupBy("region")
        .agg(F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


# Per-partner state tables, updated batch by batch


PARTNER_STATE = "partner_id string, orders bigint, monetary decimal(28,2), priced bigint, last_purchase_date timestamp_ntz"


#: Micro-batches after which increments are merged into a whole table again.
MERGE_EVERY = 20


def _merge_partners(parts: DataFrame) -> DataFrame:
    return parts.groupBy("partner_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("monetary").cast("decimal(28,2)").alias("monetary"),
        F.sum("priced").alias("priced"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )


def _stored_partners(spark: SparkSession, state_root: str, batch_id: int) -> DataFrame:
    """The last whole table up to ``batch_id`` and the increments since."""
    paths = batch_paths(spark, state_root, batch_id - batch_id % MERGE_EVERY, batch_id)
    return spark.read.schema(PARTNER_STATE).parquet(*paths)


def _upsert_partner_state(spark: SparkSession, state_root: str, batch: DataFrame, batch_id: int) -> None:
    """Write what this batch adds to the partners it touches.

    Readers sum the increments, so a batch costs as much as its own rows.
    Every ``MERGE_EVERY`` batches the whole table is written again, which
    bounds what readers have to sum.
    """
    state = batch.groupBy("partner_id").agg(
        F.count("*").alias("orders"),
        F.sum("total").cast("decimal(28,2)").alias("monetary"),
        F.count("total").alias("priced"),
        F.max("create_date").alias("last_purchase_date"),
    )
    if batch_id > 0:
        earlier = _stored_partners(spark, state_root, batch_id - 1)
        if batch_id % MERGE_EVERY == 0:
            state = _merge_partners(earlier.unionByName(state))
    write_batch(state, state_root, batch_id)


def partner_state_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Maintain the per-partner state table (orders, spend, last purchase)
    from first arrivals and return it as of the last batch."""
    state_root = os.path.join(out_dir, "partner_state")
    arriving = read_stream(spark, source, "shop_order", max_files_per_trigger)
    stream = first_arrivals(arriving.select("order_id", "partner_id", "create_date", "total", "loaded_at"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert_partner_state(spark, state_root, batch, batch_id)

    _run(stream, on_batch, os.path.join(out_dir, "_checkpoint"))
    latest = last_batch(spark, state_root)
    if latest is None:
        return spark.createDataFrame([], PARTNER_STATE)
    return _merge_partners(_stored_partners(spark, state_root, latest))


def customer_spending_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Live per-partner order count, spend and last purchase."""
    state = partner_state_stream(spark, source, out_dir, max_files_per_trigger)
    return state.select("partner_id", "orders", "monetary", "last_purchase_date")


def incremental_customer_spending(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Per-partner spending table kept current batch by batch, with bands."""
    state = partner_state_stream(spark, source, out_dir, max_files_per_trigger)
    return state.select(
        "partner_id",
        F.col("monetary").alias("total_spent"),
        spending_band(F.col("monetary")).alias("spending_group"),
    )


# Order lines enriched from the catalogue


def enriched_lines_stream(
    spark: SparkSession,
    source: str,
    product: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Attach product name and category to every streamed line (repeats
    kept); lines whose product id is unknown also go to ``out_dir/unknown``."""
    lines_root, unknown_root = os.path.join(out_dir, "lines"), os.path.join(out_dir, "unknown_products")
    catalogue = product.select(
        "product_id", "product_name", "category", F.lit(True).alias("_known")
    )
    stream = read_stream(spark, source, "order_detail", max_files_per_trigger).join(
        catalogue, "product_id", "left"
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.select("order_id", "product_id", "quantity", "total", "product_name", "category", "_known")
        path = write_batch(known, lines_root, batch_id)
        unknown = spark.read.parquet(path).where(F.col("product_id").isNotNull() & F.col("_known").isNull())
        write_batch(unknown.drop("_known"), unknown_root, batch_id)

    _run(stream, on_batch, os.path.join(out_dir, "_checkpoint"))
    return read_batches(spark, lines_root).select(
        "order_id", "product_id", "quantity", "total", "product_name", "category"
    )
