"""Removing repeated rows.

Order headers arrive more than once (exact repeats, and re-sends that differ
only in ``loaded_at``); lines and partner records are sometimes listed twice
as identical rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lines that a task compares and joins with their orders, on average. Other
# large tables are dealt out in the same measure.
LINES_PER_TASK = 500_000


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` to as many tasks as its ``rows`` call for.

    Spark merges shuffled partitions until few more than the cores are left,
    so that the memory of a task grows with the table. It doesn't merge these.
    What fits one task is returned as it is.
    """
    tasks = math.ceil(rows / LINES_PER_TASK)
    if tasks <= 1:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, usual), *keys)


@contextmanager
def enough_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """What is written inside is shuffled to as many partitions as ``rows`` call for.

    For jobs with many joins and groupings of large tables: with a fixed number
    of partitions, the memory of a task grows with the tables. Spark still
    merges small partitions.
    """
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(usual), math.ceil(rows / LINES_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def dedupe_shop_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: its first arrival (earliest loaded_at).

    In small tables, ``row_number() == 1`` lets Spark drop repeats before the
    shuffle. That sorts whole input files, so larger ones are dealt out first.
    """
    orders = deal_out(orders, orders.count(), "order_id")
    w = Window.partitionBy("order_id").orderBy(F.col("loaded_at").asc_nulls_last())
    return (
        orders.withColumn("_arrival", F.row_number().over(w))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def dedupe_order_details(details: DataFrame) -> DataFrame:
    """Each distinct line once (NULLs equal); all other lines kept unchanged.

    ``distinct`` is a hash aggregate on all columns with a map-side combine.
    """
    return details.distinct()


def dedupe_lines_by_order(details: DataFrame) -> DataFrame:
    """Distinct lines that name an order, dealt out by ``order_id``.

    For jobs that join lines to their orders: one shuffle by order serves
    both the comparison of whole lines and the join. Lines without an order
    can't join, and would all meet in one task.

    A task holds its lines several times over, as it compares, joins and
    groups them. The number of tasks therefore grows with the table, and Spark
    doesn't merge them again.
    """
    named = details.where(F.col("order_id").isNotNull())
    dealt = deal_out(named, details.count(), "order_id")
    return (named.repartition("order_id") if dealt is named else dealt).distinct()


def dedupe_partner_info(info: DataFrame) -> DataFrame:
    """Each distinct partner record once; copies share their partner_id."""
    return info.distinct()


def remove_duplicates(df: DataFrame, keys: list[str] | None = None, order_by: list | None = None) -> DataFrame:
    """Drop identical rows, or keep the first row per key under ``order_by``."""
    if not keys:
        return df.distinct()
    if not order_by:
        order_by = [F.col(c) for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
