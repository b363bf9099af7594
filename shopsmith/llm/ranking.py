"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gapless_rank(rows: DataFrame, group: str, order: list[str], name: str, block_rows: int = 20_000) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A window over a whole group would sort it in one task. Here every group
    is cut into hash blocks of about ``block_rows`` rows; rows are numbered
    inside their block, and the (small) table of block sizes gives each
    block its first number. ``order`` must identify a row up to rows that
    are equal in all of these columns. Pass a materialised table: it is read
    twice.
    """
    blocks = rows.count() // block_rows + 1
    block = F.pmod(F.xxhash64(*order), F.lit(blocks))
    sizes = rows.groupBy(F.col(group).alias("_g"), block.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_g", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_g", "_b").orderBy(*order)
    numbered = rows.withColumn("_g", F.col(group)).withColumn("_b", block)
    numbered = numbered.withColumn("_r", F.row_number().over(within) - 1)
    return numbered.join(starts, ["_g", "_b"]).withColumn(name, F.col("_start") + F.col("_r")).drop(
        "_g", "_b", "_r", "_start"
    )
