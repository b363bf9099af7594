"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsmith.sources.checkpoints import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Relink neighbours to the smallest node around each node: those above
    the node (large star), or the node and those below it (small star)."""
    if large:
        around = links.union(links.select(F.col("b"), F.col("a"))).toDF("u", "v")
    else:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = around.join(least, "u")
    if large:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node
    that has a link to another one.

    Alternates large and small stars (Kiveris et al., 2014) until the links
    stop changing, which takes about as many turns as the logarithm of the
    node count. Each turn is written to the checkpoint folder. Only a count
    and a checksum reach the driver.
    """
    now = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        seen = mark
        now = materialize(_star(_star(now, large=True), large=False))
