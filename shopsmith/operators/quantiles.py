"""Exact order statistics without gathering a column in one place.

Spark's exact ``percentile`` keeps every distinct value of the column in one
aggregation buffer, which does not survive a large table. Here an
approximate quantile sketch (mergeable, fixed size) first brackets each
wanted rank; only the distinct values inside the narrow bracket, with their
counts, are then ranked exactly. Ties collapse into one row each, so a value
shared by a third of all rows costs one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 20000
_MARGIN = 3.0 / ACCURACY


def rank_at_fraction(p: float | str) -> Callable[[Column], Column]:
    """Rank (1-based) of the smallest value with at least a fraction p of
    the values at or below it: ceil(p * n), in exact decimal arithmetic."""
    dp = Decimal(str(p))

    def rank(n: Column) -> Column:
        return F.greatest(F.ceil(F.lit(dp) * n), F.lit(1)).cast("long")

    return rank


def values_at_ranks(
    values: DataFrame,
    column: str,
    fractions: Sequence[float],
    ranks: Sequence[Callable[[Column], Column]] | None = None,
) -> tuple[int, list]:
    """Exact values at given ranks of the non-NULL values of ``column``.

    ``fractions[i]`` is where rank i roughly falls (used to bracket it) and
    ``ranks[i]`` maps the count n to the exact 1-based rank (default:
    ``rank_at_fraction``). Returns ``(n, [value per rank])``; the values are
    None when there are no values. Three distributed passes over ``values``
    produce one small summary row each; only those summaries reach the
    driver.
    """
    if ranks is None:
        ranks = [rank_at_fraction(p) for p in fractions]
    k = len(fractions)
    vals = values.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    lows = [max(0.0, p - _MARGIN) for p in fractions]
    highs = [min(1.0, p + _MARGIN) for p in fractions]
    stats = vals.agg(
        F.count("*").alias("n"),
        F.percentile_approx("x", lows, ACCURACY).alias("lo"),
        F.percentile_approx("x", highs, ACCURACY).alias("hi"),
        *[ranks[i](F.count("*")).alias(f"r{i}") for i in range(k)],
    ).first()
    n = stats["n"]
    if n == 0:
        return 0, [None] * k
    lo, hi = stats["lo"], stats["hi"]
    x = F.col("x")
    inside = [x.between(F.lit(lo[i]), F.lit(hi[i])) for i in range(k)]
    # Values strictly below each bracket, and the distinct values inside any
    # bracket with their counts (ties collapse to one row).
    below = vals.agg(*[F.count_if(x < F.lit(lo[i])).alias(f"b{i}") for i in range(k)]).first()
    any_inside = inside[0]
    for cond in inside[1:]:
        any_inside = any_inside | cond
    band = (
        vals.where(any_inside)
        .groupBy("x")
        .agg(F.count("*").alias("c"))
        .withColumn("i", F.explode(F.array(*[F.when(inside[i], F.lit(i)) for i in range(k)])))
        .where(F.col("i").isNotNull())
    )
    target = F.element_at(F.array(*[F.lit(stats[f"r{i}"] - below[f"b{i}"]) for i in range(k)]), F.col("i") + 1)
    running = Window.partitionBy("i").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        band.withColumn("cum", F.sum("c").over(running))
        .where(F.col("cum") >= target)
        .groupBy("i")
        .agg(F.min("x").alias("v"))
        .collect()
    )
    found = {r["i"]: r["v"] for r in picked}
    missing = [i for i in range(k) if i not in found]
    if missing:
        raise RuntimeError(f"quantile bracket missed ranks {missing}; raise ACCURACY")
    return n, [found[i] for i in range(k)]
