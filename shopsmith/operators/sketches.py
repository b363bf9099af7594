"""Small summaries of the sales of each day, from which any period can be estimated.

A summary holds the number of orders, a HyperLogLog sketch of the buyers and a
KLL sketch of the order totals. Sketches of several days merge into the sketch
of all of them, so a buyer of two days counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsmith.functions.dates import month_start

# 2^14 registers: a standard error of about 0.8 % for buyers.
BUYERS_LOG_REGISTERS = 14
# Ranks of order totals are off by about 0.7 % of the orders at most.
TOTALS_K = 400


def daily_sales_sketches(orders_with_region: DataFrame) -> DataFrame:
    """One summary per region and calendar day with orders."""
    dated = orders_with_region.where("create_date is not null")
    return dated.groupBy("region", F.to_date("create_date").alias("day")).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("partner_id", BUYERS_LOG_REGISTERS).alias("buyers"),
        F.kll_sketch_agg_double(F.col("total").cast("double"), TOTALS_K).alias("totals"),
    )


def merge_sketches(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """One summary per group of summaries."""
    return sketches.groupBy(*by).agg(
        F.sum("orders").alias("orders"),
        F.hll_union_agg("buyers").alias("buyers"),
        F.kll_merge_agg_double("totals", TOTALS_K).alias("totals"),
    )


def _total_at(fraction: float) -> Column:
    known = F.kll_sketch_get_n_double("totals") > 0
    return F.when(known, F.kll_sketch_get_quantile_double("totals", F.lit(fraction)))


def estimates(sketches: DataFrame, *keys: str) -> DataFrame:
    """What each summary says: orders, distinct buyers, median and 90th percentile of totals."""
    return sketches.select(
        *keys,
        "orders",
        F.hll_sketch_estimate("buyers").cast("double").alias("buyers_estimate"),
        _total_at(0.5).alias("median_estimate"),
        _total_at(0.9).alias("p90_estimate"),
    )


def sales_between(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimates per region for any period, both days included."""
    days = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return estimates(merge_sketches(days, "region"), "region")


def trailing_sales(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimates per region and month with orders, each over the ``months``
    calendar months that end with it.

    Days are merged to months first, so that only one summary per month is
    handed to the periods that hold it.
    """
    monthly = merge_sketches(sketches, "region", month_start(F.col("day")).alias("month"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    handed = monthly.withColumn("ahead", ahead).withColumn("period", F.add_months("month", F.col("ahead")))
    ended = sketches.select("region", month_start(F.col("day")).alias("period")).distinct()
    return estimates(merge_sketches(handed.join(ended, ["region", "period"], "left_semi"), "region", "period"), "region", "period")
