"""Buyer behaviour over time: new versus returning buyers, cohorts and
repeat purchases.

Orders are first reduced to one row per (partner, month), which bounds
every later group by the number of months, however many orders a single
partner places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.dates import AsOf, as_of_date, as_of_ts, month_start
from shopsmith.operators.quantiles import values_at_ranks
from shopsmith.sources.checkpoints import materialize


def _known_dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("partner_id").isNotNull() & F.col("create_date").isNotNull())


def partner_months(orders: DataFrame) -> DataFrame:
    """One row per (partner, month) with orders, its revenue, and the
    partner's first month."""
    pm = (
        _known_dated(orders)
        .groupBy("partner_id", month_start(F.col("create_date")).alias("period"))
        .agg(F.sum("total").alias("revenue"))
    )
    return pm.withColumn("first_period", F.min("period").over(Window.partitionBy("partner_id")))


def monthly_new_returning_customers(orders: DataFrame) -> DataFrame:
    """Per month: buyers, first-time buyers, returning buyers and the revenue
    of first-time buyers that month."""
    pm = partner_months(orders)
    is_new = F.col("period") == F.col("first_period")
    return pm.groupBy("period").agg(
        F.count("*").alias("buyers"),
        F.count_if(is_new).alias("new_buyers"),
        (F.count("*") - F.count_if(is_new)).alias("returning_buyers"),
        F.sum(F.when(is_new, F.col("revenue"))).cast("decimal(28,2)").alias("new_revenue"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again in later months."""
    pm = partner_months(orders).select(
        F.col("first_period").alias("cohort"),
        F.months_between("period", "first_period").cast("int").alias("months_since"),
        "partner_id",
    )
    cells = pm.groupBy("cohort", "months_since").agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).withColumn(
        "retention", F.col("buyers") / F.col("cohort_size")
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Share of buyers with two or more orders, and the median days between
    a repeat buyer's earliest and second-earliest order.

    The two earliest orders per partner come from ``row_number() <= 2``,
    which Spark limits per partner before the shuffle; the median is exact
    and ranked without gathering all values in one task.
    """
    known = orders.where(F.col("partner_id").isNotNull())
    counts = materialize(known.groupBy("partner_id").agg(F.count("*").alias("n")))
    rate = counts.agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.try_divide(F.col("repeat_buyers").cast("double"), F.col("buyers").cast("double")))
    w = Window.partitionBy("partner_id").orderBy("create_date")
    two = (
        known.where(F.col("create_date").isNotNull())
        .select("partner_id", "create_date")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= 2)
    )
    gaps = two.groupBy("partner_id").agg(
        F.count("*").alias("k"),
        (
            F.timestamp_diff("MICROSECOND", F.min("create_date"), F.max("create_date")).cast("double")
            / F.lit(86400e6)
        ).alias("days"),
    ).where(F.col("k") == 2)
    gaps = materialize(gaps)
    mid = values_at_ranks(
        gaps,
        "days",
        [0.5, 0.5],
        [lambda n: F.floor((n + 1) / 2).cast("long"), lambda n: (F.floor(n / 2) + 1).cast("long")],
    )
    _, (a, b) = mid
    median = None if a is None else (a + b) / 2
    return rate.select("buyers", "repeat_buyers", "repeat_rate", F.lit(median).cast("double").alias("median_days_to_second"))


def reactivated_customers(orders: DataFrame, gap_days: int = 180) -> DataFrame:
    """Per month: known buyers who ordered again after more than
    ``gap_days`` days without an order, and their mean gap in days.

    Orders are first reduced to distinct (partner, order day), so the
    per-partner window holds at most one row per calendar day however many
    orders a partner places. A buyer can come back at most once within any
    ``gap_days`` span, so each month counts a buyer at most once.
    """
    days = _known_dated(orders).select("partner_id", F.to_date("create_date").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("partner_id").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff(F.col("day"), previous)).where(F.col("gap") > gap_days)
    return gaps.groupBy(month_start(F.col("day")).alias("period")).agg(
        F.count("*").alias("reactivated_buyers"),
        F.avg("gap").alias("avg_gap_days"),
    )


def time_to_next_purchase(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Share of buyers still waiting after so many days (a Kaplan-Meier estimate).

    Every purchase day starts a wait until the partner's next one; the last
    wait is still open at ``as_of``. Waits after a first purchase are kept
    apart from later ones. The running sums work on one row per length.
    """
    days = _known_dated(orders).where(F.col("create_date") <= as_of_ts(as_of)).select("partner_id", F.to_date("create_date").alias("day")).distinct()
    own = Window.partitionBy("partner_id").orderBy("day")
    following = F.lead("day").over(own)
    waits = days.select(
        F.when(F.lag("day").over(own).isNull(), "first").otherwise("later").alias("purchase"),
        F.datediff(F.coalesce(following, as_of_date(as_of)), F.col("day")).alias("days"),
        following.isNotNull().alias("ended"),
    )
    lengths = waits.groupBy("purchase", "days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("returned"))
    by_days = Window.partitionBy("purchase").orderBy("days")
    longer = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    risk = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days)
    return risk.select("purchase", "days", "at_risk", "returned", left.alias("share_waiting"))
