"""Approximate answers for histories too large for exact ranking.

Spark's mergeable sketches do the work: HyperLogLog++ for distinct counts
(``approx_count_distinct``) and the Greenwald-Khanna quantile summary
(``percentile_approx``). Both keep a fixed-size buffer per partial
aggregate, so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.dates import AsOf, month_start
from shopsmith.operators.customers import _known_monetary, concentration_at, rfm_measures, score_rfm
from shopsmith.sources.checkpoints import materialize

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_buyers_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers and exact orders per month."""
    known = orders.where(F.col("partner_id").isNotNull() & F.col("create_date").isNotNull())
    return known.groupBy(month_start(F.col("create_date")).alias("period")).agg(
        F.approx_count_distinct("partner_id", rsd).cast("double").alias("buyers_estimate"),
        F.count("*").alias("orders"),
    )


def approx_order_value_quantiles(
    orders_with_region: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and upper quantiles of order totals per region."""
    priced = orders_with_region.where(F.col("total").isNotNull())
    per = priced.groupBy("region").agg(
        F.percentile_approx("total", list(qs), accuracy).alias("values"), F.count("*").alias("orders")
    )
    return per.select(
        "region", F.posexplode("values").alias("i", "value"), "orders"
    ).select("region", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
             F.col("value").cast("decimal(18,2)").alias("value"), "orders")


def approx_cuts(df: DataFrame, column: str, fractions, accuracy: int = QUANTILE_ACCURACY) -> list:
    """Approximate values at the fractions, from one quantile summary pass."""
    row = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(fractions), accuracy).alias("cuts")
    ).first()
    return list(row["cuts"]) if row["cuts"] is not None else [None] * len(fractions)


def approx_rfm_segments(orders: DataFrame, as_of: AsOf = None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM quintile scores from approximate cuts; scores are exact given the cuts."""
    measures = materialize(rfm_measures(orders, as_of))
    fr = (0.2, 0.4, 0.6, 0.8)
    cuts = {m: approx_cuts(measures, m, fr, accuracy) for m in ("recency_days", "frequency", "monetary")}
    return score_rfm(measures, cuts)


def approx_customer_concentration(
    orders: DataFrame, cuts: tuple[float, ...] = (0.8, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Revenue concentration at approximate spending percentiles; the
    customers and revenue at or above each threshold are exact."""
    monetary = _known_monetary(orders)
    return concentration_at(monetary, cuts, approx_cuts(monetary, "monetary", cuts, accuracy))


def approx_top_products(lines: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """Products on the most order lines.

    Counts come from one grouped pass whose partial aggregation keeps one
    counter per product id on each task (the catalogue bounds the ids), so
    the counts are exact. The k most frequent products are returned, plus
    any further product on more than ``min_share`` of the lines.
    """
    known = lines.where(F.col("product_id").isNotNull())
    counts = known.groupBy("product_id").agg(F.count("*").alias("lines_estimate"))
    n = known.agg(F.count("*").alias("n")).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("lines_estimate").desc(), F.col("product_id")))
    heavy = counts.where((F.col("lines_estimate") > F.lit(min_share) * n))
    top = counts.orderBy(F.col("lines_estimate").desc(), F.col("product_id")).limit(k)
    return (
        top.unionByName(heavy)
        .distinct()
        .select("product_id", "lines_estimate", rank.alias("_r"))
        .orderBy("_r")
        .drop("_r")
    )
