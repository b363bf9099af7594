"""Customer tables: the clean customer view, spending, frequency, recency,
profiles, segments and concentration.

Per-partner measures are one grouped aggregate over the order headers.
Partial aggregation before the shuffle absorbs hot keys (guest orders share
the NULL partner; one wholesale buyer holds many orders), and later joins
run at one row per partner.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.money import zero_total

from shopsmith.functions.bands import customer_type, region_of, spending_band
from shopsmith.functions.dates import AsOf, age_group, as_of_date, as_of_ts, exact_age
from shopsmith.functions.text import proper_case
from shopsmith.operators.quantiles import values_at_ranks
from shopsmith.sources.checkpoints import materialize



def customer_clean(info: DataFrame, partner: DataFrame, as_of: AsOf = None, age: Column | None = None) -> DataFrame:
    """Customers who are not suppliers, with age, age group and B2B/B2C type.

    The age is taken from the stored birthday (outliers are not removed here),
    unless ``age`` names another one.
    """
    flags = partner.where((F.col("is_customer") == 1) & (F.col("is_supplier") == 0)).select(
        "partner_id", "is_supplier"
    )
    age = exact_age(F.col("birthday"), as_of) if age is None else age
    return info.join(flags, "partner_id", "inner").select(
        "partner_id",
        "partner_name",
        "is_supplier",
        F.col("gender").cast("int").alias("gender"),
        "email",
        "phone_number",
        "ward_commune",
        "province_city",
        age.alias("age"),
        age_group(age).alias("age_group"),
        customer_type(F.col("partner_name")).alias("customer_type"),
    )


def partner_order_stats(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One row per partner (NULL partner included) with every per-partner
    order measure, from a single aggregate."""
    last = F.max("create_date")
    return orders.groupBy("partner_id").agg(
        F.count("*").alias("order_frequency"),
        F.sum("total").alias("monetary"),
        F.count("total").alias("priced_orders"),
        last.alias("last_purchase_date"),
        F.datediff(as_of_date(as_of), F.to_date(last)).alias("recency_days"),
    )


def customer_lifetime_value(
    orders: DataFrame, as_of: AsOf = None, horizon_days: int = 365, min_tenure_days: int = 90
) -> DataFrame:
    """Run-rate value of each known buyer over the next ``horizon_days``.

    From the buyer's orders dated at or before as_of: the purchase rate is
    orders per day since the first order, over at least ``min_tenure_days``
    (so a buyer first seen last week is not credited with daily orders for a
    year); the order value is the mean of the priced orders. Expected orders
    are rate times horizon, expected revenue is expected orders times the
    average order value (NULL without a priced order). One grouped
    aggregate, partially aggregated before the shuffle.
    """
    known = orders.where(
        F.col("partner_id").isNotNull()
        & F.col("create_date").isNotNull()
        & (F.col("create_date") <= as_of_ts(as_of))
    )
    per = known.groupBy("partner_id").agg(
        F.count("*").alias("orders"),
        F.min("create_date").alias("first_purchase_date"),
        F.max("create_date").alias("last_purchase_date"),
        F.avg("total").cast("double").alias("avg_order_value"),
    )
    tenure = F.datediff(as_of_date(as_of), F.to_date(F.col("first_purchase_date")))
    expected = F.col("orders") / F.greatest(F.col("tenure_days"), F.lit(min_tenure_days)) * F.lit(float(horizon_days))
    return per.withColumn("tenure_days", tenure).select(
        "partner_id",
        "orders",
        "first_purchase_date",
        "last_purchase_date",
        "tenure_days",
        "avg_order_value",
        expected.alias("expected_orders"),
        (expected * F.col("avg_order_value")).alias("expected_revenue"),
    )


def customer_spending(orders: DataFrame) -> DataFrame:
    """Total spent per partner and its spending band (NULL total in the top band)."""
    total = F.sum("total")
    return orders.groupBy("partner_id").agg(total.alias("total_spent")).withColumn(
        "spending_group", spending_band(F.col("total_spent"))
    )


def customer_order_frequency(orders: DataFrame) -> DataFrame:
    """Number of orders per partner."""
    return orders.groupBy("partner_id").agg(F.count("*").alias("order_frequency"))


def customer_monetary(orders: DataFrame) -> DataFrame:
    """Total order value per partner, NULL when every total is NULL."""
    return orders.groupBy("partner_id").agg(F.sum("total").alias("monetary"))


def customer_recency(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Latest order time per partner and calendar days from it to as_of."""
    last = F.max("create_date")
    return orders.groupBy("partner_id").agg(
        last.alias("last_purchase_date"),
        F.datediff(as_of_date(as_of), F.to_date(last)).alias("recency_days"),
    )


def customer_360(clean: DataFrame, orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One profile row per clean customer: type, age group, frequency,
    spending band and recency."""
    stats = partner_order_stats(orders, as_of)
    has_orders = F.col("order_frequency").isNotNull()
    return clean.select("partner_id", "customer_type", "age_group").join(stats, "partner_id", "left").select(
        "partner_id",
        "customer_type",
        "age_group",
        F.coalesce("order_frequency", F.lit(0)).cast("long").alias("order_frequency"),
        F.col("monetary").alias("total_spent"),
        F.when(has_orders, spending_band(F.col("monetary"))).alias("spending_group"),
        "last_purchase_date",
        "recency_days",
    )


def dormant_customers(clean: DataFrame, orders: DataFrame, as_of: AsOf = None, days: int = 180) -> DataFrame:
    """Clean customers with no dated order, or none in the last ``days`` days."""
    stats = partner_order_stats(orders, as_of)
    return (
        clean.select("partner_id")
        .join(stats, "partner_id", "left")
        .where(F.col("recency_days").isNull() | (F.col("recency_days") > days))
        .select(
            "partner_id",
            "last_purchase_date",
            "recency_days",
            F.when(F.col("order_frequency").isNull(), "never").otherwise("dormant").alias("status"),
        )
    )


def age_group_distribution(clean: DataFrame) -> DataFrame:
    """Customers per age group and customer type."""
    return clean.groupBy("age_group", "customer_type").agg(F.count("*").alias("customers"))


def segment_spending(clean: DataFrame, orders: DataFrame, segment: str) -> DataFrame:
    """Customers, buyers, orders, revenue and revenue per buyer for each
    value of a column of the clean customer view. Orders are reduced to one
    row per partner first, so the join and the grouping run at customer
    grain."""
    stats = partner_order_stats(orders)
    j = clean.select("partner_id", segment).join(stats, "partner_id", "left")
    revenue = F.coalesce(F.sum("monetary"), zero_total()).cast("decimal(28,2)")
    buyers = F.count("order_frequency")
    return j.groupBy(segment).agg(
        F.count("*").alias("customers"),
        buyers.alias("buyers"),
        F.coalesce(F.sum("order_frequency"), F.lit(0)).cast("long").alias("orders"),
        revenue.alias("revenue"),
        F.when(buyers > 0, revenue.cast("double") / buyers).alias("revenue_per_buyer"),
    )


def age_group_spending(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, buyers, orders, revenue and revenue per buyer per age group."""
    return segment_spending(clean, orders, "age_group")


def gender_spending(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, buyers, orders, revenue and revenue per buyer per gender
    code. Give it the clean view built from repaired genders (invalid and
    missing codes replaced by the mode), so every customer has a code."""
    return segment_spending(clean, orders, "gender")


def customer_type_sales(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers, orders, revenue and average order value for B2B and B2C."""
    stats = partner_order_stats(orders)
    j = clean.select("partner_id", "customer_type").join(stats, "partner_id", "inner")
    revenue = F.sum("monetary").cast("decimal(28,2)")
    return j.groupBy("customer_type").agg(
        F.count("*").alias("buyers"),
        F.sum("order_frequency").cast("long").alias("orders"),
        revenue.alias("revenue"),
        F.try_divide(revenue.cast("double"), F.sum("priced_orders").cast("double")).alias("avg_order_value"),
    )


def province_customer_counts(clean: DataFrame) -> DataFrame:
    """Clean customers per proper-cased home province, with its region. Build
    the customer view from backfilled details, so that fewer homes are missing."""
    return (
        clean.groupBy(proper_case(F.col("province_city")).alias("province"))
        .agg(F.count("*").alias("customers"))
        .select("province", region_of(F.col("province")).alias("region"), "customers")
    )


def _known_monetary(orders: DataFrame) -> DataFrame:
    return customer_monetary(orders).where(F.col("partner_id").isNotNull() & F.col("monetary").isNotNull())


def top_customers(orders: DataFrame, k: int = 100) -> DataFrame:
    """The k partners who spent most (ties to the smaller id), with their
    share of all known-partner revenue and the running share."""
    monetary = _known_monetary(orders)
    total = monetary.agg(F.sum("monetary").cast("double").alias("t")).scalar()
    top = monetary.orderBy(F.col("monetary").desc(), F.col("partner_id").asc()).limit(k)
    order = Window.orderBy(F.col("monetary").desc(), F.col("partner_id").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.try_divide(F.col("monetary").cast("double"), total)
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "partner_id",
        "monetary",
        share.alias("revenue_share"),
        F.sum(share).over(running).alias("cumulative_share"),
    )


def concentration_at(monetary: DataFrame, cuts: tuple[float, ...], thresholds: list) -> DataFrame:
    """Customers, revenue and share at or above each cut's threshold, from
    one pass over the per-partner totals."""
    m = F.col("monetary")
    agg = monetary.agg(
        F.sum("monetary").alias("total"),
        *[x for i, t in enumerate(thresholds) for x in (
            F.count_if(m >= F.lit(t)).alias(f"customers{i}"),
            F.sum(F.when(m >= F.lit(t), m)).alias(f"revenue{i}"),
        )],
    )
    rows = [
        F.struct(
            F.lit(float(c)).alias("cut"),
            F.lit(t).cast("decimal(28,2)").alias("threshold"),
            F.col(f"customers{i}").alias("customers"),
            F.coalesce(F.col(f"revenue{i}"), zero_total()).cast("decimal(28,2)").alias("revenue"),
            F.try_divide(F.col(f"revenue{i}").cast("double"), F.col("total").cast("double")).alias("revenue_share"),
        )
        for i, (c, t) in enumerate(zip(cuts, thresholds))
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def customer_concentration(orders: DataFrame, cuts: tuple[float, ...] = (0.8, 0.9, 0.99)) -> DataFrame:
    """Share of revenue from partners at or above each spending percentile;
    the threshold is the exact value at rank ceil(cut * n)."""
    monetary = materialize(_known_monetary(orders))
    _, thresholds = values_at_ranks(monetary, "monetary", cuts)
    return concentration_at(monetary, cuts, thresholds)


RFM_FRACTIONS = (0.2, 0.4, 0.6, 0.8)


def rfm_measures(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    return (
        partner_order_stats(orders, as_of)
        .where(F.col("partner_id").isNotNull())
        .select("partner_id", "recency_days", F.col("order_frequency").alias("frequency"), "monetary")
    )


def score_rfm(measures: DataFrame, cuts: dict[str, list]) -> DataFrame:
    """Quintile scores from the four cuts of each measure: 1 + the number of
    cuts strictly below the value; recency is reversed; NULL scores 1."""

    def score(measure: str):
        below = sum(F.when(F.col(measure) > F.lit(c), 1).otherwise(0) for c in cuts[measure])
        return F.lit(1) + below

    r = F.when(F.col("recency_days").isNull(), 1).otherwise(6 - score("recency_days"))
    f = F.when(F.col("frequency").isNull(), 1).otherwise(score("frequency"))
    m = F.when(F.col("monetary").isNull(), 1).otherwise(score("monetary"))
    return measures.select(
        "partner_id",
        r.cast("int").alias("r_score"),
        f.cast("int").alias("f_score"),
        m.cast("int").alias("m_score"),
    ).withColumn("rfm_segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def rfm_segments(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every known buyer,
    with exact cuts (smallest value with at least p of values at or below)."""
    measures = materialize(rfm_measures(orders, as_of))
    cuts = {m: values_at_ranks(measures, m, RFM_FRACTIONS)[1] for m in ("recency_days", "frequency", "monetary")}
    return score_rfm(measures, cuts)


def customer_segments(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """RFM segments of every known buyer (see ``rfm_segments``)."""
    return rfm_segments(orders, as_of)
