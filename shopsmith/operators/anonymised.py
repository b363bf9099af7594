"""Customer data for outsiders, in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.bands import region_of
from shopsmith.functions.vocab import REGION_OTHER
from shopsmith.operators.customers import customer_spending
from shopsmith.operators.provinces import official_province

TRAITS = ("age_group", "gender", "customer_type", "place")


def anonymised_customers(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Traits and spending band of the customers, without names or ids.

    Every combination of traits is shared by at least ``k`` rows. Where fewer
    share one, their province becomes its region; where that is not enough,
    their age group becomes 'All'; those who still stand out are left out.

    The steps run on counted combinations. These come from fixed lists of
    provinces, age groups, types and genders, so they are few at any scale and
    are sent to the customers instead of shuffling those once per step.
    """
    spending = customer_spending(orders).select("partner_id", "spending_group")
    gender = F.when(F.col("gender").isin(0, 1), F.col("gender"))
    place = F.coalesce(official_province(F.col("province_city")), F.lit(REGION_OTHER))
    people = customers.withColumns({"gender": gender, "place": place}).join(spending, "partner_id", "left").select(*TRAITS, "spending_group")

    few = F.sum("people").over(Window.partitionBy(*TRAITS)) < k
    groups = people.groupBy(*TRAITS).agg(F.count("*").alias("people"), F.struct(*TRAITS).alias("stored"))
    for trait, wider in (("place", region_of(F.col("place"))), ("age_group", F.lit("All"))):
        groups = groups.withColumn("few", few).withColumn(trait, F.when(F.col("few"), wider).otherwise(F.col(trait)))
    shared = groups.withColumn("few", few).where(~F.col("few")).select("stored", F.struct(*TRAITS).alias("shown"))
    return people.join(F.broadcast(shared), F.struct(*TRAITS).eqNullSafe(F.col("stored"))).select("shown.*", "spending_group")
