"""Addresses: preferred shipping address, backfill, proper case, canonical
ward spelling and regions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.bands import region_of
from shopsmith.functions.text import fold, proper_case
from shopsmith.functions.vocab import CANONICAL_WARD_PREFIXES, WARD_PREFIXES


def preferred_address(orders: DataFrame) -> DataFrame:
    """Each partner's most used complete shipping address.

    Orders count when partner, ward and province are all present. Addresses
    are grouped on their folded spelling; the stored spelling reported is the
    binary minimum. The pick is most used, then most recently used, then
    smallest ward and city. Aggregating first leaves one row per distinct
    address, so a partner with many orders does not make a large group.
    """
    w, p = F.col("shipping_ward_commune"), F.col("shipping_province_city")
    # Exact spellings first (a hash aggregate with string keys), so that the
    # string minimum below runs over distinct spellings, not over orders.
    spellings = (
        orders.where(F.col("partner_id").isNotNull() & w.isNotNull() & p.isNotNull())
        .groupBy("partner_id", w.alias("w"), p.alias("p"))
        .agg(F.count("*").alias("n"), F.max("create_date").alias("last"))
    )
    used = spellings.groupBy("partner_id", fold(F.col("w")).alias("_wk"), fold(F.col("p")).alias("_pk")).agg(
        F.sum("n").alias("used"),
        F.max("last").alias("latest_use"),
        F.min("w").alias("ward"),
        F.min("p").alias("city"),
    )
    rank = Window.partitionBy("partner_id").orderBy(
        F.col("used").desc(), F.col("latest_use").desc_nulls_last(), "ward", "city"
    )
    return (
        used.withColumn("_rn", F.row_number().over(rank))
        .where(F.col("_rn") == 1)
        .select("partner_id", "ward", "city", "used", "latest_use")
    )


def backfill_address(info: DataFrame, preferred: DataFrame) -> DataFrame:
    """Fill a missing ward or province from the preferred address, each
    column on its own. Empty strings are not missing."""
    pick = preferred.select("partner_id", F.col("ward").alias("_ward"), F.col("city").alias("_city"))
    return (
        info.join(pick, "partner_id", "left")
        .withColumn("ward_commune", F.coalesce("ward_commune", "_ward"))
        .withColumn("province_city", F.coalesce("province_city", "_city"))
        .drop("_ward", "_city")
    )


def clean_shipping_address(orders: DataFrame) -> DataFrame:
    """Proper-case the shipping ward and province of every order."""
    return orders.withColumns(
        {
            "shipping_ward_commune": proper_case(F.col("shipping_ward_commune")),
            "shipping_province_city": proper_case(F.col("shipping_province_city")),
        }
    )


def ward_key(ward) -> F.Column:
    """Ward name without its administrative prefix: lower case, the prefixes
    removed wherever they occur (in order), then trimmed."""
    x = F.lower(ward)
    for prefix in WARD_PREFIXES:
        x = F.replace(x, F.lit(prefix), F.lit(""))
    return F.trim(x)


def canonical_ward(orders: DataFrame) -> DataFrame:
    """Propose one prefixed spelling per ward key, across all provinces.

    The candidate table has one row per distinct ward key; adaptive execution
    broadcasts it when its measured size allows, otherwise it is a shuffle join.
    """
    w = F.col("shipping_ward_commune")
    keyed = orders.select("order_id", w.alias("current_ward"), ward_key(w).alias("_key"))
    trimmed = F.trim(F.col("current_ward"))
    prefixed = reduce(lambda a, b: a | b, [F.lower(trimmed).startswith(p.lower()) for p in CANONICAL_WARD_PREFIXES])
    display = (
        keyed.where(prefixed)
        .select("_key", trimmed.alias("_cand"))
        .distinct()
        .groupBy("_key")
        .agg(F.min("_cand").alias("_display"))
    )
    return keyed.join(display, "_key", "left").select(
        "order_id", "current_ward", F.coalesce("_display", "current_ward").alias("new_ward")
    )


def order_region(orders: DataFrame) -> DataFrame:
    """Region of each order's shipping province."""
    return orders.select("order_id", region_of(F.col("shipping_province_city")).alias("region"))
