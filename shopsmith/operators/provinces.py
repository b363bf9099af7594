"""Official names for the province spellings of partners and orders."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsmith.functions.bands import region_of
from shopsmith.functions.vocab import REGION_PROVINCES
from shopsmith.operators.catalogue import fold_spelling

# The administrative prefix that a spelling may have, shorten or lack.
PREFIX = "^(thành phố |tỉnh |tp |tp\\.) *"
# Names in common use that are no form of the official one.
OTHER_NAMES = {"hcm": "Thành Phố Hồ Chí Minh", "sài gòn": "Thành Phố Hồ Chí Minh"}


def official_province(spelling: Column) -> Column:
    """The official name that a spelling stands for, or NULL."""
    names = {re.sub(PREFIX, "", unicodedata.normalize("NFC", name).lower()): name for region in REGION_PROVINCES.values() for name in region}
    known = F.create_map(*(F.lit(text) for pair in (names | OTHER_NAMES).items() for text in pair))
    return known[F.regexp_replace(fold_spelling(spelling), PREFIX, "")]


def province_spellings(info: DataFrame, orders: DataFrame) -> DataFrame:
    """Every spelling in use with its official name, region, and the partners
    and orders that have it. Names are looked up once per spelling."""
    partners = info.select(F.col("province_city").alias("spelling"), F.lit(1).alias("partners"), F.lit(0).alias("orders"))
    shipped = orders.select(F.col("shipping_province_city").alias("spelling"), F.lit(0).alias("partners"), F.lit(1).alias("orders"))
    used = partners.union(shipped).where("spelling is not null").groupBy("spelling").agg(F.sum("partners").alias("partners"), F.sum("orders").alias("orders"))
    named = used.withColumn("official_name", official_province(F.col("spelling")))
    return named.select("spelling", "official_name", region_of(F.col("official_name")).alias("region"), "partners", "orders")


def with_official_names(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``df`` with official names in ``column``; unknown spellings stay. Only
    recognised spellings are joined, which are few in a table of any size."""
    known = spellings.where("official_name is not null").select(F.col("spelling").alias(column), "official_name")
    return df.join(known, column, "left").withColumn(column, F.coalesce("official_name", column)).select(df.columns)
