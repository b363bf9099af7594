"""Partners that are the same person or company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsmith.functions.text import normalize_email
from shopsmith.operators.components import connected_components


def phone_key(phone: Column) -> Column:
    """The digits of a phone number, with the country code +84 as 0; NULL without digits."""
    digits = F.regexp_replace(F.regexp_replace(F.trim(phone), r"\A\+84", "0"), "[^0-9]", "")
    return F.when(digits != "", digits)


def resolve_duplicate_partners(info: DataFrame) -> DataFrame:
    """One common ``master_id`` for partners who share an email or a phone
    number, directly or through others: the smallest id of their group.

    Every partner is linked with the smallest id that holds the same email or
    phone number, never with all others, so a number that many share costs
    one link each.
    """
    contacts = F.array(
        F.struct(F.lit("email").alias("kind"), normalize_email(F.col("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone_key(F.col("phone_number")).alias("value")),
    )
    held = info.select("partner_id", F.explode(contacts).alias("contact")).select("partner_id", "contact.*").where("value is not null")
    first = held.groupBy("kind", "value").agg(F.min("partner_id").alias("first_id"), F.max("partner_id").alias("last_id"))
    links = held.join(first.where("first_id < last_id"), ["kind", "value"]).select("partner_id", "first_id")
    groups = connected_components(links, "partner_id", "first_id").select(F.col("node").alias("partner_id"), "component")
    named = info.select("partner_id").distinct().join(groups, "partner_id", "left")
    named = named.select("partner_id", F.coalesce("component", "partner_id").alias("master_id"))
    return named.join(named.groupBy("master_id").agg(F.count("*").alias("group_size")), "master_id").select(
        "partner_id", "master_id", "group_size"
    )


def merge_duplicate_partners(info: DataFrame, orders: DataFrame, groups: DataFrame) -> DataFrame:
    """One record per group of ``resolve_duplicate_partners``, with all its orders.

    Each detail comes from the smallest partner id that has one; blank text
    counts as none. Orders are summed per partner before they meet the groups.
    """
    masters = groups.select("partner_id", "master_id")

    def first_known(field: str) -> Column:
        value = F.col(field)
        known = F.trim(value) != "" if dict(info.dtypes)[field] == "string" else value.isNotNull()
        return F.min(F.when(known, F.struct("partner_id", field)))[field].alias(field)

    fields = [c for c in info.columns if c != "partner_id"]
    people = info.join(masters, "partner_id").groupBy("master_id").agg(F.count("*").alias("merged_partners"), *map(first_known, fields))
    placed = orders.where("partner_id is not null").groupBy("partner_id")
    placed = placed.agg(F.count("*").alias("orders"), F.sum("total").alias("total_spent"), F.max("create_date").alias("last_purchase_date"))
    together = placed.join(masters, "partner_id").groupBy("master_id")
    together = together.agg(F.sum("orders").alias("orders"), F.sum("total_spent").alias("total_spent"), F.max("last_purchase_date").alias("last_purchase_date"))
    return people.join(together, "master_id", "left").select(
        F.col("master_id").alias("partner_id"),
        "merged_partners",
        *fields,
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.col("total_spent").cast("decimal(28,2)").alias("total_spent"),
        "last_purchase_date",
    )


def orders_of_masters(orders: DataFrame, groups: DataFrame) -> DataFrame:
    """Orders with the master id in place of merged ids. Guest orders stay out
    of the join, where they would be one group."""
    merged = groups.where("partner_id <> master_id").select("partner_id", "master_id")
    known = orders.where("partner_id is not null").join(merged, "partner_id", "left")
    known = known.withColumn("partner_id", F.coalesce("master_id", "partner_id")).select(orders.columns)
    return known.union(orders.where("partner_id is null"))
