"""Cleaning of the product catalogue, and products that sell together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsmith.functions.text import nfc


def fold_spelling(text: Column) -> Column:
    """Unicode NFC and lower case, with single spaces and none outside."""
    return F.trim(F.regexp_replace(F.lower(nfc(text)), "[ \t]+", " "))


def clean_product_catalogue(product: DataFrame) -> DataFrame:
    """One spelling per category; a missing one is the longest known category
    that the product's name begins with.

    A name offers its first one, two, three, ... words, up to the longest
    category, and these are matched by equality.
    """
    folded = product.withColumns({"_category": fold_spelling(F.col("category")), "_name": fold_spelling(F.col("product_name"))})
    known = folded.where("_category <> ''").select(F.col("_category").alias("found")).distinct()
    words = known.agg(F.max(F.size(F.split("found", " ")))).scalar()
    missing = folded.where(F.coalesce("_category", F.lit("")) == "").where("_name <> ''")
    counted = missing.select("product_id", "_name", F.explode(F.sequence(F.lit(1), F.coalesce(words, F.lit(1)))).alias("n"))
    offered = counted.select("product_id", F.array_join(F.slice(F.split("_name", " "), 1, F.col("n")), " ").alias("found"))
    filled = offered.join(known, "found").groupBy("product_id").agg(F.max_by("found", F.length("found")).alias("_filled"))
    return folded.join(filled, "product_id", "left").select(
        "product_id",
        "product_name",
        F.coalesce(F.when(F.col("_category") != "", F.col("_category")), "_filled").alias("category"),
        F.col("_filled").isNotNull().alias("category_filled"),
    )


def products_bought_together(lines: DataFrame, product: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together.

    A pair can't be in more orders than either product, so products in fewer
    orders are dropped before pairs are formed. ``lift`` above 1 means that
    the two meet more often than by chance.
    """
    baskets = lines.where("order_id is not null").join(product.select("product_id"), "product_id").select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    frequent = baskets.join(held.select("product_id"), "product_id")
    a, b = (frequent.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    together = pairs.agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders)
    for side in "ab":
        together = together.join(held.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    n = F.col("orders_together")
    return together.select(
        "product_a",
        "product_b",
        "orders_together",
        (n / F.col("orders_a")).alias("share_of_a"),
        (n / F.col("orders_b")).alias("share_of_b"),
        (n.cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
