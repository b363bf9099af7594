"""The order in which buyers move from one product category to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsmith.operators.catalogue import clean_product_catalogue
from shopsmith.operators.dedupe import deal_out
from shopsmith.operators.sales import lines_with_orders
from shopsmith.sources.checkpoints import materialize_table


def category_purchase_paths(lines: DataFrame, orders: DataFrame, product: DataFrame, min_percent: float = 1) -> DataFrame:
    """Paths of two or three categories that at least ``min_percent`` of the
    buyers follow, each category on a later day than the one before.

    A buyer follows a path if the earliest possible day of each step leaves a
    later day for the next one, so one day per buyer and pair of categories is
    enough to extend it. Rare categories and pairs are dropped before they are
    extended; no frequent path can hold them. All steps of a buyer are found in
    one task, and there are more tasks for more purchases.
    """
    dated = orders.where("partner_id is not null and create_date is not null")
    named = clean_product_catalogue(product).where("category is not null").select("product_id", "category")
    bought = lines_with_orders(lines, dated, ["partner_id", "create_date"]).join(named, "product_id")
    days = materialize_table(bought.select("partner_id", "category", F.to_date("create_date").alias("day")).distinct())
    buyers = days.agg(F.count_distinct("partner_id")).first()[0]
    days = deal_out(days, days.count(), "partner_id")

    def frequent(followed: DataFrame, *path: str) -> DataFrame:
        return followed.groupBy(*path).agg(F.count("*").alias("buyers")).where(F.col("buyers") * 100 >= min_percent * buyers)

    spans = days.groupBy("partner_id", "category").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    single = frequent(spans, "category")
    days, spans = (df.join(single.select("category"), "category", "left_semi") for df in (days, spans))

    begun = spans.select("partner_id", F.col("category").alias("first"), "first_day")
    second = begun.join(days.withColumnRenamed("category", "second"), "partner_id").where("day > first_day")
    second = materialize_table(second.groupBy("partner_id", "first", "second").agg(F.min("day").alias("reached")))
    second = deal_out(second, second.count(), "partner_id")
    pairs = frequent(second, "first", "second")
    third = second.join(pairs.select("first", "second"), ["first", "second"], "left_semi")
    third = third.join(spans.withColumnRenamed("category", "third"), "partner_id").where("last_day > reached")
    triples = frequent(third, "first", "second", "third")

    two = pairs.join(single.toDF("first", "before"), "first").select(F.array("first", "second").alias("path"), "buyers", "before")
    three = triples.join(pairs.toDF("first", "second", "before"), ["first", "second"]).select(F.array("first", "second", "third").alias("path"), "buyers", "before")
    return two.union(three).select("path", "buyers", (F.col("buyers") / F.lit(buyers)).alias("share"), (F.col("buyers") / F.col("before")).alias("next_share"))
