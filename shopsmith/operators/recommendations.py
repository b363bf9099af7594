"""Products that a buyer may want next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.dates import AsOf, as_of_ts
from shopsmith.operators.catalogue import products_bought_together
from shopsmith.operators.sales import lines_with_orders
from shopsmith.sources.checkpoints import materialize_table

# Strongest companions kept for each product.
COMPANIONS = 20
# Standard deviations by which two products must meet more often than by chance.
CERTAINTY = 3.0


def companions(sold: DataFrame, product: DataFrame, k: int = COMPANIONS) -> DataFrame:
    """For each product, others that orders with it hold clearly more often than
    other orders do; ``gain`` is the difference between both shares."""
    pairs = products_bought_together(sold, product)
    by_chance = F.col("orders_together") / F.col("lift")
    pairs = pairs.where(F.col("orders_together") - by_chance > CERTAINTY * F.sqrt(by_chance))
    gain = 1 - 1 / F.col("lift")
    a_to_b = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("companion"), (F.col("share_of_a") * gain).alias("gain"))
    b_to_a = pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("companion"), (F.col("share_of_b") * gain).alias("gain"))
    strongest = Window.partitionBy("product_id").orderBy(F.desc("gain"), "companion")
    return a_to_b.union(b_to_a).withColumn("_n", F.row_number().over(strongest)).where(F.col("_n") <= k).drop("_n")


def product_recommendations(lines: DataFrame, orders: DataFrame, product: DataFrame, as_of: AsOf = None, k: int = 5) -> DataFrame:
    """The ``k`` best catalogue products that each known buyer has not bought by
    ``as_of``; fewer only if fewer are left.

    A product's score is its popularity (order lines per order) plus the mean
    gain from what the buyer has bought. Candidates are the companions of
    these products and the ``k`` most popular ones that are new to the buyer.
    The latter are the first gaps in the buyer's list of popularity places, so
    no buyer meets the whole catalogue.

    Candidates travel to their buyer as one list per bought product and are
    spread out there. The lists are the same for all buyers of a product, and
    the merge join leaves equal ones side by side, where they compress well.
    """
    dated = orders.where(F.col("partner_id").isNotNull() & (F.col("create_date") <= as_of_ts(as_of)))
    sold = lines_with_orders(lines, dated, ["partner_id"]).join(product.select("product_id"), "product_id")
    sold = materialize_table(sold.select("order_id", "partner_id", "product_id"))

    total = sold.agg(F.count_distinct("order_id")).scalar()
    counted = product.select("product_id").join(sold.groupBy("product_id").agg(F.count("*").alias("lines")), "product_id", "left")
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("lines"), "product_id"))
    popularity = F.coalesce(F.col("lines") / total, F.lit(0.0))
    # One row per catalogue product.
    popular = materialize_table(counted.select("product_id", place.alias("place"), popularity.alias("popularity")))

    bought = sold.select("partner_id", "product_id").distinct()
    owned = bought.join(popular, "product_id").groupBy("partner_id").agg(F.collect_list("place").alias("places"))
    last = F.least(F.size("places") + k, popular.agg(F.count("*")).scalar().cast("int"))
    gaps = F.slice(F.array_except(F.sequence(F.lit(1), last), "places"), 1, k)
    new = owned.select("partner_id", gaps.alias("places")).withColumn("gains", F.transform("places", lambda _: F.lit(0.0)))

    # Without a gain: the bought product itself.
    own = popular.select("product_id", "place", F.lit(None).cast("double").alias("gain"))
    linked = companions(sold, product).join(popular.select(F.col("product_id").alias("companion"), "place"), "companion")
    lists = own.union(linked.select(*own.columns)).groupBy("product_id").agg(F.collect_list(F.struct("place", "gain")).alias("offered"))
    lists = lists.select("product_id", F.col("offered.place").alias("places"), F.col("offered.gain").alias("gains"))
    offered = new.union(bought.join(lists.hint("merge"), "product_id").select(*new.columns)).repartition("partner_id")

    gained = offered.select("partner_id", F.inline(F.arrays_zip("places", "gains"))).toDF("partner_id", "place", "gain")
    gained = gained.groupBy("partner_id", "place").agg(F.sum("gain").alias("gain"), F.max(F.col("gain").isNull()).alias("owned"))
    held = F.count_if("owned").over(Window.partitionBy("partner_id"))
    scored = gained.withColumn("held", held).where(~F.col("owned")).join(popular, "place")
    scored = scored.withColumn("score", F.col("popularity") + F.col("gain") / F.col("held"))
    best = Window.partitionBy("partner_id").orderBy(F.desc("score"), "place")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("partner_id", "rank", "product_id", "score")
