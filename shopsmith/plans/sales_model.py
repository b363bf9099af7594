"""The line-level sales table behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsmith.functions.bands import region_of
from shopsmith.functions.dates import AsOf
from shopsmith.operators.catalogue import clean_product_catalogue
from shopsmith.operators.customers import customer_clean
from shopsmith.operators.dedupe import deal_out
from shopsmith.plans.pipeline import clean_shop_orders_frame
from shopsmith.plans.shop import Shop
from shopsmith.sources.checkpoints import materialize_table
from shopsmith.sources.tables import current_path, table_path, write_table

COLUMNS = (
    "order_id string, product_id string, quantity int, revenue decimal(18,2), partner_id string, order_date date, province string, "
    "region string, product_name string, category string, customer_type string, age_group string"
)


def with_customers(orders: DataFrame, customers: DataFrame, order_count: int) -> DataFrame:
    """Orders with the columns of their customer, NULL where there is none.

    Guests' orders have no partner and would all meet in one task, so they are
    dealt out by order id.
    """
    guest = F.when(F.col("partner_id").isNull(), F.col("order_id")).otherwise("")
    dealt = deal_out(orders.withColumn("_guest", guest), order_count, "partner_id", "_guest")
    # An empty text that Spark doesn't take for a constant, which it would drop from the join's key.
    return dealt.join(customers.withColumn("_guest", F.expr("left(partner_id, 0)")), ["partner_id", "_guest"], "left").drop("_guest")


def sales_model_frame(shop: Shop, as_of: AsOf = None) -> DataFrame:
    """Each distinct line with its order, product and customer, and whether
    it is ``accepted``: both its order and its product are known.

    Customers are joined to orders first, which are fewer than lines. Lines
    that name no order stay out of the join, where they would be one group.
    """
    clean = customer_clean(shop.info, shop.partner, as_of).select("partner_id", "customer_type", "age_group")
    province = F.col("shipping_province_city")
    orders = with_customers(clean_shop_orders_frame(shop.orders, shop.fixes), clean, shop.raw("shop_order").count())
    orders = orders.select(
        "order_id",
        "partner_id",
        F.to_date("create_date").alias("order_date"),
        province.alias("province"),
        region_of(province).alias("region"),
        "customer_type",
        "age_group",
        F.lit(True).alias("_order"),
    )
    named = shop.order_lines.join(orders, "order_id", "left")
    lines = named.unionByName(shop.raw("order_detail").where("order_id is null").distinct(), allowMissingColumns=True)
    product = clean_product_catalogue(shop.product).drop("category_filled").withColumn("_product", F.lit(True))
    accepted = F.col("_order").isNotNull() & F.col("_product").isNotNull()
    return lines.join(product, "product_id", "left").withColumnRenamed("total", "revenue").withColumn("accepted", accepted).drop("_order", "_product")


def write_sales_model(spark: SparkSession, tables_dir: str, out_dir: str, as_of: AsOf = None) -> None:
    """Write accepted and rejected lines in one pass, each to a folder of its
    own. One entry in the table's log makes both current, so readers never
    see one of them from another run."""
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    frame = sales_model_frame(Shop(spark, tables_dir), as_of).select(*names, "accepted")
    write_table(frame, table_path(out_dir, "sales_model"), partition_by=("accepted",))


def read_sales_model(spark: SparkSession, out_dir: str, accepted: bool = True) -> DataFrame:
    """The current sales lines, or those that were rejected."""
    lines = spark.read.schema(COLUMNS + ", accepted boolean").parquet(current_path(spark, table_path(out_dir, "sales_model")))
    return lines.where(F.col("accepted") == accepted).drop("accepted")


CUBE_DIMENSIONS = ("month", "region", "category", "customer_type")


FIGURES = ("lines", "orders", "buyers", "quantity", "revenue")


def _distinct_in_cube(cells: DataFrame, key: str, figure: str) -> DataFrame:
    """Number of different ``key`` values in every cell of the cube.

    All rows of a key meet in one task, which finds the cells that the key
    belongs to. Only the counts of the cells leave it.
    """
    subsets = [[d for i, d in enumerate(CUBE_DIMENSIONS) if n >> i & 1] for n in range(2 ** len(CUBE_DIMENSIONS))]
    kept = F.array(*(
        F.struct(F.lit(",".join(s)).alias("grouped_by"), *(F.when(F.lit(d in s), F.col(d)).alias(d) for d in CUBE_DIMENSIONS)) for s in subsets
    ))
    of_key = cells.where(F.col(key).isNotNull()).select(key, *CUBE_DIMENSIONS).distinct().repartition(key)
    held = of_key.select(key, F.inline(kept)).distinct()
    return held.groupBy("grouped_by", *CUBE_DIMENSIONS).agg(F.count("*").alias(figure))


def sales_cube(model: DataFrame) -> DataFrame:
    """Figures for every combination of month, region, category and customer
    type in the sales lines, with all subtotals and the grand total.

    ``grouped_by`` names the dimensions of a row, since a dimension can be NULL
    by itself. Sums are made from the finest cells, which are few; orders and
    buyers can be in several cells and are counted by themselves.
    """
    dated = model.withColumn("month", F.trunc("order_date", "month"))
    summed = materialize_table(dated.groupBy("order_id", "partner_id", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    ))
    sums = [F.sum(c).alias(c) for c in ("lines", "quantity", "revenue")]
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS))
    figures = summed.groupBy(*CUBE_DIMENSIONS).agg(*sums).cube(*CUBE_DIMENSIONS).agg(grouped_by.alias("grouped_by"), *sums)
    for key, figure in (("order_id", "orders"), ("partner_id", "buyers")):
        figures = figures.unionByName(_distinct_in_cube(summed, key, figure), allowMissingColumns=True)
    figures = figures.groupBy("grouped_by", *CUBE_DIMENSIONS).agg(*(F.sum(c).alias(c) for c in FIGURES))
    return figures.withColumn("revenue", F.col("revenue").cast("decimal(28,2)")).fillna(0, ["orders", "buyers"]).select("grouped_by", *CUBE_DIMENSIONS, *FIGURES)
