"""Sales tables: products, categories, regions, months and weekdays.

Lines are aggregated to the grain of the answer before they meet small
tables (the product catalogue, the per-month results), so the hot best
seller is absorbed by partial aggregation rather than a skewed join.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.money import zero_total

from shopsmith.functions.bands import region_of, spending_band
from shopsmith.functions.dates import month_start
from shopsmith.functions.text import category_key
from shopsmith.operators.dedupe import deal_out



def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("create_date").isNotNull())


def lines_with_orders(lines: DataFrame, orders: DataFrame, order_cols: list[str]) -> DataFrame:
    """Lines inner-joined to their order headers (unmatched and NULL ids drop)."""
    return lines.join(orders.select("order_id", *order_cols), "order_id", "inner")


def product_sales(lines: DataFrame, orders: DataFrame, product: DataFrame, line_count: int = 0) -> DataFrame:
    """Quantity and line revenue per product, buyer and shipping province.

    Lines are summed to that grain before the catalogue join (product ids are
    unique in the catalogue), so a best seller meets the catalogue as a
    handful of grouped rows instead of as every line it is on. There are
    nearly as many groups as lines; ``line_count`` says how many tasks they need.
    """
    grain = ["product_id", "partner_id", "shipping_province_city"]
    j = deal_out(lines_with_orders(lines, orders, ["partner_id", "shipping_province_city"]), line_count, *grain)
    per = j.groupBy(*grain).agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total").alias("total_revenue"),
    )
    return per.join(product.select("product_id", "product_name"), "product_id", "inner").select(
        "product_id", "product_name", "partner_id", "shipping_province_city", "total_quantity", "total_revenue"
    )


def sales_overview(orders: DataFrame) -> DataFrame:
    """Revenue, orders, buying customers and average order value."""
    revenue = F.sum("total")
    return orders.agg(
        revenue.alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.count_distinct("partner_id").alias("customers"),
        F.try_divide(revenue.cast("double"), F.count("total").cast("double")).alias("avg_order_value"),
    )


def period_sales(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and orders per calendar period (``week``, ``month``,
    ``quarter`` or ``year``), the period given by its first day."""
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unsupported grain: {grain}")
    start = F.to_date(F.date_trunc(grain, F.col("create_date")))
    return (
        _dated(orders)
        .groupBy(start.alias("period"))
        .agg(F.sum("total").alias("revenue"), F.count("*").alias("order_count"))
    )


def sales_trend(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and orders per period, with growth over the previous period
    that had orders. The window runs over one row per period."""
    m = period_sales(orders, grain)
    prev = F.lag("revenue").over(Window.orderBy("period"))
    growth = F.when(prev != 0, F.col("revenue").cast("double") / prev.cast("double") - 1)
    return m.select("period", "revenue", "order_count", growth.alias("growth"))


def product_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"), F.sum("total").alias("total_revenue")
    )


def best_selling_products(lines: DataFrame, product: DataFrame, k: int = 10, by: str = "quantity") -> DataFrame:
    """Top k catalogue products by quantity sold, or by revenue with
    ``by='revenue'`` (ties to the smaller id, NULL totals last)."""
    measure = {"quantity": "total_quantity", "revenue": "total_revenue"}[by]
    totals = product_totals(lines).join(product.select("product_id", "product_name"), "product_id", "inner")
    order = [F.col(measure).desc_nulls_last(), F.col("product_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "total_quantity",
        "total_revenue",
    )


def with_category(product: DataFrame) -> DataFrame:
    return product.select("product_id", category_key(F.col("category")).alias("category"))


def category_performance(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Quantity, revenue and revenue share per category spelling key."""
    per = product_totals(lines).join(with_category(product), "product_id", "inner")
    agg = per.groupBy("category").agg(
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
    )
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return agg.withColumn("revenue_share", F.try_divide(F.col("total_revenue").cast("double"), grand.cast("double")))


def product_month_revenue(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue per catalogue product and calendar month (0 when every line
    total is NULL)."""
    j = lines_with_orders(lines, _dated(orders), ["create_date"])
    per = j.groupBy("product_id", month_start(F.col("create_date")).alias("period")).agg(
        F.coalesce(F.sum("total"), zero_total()).alias("revenue")
    )
    return per.join(product.select("product_id"), "product_id", "left_semi")


def product_consistency(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Months each product sold, and months its revenue beat the month's mean
    product revenue."""
    pm = product_month_revenue(lines, orders, product)
    mean = F.avg("revenue").over(Window.partitionBy("period"))
    return (
        pm.withColumn("_above", F.col("revenue") > mean)
        .groupBy("product_id")
        .agg(F.count("*").alias("active_months"), F.count_if("_above").alias("months_above_mean"))
    )


def product_monthly_rank(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Each product's revenue rank within every month (ties share a rank)."""
    pm = product_month_revenue(lines, orders, product)
    month = Window.partitionBy("period")
    return pm.select(
        "period",
        "product_id",
        "revenue",
        F.rank().over(month.orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
        F.count("*").over(month).alias("month_products"),
    )


def with_region(orders: DataFrame) -> DataFrame:
    """Orders with the region of their (already proper-cased) province."""
    return orders.withColumn("region", region_of(F.col("shipping_province_city")))


def region_sales(orders: DataFrame) -> DataFrame:
    """Orders, buyers, revenue and revenue share per region."""
    agg = with_region(orders).groupBy("region").agg(
        F.count("*").alias("orders"),
        F.count_distinct("partner_id").alias("buyers"),
        F.sum("total").alias("revenue"),
    )
    grand = F.sum("revenue").over(Window.partitionBy())
    return agg.withColumn("revenue_share", F.try_divide(F.col("revenue").cast("double"), grand.cast("double")))


def region_monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue per region and month."""
    return (
        _dated(with_region(orders))
        .groupBy("region", month_start(F.col("create_date")).alias("period"))
        .agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    )


def category_monthly_sales(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Quantity and revenue per category spelling key and month."""
    j = lines_with_orders(lines, _dated(orders), ["create_date"])
    per = j.groupBy("product_id", month_start(F.col("create_date")).alias("period")).agg(
        F.sum("quantity").alias("q"), F.sum("total").alias("r")
    )
    return (
        per.join(with_category(product), "product_id", "inner")
        .groupBy("category", "period")
        .agg(F.sum("q").cast("long").alias("total_quantity"), F.sum("r").cast("decimal(28,2)").alias("total_revenue"))
    )


def sales_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders and revenue by weekday (1 = Monday) and hour of day."""
    cd = F.col("create_date")
    return (
        _dated(orders)
        .groupBy((F.weekday(cd) + 1).alias("weekday"), F.hour(cd).alias("hour"))
        .agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    )


def top_products_per_region(lines: DataFrame, orders: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling catalogue products by revenue in each region."""
    j = lines_with_orders(lines, with_region(orders), ["region"])
    per = j.groupBy("region", "product_id").agg(
        F.sum("total").alias("total_revenue"), F.sum("quantity").cast("long").alias("total_quantity")
    )
    per = per.join(product.select("product_id", "product_name"), "product_id", "inner")
    w = Window.partitionBy("region").orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("region", "rank", "product_id", "product_name", "total_quantity", "total_revenue")
    )


def basket_size_stats(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Average lines, items and distinct products per order, per month."""
    j = lines_with_orders(lines, _dated(orders), ["create_date"])
    per_order = j.groupBy("order_id", month_start(F.col("create_date")).alias("period")).agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("items"),
        F.count_distinct("product_id").alias("products"),
    )
    return per_order.groupBy("period").agg(
        F.count("*").alias("orders"),
        F.avg("lines").alias("avg_lines"),
        F.avg("items").alias("avg_items"),
        F.avg("products").alias("avg_products"),
    )


def order_value_bands(orders: DataFrame) -> DataFrame:
    """Orders and revenue per spending band of single-order totals."""
    agg = orders.groupBy(spending_band(F.col("total")).alias("band")).agg(
        F.count("*").alias("orders"), F.sum("total").alias("revenue")
    )
    grand = F.sum("orders").over(Window.partitionBy())
    return agg.withColumn("order_share", F.col("orders") / grand)


def unsold_products(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue products that appear on no order line. The sold ids are
    reduced to distinct values map-side before the anti join."""
    sold = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return product.join(sold, "product_id", "left_anti").select("product_id", "product_name", "category")


def product_returns(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Returns per catalogue product: lines, return lines (negative
    quantity), returned items, refunded revenue and the share of lines that
    are returns. Lines are counted per product before the catalogue join."""
    is_return = F.col("quantity") < 0
    per = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.coalesce(F.sum(F.when(is_return, -F.col("quantity"))), F.lit(0)).cast("long").alias("returned_items"),
        F.coalesce(F.sum(F.when(is_return, -F.col("total"))), zero_total()).cast("decimal(28,2)").alias("refunded"),
    )
    return (
        per.join(product.select("product_id", "product_name"), "product_id", "inner")
        .withColumn("return_rate", F.col("return_lines") / F.col("lines"))
        .select("product_id", "product_name", "lines", "return_lines", "returned_items", "refunded", "return_rate")
    )


def return_rate_by_product(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Returns per catalogue product and calendar month of the order: lines,
    return lines (negative quantity), returned items, refunded amount and
    the share of lines that are returns, to follow whether a product comes
    back more often over time. Lines are aggregated to (product, month)
    before the catalogue join."""
    is_return = F.col("quantity") < 0
    j = lines_with_orders(lines, _dated(orders), ["create_date"])
    per = j.groupBy("product_id", month_start(F.col("create_date")).alias("period")).agg(
        F.count("*").alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.coalesce(F.sum(F.when(is_return, -F.col("quantity"))), F.lit(0)).cast("long").alias("returned_items"),
        F.coalesce(F.sum(F.when(is_return, -F.col("total"))), zero_total()).cast("decimal(28,2)").alias("refunded"),
    )
    return per.join(product.select("product_id", "product_name"), "product_id", "inner").select(
        "product_id",
        "product_name",
        "period",
        "lines",
        "return_lines",
        "returned_items",
        "refunded",
        (F.col("return_lines") / F.col("lines")).alias("return_rate"),
    )
