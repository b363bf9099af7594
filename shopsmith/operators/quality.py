"""Data quality: table inventory, relationship checks, partner quality
summary, header/line mismatches and arrival delays."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsmith.functions.money import zero_total

from shopsmith.functions.dates import AsOf, is_birthday_outlier, month_start
from shopsmith.functions.text import normalize_email, proper_case

SHIPPING_FEE = Decimal("30000")


def table_list(tables: dict[str, DataFrame], exclude: tuple[str, ...] = ()) -> list[str]:
    return sorted(n for n in tables if n not in exclude)


def table_count(tables: dict[str, DataFrame], exclude: tuple[str, ...] = ()) -> int:
    return len(table_list(tables, exclude))


def table_profile(tables: dict[str, DataFrame], exclude: tuple[str, ...] = ()) -> DataFrame:
    """Row and column count per table, sorted by name. A Parquet row count
    reads only file metadata."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in sorted(tables.items())
        if name not in exclude
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


# (relation name, child table, child key, parent table, parent key)
RELATIONS = (
    ("partner_info.partner_id -> partner", "partner_info", "partner_id", "partner", "partner_id"),
    ("shop_order.partner_id -> partner", "shop_order", "partner_id", "partner", "partner_id"),
    ("order_detail.order_id -> shop_order", "order_detail", "order_id", "shop_order", "order_id"),
    ("order_detail.product_id -> product", "order_detail", "product_id", "product", "product_id"),
)


def validate_relationships(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Child rows, NULL keys and dangling keys along each relationship.

    Child keys are counted first (one row per distinct key, so a hot key or
    the NULL key is a single row before any shuffle), then matched against
    the distinct parent keys. NULL keys never match.
    """
    parts = []
    for name, child, ckey, parent, pkey in relations:
        keys = tables[parent].select(F.col(pkey).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        counted = tables[child].groupBy(F.col(ckey).alias("_k")).agg(F.count("*").alias("_n"))
        j = counted.join(keys, "_k", "left")
        parts.append(
            j.agg(
                F.sum("_n").alias("child_rows"),
                F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
                F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n")).otherwise(0)).alias(
                    "orphan_rows"
                ),
            ).select(
                F.lit(name).alias("relation"),
                F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
                F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partner_quality_summary(info: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One row of problem counts over (deduplicated) partner details."""
    b, g, n, e = F.col("birthday"), F.col("gender"), F.col("partner_name"), F.col("email")
    return info.agg(
        F.count("*").alias("partners"),
        F.count_if(b.isNull()).alias("birthday_null"),
        F.count_if(is_birthday_outlier(b, as_of)).alias("birthday_outliers"),
        F.count_if(g.isNull()).alias("gender_null"),
        F.count_if(g.isNotNull() & ~g.isin(0, 1)).alias("gender_invalid"),
        F.count_if(n.isNotNull() & (F.trim(n) != proper_case(n))).alias("name_audit"),
        F.count_if(e.isNull()).alias("email_null"),
        F.count_if(e.isNotNull() & ~F.trim(e).eqNullSafe(normalize_email(e))).alias("email_audit"),
        F.count_if(F.col("ward_commune").isNull()).alias("ward_null"),
        F.count_if(F.col("province_city").isNull()).alias("province_null"),
    )


def order_line_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose total differs from their line sum by neither 0 nor the
    shipping fee."""
    per = lines.groupBy("order_id").agg(F.sum("total").alias("_sum"), F.count("*").alias("_n"))
    j = orders.where(F.col("total").isNotNull()).select("order_id", "total").join(per, "order_id", "left")
    line_total = F.coalesce(F.col("_sum"), zero_total())
    diff = F.col("total") - F.col("line_total")
    return (
        j.withColumn("line_total", line_total)
        .withColumn("difference", diff)
        .where((F.col("difference") != 0) & (F.col("difference") != F.lit(SHIPPING_FEE)))
        .select(
            "order_id", "total", "line_total", "difference", F.coalesce("_n", F.lit(0)).cast("long").alias("line_count")
        )
    )


def late_arrival_report(raw_orders: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Per month of order: orders, late first arrivals, the longest delay and
    the rows received beyond each order's first.

    One hash aggregate per order id gives the first arrival (its own
    create_date, taken with ``min_by``) and the copy count.
    """
    per = raw_orders.groupBy("order_id").agg(
        F.count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.min_by("create_date", "loaded_at").alias("create_date"),
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("create_date"), F.col("first_loaded")).cast("double") / F.lit(3.6e9)
    return (
        per.where(F.col("create_date").isNotNull())
        .withColumn("delay", delay)
        .groupBy(month_start(F.col("create_date")).alias("period"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("delay") > late_hours).alias("late_orders"),
            F.max("delay").alias("max_delay_hours"),
            F.sum(F.col("copies") - 1).cast("long").alias("resent_rows"),
        )
    )
