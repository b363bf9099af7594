"""Staff correction log: pick the winning fix per field and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns staff may correct, per table.
FIXABLE_FIELDS = {
    "partner_info": ("partner_name", "email", "phone_number", "ward_commune", "province_city"),
    "shop_order": ("shipping_ward_commune", "shipping_province_city"),
}
TABLE_KEYS = {"partner_info": "partner_id", "shop_order": "order_id"}


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """One fix per (target_table, record_id, field_name): the latest
    fixed_at, ties to the highest fix_id."""
    w = Window.partitionBy("target_table", "record_id", "field_name").orderBy(
        F.col("fixed_at").desc(), F.col("fix_id").desc()
    )
    return fixes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _stored_value(table: str):
    expr = None
    for field in FIXABLE_FIELDS[table]:
        cond = F.col("field_name") == field
        expr = F.when(cond, F.col(field)) if expr is None else expr.when(cond, F.col(field))
    return expr


def applied_fixes(winners: DataFrame, table_df: DataFrame, table: str) -> DataFrame:
    """Winning fixes whose record exists in the table, with the stored value
    they replace."""
    key = TABLE_KEYS[table]
    fields = FIXABLE_FIELDS[table]
    mine = winners.where((F.col("target_table") == table) & F.col("field_name").isin(*fields))
    return mine.join(
        table_df.select(F.col(key).alias("record_id"), *fields), "record_id", "inner"
    ).select(
        "target_table",
        "record_id",
        "field_name",
        "fix_id",
        _stored_value(table).alias("old_value"),
        "new_value",
    )


def unknown_record_fixes(winners: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Winning fixes that name no existing record (or no fixable field)."""
    parts = []
    for table, key in TABLE_KEYS.items():
        mine = winners.where(F.col("target_table") == table)
        known = mine.join(
            tables[table].select(F.col(key).alias("record_id")).distinct(), "record_id", "left_semi"
        ).where(F.col("field_name").isin(*FIXABLE_FIELDS[table]))
        parts.append(mine.exceptAll(known.select(*mine.columns)))
    other = winners.where(~F.col("target_table").isin(*TABLE_KEYS))
    return parts[0].unionByName(parts[1]).unionByName(other)


def apply_fixes(table_df: DataFrame, winners: DataFrame, table: str) -> DataFrame:
    """Upsert winning values into a table; a NULL new value clears the field.

    Fixes are pivoted to one row per record (a flag per field keeps an
    explicit NULL apart from "no fix") and left-joined on the key, so rows
    without fixes pass through unchanged.
    """
    key = TABLE_KEYS[table]
    fields = FIXABLE_FIELDS[table]
    mine = winners.where(F.col("target_table") == table)
    pivot = mine.groupBy(F.col("record_id").alias(key)).agg(
        *[
            F.max(F.when(F.col("field_name") == f, F.struct(F.lit(True).alias("set"), F.col("new_value").alias("v")))).alias(
                f"_fix_{f}"
            )
            for f in fields
        ]
    )
    joined = table_df.join(pivot, key, "left")
    return joined.withColumns(
        {f: F.when(F.col(f"_fix_{f}.set"), F.col(f"_fix_{f}.v")).otherwise(F.col(f)) for f in fields}
    ).select(*table_df.columns)


def apply_corrections(df: DataFrame, key: str, column: str, corrections: DataFrame) -> DataFrame:
    """Overwrite ``column`` for the keys listed in ``corrections`` (columns
    ``key`` and ``value``, one row per key); unknown keys change nothing."""
    fix = corrections.select(F.col("key").alias(key), F.col("value").alias("_value"), F.lit(True).alias("_fixed"))
    return (
        df.join(fix, key, "left")
        .withColumn(column, F.when(F.col("_fixed"), F.col("_value")).otherwise(F.col(column)))
        .select(*df.columns)
    )
