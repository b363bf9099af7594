"""Partner details over time, and a log of what the cleaning run changes."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsmith.functions.dates import AsOf
from shopsmith.operators import address, corrections, demographics, text_cleaning

FIELDS = corrections.FIXABLE_FIELDS["partner_info"]


def partner_info_history(info: DataFrame, fixes: DataFrame) -> DataFrame:
    """Periods in which a partner's details stayed the same.

    The stored values hold until the first fix. Each fix is kept in a struct,
    so that a value which was cleared differs from one that was not touched
    while values are carried forward.
    """
    mine = fixes.where((F.col("target_table") == "partner_info") & F.col("field_name").isin(*FIELDS))
    logged = F.struct("fix_id", F.col("new_value").alias("value"))
    changes = mine.groupBy(F.col("record_id").alias("partner_id"), F.col("fixed_at").alias("valid_from")).agg(
        *(F.max(F.when(F.col("field_name") == f, logged)).alias(f) for f in FIELDS)
    )
    changes = changes.join(info.select("partner_id"), "partner_id", "left_semi")
    stored = info.select(
        "partner_id",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        *(F.struct(F.lit(None).cast("long").alias("fix_id"), F.col(f).alias("value")).alias(f) for f in FIELDS),
    )
    order = Window.partitionBy("partner_id").orderBy(F.col("valid_from").asc_nulls_first())
    carried = stored.unionByName(changes).select(
        "partner_id", "valid_from", *(F.last(f, ignorenulls=True).over(order)["value"].alias(f) for f in FIELDS)
    )
    same = reduce(lambda a, b: a & b, (F.col(f).eqNullSafe(F.lag(f).over(order)) for f in FIELDS))
    kept = carried.withColumn("_same", same).where(F.col("valid_from").isNull() | ~F.col("_same"))
    return kept.select("partner_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *FIELDS)


def _logged(df: DataFrame, step: int, fields: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a cleaning step and append the values it changed to ``_log``."""
    after = change(df.withColumns({f"_old_{f}": F.col(f) for f in fields}))
    entries = [
        F.when(
            ~F.col(f"_old_{f}").eqNullSafe(F.col(f)),
            F.struct(
                F.lit(step).alias("step"),
                F.lit(f).alias("field_name"),
                F.col(f"_old_{f}").cast("string").alias("old_value"),
                F.col(f).cast("string").alias("new_value"),
            ),
        )
        for f in fields
    ]
    return after.withColumn("_log", F.concat("_log", F.array_compact(F.array(*entries)))).drop(*(f"_old_{f}" for f in fields))


def cleaning_change_log(info: DataFrame, orders: DataFrame, fixes: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Every value that the cleaning of partner details changes, step by step.

    The steps are those of the cleaning run, in its order. Each row carries
    its own log along, so one pass finds all changes; undoing them from the
    last step to the first restores the stored values.
    """
    winners = corrections.winning_fixes(fixes)
    steps = [
        (("birthday",), lambda df: demographics.nullify_birthday_outliers(df, as_of)),
        (("gender",), demographics.impute_gender),
        (("ward_commune", "province_city"), lambda df: address.backfill_address(df, address.preferred_address(orders))),
        (("partner_name",), text_cleaning.clean_names),
        (FIELDS, lambda df: corrections.apply_fixes(df, winners, "partner_info")),
        (("email",), text_cleaning.clean_emails),
        (("partner_name",), text_cleaning.clean_whitespace),
    ]
    entry = "array<struct<step:int,field_name:string,old_value:string,new_value:string>>"
    df = info.withColumn("_log", F.array().cast(entry))
    for step, (fields, change) in enumerate(steps, 1):
        df = _logged(df, step, fields, change)
    return df.select("partner_id", F.explode("_log").alias("change")).select(
        "change.step", "partner_id", "change.field_name", "change.old_value", "change.new_value"
    )
