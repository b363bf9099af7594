"""Birthdays, ages and gender codes of partner records.

Each audit and its repair share one predicate. Statistics used for
imputation (the truncated mean age, the gender mode) are one-row aggregates
fed back as scalar subqueries, so they are computed once per run without a
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsmith.functions.dates import AsOf, exact_age, is_birthday_outlier, year_diff
from shopsmith.functions.vocab import MAX_AGE, MIN_AGE, VALID_GENDERS


def birthday_outliers(
    info: DataFrame, as_of: AsOf = None, min_age: int = MIN_AGE, max_age: int = MAX_AGE
) -> DataFrame:
    """Partners whose birthday is in the future or whose calendar-year age is
    out of range, ordered by birthday."""
    b = F.col("birthday")
    return (
        info.where(is_birthday_outlier(b, as_of, min_age, max_age))
        .select("partner_id", "birthday", year_diff(b, as_of).alias("age_years"))
        .orderBy("birthday", "partner_id")
    )


def nullify_birthday_outliers(
    info: DataFrame, as_of: AsOf = None, min_age: int = MIN_AGE, max_age: int = MAX_AGE
) -> DataFrame:
    """Set implausible birthdays to NULL, keeping every row."""
    b = F.col("birthday")
    return info.withColumn("birthday", F.when(~is_birthday_outlier(b, as_of, min_age, max_age), b))


def with_exact_age(info: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Add ``age``: completed years at as_of, NULL without a birthday."""
    return info.withColumn("age", exact_age(F.col("birthday"), as_of))


def partner_age(info: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Birthdays with outliers removed, and the age in completed years."""
    return with_exact_age(nullify_birthday_outliers(info, as_of), as_of).select("partner_id", "birthday", "age")


def average_age(aged: DataFrame) -> DataFrame:
    """One row: mean of the known ages, and that mean truncated toward zero."""
    mean = F.avg("age")
    return aged.agg(mean.alias("avg_age"), mean.cast("int").alias("avg_age_int"))


def average_age_int(aged: DataFrame) -> DataFrame:
    """One row: the mean known age truncated toward zero (29.9 gives 29)."""
    return average_age(aged).select("avg_age_int")


def impute_age(aged: DataFrame) -> DataFrame:
    """Fill unknown ages with the truncated mean age; known ages stay."""
    mean_int = average_age(aged).select("avg_age_int").scalar()
    return aged.withColumn("age", F.coalesce(F.col("age"), mean_int))


def valid_gender(g: Column, allowed: tuple[int, ...] = VALID_GENDERS) -> Column:
    return F.when(g.isin(*allowed), g)


def gender_violations(info: DataFrame, allowed: tuple[int, ...] = VALID_GENDERS) -> DataFrame:
    """Partners whose gender is known but not one of the valid codes."""
    g = F.col("gender")
    return info.where(g.isNotNull() & ~g.isin(*allowed)).select("partner_id", "gender")


def nullify_invalid_gender(info: DataFrame, allowed: tuple[int, ...] = VALID_GENDERS) -> DataFrame:
    return info.withColumn("gender", valid_gender(F.col("gender"), allowed))


def gender_mode(info: DataFrame, allowed: tuple[int, ...] = VALID_GENDERS) -> DataFrame:
    """One row: the valid code held by most partners, the lowest on a tie,
    NULL when no code is valid. The aggregate holds one counter per code."""
    return info.agg(
        F.mode(valid_gender(F.col("gender"), allowed), deterministic=True).cast("int").alias("mode_gender")
    )


def impute_gender(info: DataFrame, allowed: tuple[int, ...] = VALID_GENDERS) -> DataFrame:
    """Replace invalid and missing codes with the mode of the valid ones."""
    mode = gender_mode(info, allowed).select("mode_gender").scalar()
    return info.withColumn("gender", F.coalesce(valid_gender(F.col("gender"), allowed), mode))
