"""Audits and repairs of partner names and emails.

Both repairs compare the trimmed stored value with its cleaned form,
case- and accent-sensitively, so a value whose only fault is outer padding
is neither reported nor changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsmith.functions.text import normalize_email, proper_case, tidy_spacing


def _name_needs_case(name: Column) -> Column:
    return name.isNotNull() & (F.trim(name) != proper_case(name))


def _email_needs_fix(email: Column) -> Column:
    return email.isNotNull() & ~F.trim(email).eqNullSafe(normalize_email(email))


def name_case_audit(info: DataFrame) -> DataFrame:
    """Names whose trimmed form differs from their proper-cased form."""
    n = F.col("partner_name")
    return info.where(_name_needs_case(n)).select(
        "partner_id", n.alias("original_name"), proper_case(n).alias("proper_name")
    )


def clean_names(info: DataFrame) -> DataFrame:
    """Rewrite exactly the audited names in proper case."""
    n = F.col("partner_name")
    return info.withColumn("partner_name", F.when(_name_needs_case(n), proper_case(n)).otherwise(n))


def clean_whitespace(info: DataFrame) -> DataFrame:
    """Tidy spacing in names: tabs to spaces, one pass of double-space
    removal, outer spaces trimmed."""
    return info.withColumn("partner_name", tidy_spacing(F.col("partner_name")))


def email_audit(info: DataFrame) -> DataFrame:
    """Emails that are malformed or whose trimmed form would change."""
    e = F.col("email")
    return info.where(_email_needs_fix(e)).select(
        "partner_id",
        "partner_name",
        e.alias("original_email"),
        normalize_email(e).alias("normalized_email"),
    )


def clean_emails(info: DataFrame) -> DataFrame:
    """Rewrite exactly the audited emails; malformed ones become NULL."""
    e = F.col("email")
    return info.withColumn("email", F.when(_email_needs_fix(e), normalize_email(e)).otherwise(e))


def lookup_by_key(df: DataFrame, key: str, value, columns: list[str]) -> DataFrame:
    """Read records back by exact key (a filter Spark pushes into the scan)."""
    return df.where(F.col(key) == F.lit(value)).select(*columns)


def duplicate_partner_candidates(info: DataFrame) -> DataFrame:
    """Normalised emails held by two or more partners, with their ids sorted.

    The id list is the result itself, so it is gathered per email after a
    partial count has cut the input to emails that really repeat.
    """
    norm = normalize_email(F.col("email"))
    keyed = info.select(norm.alias("email"), "partner_id").where(F.col("email").isNotNull())
    shared = keyed.groupBy("email").agg(F.count("*").alias("partners")).where(F.col("partners") >= 2)
    return (
        keyed.join(shared, "email", "left_semi")
        .groupBy("email")
        .agg(
            F.count("*").alias("partners"),
            F.array_sort(F.collect_list("partner_id")).alias("partner_ids"),
        )
    )
