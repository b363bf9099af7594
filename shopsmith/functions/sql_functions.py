"""The name and email cleaning rules as functions for SQL text.

They are SQL functions made of built-ins, so a query that calls them is
optimised like one that spells the rules out; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopsmith.functions.text import EMAIL_PATTERN
from shopsmith.functions.vocab import KEEP_AS_IS_PREFIXES, UPPER_CASE_WORDS

PARTNER_CLEANING_QUERY = """
SELECT partner_id, fn_ProperCase(partner_name) AS proper_name, fn_NormalizeEmail(email) AS normalized_email
FROM {info}"""


def _proper_case_sql() -> str:
    keep = " OR ".join(f"startswith(lower(trim(x)), '{p.lower()}')" for p in KEEP_AS_IS_PREFIXES)
    titled = "initcap(regexp_replace(trim(x), ' {2,}', ' '))"
    for word in UPPER_CASE_WORDS:
        titled = f"regexp_replace({titled}, r'(^| ){word.capitalize()}(?= |\\z)', '$1{word}')"
    return f"CASE WHEN {keep} THEN trim(x) ELSE {titled} END"


def register_cleaning_functions(spark: SparkSession) -> None:
    """Make ``fn_ProperCase`` and ``fn_NormalizeEmail`` callable in this session's SQL."""
    squeezed = "lower(replace(x, ' ', ''))"
    email = f"CASE WHEN {squeezed} RLIKE r'{EMAIL_PATTERN}' THEN {squeezed} END"
    for name, body in (("fn_ProperCase", _proper_case_sql()), ("fn_NormalizeEmail", email)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x STRING) RETURNS STRING RETURN {body}")
