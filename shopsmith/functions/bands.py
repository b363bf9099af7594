"""Business classifications: spending bands, regions and customer type."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsmith.functions.text import fold, has_business_keyword
from shopsmith.functions.vocab import (
    BAND_1M_5M,
    BAND_500K_1M,
    BAND_OVER_5M,
    BAND_UNDER_500K,
    REGION_CENTRE,
    REGION_NORTH,
    REGION_OTHER,
    REGION_PROVINCES,
    REGION_SOUTH,
)


def spending_band(amount: Column) -> Column:
    """Band of an amount in dong; the first matching band wins and a NULL
    amount falls into the top band."""
    lo, mid, hi = Decimal("500000"), Decimal("1000000"), Decimal("5000000")
    return (
        F.when(amount < F.lit(lo), BAND_UNDER_500K)
        .when(amount.between(F.lit(lo), F.lit(mid)), BAND_500K_1M)
        .when(amount.between(F.lit(mid), F.lit(hi)), BAND_1M_5M)
        .otherwise(BAND_OVER_5M)
    )


def region_of(province: Column, provinces: dict[str, tuple[str, ...]] = REGION_PROVINCES) -> Column:
    """Region of a province name; the whole name, prefix included, must match
    ignoring case and trailing spaces. Anything else is 'Khác'."""
    key = fold(province)
    expr = None
    for region in (REGION_NORTH, REGION_CENTRE, REGION_SOUTH):
        names = [n.lower() for n in provinces[region]]
        cond = key.isin(names)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(REGION_OTHER)


def customer_type(name: Column, is_supplier: Column | None = None) -> Column:
    """'B2B' for a business keyword in the name or for a supplier, else 'B2C'."""
    expr = F.when(F.coalesce(has_business_keyword(name), F.lit(False)), "B2B")
    if is_supplier is not None:
        expr = expr.when(is_supplier == 1, "B2B")
    return expr.otherwise("B2C")
