"""Money expressions (Vietnamese dong, DECIMAL with two places)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_total() -> Column:
    """Zero as the type of a summed money column, DECIMAL(28,2)."""
    return F.lit(Decimal("0")).cast("decimal(28,2)")
