"""Date expressions: reference time, calendar-year differences and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsmith import DEFAULT_AS_OF
from shopsmith.functions.vocab import AGE_GROUPS, AGE_UNKNOWN, MAX_AGE, MIN_AGE

AsOf = str | dt.datetime | dt.date | None


def as_of_ts(as_of: AsOf = None) -> Column:
    """The run's reference time as a TIMESTAMP_NTZ literal (default 2025-01-01)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.lit(str(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: AsOf = None) -> Column:
    return F.to_date(as_of_ts(as_of))


def year_diff(birthday: Column, as_of: AsOf = None) -> Column:
    """Calendar year of as_of minus calendar year of the date: 31 December to
    1 January counts as one year."""
    return F.year(as_of_date(as_of)) - F.year(birthday)


def is_birthday_outlier(
    birthday: Column, as_of: AsOf = None, min_age: int = MIN_AGE, max_age: int = MAX_AGE
) -> Column:
    """A known birthday after as_of's date, or whose year difference is out of range."""
    yd = year_diff(birthday, as_of)
    return birthday.isNotNull() & ((birthday > as_of_date(as_of)) | (yd < min_age) | (yd > max_age))


def exact_age(birthday: Column, as_of: AsOf = None) -> Column:
    """Completed years at as_of's date; a 29 February birthday has its
    anniversary on 28 February in other years. NULL without a birthday."""
    yd = year_diff(birthday, as_of)
    not_yet = F.add_months(birthday, yd * 12) > as_of_date(as_of)
    return yd - F.when(not_yet, 1).otherwise(0)


def age_group(age: Column) -> Column:
    """Age band label; 'Unknown' when the age is NULL."""
    under18, g18, g25, g35, g45, g55, over65 = AGE_GROUPS
    return (
        F.when(age.isNull(), AGE_UNKNOWN)
        .when(age < 18, under18)
        .when(age.between(18, 24), g18)
        .when(age.between(25, 34), g25)
        .when(age.between(35, 44), g35)
        .when(age.between(45, 54), g45)
        .when(age.between(55, 64), g55)
        .otherwise(over65)
    )


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")
