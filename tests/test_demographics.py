"""Hand-traced birthday, age, gender and band cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopsmith.functions.bands import spending_band
from shopsmith.functions.dates import age_group, exact_age
from shopsmith.operators import demographics
from shopsmith.operators.address import backfill_address, preferred_address
from shopsmith.operators.customers import customer_recency

AS_OF = "2002-07-01 00:00:00"
BIRTHDAYS = [
    ("1990-12-31", 12, False, 11),
    ("1991-01-01", 11, True, None),
    ("1942-01-01", 60, False, 60),
    ("1941-12-31", 61, True, None),
    ("1980-07-01", 22, False, 22),
    ("1980-07-02", 22, False, 21),
    ("1972-02-29", 30, False, 30),
    ("2003-01-01", -1, True, None),
    (None, None, False, None),
]


def _info(spark):
    rows = [(str(i), dt.date.fromisoformat(b) if b else None) for i, (b, *_) in enumerate(BIRTHDAYS)]
    return spark.createDataFrame(rows, "partner_id string, birthday date")


def test_outliers_and_ages(spark):
    info = _info(spark)
    outliers = {r.partner_id: r.age_years for r in demographics.birthday_outliers(info, AS_OF).collect()}
    ages = {r.partner_id: r.age for r in demographics.partner_age(info, AS_OF).collect()}
    for i, (_, yd, is_out, age) in enumerate(BIRTHDAYS):
        assert (str(i) in outliers) == is_out, i
        if is_out:
            assert outliers[str(i)] == yd
        assert ages[str(i)] == age, i


def test_mean_is_truncated_and_imputed(spark):
    aged = demographics.partner_age(_info(spark), AS_OF)
    avg = demographics.average_age(aged).first()
    assert abs(avg.avg_age - 28.8) < 1e-9 and avg.avg_age_int == 28
    filled = {r.partner_id: r.age for r in demographics.impute_age(aged).collect()}
    assert filled["1"] == 28 and filled["0"] == 11


def test_leap_day_anniversary(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    assert df.select(exact_age(F.col("b"), "2025-02-28 00:00:00")).first()[0] == 25


def test_gender_mode_and_imputation(spark):
    df = spark.createDataFrame([(str(i), g) for i, g in enumerate([0, 1, 1, 2, 2, 2, None])], "partner_id string, gender int")
    assert demographics.gender_violations(df).count() == 3
    assert demographics.gender_mode(df).first().mode_gender == 1
    got = [r.gender for r in demographics.impute_gender(df).orderBy("partner_id").collect()]
    assert got == [0, 1, 1, 1, 1, 1, 1]
    tie = spark.createDataFrame([("a", 0), ("b", 1)], "partner_id string, gender int")
    assert demographics.gender_mode(tie).first().mode_gender == 0
    none = spark.createDataFrame([("a", None)], "partner_id string, gender int")
    assert demographics.gender_mode(none).first().mode_gender is None


def test_age_groups_and_bands(spark):
    ages = spark.createDataFrame([(a,) for a in [None, 17, 18, 24, 25, 64, 65]], "a int")
    assert [r[0] for r in ages.select(age_group(F.col("a"))).collect()] == [
        "Unknown", "<18", "18-24", "18-24", "25-34", "55-64", "65+"
    ]
    sums = ["499999.99", "500000", "1000000", "1000000.01", "5000000", "5000000.01", None]
    df = spark.createDataFrame([(Decimal(s) if s else None,) for s in sums], "v decimal(28,2)")
    assert [r[0] for r in df.select(spending_band(F.col("v"))).collect()] == [
        "<500k", "500k - 1tr", "500k - 1tr", "1tr - 5tr", "1tr - 5tr", ">5tr", ">5tr"
    ]


ORDER_SCHEMA = "order_id string, partner_id string, create_date timestamp_ntz, shipping_ward_commune string, shipping_province_city string"


def _orders(spark, rows):
    return spark.createDataFrame(
        [(str(i), p, dt.datetime.fromisoformat(t), w, c) for i, (p, t, w, c) in enumerate(rows)], ORDER_SCHEMA
    )


def test_preferred_address_rules(spark):
    twice = _orders(spark, [("p", "2001-01-01", "A", "X"), ("p", "2001-01-02", "A", "X"), ("p", "2001-01-03", "B", "X")])
    assert preferred_address(twice).first().ward == "A"
    latest = _orders(spark, [("p", "2001-01-01", "A", "X"), ("p", "2001-01-02", "B", "X")])
    assert preferred_address(latest).first().ward == "B"
    incomplete = _orders(spark, [("p", "2001-01-01", "A", None)] * 3 + [("p", "2001-01-02", "B", "X")])
    assert preferred_address(incomplete).first().ward == "B"


def test_backfill_fills_columns_independently(spark):
    info = spark.createDataFrame(
        [("p", None, "X"), ("q", None, None)], "partner_id string, ward_commune string, province_city string"
    )
    pref = spark.createDataFrame([("p", "A", "Y")], "partner_id string, ward string, city string")
    got = {r.partner_id: (r.ward_commune, r.province_city) for r in backfill_address(info, pref).collect()}
    assert got == {"p": ("A", "X"), "q": (None, None)}


def test_recency_counts_calendar_days(spark):
    df = spark.createDataFrame(
        [("p", dt.datetime(2002, 6, 30, 23, 59))], "partner_id string, create_date timestamp_ntz"
    )
    assert customer_recency(df, AS_OF).first().recency_days == 1
