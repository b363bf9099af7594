"""Hand-traced cases of the name, email, spacing, ward and region rules.

All names, emails and addresses below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from shopsmith.functions.bands import customer_type, region_of
from shopsmith.functions.text import normalize_email, proper_case, tidy_spacing
from shopsmith.operators.address import canonical_ward, clean_shipping_address
from shopsmith.operators.text_cleaning import email_audit, name_case_audit

NAMES = [
    ("nguyễn văn an", "Nguyễn Văn An", True, "B2C"),
    ("TRẦN THỊ BÌNH", "Trần Thị Bình", True, "B2C"),
    ("Lê Minh", "Lê Minh", False, "B2C"),
    ("  Lê Minh  ", "Lê Minh", False, "B2C"),
    ("đỗ   hải", "Đỗ Hải", True, "B2C"),
    ("phạm\tlan", "Phạm\tlan", True, "B2C"),
    ("cty tnhh mtv sao mai", "CTY TNHH MTV Sao Mai", True, "B2B"),
    ("Công ty  ABC xyz", "Công ty  ABC xyz", False, "B2B"),
    ("cửa hàng hoa MAI", "cửa hàng hoa MAI", False, "B2C"),
    ("Doanh nghiệp tư nhân An", "Doanh nghiệp tư nhân An", False, "B2B"),
    ("cổ phần dệt vn", "Cổ Phần Dệt VN", True, "B2B"),
    ("xưởng may mặc hà", "Xưởng May Mặc Hà", True, "B2B"),
    ("lyly FASHION", "Lyly Fashion", True, "B2B"),
    ("anne-marie bishop", "Anne-marie Bishop", True, "B2B"),
    ("Nguyễn Công Tý", "Nguyễn Công Tý", False, "B2B"),
    ("CONG TY AN", "Cong Ty An", True, "B2C"),
    ("kho tp.hcm", "Kho Tp.hcm", True, "B2C"),
    ("", "", False, "B2C"),
    (None, None, False, "B2C"),
    # NFD spelling of a business name still matches the keyword.
    ("Công ty may", "Công Ty May", True, "B2B"),
]


def test_proper_case_audit_and_type(spark):
    df = spark.createDataFrame([(str(i), n) for i, (n, *_) in enumerate(NAMES)], "partner_id string, partner_name string")
    got = {
        r.partner_id: (r.p, r.t)
        for r in df.select("partner_id", proper_case(F.col("partner_name")).alias("p"),
                           customer_type(F.col("partner_name")).alias("t")).collect()
    }
    audited = {r.partner_id for r in name_case_audit(df).collect()}
    for i, (_, proper, in_audit, ctype) in enumerate(NAMES):
        assert got[str(i)] == (proper, ctype), (i, got[str(i)])
        assert (str(i) in audited) == in_audit, i


EMAILS = [
    ("an@example.com", "an@example.com", False),
    ("AN@EXAMPLE.COM", "an@example.com", True),
    (" an@example.com ", "an@example.com", False),
    ("a n@example. com", "an@example.com", True),
    ("an.example.com", None, True),
    ("an@@example.com", None, True),
    ("an@example", None, True),
    ("an@.example.com", None, True),
    ("an@example.c", None, True),
    ("@example.com", "@example.com", False),
    ("an@example..c", "an@example..c", False),
    ("  ", None, True),
    (None, None, False),
]


def test_email_rules(spark):
    df = spark.createDataFrame(
        [(str(i), "x", e) for i, (e, *_) in enumerate(EMAILS)], "partner_id string, partner_name string, email string"
    )
    got = {r.partner_id: r.n for r in df.select("partner_id", normalize_email(F.col("email")).alias("n")).collect()}
    audited = {r.partner_id for r in email_audit(df).collect()}
    for i, (_, norm, in_audit) in enumerate(EMAILS):
        assert got[str(i)] == norm, i
        assert (str(i) in audited) == in_audit, i


WARDS = [
    ("phường tân phú", "Phường Tân Phú", "Phường Tân Phú"),
    ("PHƯỜNG TÂN PHÚ ", "Phường Tân Phú", "Phường Tân Phú"),
    ("tân phú", "Tân Phú", "Phường Tân Phú"),
    ("xã tân phú", "Xã Tân Phú", "Phường Tân Phú"),
    ("thị trấn  long hồ", "Thị Trấn Long Hồ", "Thị Trấn Long Hồ"),
    (" long hồ", "Long Hồ", "Thị Trấn Long Hồ"),
    ("Xã An Bình", "Xã An Bình", "Xã An Bình"),
    ("thị xã an bình", "Thị Xã An Bình", "Thị Xã An Bình"),
    ("bến nghé", "Bến Nghé", "Bến Nghé"),
    (None, None, None),
]


def test_ward_cleaning_and_canonical_spelling(spark):
    df = spark.createDataFrame(
        [(str(i), w, None) for i, (w, *_) in enumerate(WARDS)],
        "order_id string, shipping_ward_commune string, shipping_province_city string",
    )
    cleaned = clean_shipping_address(df)
    after = {r.order_id: r.shipping_ward_commune for r in cleaned.collect()}
    new = {r.order_id: r.new_ward for r in canonical_ward(cleaned).collect()}
    for i, (_, clean, canon) in enumerate(WARDS):
        assert after[str(i)] == clean, i
        assert new[str(i)] == canon, i


PROVINCES = [
    ("thành phố hà nội", "Miền Bắc"),
    ("THÀNH PHỐ HÀ NỘI ", "Miền Bắc"),
    (" tỉnh  nghệ an", "Miền Trung"),
    ("Tỉnh An Giang", "Miền Nam"),
    ("Thành phố Hồ Chí Minh", "Miền Nam"),
    ("tp hồ chí minh", "Khác"),
    (None, "Khác"),
]


def test_regions_after_proper_case(spark):
    df = spark.createDataFrame([(p,) for p, _ in PROVINCES], "p string")
    got = [r.r for r in df.select(region_of(proper_case(F.col("p"))).alias("r")).collect()]
    assert got == [r for _, r in PROVINCES]


@pytest.mark.parametrize(
    "raw,tidy", [(" a  b ", "a b"), ("a   b", "a  b"), ("a    b", "a  b"), ("\ta\t b", "a b")]
)
def test_tidy_spacing(spark, raw, tidy):
    assert spark.createDataFrame([(raw,)], "s string").select(tidy_spacing(F.col("s"))).first()[0] == tidy
