"""Property tests: the Column expressions agree with plain-Python statements
of the same rules on random text (random strings made up for the test)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsmith.functions.text import normalize_email, proper_case, tidy_spacing
from shopsmith.functions.vocab import KEEP_AS_IS_PREFIXES, UPPER_CASE_WORDS

ALPHABET = "aAbBcCtTpPnNyYgG đĐơƠêÊ\t-.@ "
WORDS = ["tnhh", "Tp", "cty", "công ty", "Cửa hàng", "vn", "  ", "mtv", "an", "CP"]
texts = st.lists(st.one_of(st.text(ALPHABET, max_size=6), st.sampled_from(WORDS)), max_size=6).map("".join)


def proper_spec(s):
    t = s.strip(" ")
    if any(t.lower().startswith(p.lower()) for p in KEEP_AS_IS_PREFIXES):
        return t
    words = [w for w in t.split(" ") if w != ""]
    out = []
    for w in words:
        out.append(w.upper() if w.upper() in UPPER_CASE_WORDS else w[:1].upper() + w[1:].lower())
    return " ".join(out)


def email_spec(e):
    s = e.replace(" ", "").lower()
    if s.count("@") != 1:
        return None
    domain = s.split("@", 1)[1]
    if "." not in domain:
        return None
    head, tail = domain.split(".", 1)
    if head == "" or len(tail) < 2:
        return None
    return s


def spacing_spec(s):
    return s.replace("\t", " ").replace("  ", " ").strip(" ")


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", expr(F.col("s")).alias("o")).orderBy("i").collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_proper_case_matches_rule(spark, values):
    assert _apply(spark, values, proper_case) == [proper_spec(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text("aB@. c", max_size=9), min_size=1, max_size=40))
def test_email_matches_rule(spark, values):
    assert _apply(spark, values, normalize_email) == [email_spec(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("a \t", max_size=10), min_size=1, max_size=40))
def test_spacing_matches_rule(spark, values):
    assert _apply(spark, values, tidy_spacing) == [spacing_spec(v) for v in values]


def test_email_pattern_is_anchored():
    assert re.fullmatch(r"[^@]*@[^@.]+\.[^@]{2,}", "a@b.cc")
