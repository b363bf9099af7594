"""The approximate jobs stay within their stated error bounds of the exact
answers, computed here by brute force in DuckDB."""

import math
import os

import pytest

from shopsmith.operators.reference_sql import CLEAN_ORDERS, LINES, ORDERS, region
from shopsmith.plans import jobs
from tests.compare import duck_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    _, exact = duck_rows(d, f"""WITH {ORDERS}
        SELECT CAST(date_trunc('month', create_date) AS DATE), count(DISTINCT partner_id), count(*) FROM o
        WHERE partner_id IS NOT NULL AND create_date IS NOT NULL GROUP BY 1""")
    want = {p: (b, n) for p, b, n in exact}
    got = {r.period: r for r in jobs.approx_distinct_buyers_by_month(spark, d).collect()}
    assert set(got) == set(want)
    for p, (b, n) in want.items():
        assert abs(got[p].buyers_estimate - b) <= 0.05 * b and got[p].orders == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_rank_error(spark, folder):
    d = os.path.join(data_root(), folder)
    _, totals = duck_rows(d, f"""WITH {ORDERS}, {CLEAN_ORDERS}
        SELECT {region('shipping_province_city')}, total FROM co WHERE total IS NOT NULL""")
    by_region = {}
    for r, t in totals:
        by_region.setdefault(r, []).append(float(t))
    rows = jobs.approx_order_value_quantiles(spark, d).collect()
    assert {(r.region, r.q) for r in rows} == {(g, q) for g in by_region for q in (0.5, 0.9, 0.99)}
    for r in rows:
        vals = sorted(by_region[r.region])
        n = len(vals)
        assert r.orders == n
        target = math.ceil(r.q * n)
        v = float(r.value)
        lo = sum(1 for x in vals if x < v) + 1
        hi = sum(1 for x in vals if x <= v)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, lo, hi, target)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_cover_heavy_hitters(spark, folder):
    d = os.path.join(data_root(), folder)
    _, counts = duck_rows(d, f"WITH {LINES} SELECT product_id, count(*) FROM l WHERE product_id IS NOT NULL GROUP BY 1")
    exact = dict(counts)
    n = sum(exact.values())
    rows = jobs.approx_top_products(spark, d).collect()
    got = {r.product_id: r.lines_estimate for r in rows}
    for p, c in exact.items():
        if c > 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
    ests = [r.lines_estimate for r in rows]
    assert ests == sorted(ests, reverse=True)


def test_approx_rfm_differs_only_between_cuts(spark, mid_dir):
    exact = {r.partner_id: r for r in jobs.rfm_segments(spark, mid_dir).collect()}
    approx = {r.partner_id: r for r in jobs.approx_rfm_segments(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    differ = sum(1 for p in exact if exact[p].rfm_segment != approx[p].rfm_segment)
    assert differ <= 0.1 * len(exact)


def test_approx_concentration_threshold_rank(spark, mid_dir):
    _, vals = duck_rows(mid_dir, f"""WITH {ORDERS} SELECT sum(total) FROM o WHERE partner_id IS NOT NULL
        GROUP BY partner_id HAVING sum(total) IS NOT NULL""")
    m = sorted(float(v[0]) for v in vals)
    n = len(m)
    for r in jobs.approx_customer_concentration(spark, mid_dir).collect():
        t = float(r.threshold)
        target = math.ceil(r.cut * n)
        lo = sum(1 for x in m if x < t) + 1
        hi = sum(1 for x in m if x <= t)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert r.customers == sum(1 for x in m if x >= t)
