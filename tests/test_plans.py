"""Plan checks: no cross products, no row-at-a-time Python, filters reach
the scan, and results do not depend on the number of shuffle partitions."""

import pytest

from shopsmith.plans import jobs

BATCH_JOBS = [
    "customer_spending", "customer_360", "product_sales", "preferred_address", "canonical_ward",
    "validate_relationships", "rfm_segments", "top_products_per_region", "cohort_retention",
    "repeat_purchase_rate", "order_line_mismatch", "customer_concentration", "sales_trend",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_products_or_python_rows(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, (name, bad)


def test_lookup_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(jobs.partner_lookup(spark, small_dir))
    assert "PushedFilters: [IsNotNull(partner_id), EqualTo(partner_id,P000000009)]" in plan


@pytest.mark.parametrize("name", ["preferred_address", "rfm_segments", "cohort_retention", "canonical_ward"])
def test_results_do_not_depend_on_partitioning(spark, mid_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, getattr(jobs, name)(spark, mid_dir).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, getattr(jobs, name)(spark, mid_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
