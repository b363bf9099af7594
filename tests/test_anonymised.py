"""Customer data for outsiders."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsmith.functions.bands import region_of
from shopsmith.operators.customers import customer_clean, customer_spending
from shopsmith.operators.provinces import official_province
from shopsmith.plans import jobs
from shopsmith.plans.shop import Shop
from tests.conftest import data_root


@pytest.mark.parametrize("folder, k", [("sf0.001", 3), ("odd", 2), ("sf0.01", 10)])
def test_extract_matches_three_passes_over_all_rows(spark, folder, k):
    tables_dir = os.path.join(data_root(), folder)
    shop = Shop(spark, tables_dir)
    bands = {r.partner_id: r.spending_group for r in customer_spending(shop.orders).collect()}
    clean = customer_clean(shop.info, shop.partner).withColumn("official", official_province(F.col("province_city")))
    rows, regions = [], {}
    for r in clean.withColumn("region", region_of(F.col("official"))).collect():
        place = r.official or "Khác"
        regions[place] = r.region
        rows.append([r.age_group, r.gender if r.gender in (0, 1) else None, r.customer_type, place, bands.get(r.partner_id)])

    def standing_out():
        sizes = Counter(tuple(r[:4]) for r in rows)
        return [sizes[tuple(r[:4])] < k for r in rows]

    changed = []
    for at, wider in ((3, lambda place: regions.get(place, place)), (0, lambda age_group: "All")):
        few = standing_out()
        changed.append(sum(few))
        for r, alone in zip(rows, few):
            r[at] = wider(r[at]) if alone else r[at]
    few = standing_out()
    expected = Counter(tuple(r) for r, alone in zip(rows, few) if not alone)
    found = jobs.anonymised_customer_extract(spark, tables_dir, k=k)
    assert found.columns == ["age_group", "gender", "customer_type", "place", "spending_group"]
    assert all(changed) and Counter(tuple(r) for r in found.collect()) == expected
    assert min(Counter(tuple(r[:4]) for r in found.collect()).values(), default=k) >= k
