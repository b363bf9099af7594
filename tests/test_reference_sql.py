"""Every job with reference SQL returns the same rows as that SQL, on the
regular tables and on a copy with NULLs, repeats and repeated keys."""

import os

import pytest

from shopsmith.operators.reference_sql import SQL
from shopsmith.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

ORDERED = {"table_profile", "best_selling_products"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, SQL[name], ordered=name in ORDERED)
