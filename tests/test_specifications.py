"""Tests that jobs with exactly defined results match their SQL specifications."""

import pytest

from stallbook.jobs import JOBS
from stallbook.specification import has_specification

EXACT_JOBS = [name for name in JOBS if has_specification(name)]
UTILITY_JOBS = ["run_sql", "bucket_sources"]
OTHER_JOBS = [name for name in JOBS if name not in EXACT_JOBS + UTILITY_JOBS]


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
