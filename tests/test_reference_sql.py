"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from panelflow.plans import catalog
from panelflow.plans.sql import available, reference_sql
from tests.compare import assert_same_bag, duckdb_rows, spark_rows

JOBS = {name: getattr(catalog, name) for name in available() if hasattr(catalog, name)}
JOBS["merge_dimension"] = catalog.merge_dimension_job


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duckdb_rows(data_dir, reference_sql(name))
    assert_same_bag(got, want)
