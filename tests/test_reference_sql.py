"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from audioframe.plans import jobs
from audioframe.plans.sql import available, reference_sql
from conftest import diff, duckdb_rows, spark_rows, tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf, name):
    folder = tables(sf)
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    want = duckdb_rows(reference_sql(name), folder, df.columns)
    assert got == want, diff(got, want)
