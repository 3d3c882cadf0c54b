"""Compare each SQL-expressible job with its reference query: column names, data types and all rows."""

from __future__ import annotations

import pytest

from tablewright.jobs.expected import build_expected_sql, list_jobs_with_sql
from tests.support import connect_duckdb

CHECKED_BY_PROPERTIES = {
    "approx_distinct_values",
    "approx_hot_join_keys",
    "estimate_delivery_days",
    "migrate_corrected",
    "predict_missing_categories",
    "propose_corrections",
    "propose_normal_form",
    "stream_lookup_keys",
}
CASES = [
    (shop, job)
    for shop in ("sample", "untidy", "empty")
    for job in list_jobs_with_sql()
]


@pytest.mark.parametrize(("shop", "job"), CASES)
def test_job_matches_reference_sql(job_results, job_inputs, shop, job):
    if shop not in job_inputs:
        pytest.skip("TEST_DATA_DIR is not set")
    with connect_duckdb(job_inputs[shop][1]) as connection:
        actual = connection.from_arrow(job_results[job, shop].result())
        expected = connection.from_arrow(
            connection.sql(build_expected_sql(job)).to_arrow_table()
        )
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert sorted(actual.fetchall(), key=repr) == sorted(
            expected.fetchall(), key=repr
        )
