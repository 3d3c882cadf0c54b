from __future__ import annotations

from collections import Counter

import pytest

from tablewright.llm import jobs
from tablewright.llm.expected import get_sql_by_job
from tests.support import collect_counter, connect_duckdb


@pytest.mark.parametrize("name", sorted(get_sql_by_job()))
def test_corpus_job_matches_reference_sql(spark, sample_data, name):
    result = getattr(jobs, name)(spark, str(sample_data / "sf0.001"))
    with connect_duckdb(sample_data / "sf0.001") as conn:
        expected = conn.sql(get_sql_by_job()[name])
        assert result.columns == expected.columns
        assert collect_counter(result) == Counter(expected.fetchall())
