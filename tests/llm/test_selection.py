from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm.columns import make_row_key
from tablewright.llm.selection import filter_retained_rows
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import collect_counter, create_df, get_executed_plan

DISTINCT_ROWS = [(1, "stays"), (2, "goes"), (2, "stays"), (None, None), (3, "")]


def drop_marked_rows(docs):
    key = make_row_key("doc_id", "text")
    return filter_retained_rows(
        docs, key, docs.select(key, ~F.col("text").eqNullSafe("goes"))
    )


@pytest.mark.parametrize(
    "rows",
    [DISTINCT_ROWS, DISTINCT_ROWS * 3, []],
    ids=["distinct", "repeated", "empty"],
)
def test_returns_each_retained_row_once(as_if_large, rows):
    assert collect_counter(
        drop_marked_rows(create_df(as_if_large, rows, DOCUMENT_SCHEMA))
    ) == Counter(set(rows) - {(2, "goes")})


def test_dropping_few_rows_avoids_shuffle(spark):
    assert "hashpartitioning" not in get_executed_plan(
        drop_marked_rows(create_df(spark, DISTINCT_ROWS, DOCUMENT_SCHEMA))
    )
