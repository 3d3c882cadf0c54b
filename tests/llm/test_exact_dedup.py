from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablewright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import collect_counter, create_df, collect_dict, get_executed_plan

LONG_TEXT = "word " * 400_000
ROWS = [
    (1, "a b"),
    (2, "a\t\nb"),
    (3, "a \vb"),
    (4, "A b"),
    (5, "a\N{NO-BREAK SPACE}b"),
    (6, None),
    (7, ""),
    (8, " \f\r"),
    (9, "twice"),
    (9, "twice"),
    (None, "twice"),
    (9, "other"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
]


def test_keeps_longest_duplicate_and_breaks_ties_by_id(as_if_large):
    result = find_exact_duplicates(create_df(as_if_large, ROWS, DOCUMENT_SCHEMA))
    assert collect_counter(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
        + [(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)]
        + [(9, 9, 3, True), (9, 9, 3, False), (None, 9, 3, False), (9, 9, 1, True)]
        + [(10, 10, 1, True), (11, 11, 1, True)]
    )


def test_resolves_hash_collisions_by_content(spark):
    docs = create_df(
        spark,
        [(doc_id, f"text {doc_id % 7}") for doc_id in range(700)],
        DOCUMENT_SCHEMA,
    )
    result = find_exact_duplicates(docs, digest=lambda content: F.lit("collides"))
    assert collect_dict(result, "doc_id", "keep_id", "group_size") == {
        doc_id: (doc_id % 7, 100) for doc_id in range(700)
    }


def test_preserves_input_columns_regardless_of_name(spark):
    extra_columns = dict.fromkeys(
        ["_key", "kept", "digest", "content", "a.b"], F.lit("mine")
    )
    docs = create_df(spark, ROWS, DOCUMENT_SCHEMA).withColumns(extra_columns)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_counter(deduplicated_df, "doc_id", "_key") == Counter(
        (doc_id, "mine") for doc_id in (2, 4, 5, 8, 9, 9, 10, 11)
    )


def test_plan_reuses_exchange_and_has_no_python_udfs(as_if_large):
    result = find_exact_duplicates(create_df(as_if_large, ROWS[:8], DOCUMENT_SCHEMA))
    result.collect()
    assert "ReusedExchange" in get_executed_plan(result)
    assert "Python" not in get_executed_plan(result)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
