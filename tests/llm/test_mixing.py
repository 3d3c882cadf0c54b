from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.mixing import Mixture
from tests.support import collect_counter, create_df, collect_dict

SCHEMA = "doc_id bigint, text string, source string"
# In code point order, the sources have weights 5, 2, 1 and 5 and contain 10, 50, 640 and 300 words.
SOURCES = ["B"] * 1 + ["a"] * 5 + ["é"] * 64 + [None] * 30
ROWS = [(doc_id, "word\t" * 10, source) for doc_id, source in enumerate(SOURCES)]


def test_redistributes_excess_budget_of_capped_sources_by_weight(as_if_large):
    plan = Mixture((5, 2, 1)).plan(create_df(as_if_large, ROWS, SCHEMA))
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert collect_dict(totals, *totals.columns) == {
        "B": (10, 30, 30, 3, 3),
        "a": (50, 150, 150, 3, 3),
        "é": (640, pytest.approx(820 / 6), 140, 0, 1),
        None: (300, pytest.approx(820 * 5 / 6), 680, 2, 3),
    }


def test_output_matches_plan_regardless_of_partitioning_and_columns(spark):
    edge_case_rows = [
        (None, "no id", "a"),
        (200, None, "silent"),
        (201, "", "a"),
        (202, "long " * 200_000, "é"),
        ROWS[50],
    ]
    docs = create_df(spark, ROWS + edge_case_rows, SCHEMA).withColumns(
        dict.fromkeys(["_pool", "size", "quota", "draw"], F.lit(0))
    )
    mixture = Mixture({"a": 1, "é": 1, None: 2}, budget=0.002)
    planned_counts = Counter()
    for row in mixture.plan(docs).collect():
        assert row.size == {None: 2, 200: 0, 201: 0, 202: 200_000}.get(row.doc_id, 10)
        assert row.source in ("a", "é", None) or row.target == row.copies == 0
        planned_counts[row.doc_id,] += row.copies
    mixed_df = mixture.apply(docs.repartition(3))
    assert mixed_df.columns == docs.columns
    assert collect_counter(mixed_df, "doc_id") == +planned_counts


def test_samples_documents_in_proportion_to_quality(spark):
    quality_scores = [9.0, 1.0, None, float("nan"), -1.0]
    rows = [
        (doc_id, "word", "web", quality_scores[doc_id % 5]) for doc_id in range(20_000)
    ]
    plan = Mixture([1], budget=0.02, quality="score").plan(
        create_df(spark, rows, f"{SCHEMA}, score double")
    )
    sample_counts = Counter(
        row.doc_id % 5 for row in plan.where("copies > 0").collect()
    )
    assert sample_counts.total() == sample_counts[0] + sample_counts[1] == 400
    assert 20 < sample_counts[1] < 65


def test_job_meets_source_targets_within_half_a_document(spark, sample_data):
    rows = jobs.mix_sources(spark, str(sample_data / "sf0.01")).toPandas()
    sources = rows.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.largest / 2).all()
    assert (rows.taken <= 3 * rows["size"]).all()


def test_handles_empty_input(spark):
    assert Mixture((5, 2, 1)).plan(create_df(spark, [], SCHEMA)).collect() == []
