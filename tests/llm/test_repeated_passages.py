from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.arrays import to_byte_buffer
from tablewright.llm.repeated_passages import remove_repeated_passages
from tablewright.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import DOCUMENT_SCHEMA, replace_words, generate_text
from tests.support import create_df


def dedup_by_brute_force(rows: list[tuple], window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(content),
            spans,
            bytes(
                byte
                for byte, is_removed in zip(content, removal_mask)
                if not is_removed
            ),
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["key", "start", "row", "kept"], F.lit(0))
    )
    actual = remove_repeated_passages(docs, window, **options).collect()
    expected = dedup_by_brute_force(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_bytes, list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id
        ], row.doc_id


def test_handles_duplicates_shared_passages_hot_keys_and_edge_cases(as_if_large):
    base = generate_text("base", 300, "cc")
    passage = generate_text("passage", 60)
    texts = [
        base,
        base,
        replace_words(base, range(0, 300, 25), "x"),
        None,
        "",
        passage[:99],
        passage[:100],
        passage[:101],
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 20)}"
        for seed in range(1, 60)
    ]
    texts += [
        f"{generate_text(seed, 9)}{base[:size]}{generate_text(-seed, 9)}"
        for seed in range(100, 160)
        for size in (35, 52, 53)
    ]
    texts += [
        "a" * 300_000,
        "abcdefg" * 3_000,
        "ab" * 51,
        generate_text("long", 30_000) + base,
    ]
    texts += [passage[200:260], passage[260:320]]
    rows = [(i - 3, text) for i, text in enumerate(texts)]
    rows += [(None, passage), rows[0], *[(999, generate_text("twice", 40))] * 2]
    assert_matches_brute_force(as_if_large, rows[::-1], 100, pieces_per_anchor=20)


def test_detects_line_shared_by_all_documents_across_salts(as_if_large, monkeypatch):
    monkeypatch.setattr("tablewright.llm.repeated_passages._TASKS_PER_SALT", 1)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 5)} {generate_text('line', 30)} {generate_text(-doc_id, 5)}",
        )
        for doc_id in range(1, 300)
    ]
    assert_matches_brute_force(as_if_large, rows, 100, pieces_per_anchor=2)


@pytest.mark.parametrize("window", [3, 14])
def test_handles_binary_alphabet_with_short_windows(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", [1, 3], k=rng.randint(0, 120))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_job_matches_brute_force_on_sample_documents(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    expected = dedup_by_brute_force(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect(),
        100,
    )
    assert sorted(
        map(tuple, jobs.repeated_passages(spark, str(data_dir)).collect())
    ) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected.items()
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 100)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=30).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_agree_with_sorted_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    match_positions, lengths = RunLengthIndex(
        *to_byte_buffer(pa.array(texts))
    ).matching_statistics()
    sorted_suffixes = sorted(suffixes)
    assert sorted(lengths) == sorted(
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    )
    for position, (match_position, length) in enumerate(
        zip(match_positions, lengths, strict=True)
    ):
        assert (
            not length
            or match_position != position
            and suffixes[match_position][:length] == suffixes[position][:length]
        )


def test_index_run_count_does_not_grow_with_duplicates():
    single_index, duplicated_index = (
        RunLengthIndex(*to_byte_buffer(pa.array([generate_text(0, 200)] * copies)))
        for copies in (1, 50)
    )
    assert duplicated_index.runs == single_index.runs
