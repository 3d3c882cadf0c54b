"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm import jobs, personal_data
from tablewright.llm.span_labelers import candidates
from tablewright.llm.weak_supervision import estimate_reliabilities
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import create_df, collect_dict

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ ()/é1",
    "b.c",
    "1.2.3",
    "0000255",
    "256",
    "00000",
    "4111111111111111",
]
MASKED = {
    "🙂 a.b@example.com, 10.0.0.255 and +1 (555) 555-0100": "🙂 <EMAIL>, <IP> and <PHONE>",
    "paid with 4111 1111 1111 1111.": "paid with <CARD>.",
    "Dear Mary Quillfeather, call (555) 555-0123": "Dear <NAME>, call <PHONE>",
    "Dr. Fenwick said so": "Dr. <NAME> said so",
    "she lives at 12 Madeup Lane now": "she lives at <ADDRESS> now",
    "SSN: 123-45-6789": "SSN: <NATIONAL_ID>",
    "write to jo [at] example [dot] org": "write to <EMAIL>",
    'token = "ab12cd34ef56ab78cd90ef12" here': 'token = "<CREDENTIAL>" here',
    "use ghp_a1B2c3D4e5F6g7H8i9J0, please": "use <CREDENTIAL>, please",
}
CLEAN_TEXTS = [
    "The General Public License applies in New Madeupton.",
    "order 5555550123, version 1.2.3.400, token ab5555550123cd",
    "the number 4111111111111112 fails its checksum",
    "Kakimo Rano tota",
    "see ab12cd34ef56ab78cd90ef12 and commit 0a1b2c3d4e5f0a1b2c3d4e5f",
    "file = quarterly_report_for_2024_final_version",
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_base_spans_match_reference_implementation(parts):
    text = "".join(parts)
    assert sorted(span[:3] for span in candidates(text) if span.base) == sorted(
        reference_base_spans(text)
    )


def test_redacts_heuristic_spans_and_preserves_clean_text(spark):
    long_texts = ["a" * 500_000 + "@", "1" * 500_000, "@" * 100_000, "+1" * 50_000]
    texts = [*MASKED, *MASKED, *CLEAN_TEXTS, *long_texts, None, ""]
    docs = create_df(spark, enumerate(texts), DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["spans", "kind", "count"], F.lit(0))
    )
    classifier = personal_data.train(docs)
    masked = collect_dict(personal_data.redact(docs, classifier), "doc_id", "text")
    assert masked == {
        doc_id: MASKED.get(text, text) for doc_id, text in enumerate(texts)
    }
    spans = collect_dict(personal_data.with_spans(docs, classifier), "doc_id", "spans")
    assert list(map(tuple, spans[2])) == [
        ("name", 5, 22, False),
        ("phone", 29, 43, False),
    ]
    assert not any(spans[doc_id] for doc_id in range(2 * len(MASKED), len(texts)))


def test_job_reports_base_span_hashes_and_counts(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = jobs.personal_data_spans(spark, str(data_dir)).join(docs, "doc_id")
    for row in result.collect():
        expected = reference_base_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            serialized.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized.split(",")) - {""} <= set(row.spans.split(","))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    estimated = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.75)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], DOCUMENT_SCHEMA)
    classifier = personal_data.train(empty_df)
    assert personal_data.with_spans(empty_df, classifier).collect() == []
    assert (
        classifier.mask("Mary Quillfeather, a@example.com")
        == "Mary Quillfeather, <EMAIL>"
    )
