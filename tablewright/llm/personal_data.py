"""PII detection and redaction, using a span classifier trained with weak supervision.

Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are always
reported. Regex, gazetteer and context labeling functions vote on ambiguous candidates, such as names,
street addresses, local phone numbers and access keys. Votes are aggregated over the whole corpus,
expectation-maximisation estimates each labeler's reliability for each kind of PII, and the resulting
soft labels train the classifier that makes the final prediction.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.execution import repartition_if_small, ship_package
from tablewright.llm.span_labelers import (
    KINDS,
    LABELERS,
    Span,
    candidates,
    extract_evidence,
)
from tablewright.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    log_odds,
    sigmoid,
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)
_EVIDENCE_COUNT_SCHEMA = pa.schema(
    {"kind": pa.string(), "evidence": pa.list_(pa.int8()), "count": pa.int64()}
)


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier, with labeler ``reliabilities`` and model ``weights`` for each kind seen in training."""

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, np.ndarray]
    threshold: float = 0.6

    def accepts(self, kind: str, evidence: tuple[int, ...]) -> bool:
        """Return whether a candidate is classified as PII. At least one positive labeler vote is required."""
        has_support = kind in self.weights and 1 in evidence[: len(LABELERS)]
        return has_support and sigmoid(self.weights[kind] @ evidence) > self.threshold

    def spans(self, text: str) -> list[Span]:
        """Return all base spans plus the non-overlapping accepted candidates, sorted by start and then kind."""
        ranked_spans = sorted(
            candidates(text),
            key=lambda span: (not span.base, KINDS.index(span.kind), span.start),
        )
        covered = bytearray(len(text) if ranked_spans else 0)
        selected = []
        for span in ranked_spans:
            if (
                span.base
                or 1 not in covered[span.start : span.end]
                and self.accepts(span.kind, extract_evidence(text, span))
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append(span)
        return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))

    def mask(self, text: str) -> str:
        """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans share the first span's tag."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def train(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Train a classifier on all candidate spans in ``docs``. Duplicate rows are counted each time.

    Only counts of distinct evidence vectors are collected to the driver. With 8 kinds, 6 ternary votes
    and 4 binary features, that is fewer than 94,000 rows for any corpus. If there are no candidates,
    the classifier reports only base spans.
    """
    ship_package(docs.sparkSession)
    texts = repartition_if_small(
        docs.select(F.make_valid_utf8(text_column).alias("text"))
    )
    partial_counts = texts.mapInArrow(
        _tally, "kind string, evidence array<byte>, count long"
    )
    totals = sorted(
        partial_counts.groupBy("kind", "evidence")
        .agg(F.sum("count").alias("total"))
        .collect()
    )

    reliabilities, weights = {}, {}
    for kind in {row.kind for row in totals}:
        _, features, counts = map(
            np.array, zip(*(row for row in totals if row.kind == kind), strict=True)
        )
        votes = features[:, : len(LABELERS)]
        reliability = estimate_reliabilities(
            votes, counts, np.array(list(LABELERS.values()))
        )
        reliabilities[kind] = {
            labeler.__name__: float(value)
            for labeler, value in zip(LABELERS, reliability, strict=True)
        }
        # Candidates on which every labeler abstains are unlabeled, so they get zero weight.
        soft_labels = sigmoid(votes @ log_odds(reliability))
        sample_weights = counts * votes.any(axis=1)
        weights[kind] = fit_logistic(features, soft_labels, sample_weights)
    return SpanClassifier(reliabilities, weights)


def with_spans(
    docs: DataFrame,
    classifier: SpanClassifier,
    text_column: str = "text",
    output_column: str = "spans",
) -> DataFrame:
    """Add a column with the PII spans of each full text, as ``kind``, ``start``, ``end`` and ``base`` structs.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start and then kind. Null
    and empty texts have no spans, duplicate rows get the same spans, and empty input returns no rows.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, base: boolean>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.spans(text.as_py() or "") for text in texts], _SPANS_TYPE
        )

    return repartition_if_small(docs).withColumn(
        output_column, detect_spans(F.make_valid_utf8(text_column))
    )


def redact(
    docs: DataFrame, classifier: SpanClassifier, text_column: str = "text"
) -> DataFrame:
    """Replace each span that ``with_spans`` detects with a tag for its kind. Null texts stay null."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                classifier.mask(text.as_py()) if text.is_valid else None
                for text in texts
            ],
            pa.string(),
        )

    return repartition_if_small(docs).withColumn(
        text_column, mask_texts(F.make_valid_utf8(text_column))
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (text.as_py() or "" for batch in batches for text in batch["text"])
    counts = Counter(
        (span.kind, extract_evidence(text, span))
        for text in texts
        for span in candidates(text)
    )
    rows = [
        {"kind": kind, "evidence": evidence, "count": count}
        for (kind, evidence), count in counts.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, _EVIDENCE_COUNT_SCHEMA)
