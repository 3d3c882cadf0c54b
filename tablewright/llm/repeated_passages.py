"""Exact substring deduplication: remove every long passage that also occurs earlier in the corpus.

A single task cannot index the whole corpus, so windows that might be equal are co-located first.

1. Split texts into anchored pieces and shuffle only the anchors. Most anchors are unique, so their
   pieces cannot contain a duplicate.
2. Shuffle the remaining pieces by anchor, deduplicating identical ones map-side and keeping the earliest.
3. In each task, build run-length indexes of the highly repetitive pieces, stream their matching
   statistics, and mark all but the earliest occurrence of each long match.

A hot anchor, with too many pieces for one index, is not sent to a single task. Its distinct pieces are
reprocessed with longer anchors, and finally with whole windows. Hashes only determine partitioning;
matches are compared byte for byte, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.anchors import MAX_STRIDE, PIECE_DTYPE, find_pieces
from tablewright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    iter_chunk_bounds,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    find_roots,
)
from tablewright.llm.columns import (
    ROW_KEY_TYPE,
    extract_row_id,
    null_to_empty,
    make_row_key,
)
from tablewright.llm.execution import (
    checkpoint_and_clean_shuffle,
    repartition_if_small,
    ship_package,
)
from tablewright.llm.run_length_index import RunLengthIndex
from tablewright.llm.stretches import (
    SEGMENT_SCHEMA,
    cut_out,
    deduplicate_pieces,
    get_corpus_positions,
    merge_duplicate_spans,
    build_segment_batch,
)
from tablewright.operators.frames import union_all
from tablewright.runtime import get_shuffle_partitions

_SPANS_TYPE = "array<struct<start: long, stop: long>>"

_PIECES_PER_BUCKET = 1 << 19
# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_BUCKETS_PER_TASK = 8
_INDEXED_BYTES = 1 << 18
_FETCHED_BYTES = 1 << 21
# An anchor that occurs more often than this in one batch is hot, and is not sent to a single task for counting.
_HOT_ANCHOR_BATCH_THRESHOLD = 32
_TASKS_PER_SALT = 256


def remove_repeated_passages(
    docs: DataFrame,
    least_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    pieces_per_anchor: int = 4_096,
) -> DataFrame:
    """Return the id, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each row of ``docs``.

    A byte is removed if it lies in a substring of ``least_bytes`` UTF-8 bytes that also starts earlier,
    either in a document with a smaller id (nulls last) or in the same document. Occurrences may overlap,
    are matched against the original input, and never cross documents. A removal may split a character,
    so ``kept`` is binary. Spans are maximal and sorted, and ``stop`` is exclusive.

    Nothing is removed from null or short texts, and long texts are never truncated. Duplicate rows count
    as one document and get the same result. Different texts with the same id are ordered by hash. Other
    columns are ignored, and empty input returns no rows.

    Args:
        pieces_per_anchor: Maximum number of pieces per anchor in one index. Does not affect the result.
    """
    ship_package(docs.sparkSession)
    text = null_to_empty(text_column)
    texts = repartition_if_small(
        docs.select(make_row_key(id_column, text), text.cast("binary")).toDF(
            "key", "text"
        )
    )
    unresolved = texts.withColumn("start", F.lit(0).cast("long"))
    span_dfs = []
    for stride in _compute_strides(least_bytes):
        total_bytes = unresolved.agg(F.sum(F.length("text"))).first()[0] or 0
        if span_dfs and not total_bytes:
            break
        estimated_pieces = 2 * total_bytes / stride
        num_buckets = max(
            _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
            math.ceil(estimated_pieces / _PIECES_PER_BUCKET),
        )
        segments = _DedupPass(least_bytes, stride, num_buckets, pieces_per_anchor).run(
            unresolved
        )
        span_dfs.append(segments.where(F.isnull("text")))
        unresolved = segments.where(F.isnotnull("text")).select("key", "text", "start")

    spans = (
        union_all(span_dfs)
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    schema = f"key {ROW_KEY_TYPE}, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    deduplicated = texts.join(spans, "key", "left").mapInArrow(cut_out, schema)
    return deduplicated.select(
        extract_row_id(F.col("key")).alias(id_column), "n_bytes", "removed", "kept"
    )


def _compute_strides(window: int) -> list[int]:
    """Return the stride of each pass, so that anchors grow from over a third of a window to a whole window."""
    strides = [min(1 << max(2 * window // 3, 1).bit_length() - 1, MAX_STRIDE)]
    while strides[-1] > 1:
        strides.append(max(strides[-1] // 8, 1))
    return strides


@dataclass(frozen=True)
class _DedupPass:
    """One pass of the three deduplication steps, for a single anchor length."""

    window: int
    stride: int
    buckets: int
    pieces_per_anchor: int

    def run(self, texts: DataFrame) -> DataFrame:
        """Return the duplicate spans in ``texts`` and the distinct pieces of hot anchors, which remain unresolved."""
        num_partitions = get_shuffle_partitions(texts.sparkSession)
        schema = from_arrow_schema(SEGMENT_SCHEMA)
        texts = texts.withColumn("row", F.xxhash64("key", "start", F.length("text")))
        # Per-batch decisions depend on the batch's rows, so sort to keep task retries deterministic.
        sorted_texts = texts.select("row", "text").sortWithinPartitions("row")
        anchors = sorted_texts.mapInArrow(
            self._deal, "bucket long, pieces binary"
        ).repartition(num_partitions, "bucket")
        candidates = anchors.groupBy("bucket").applyInArrow(
            lambda bucket: self._shared(bucket), "row long, pieces binary"
        )
        candidates_by_row = checkpoint_and_clean_shuffle(
            candidates.groupBy("row").agg(F.collect_list("pieces").alias("pieces"))
        )

        pieces = (
            texts.join(candidates_by_row, "row")
            .sortWithinPartitions("row")
            .mapInArrow(self._fetch, schema)
        )
        grouped = pieces.withColumn("group", self._meeting_place()).repartition(
            num_partitions, "group"
        )
        return checkpoint_and_clean_shuffle(
            grouped.sortWithinPartitions("group").mapInArrow(self._compare, schema)
        )

    def _meeting_place(self) -> Column:
        """Return the shuffle key: the anchor, or a text hash for hot anchors. Known duplicates only pass through.

        The text hash is salted, as a line may occur in every partition. A later pass deduplicates across salts.
        """
        salt = (
            F.floor(F.spark_partition_id() / _TASKS_PER_SALT)
            if self.stride > 1
            else F.lit(0)
        )
        fallback_key = F.when(F.isnull("text"), F.xxhash64("key")).otherwise(
            F.xxhash64("text", salt)
        )
        return F.coalesce("anchor", fallback_key)

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into pieces and pack their positions into one row per anchor bucket."""
        for batch in batches:
            pieces = find_pieces(
                *to_byte_buffer(batch["text"]), self.window, self.stride
            )
            pieces["row"] = batch["row"].to_numpy()[pieces["row"]]
            _, first_idx, inverse, counts = np.unique_all(pieces["anchor"])
            # One piece is enough to flag the anchor as hot in its bucket. The rest can go to any bucket.
            pieces["crowded"] = scatter_mask = (
                counts[inverse] > _HOT_ANCHOR_BATCH_THRESHOLD
            )
            scatter_mask[first_idx] = False
            buckets = (
                np.where(
                    scatter_mask,
                    pieces["row"],
                    (pieces["anchor"] >> 8).astype(np.int64),
                )
                % self.buckets
            )
            yield _pack_pieces_by_key(buckets, pieces, "bucket")

    def _shared(self, bucket: pa.Table) -> pa.Table:
        """Return the pieces whose anchor is not unique, packed into one row per text."""
        pieces = to_byte_buffer(bucket["pieces"])[0].view(PIECE_DTYPE).copy()
        _, inverse, counts = np.unique(
            pieces["anchor"], return_inverse=True, return_counts=True
        )
        is_hot = (np.bincount(inverse, pieces["crowded"]) > 0) | (
            counts > self.pieces_per_anchor
        )
        pieces["crowded"] = is_hot[inverse]
        pieces = pieces.compress((is_hot | (counts > 1))[inverse])
        return pa.Table.from_batches(
            [_pack_pieces_by_key(pieces["row"], pieces, "row")]
        )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the candidate pieces from their texts and deduplicate them within each chunk."""
        for batch in batches:
            packed, pack_offsets = to_byte_buffer(batch["pieces"].flatten())
            pieces = packed.view(PIECE_DTYPE)
            pack_sizes = np.diff(pack_offsets) // PIECE_DTYPE.itemsize
            rows = np.repeat(
                pc.list_parent_indices(batch["pieces"]).to_numpy(), pack_sizes
            )
            lengths = pieces["windows"].astype(np.int64) + self.window - 1
            # On a row hash collision, each text is also joined to the other's pieces, which may be out of bounds.
            in_bounds = np.flatnonzero(
                pieces["start"] + lengths
                <= pc.binary_length(batch["text"]).to_numpy()[rows]
            )
            for start, stop in iter_chunk_bounds(lengths[in_bounds], _FETCHED_BYTES):
                chunk = in_bounds[start:stop]
                yield from deduplicate_pieces(
                    _pieces_to_segments(
                        batch, rows[chunk], pieces[chunk], lengths[chunk]
                    )
                )

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicates in batches sorted by ``group``, buffering the last group as it may span batches."""
        buffered = None
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(
                SEGMENT_SCHEMA.names
            ).cast(SEGMENT_SCHEMA)
            pieces = batch.filter(batch["text"].is_valid())
            pieces, duplicates = deduplicate_pieces(
                pieces if buffered is None else pa.concat_batches([buffered, pieces])
            )
            yield duplicates
            if len(pieces):
                last_group_start = np.searchsorted(
                    pieces["group"].to_numpy(), pieces["group"][-1].as_py()
                )
                yield from self._settle(pieces[:last_group_start])
                buffered = pieces[last_group_start:]
        if buffered is not None:
            yield from self._settle(buffered)

    def _settle(self, pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Index and match the distinct pieces that share an anchor, in chunks of bounded byte size."""
        pieces = pieces.select(SEGMENT_SCHEMA.names).cast(SEGMENT_SCHEMA)
        yield pieces.filter(pieces["anchor"].is_null())
        pieces = pieces.filter(pieces["anchor"].is_valid())
        is_group_start = is_run_start(pieces["anchor"].to_numpy())
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        pieces = pieces.filter(~is_singleton)
        group_offsets = np.append(
            np.flatnonzero(is_run_start(pieces["anchor"].to_numpy())), len(pieces)
        )
        group_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(pieces["text"]).to_numpy())[
                group_offsets
            ]
        )
        for start, stop in iter_chunk_bounds(group_bytes, _INDEXED_BYTES):
            yield self._long_matches(pieces[group_offsets[start] : group_offsets[stop]])

    def _long_matches(self, pieces: pa.RecordBatch) -> pa.RecordBatch:
        """Return the spans of windows in ``pieces`` that match a window at an earlier corpus position."""
        buffer, offsets = to_byte_buffer(pieces["text"])
        match_positions, match_lengths = RunLengthIndex(
            buffer, offsets
        ).matching_statistics()
        # Long matches chain all occurrences of a window together, so the chain's root identifies the substring.
        roots = find_roots(
            np.where(
                match_lengths >= self.window, match_positions, np.arange(len(buffer))
            )
        )
        positions = concat_ranges(get_corpus_positions(pieces), np.diff(offsets))
        min_positions = positions.copy()
        np.minimum.at(min_positions, roots, positions)
        duplicate_idx = np.flatnonzero(positions > min_positions[roots])
        keys = pieces["key"].take(np.searchsorted(offsets, duplicate_idx, "right") - 1)
        return merge_duplicate_spans(
            keys, positions[duplicate_idx], positions[duplicate_idx] + self.window
        )


def _pack_pieces_by_key(
    keys: np.ndarray, pieces: np.ndarray, key_column: str
) -> pa.RecordBatch:
    """Serialize pieces into one binary row per distinct key, so that Spark shuffles fewer rows."""
    order = np.argsort(keys)
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    packed = to_binary_array(
        pieces.take(order).view(np.uint8),
        np.append(run_starts, len(keys)) * PIECE_DTYPE.itemsize,
    )
    return pa.record_batch({key_column: keys[order[run_starts]], "pieces": packed})


def _pieces_to_segments(
    batch: pa.RecordBatch, rows: np.ndarray, pieces: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Convert the ``pieces`` of the batch's ``rows`` to segments. Pieces of hot anchors get a null anchor."""
    buffer, offsets = to_byte_buffer(batch["text"])
    texts = to_binary_array(
        buffer[concat_ranges(offsets[rows] + pieces["start"], lengths)],
        lengths_to_offsets(lengths),
    )
    anchors = pa.array(pieces["anchor"].astype(np.int64), mask=pieces["crowded"].copy())
    starts = batch["start"].to_numpy()[rows] + pieces["start"]
    return build_segment_batch(
        batch["key"].take(rows), starts, starts + lengths, texts, anchors
    )
