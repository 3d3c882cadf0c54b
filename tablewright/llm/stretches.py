"""Document segments as Arrow batches, used by the tasks that detect duplicate passages.

A segment is the byte range ``start`` to ``stop`` of the document ``key``. It carries its ``text`` while
unresolved; ``text`` is null once the segment is known to duplicate earlier content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    iter_chunk_bounds,
    lengths_to_offsets,
    is_run_start,
)

_ROW_KEY_TYPE = pa.struct({"id": pa.int64(), "tie": pa.int64()})
SEGMENT_SCHEMA = pa.schema(
    {
        "key": _ROW_KEY_TYPE,
        "start": pa.int64(),
        "stop": pa.int64(),
        "text": pa.binary(),
        "anchor": pa.int64(),
    }
)

# A corpus position packs the document rank into the high bits and a byte offset into this many low bits.
_OFFSET_BITS = 32
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1
_CUT_BYTES = 1 << 21


def build_segment_batch(
    keys: pa.Array,
    starts: np.ndarray,
    stops: np.ndarray,
    texts: pa.Array,
    anchors: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        [keys, starts, stops, texts, anchors], SEGMENT_SCHEMA.names
    ).cast(SEGMENT_SCHEMA)


def get_corpus_positions(segments: pa.RecordBatch) -> np.ndarray:
    """Return each segment's start position as an integer that sorts in corpus order."""
    ids, tiebreakers = (
        segments["key"].field(name).to_numpy() for name in ("id", "tie")
    )
    order = np.lexsort((tiebreakers, ids))
    ranks = np.empty(len(segments), np.int64)
    ranks[order] = np.cumsum(
        is_run_start(ids[order]) | is_run_start(tiebreakers[order])
    )
    return ranks << _OFFSET_BITS | segments["start"].to_numpy()


def merge_duplicate_spans(
    keys: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans, given as corpus positions, into segments with null text."""
    first_indices, stops = _merged(starts, stops)
    nulls = pa.nulls(len(first_indices))
    return build_segment_batch(
        keys.take(first_indices),
        starts[first_indices] & _OFFSET_MASK,
        stops & _OFFSET_MASK,
        nulls,
        nulls,
    )


def deduplicate_pieces(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest segment for each distinct text, in input order, and the rest as duplicate spans."""
    text_ids = segments["text"].dictionary_encode().indices.to_numpy()
    positions = get_corpus_positions(segments)
    order = np.lexsort((positions, text_ids))
    earliest = order[is_run_start(text_ids[order])]
    duplicates = np.flatnonzero(positions > positions[earliest][text_ids])
    lengths = pc.binary_length(segments["text"]).to_numpy()
    return segments.take(np.sort(earliest)), merge_duplicate_spans(
        segments["key"].take(duplicates),
        positions[duplicates],
        (positions + lengths)[duplicates],
    )


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove possibly overlapping ``spans`` from each ``text``, yielding ``n_bytes``, ``removed`` and ``kept``."""
    for batch in batches:
        for start, stop in iter_chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), _CUT_BYTES
        ):
            yield _remove_spans(batch[start:stop])


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    buffer, text_offsets = to_byte_buffer(batch["text"])
    row_indices = np.repeat(
        np.arange(len(batch)),
        pc.fill_null(pc.list_value_length(batch["spans"]), 0).to_numpy(),
    )
    starts, stops = (
        batch["spans"].flatten().field(name).to_numpy() for name in ("start", "stop")
    )
    first_indices, stops = _merged(
        row_indices << _OFFSET_BITS | starts, row_indices << _OFFSET_BITS | stops
    )
    row_indices = row_indices[first_indices]
    starts = starts[first_indices]
    stops = stops & _OFFSET_MASK

    split_offsets = np.column_stack(
        [text_offsets[row_indices] + starts, text_offsets[row_indices] + stops]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(split_offsets) + 1) % 2 == 0,
        np.diff(split_offsets, prepend=0, append=len(buffer)),
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
    kept_texts = to_binary_array(
        buffer[keep_mask],
        text_offsets - lengths_to_offsets(stops - starts)[span_offsets],
    )
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    removed_spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    return pa.record_batch(
        {
            "key": batch["key"],
            "n_bytes": np.diff(text_offsets),
            "removed": removed_spans,
            "kept": kept_texts,
        }
    )


def _merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, returning each merged interval's first span index and stop position."""
    order = np.argsort(starts, kind="stable")
    running_max_stop = np.maximum.accumulate(stops[order])
    is_interval_start = starts[order] > np.append(-1, running_max_stop)[:-1]
    return order[is_interval_start], running_max_stop[np.roll(is_interval_start, -1)]
