"""Split texts into pieces so that identical windows get the same anchor regardless of position.

A window's anchor is the minimum hash of its k-grams (its minimizer), as in Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting" (2003). Adjacent windows usually share an
anchor, and a run of such windows forms a piece. Every window belongs to exactly one piece.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.arrays import GOLDEN_RATIO, is_run_start

PIECE_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("row", "<i8"),
        ("start", "<i4"),
        ("windows", "<u2"),
        ("crowded", "?"),
    ]
)
MAX_STRIDE = 1 << 10

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)


def find_pieces(
    data: np.ndarray, offsets: np.ndarray, window_size: int, stride: int
) -> np.ndarray:
    """Return the pieces of the texts delimited by ``offsets``, with the text's index as ``row``.

    The anchor of a duplicated window always appears in at least two pieces. If a window repeats
    within a piece, another piece has the same anchor but different content.

    Args:
        stride: Number of candidate k-grams for each window's anchor; must be a power of two. A smaller
            stride produces longer k-grams and more pieces.
    """
    piece_batches = [np.zeros(0, PIECE_DTYPE)]
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
            window_size - stride + 1,
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < stride:
            minimizers = np.minimum(minimizers[:-span], minimizers[span:])
            span = 2 * span
        is_piece_start = is_run_start(minimizers)
        is_piece_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True

        starts = np.flatnonzero(is_piece_start)
        anchors = hashes[minimizers[starts] & _POSITION_MASK]
        stops = np.append(starts[1:], len(minimizers)) + chunk_start
        starts = starts + chunk_start
        rows = np.searchsorted(offsets, starts, "right") - 1
        window_counts = np.minimum(stops, offsets[rows + 1] - window_size + 1) - starts
        in_bounds = window_counts > 0
        piece_batches.append(
            _merge_periodic_pieces(
                anchors[in_bounds],
                rows[in_bounds],
                (starts - offsets[rows])[in_bounds],
                window_counts[in_bounds],
                stride,
            )
        )
    return np.concatenate(piece_batches)


def _merge_periodic_pieces(
    anchors: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    stride: int,
) -> np.ndarray:
    """Merge the per-period pieces of periodic text, except the first, to about ``stride`` windows each."""
    is_new_run = is_run_start(anchors) | is_run_start(rows)
    group_starts = np.flatnonzero(
        is_new_run | np.roll(is_new_run, 1) | is_run_start(starts // stride)
    )
    pieces = np.zeros(len(group_starts), PIECE_DTYPE)
    pieces["anchor"], pieces["row"], pieces["start"] = (
        anchors[group_starts],
        rows[group_starts],
        starts[group_starts],
    )
    pieces["windows"] = np.add.reduceat(window_counts, group_starts)
    return pieces


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of its two halves."""
    hashed_length = 8 if length > 8 else 1
    hashes = (
        np.ndarray(
            len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=(1,)
        )
        * GOLDEN_RATIO
    )
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> 29)) + hashes[step:] * 3
        ) * GOLDEN_RATIO
        hashed_length = hashed_length + step
    return hashes
