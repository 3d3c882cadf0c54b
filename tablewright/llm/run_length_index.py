"""A run-length compressed Burrows-Wheeler transform (BWT) index of a text collection, with matching statistics.

As in Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space" (2020), the suffix array is sampled only at the ends of BWT runs. The index stores
four integers per run, so more repetitive texts produce a smaller index.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets, is_run_start

_END_OF_TEXT = 1
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class RunLengthIndex:
    """Index of the texts in ``buffer``, delimited by ``offsets``. Matches never cross a text boundary."""

    def __init__(self, buffer: np.ndarray, offsets: np.ndarray):
        self._lengths = np.diff(offsets)
        text_ends = offsets[1:] + np.arange(len(self._lengths))
        symbols = np.insert(
            buffer.astype(np.uint16) + _END_OF_TEXT + 1, offsets[1:], _END_OF_TEXT
        )
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]

        self._run_starts = np.flatnonzero(is_run_start(bwt))
        run_lengths = np.diff(self._run_starts, append=len(symbols))
        runs_by_symbol = np.argsort(bwt[self._run_starts], kind="stable")
        # LF mapping of each run's first row. The rest of the run maps to the rows that follow.
        self._targets = np.empty_like(runs_by_symbol)
        self._targets[runs_by_symbol] = lengths_to_offsets(run_lengths[runs_by_symbol])[
            :-1
        ]
        # The only samples stored: one LF step from the last row of the previous run of the same symbol.
        self._above = suffix_array[self._targets - 1]
        self._overlaps = _compute_lcp_lengths(
            symbols, text_ends, suffix_array[self._targets], self._above
        )

        self._sorted_ends = suffix_array[: len(text_ends)].copy()
        self._sorted_lengths = self._lengths[
            np.searchsorted(text_ends, self._sorted_ends)
        ]

    @property
    def runs(self) -> int:
        return len(self._run_starts)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each position in ``buffer``, the start of the next smaller suffix and their LCP length.

        All texts are streamed backwards through the index in lockstep. Inside a run, a match grows by
        one byte per step; at the start of a run it jumps to a suffix array sample. Following the matches
        of at least a given length connects all occurrences of a substring of that length.
        """
        text_ids = np.repeat(np.arange(len(self._lengths)), self._lengths + 1)
        match_positions = np.zeros(len(text_ids), np.int64)
        match_lengths = np.zeros(len(text_ids), np.int64)
        rows = np.argsort(-self._sorted_lengths)
        pos = self._sorted_ends[rows]
        match_pos = self._sorted_ends[rows - 1]
        match_len = np.zeros(len(rows), np.int64)
        steps = np.arange(self._lengths.max(initial=0))
        for num_active in np.searchsorted(-self._sorted_lengths[rows], -steps).tolist():
            run = np.searchsorted(self._run_starts, rows[:num_active], "right") - 1
            run_offset = rows[:num_active] - self._run_starts[run]
            rows = self._targets[run] + run_offset
            pos = pos[:num_active] - 1
            match_positions[pos] = match_pos = np.where(
                run_offset, match_pos[:num_active] - 1, self._above[run]
            )
            match_lengths[pos] = match_len = np.where(
                run_offset, match_len[:num_active] + 1, self._overlaps[run]
            )
        return np.delete(
            match_positions - text_ids[match_positions], self._sorted_ends
        ), np.delete(match_lengths, self._sorted_ends)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Symbols must be in the range 1 to 511."""
    size = len(symbols)
    padded = np.append(symbols.astype(np.int64), np.zeros(_SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffix_array = np.argsort(keys)
    ranks = np.zeros(size + 1, np.int64)
    keys = keys[suffix_array]
    rows = np.arange(size)
    prefix_len = _SYMBOLS_PER_KEY
    while len(rows):
        is_group_start = is_run_start(keys)
        ranks[suffix_array[rows]] = np.maximum.accumulate(rows * is_group_start) + 1
        # Re-sort only the suffixes that are still tied, using a prefix twice as long.
        rows = rows[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffix_array[rows]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + prefix_len, size)]
        order = np.argsort(keys, kind="stable")
        suffix_array[rows], keys, prefix_len = tied[order], keys[order], prefix_len * 2
    return suffix_array


def _compute_lcp_lengths(
    symbols: np.ndarray, text_ends: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's longest common prefix (LCP) length within their texts, comparing 8 bytes at a time."""
    padded = np.append(symbols.astype(np.uint8), np.zeros(8, np.uint8))
    words = np.ndarray(len(symbols), "<u8", padded, strides=(1,))
    remaining = np.repeat(text_ends, np.diff(text_ends, prepend=-1)) - np.arange(
        len(symbols)
    )
    max_lengths = np.minimum(remaining[left], remaining[right])
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        diff_bits = (
            words[left[active] + lengths[active]]
            ^ words[right[active] + lengths[active]]
        )
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
