"""Weighted word shingles, their ProbMinHash signatures, and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). When no shingle repeats, this reduces to the ordinary Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    GOLDEN_RATIO,
    to_byte_buffer,
    iter_chunk_bounds,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix64,
    iter_text_chunks,
)
from tablewright.llm.columns import WHITE_SPACE

_HASH_BITS = 48
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
_INVERSE_RATIO = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_CHUNK_SIZE = 1 << 17


class ShingleBags:
    """Weighted shingle sets for up to 65,536 texts. A shingle that occurs n times in a text has weight 1 + ln n.

    Texts are lowercased and tokenized on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces a single shingle, and a text without words produces none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        if len(texts) >> (64 - _HASH_BITS):
            raise ValueError("too many texts at once")
        key_chunks, offset = [np.empty(0, np.uint64)], 0
        for chunk in iter_text_chunks(texts, _CHUNK_SIZE):
            hashes, counts = _hash_shingles(chunk, shingle_words)
            text_ids = np.repeat(
                np.arange(offset, offset + len(chunk), dtype=np.uint64), counts
            )
            key_chunks.append(np.sort(text_ids << _HASH_BITS | hashes & _HASH_MASK))
            offset += len(chunk)
        keys = np.concatenate(key_chunks)
        run_starts = np.flatnonzero(is_run_start(keys))
        # A key packs the text index above the shingle hash, so each text's keys are contiguous and sorted.
        self._keys = keys[run_starts]
        self._weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
        self._owners = (self._keys >> _HASH_BITS).astype(np.int64)
        self.sizes = np.bincount(self._owners, minlength=len(texts))
        self._starts = lengths_to_offsets(self.sizes)
        self._totals = np.bincount(self._owners, self._weights, len(texts))

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return one signature row per text. Two texts match in a register with probability equal to their similarity.

        Each shingle is a Poisson process with its weight as the rate. Each arrival goes to a random register,
        which keeps the earliest. Sampling stops for a shingle once it is later than all of its text's registers.
        """
        min_arrivals = np.full(
            (len(self.sizes), num_registers), np.iinfo(np.uint64).max
        )
        shingles = self._keys & _HASH_MASK
        text_ids = self._owners
        rates = self._weights.astype(np.float32)
        last_times = np.zeros(len(shingles), np.float32)
        num_drawn = 0
        while len(shingles):
            batch_size = num_drawn // 2 + 1
            steps = np.arange(
                num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64
            )[:, None]
            random_bits = mix64(shingles + steps * GOLDEN_RATIO)
            wait_times = -np.log1p(
                (random_bits >> 41).astype(np.float32) / np.float32(-(1 << 23))
            )
            times = last_times + np.cumsum(np.abs(wait_times), axis=0) / rates
            # Positive floats sort like their bit patterns, so one minimum selects both the arrival time and its hash.
            arrivals = (
                times.view(np.uint32).astype(np.uint64) << 32
                | (random_bits * GOLDEN_RATIO) >> 32
            )
            register_idx = ((random_bits & 0xFFFFFFFF) * num_registers >> 32).view(
                np.int64
            )
            np.minimum.at(
                min_arrivals.reshape(-1),
                (text_ids * num_registers + register_idx).ravel(),
                arrivals.ravel(),
            )
            active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_ids])
            shingles = shingles[active]
            text_ids = text_ids[active]
            rates = rates[active]
            last_times = times[-1][active]
            num_drawn += batch_size
        return min_arrivals.astype(np.uint32)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact probability Jaccard similarity for each pair of text indices."""
        chunks = (
            slice(*bounds)
            for bounds in iter_chunk_bounds(self.sizes[right], _CHUNK_SIZE)
        )
        return np.concatenate(
            [
                np.empty(0),
                *(self._similarities(left[chunk], right[chunk]) for chunk in chunks),
            ]
        )

    def _similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute sum_i 1 / sum_j max(x[j] / x[i], y[j] / y[i]), for shared shingles i and all shingles j."""
        pair_idx = np.repeat(np.arange(len(left)), self.sizes[right])
        right_idx = concat_ranges(self._starts[right], self.sizes[right])
        lookup_keys = (
            left.astype(np.uint64)[pair_idx] << _HASH_BITS
            | self._keys[right_idx] & _HASH_MASK
        )
        left_idx = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        is_shared = self._keys[left_idx] == lookup_keys
        pair_idx = pair_idx[is_shared]
        x = self._weights[left_idx[is_shared]]
        y = self._weights[right_idx[is_shared]]

        # After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
        order = np.lexsort((x / y, pair_idx))
        x, y = x[order], y[order]
        pair_starts = lengths_to_offsets(np.bincount(pair_idx, minlength=len(left)))[
            pair_idx
        ]
        x_prefix = np.cumsum(x) - x
        y_prefix = np.cumsum(y) - y
        right_only_weight = self._totals[right] - np.bincount(pair_idx, y, len(left))
        x_terms = (self._totals[left][pair_idx] - x_prefix + x_prefix[pair_starts]) / x
        y_terms = (right_only_weight[pair_idx] + y_prefix - y_prefix[pair_starts]) / y
        return np.bincount(pair_idx, 1 / (x_terms + y_terms), len(left))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the number of shingles per text."""
    buffer, offsets = to_byte_buffer(
        pc.binary_replace_slice(pc.utf8_lower(pc.fill_null(texts, "")), 0, 0, " ")
    )
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WORD_BYTE[buffer], prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    # A word's polynomial hash is a difference of prefix sums, shifted back by the word's start offset.
    prefix_sums = np.cumsum(
        (buffer + np.uint64(1)) * np.cumprod(np.full(len(buffer), GOLDEN_RATIO))
    )
    inverse_powers = np.cumprod(np.full(len(buffer), _INVERSE_RATIO))
    word_hashes = mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
    )

    word_counts = np.diff(np.searchsorted(starts, offsets))
    padded_starts = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(padded_starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(padded_starts[:-1], word_counts)] = word_hashes
    hashes = padded[:-shingle_words]
    for position in range(1, shingle_words):
        hashes = hashes * GOLDEN_RATIO + padded[position : position - shingle_words]
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return mix64(hashes[concat_ranges(padded_starts[:-1], counts)]), counts
