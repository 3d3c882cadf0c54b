"""Pre-filter rows against a small set of keys, so that only possible matches are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.runtime import materialize

# Maximum filter size in 64-bit words, regardless of the number of keys.
_WORDS = 1 << 19
_NUM_HASHES = 3


class KeyBloomFilter:
    """A Bloom filter over one column of ``keys_df``, including null. Its size is bounded, so it is broadcast.

    There are no false negatives, but the false positive rate grows with the number of keys, so an exact
    check must follow. The rows being filtered must have a key column with the same name and type.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._hash = F.xxhash64(key)
        self._words = materialize(
            keys_df.groupBy(self._word().alias("_word")).agg(
                F.bit_or(self._bits()).alias("_bits")
            )
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match one of the keys, plus any false positives."""
        return self._rows(rows, self._passes())

    def others(self, rows: DataFrame, spared: Column | bool = False) -> DataFrame:
        """Return the rows that are not ``candidates``, plus candidates for which ``spared`` is true, in one pass."""
        return self._rows(rows, ~self._passes() | spared)

    def _rows(self, rows: DataFrame, condition: Column) -> DataFrame:
        joined_df = rows.join(
            F.broadcast(self._words), self._word() == F.col("_word"), "left"
        )
        return joined_df.filter(condition).drop("_word", "_bits")

    def _passes(self) -> Column:
        return F.col("_bits").bitwiseAND(self._bits()).eqNullSafe(self._bits())

    def _word(self) -> Column:
        return F.shiftright(self._hash, 6 * _NUM_HASHES).bitwiseAND(_WORDS - 1)

    def _bits(self) -> Column:
        mask = F.lit(0)
        for hash_index in range(_NUM_HASHES):
            bit_position = (
                F.shiftright(self._hash, 6 * hash_index).bitwiseAND(63).cast("int")
            )
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
            )
        return mask
