"""Fuzzy matching of strings at edit distance 1, without a cross join.

Two distinct strings differ by one substitution if and only if deleting the same position from both
makes them equal, and by one insertion if and only if a deletion from one yields the other. An
equi-join on the hashes of these deletion variants therefore finds exactly those pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.runtime import repartition_by_keys, estimate_partitions

_NO_DELETION = 0
# Cost is quadratic in string length, so long strings are distributed across tasks in segments.
_SEGMENT_LENGTH = 256
# Approximate size of a name's deletion variants relative to the size of its source record.
_GROWTH_FACTOR = 8


def _delete_char_at(text: str, position_column: str) -> Column:
    return F.concat(
        F.left(text, F.col(position_column) - 1),
        F.substr(text, F.col(position_column) + 1),
    )


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _generate_deletion_variants(
    df: DataFrame,
    id_column: str,
    text: str,
    blocking_keys: Sequence[str] = (),
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Generate one row per deleted position (``gap``) of each string, plus one for the original string."""
    text_expr = F.col(text)
    # Spark's size estimate ignores the row explosion, so repartition explicitly and prevent a broadcast.
    return (
        df.select(*blocking_keys, id_column, text)
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(_NO_DELETION), F.length(text_expr), F.lit(_SEGMENT_LENGTH)
                )
            ),
        )
        .repartition(estimate_partitions(df, growth=_GROWTH_FACTOR), id_column, "start")
        .withColumn(
            "gap",
            F.explode(
                F.sequence(
                    "start",
                    F.least(F.col("start") + _SEGMENT_LENGTH - 1, F.length(text_expr)),
                )
            ),
        )
        .select(
            *blocking_keys,
            id_column,
            "gap",
            digest(_delete_char_at(text, "gap")).alias("rest"),
        )
        .hint("merge")
    )


def find_one_edit_pairs(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, text: str
) -> DataFrame:
    """Return the (``left_id``, ``right_id``) pairs whose strings are within edit distance 1.

    Strings must be unique on each side, which bounds the rows per join key by the alphabet size.
    Deletion variants are joined on a short hash, and the few candidates are verified by string comparison.
    """
    num_partitions = estimate_partitions(left, right, growth=_GROWTH_FACTOR)
    left_variants = repartition_by_keys(
        _generate_deletion_variants(left, left_id, text, digest=F.xxhash64),
        ["rest"],
        num_partitions,
    )
    right_variants = repartition_by_keys(
        _generate_deletion_variants(right, right_id, text, digest=F.xxhash64),
        ["rest"],
        num_partitions,
    )
    is_aligned = (F.col("gap") == F.col("their_gap")) | (
        F.least("gap", "their_gap") == _NO_DELETION
    )
    return (
        left_variants.join(right_variants.withColumnRenamed("gap", "their_gap"), "rest")
        .filter(is_aligned)
        .join(left.select(left_id, F.col(text).alias("our_text")), left_id)
        .join(right.select(right_id, F.col(text).alias("their_text")), right_id)
        .filter(
            _delete_char_at("our_text", "gap")
            == _delete_char_at("their_text", "their_gap")
        )
        .select(left_id, right_id)
        .distinct()
    )


def find_one_edit_edges(
    df: DataFrame, id_column: str, text: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return enough edges to connect all distinct strings at edit distance 1 that share ``blocking_keys``.

    Strings that differ at the same position are connected to the one with the smallest id, not pairwise.
    """
    variants = _generate_deletion_variants(df, id_column, text, blocking_keys)
    min_ids = (
        variants.filter(F.col("gap") != _NO_DELETION)
        .groupBy(*blocking_keys, "rest", F.col("gap").alias("hub_gap"))
        .agg(F.min(id_column).alias("hub"))
    )
    is_aligned = (F.col("gap") == F.col("hub_gap")) | (F.col("gap") == _NO_DELETION)
    edges = (
        variants.join(min_ids, [*blocking_keys, "rest"])
        .filter(is_aligned)
        .select(id_column, "hub")
    )
    return edges.filter(F.col(id_column) != F.col("hub"))
