"""Equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.sketches import estimate_frequent_values
from tablewright.runtime import (
    estimate_size_bytes,
    materialize,
    repartition_by_keys,
    estimate_partitions,
)

# Maximum number of keys to salt. Any other key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# Salted keys hash to arbitrary tasks, so each task needs many small buckets to balance the load.
_SALTS_PER_TASK = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def with_size_estimate(lookup_df: DataFrame) -> DataFrame:
    """Materialize ``lookup_df`` to get an accurate size estimate, unless it is already broadcastable.

    Spark overestimates the size of lookups produced by a join or an aggregation.
    """
    return lookup_df if is_broadcastable(lookup_df) else materialize(lookup_df)


def repartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that have no hot keys, using partitions small enough to sort in memory."""
    if not is_broadcastable(right):
        num_partitions = estimate_partitions(left, right)
        left = repartition_by_keys(left, keys, num_partitions)
        right = repartition_by_keys(right, keys, num_partitions)
    return left.join(right, list(keys), how)


def compute_salt_counts(df: DataFrame, key: str) -> dict[str | None, int]:
    """Map each hot key, cast to a string, to the number of salts it needs.

    A key is hot if it alone would fill over half of a shuffle partition. Salts are allocated in
    proportion to row count, so their total is bounded by a multiple of the partition count.
    """
    return _compute_salt_counts_by_column(df, [key])[key]


def _compute_salt_counts_by_column(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Compute the salt counts of several key columns in a single pass. See ``compute_salt_counts``."""
    salt_counts = {column: {} for column in columns}
    num_partitions = estimate_partitions(df)
    if columns:
        key_strings = F.array(*(F.col(key).cast("string") for key in columns))
        keys_df = df.select(F.posexplode(key_strings).alias("column", "key"))
        for column_index, value, count, total in estimate_frequent_values(
            keys_df, ["column"], "key", _MAX_HOT_KEYS
        ).collect():
            if count > max(total / (2 * num_partitions), num_partitions):
                salt_counts[columns[column_index]][value] = min(
                    count, math.ceil(count / total * num_partitions * _SALTS_PER_TASK)
                )
    return salt_counts


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has at most a few rows per ``key``.

    Spark broadcasts a lookup that is within the broadcast threshold, so ``df`` is not shuffled.
    A larger lookup needs a shuffle join: hot keys are salted across many partitions, and only the
    lookup rows for those keys are replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns that distinguish rows with the same key. The salt is their hash, so
            partitioning is deterministic across task retries.
        keys_like: A cheaper DataFrame with a key distribution similar to ``df``, used to detect hot keys.
    """
    lookup_df = lookup_df.filter(F.isnotnull(key))
    salt_counts = (
        {}
        if is_broadcastable(lookup_df)
        else compute_salt_counts(df if keys_like is None else keys_like, key)
    )
    return _salted_join(df, lookup_df, key, how, salt_counts, spread_by)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    salt_counts: Mapping[str | None, int],
    spread_by: Sequence[str],
) -> DataFrame:
    if not salt_counts:
        return repartitioned_join(df, lookup_df, [key], how)
    df, lookup_df = _salt(
        df, lookup_df, salt_count_expr(key, salt_counts), spread_by, "_salt"
    )
    return repartitioned_join(df, lookup_df, [key, "_salt"], how).drop("_salt")


def join_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join several lookups, keyed by join column. Hot keys for all non-broadcast joins are detected in one pass."""
    salt_counts = _compute_salt_counts_by_column(
        df,
        [key for key, lookup_df in lookups.items() if not is_broadcastable(lookup_df)],
    )
    for key, lookup_df in lookups.items():
        df = _salted_join(
            df,
            lookup_df.filter(F.isnotnull(key)),
            key,
            how,
            salt_counts.get(key, {}),
            spread_by,
        )
    return df


def left_join_all(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many left join where either side may be skewed.

    In addition to the salting in ``lookup_join``, the hot keys of ``right`` are salted across many
    partitions and the matching ``left`` rows are replicated.
    """
    right = right.filter(F.isnotnull(key))
    right_salt_counts = (
        {} if is_broadcastable(right) else compute_salt_counts(right, key)
    )
    if not right_salt_counts:
        return lookup_join(
            left, right, key, "left", spread_by=spread_by, keys_like=keys_like
        )
    left_salt_counts = compute_salt_counts(
        left if keys_like is None else keys_like, key
    )
    right, left = _salt(
        right,
        left,
        salt_count_expr(key, right_salt_counts),
        right.columns,
        "_match_salt",
    )
    left, right = _salt(
        left, right, salt_count_expr(key, left_salt_counts), spread_by, "_salt"
    )
    joined_df = repartitioned_join(
        left,
        right.withColumn("_found", F.lit(True)),
        [key, "_salt", "_match_salt"],
        "left",
    )
    # A key that is hot on the right matches under at least one salt, so drop its unmatched replicas.
    return joined_df.filter(
        F.col("_found") | (salt_count_expr(key, right_salt_counts) == 1)
    ).drop("_salt", "_match_salt", "_found")


def salt_count_expr(key: str, salt_counts: Mapping[str | None, int]) -> Column:
    """Return the number of salts for each row's key, given the output of ``compute_salt_counts``."""
    num_salts = F.when(F.isnull(key), salt_counts.get(None, 1))
    if non_null_keys := [value for value in salt_counts if value is not None]:
        key_string = F.col(key).cast("string")
        salt_count_map = F.map_from_arrays(
            F.lit(non_null_keys), F.lit([salt_counts[value] for value in non_null_keys])
        )
        num_salts = num_salts.when(
            key_string.isin(non_null_keys), salt_count_map[key_string]
        )
    return num_salts.otherwise(1)


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    num_salts: Column,
    spread_by: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    return (
        skewed_df.withColumn(
            salt_column, F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
        ),
        replicated_df.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )
