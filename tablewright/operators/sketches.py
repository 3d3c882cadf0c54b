"""Single-pass approximate aggregations that shuffle only fixed-size sketches.

Per-task sketches are merged in two stages, so no single task has to merge the hundreds of
thousands that a very large scan produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

_MERGE_TASKS = 512
# A theta sketch of 2 ** 14 hashes is exact up to that cardinality and accurate to about 0.8% above it.
_THETA_BITS = 14
# A frequent-items sketch with n entries has a count error of at most 3.5 / n of the total row count.
_ENTRIES_PER_TOP_VALUE = 10


def _group_by_shard(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.withColumn("_share", F.spark_partition_id() % _MERGE_TASKS).groupBy(
        *keys, "_share"
    )


def estimate_frequent_values(
    df: DataFrame, keys: Sequence[str], column: str, top: int
) -> DataFrame:
    """Return up to ``top`` of the most frequent values per group, with ``count_estimate`` and ``total_count``."""
    sketch_size = top * _ENTRIES_PER_TOP_VALUE
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {sketch_size})")
    return (
        _group_by_shard(df, keys)
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {sketch_size})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(*keys)
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_count"))
        .select(
            *keys,
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top})")),
            "total_count",
        )
        .toDF(*keys, column, "count_estimate", "total_count")
    )


def estimate_distinct_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's exact ``value_count`` and a ``distinct_estimate`` that is independent of partitioning."""
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _THETA_BITS))
    return (
        _group_by_shard(df, keys)
        .agg(
            F.theta_sketch_agg(F.xxhash64(column), _THETA_BITS).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("value_count"),
            F.least(estimate, F.sum("rows")).alias("distinct_estimate"),
        )
    )
