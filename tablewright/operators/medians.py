"""Exact medians for groups of any size.

Both public functions return, per group, ``value_count`` (n) and ``median``: the value at sorted
position ceil(n / 2). Null values are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import BLOCK, sort_into_blocks


def _find_median_rows(
    counts: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Return the row that contains each group's median, with the median's ``_position`` within that row."""
    group_window = Window.partitionBy(*keys)
    preceding_weight = F.sum(weight_column).over(
        group_window.orderBy(value_column).rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(weight_column)
    return (
        counts.withColumn("value_count", F.sum(weight_column).over(group_window))
        .withColumn(
            "_position", F.shiftright(F.col("value_count") + 1, 1) - preceding_weight
        )
        .filter(F.col("_position").between(1, F.col(weight_column)))
    )


def compute_histogram_medians(
    counts: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Compute medians from a histogram of low-cardinality values, such as day counts.

    A single task reads all bins of a group.
    """
    bins = (
        counts.filter(F.isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(F.sum(weight_column).alias(weight_column))
    )
    return _find_median_rows(bins, keys, value_column, weight_column).select(
        *keys, "value_count", F.col(value_column).alias("median")
    )


def compute_medians(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Compute the median per non-null ``key``, for groups with any number of distinct values.

    Counts each distinct value and sorts the results into blocks. The block totals identify the block
    that contains a group's median, and only that block is searched.
    """
    counts = (
        df.dropna(subset=[key, value_column])
        .groupBy(key, value_column)
        .agg(F.count("*").alias("_rows"))
    )
    blocks = sort_into_blocks(counts, [key, value_column])
    block_totals = blocks.groupBy(key, BLOCK).agg(F.sum("_rows").alias("_block_rows"))
    return (
        blocks.join(
            _find_median_rows(block_totals, [key], BLOCK, "_block_rows"), [key, BLOCK]
        )
        .withColumn(
            "_reached",
            F.sum("_rows").over(Window.partitionBy(key, BLOCK).orderBy(value_column)),
        )
        .filter(
            F.col("_position").between(
                F.col("_reached") - F.col("_rows") + 1, F.col("_reached")
            )
        )
        .select(key, "value_count", F.col(value_column).alias("median"))
    )
