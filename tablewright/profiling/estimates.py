"""Cheap estimates for very large exports, using a single scan and shuffling only small summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import match_key, trim_text
from tablewright.operators.frames import union_all
from tablewright.operators.sketches import (
    estimate_distinct_counts,
    estimate_frequent_values,
)
from tablewright.profiling.cells import Cells


def estimate_column_cardinality(cells: Cells) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""
    values = (
        cells.values()
        .filter(F.isnotnull("value"))
        .withColumn("key", match_key("value"))
    )
    return cells.report(
        estimate_distinct_counts(values, ["column_no"], "key"),
        ["value_count", "distinct_estimate"],
    )


def compute_length_quantiles(
    cells: Cells, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the trimmed value length for each column.

    Lengths have low cardinality, so a histogram is both exact and smaller than a sketch.
    """
    window = Window.partitionBy("column_no")
    histogram = (
        cells.values()
        .filter(F.isnotnull("value"))
        .groupBy("column_no", F.length(trim_text("value")).alias("length"))
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy("length")),
                "total": F.sum("count").over(window),
            }
        )
    )
    quantiles = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("length"))
        ).alias(f"p{percent}_length")
        for percent in percentiles
    )
    column_stats = histogram.groupBy("column_no").agg(
        F.sum("count").alias("value_count"),
        *quantiles,
        F.max("length").alias("max_length"),
    )
    return cells.report(column_stats, ["value_count"])


def find_hot_keys(keys: Mapping[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Find skewed join key values. ``keys`` maps key names to single-column DataFrames.

    Every value with a relative frequency of at least ``min_share`` is reported, and none below half of that.
    """
    values = union_all(
        df.toDF("value").withColumn("key_name", F.lit(name))
        for name, df in keys.items()
    )
    values = values.filter(trim_text("value") != "").withColumn(
        "key_value", match_key("value")
    )
    frequent_values = estimate_frequent_values(
        values, ["key_name"], "key_value", top=int(2 / min_share)
    )
    return frequent_values.filter(
        F.col("count_estimate") >= F.col("total_count") * (0.75 * min_share)
    )
