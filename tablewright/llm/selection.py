"""Helpers that select full rows based on an operator's per-key results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.columns import get_unused_column_name
from tablewright.llm.execution import checkpoint_and_clean_shuffle


def select_one_row_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one full row for each key in the single-column DataFrame ``keys_df``."""
    key_column = get_unused_column_name(df, "_key")
    deduplicated = df.withColumn(key_column, key).dropDuplicates([key_column])
    return deduplicated.join(keys_df.toDF(key_column), key_column, "left_semi").drop(
        key_column
    )


def filter_retained_rows(
    df: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return one full row per retained key. ``keep_flags`` holds each row's key and whether to keep it.

    Most rows are retained, so this anti-joins on the dropped keys. Rows are not shuffled as long as Spark
    estimates those keys are small enough to broadcast, and are deduplicated only if a key actually repeats.
    """
    key_stats = (
        keep_flags.toDF("key", "kept")
        .groupBy("key")
        .agg(~F.max("kept"), F.count("*") > 1)
    )
    affected_keys = checkpoint_and_clean_shuffle(
        key_stats.toDF("key", "goes", "repeats").filter("goes OR repeats")
    )
    key_column = get_unused_column_name(df, "_key")
    keyed = df.withColumn(key_column, key)
    if not affected_keys.filter("repeats").isEmpty():
        keyed = keyed.dropDuplicates([key_column])
    return keyed.join(
        affected_keys.filter("goes").select(F.col("key").alias(key_column)),
        key_column,
        "left_anti",
    ).drop(key_column)
