"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of string and numeric literals that does not need a Python worker."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in schema.items())
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), f"array<struct<{fields}>>"))
    )


def count_rows(tables: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Return the ``row_count`` and any extra ``aggregates`` per ``table_name``, including empty tables."""
    tagged_dfs = [
        df.withColumns({"table_name": F.lit(name), "_row": F.lit(True)})
        for name, df in tables.items()
    ]
    table_names_df = create_literal_df(
        tagged_dfs[0].sparkSession,
        [(name,) for name in tables],
        {"table_name": "string"},
    )
    return (
        union_all([*tagged_dfs, table_names_df])
        .groupBy("table_name")
        .agg(F.count("_row").alias("row_count"), *aggregates)
    )


def with_columns_evaluated_once(
    df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    With ``withColumns``, predicate pushdown would inline each expression into the filter and evaluate
    it twice. Spark cannot push the filter below a generator, so the values come from a one-row generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in new_columns.items())))
        ),
    )
