"""Discover functional dependencies and foreign keys that an export does not declare.

All values are trimmed and lowercased before comparison.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import compact_key, match_key, trim_text
from tablewright.operators.frames import create_literal_df, union_all
from tablewright.operators.packed import explode_odd_tokens
from tablewright.profiling.cells import Cells, ColumnName, normalize_cells
from tablewright.runtime import materialize, get_shuffle_partitions


def find_functional_dependencies(df: DataFrame) -> DataFrame:
    """Count functional dependency violations for each ordered pair of columns. Nulls compare as equal."""
    columns = df.columns

    def build_pair(a: int, b: int) -> Column:
        values = F.col(columns[a]).alias("a_value"), F.col(columns[b]).alias("b_value")
        return F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), *values)

    def orient_pair(left: str, right: str) -> Column:
        return F.struct(
            F.col(left).alias("left"),
            F.col(right).alias("right"),
            F.col(f"{left}_value").alias("value"),
        )

    # Count value combinations once per unordered column pair, then reuse the counts in both directions.
    value_stats = (
        normalize_cells(df)
        .repartition(get_shuffle_partitions(df.sparkSession))
        .select(
            F.inline(
                F.array(
                    *(build_pair(a, b) for a, b in combinations(range(len(columns)), 2))
                )
            )
        )
        .groupBy("a", "b", "a_value", "b_value")
        .count()
        .select(
            F.inline(F.array(orient_pair("a", "b"), orient_pair("b", "a"))), "count"
        )
        .groupBy("left", "right", "value")
        .agg((F.sum("count") - F.max("count")).alias("surplus"))
    )
    pair_stats = value_stats.groupBy("left", "right").agg(
        F.count("*").alias("determinant_values"),
        F.count_if(F.col("surplus") > 0).alias("conflicting_values"),
        F.sum("surplus").alias("violating_rows"),
    )
    column_pairs = create_literal_df(
        df.sparkSession,
        [
            (left, right, columns[left], columns[right])
            for left, right in permutations(range(len(columns)), 2)
        ],
        {"left": "int", "right": "int", "determinant": "string", "dependent": "string"},
    )
    return (
        column_pairs.join(pair_stats, ["left", "right"], "left")
        .drop("left", "right")
        .fillna(0)
    )


def find_foreign_key_candidates(
    cells: Cells, packed: Collection[ColumnName] = (), min_percent: int = 50
) -> DataFrame:
    """Find cross-table column pairs where the parent has at least ``min_percent`` of the child's distinct values.

    The ``packed`` columns contribute the first token of each pair. A single aggregation maps each
    value to the set of columns containing it, which avoids pairwise joins between columns.
    """
    tokens = (
        explode_odd_tokens(cells.tables[table], column, width=None)
        .toDF("value")
        .withColumn("column_no", F.lit(cells.columns.index((table, column))))
        for table, column in packed
    )
    values = union_all([cells.values(skip=packed), *tokens]).filter(
        trim_text("value") != ""
    )
    overlaps = materialize(
        _count_values_by_column_set(values, len(cells.columns))
        .withColumn("child", F.explode("holders"))
        .withColumn("parent", F.explode("holders"))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared_values"))
    )
    counts = cells.named(
        overlaps.filter(F.col("child") == F.col("parent")).withColumnRenamed(
            "parent", "column_no"
        )
    )
    for role in ("child", "parent"):
        overlaps = overlaps.join(
            counts.toDF(f"{role}_table", f"{role}_column", role, f"{role}_values"), role
        )
    name_columns = ["child_table", "child_column", "parent_table", "parent_column"]
    return (
        overlaps.filter(F.col("child_table") != F.col("parent_table"))
        .filter(F.col("shared_values") * 100 >= F.col("child_values") * min_percent)
        .select(*name_columns, "child_values", "parent_values", "shared_values")
    )


def _count_values_by_column_set(values: DataFrame, column_count: int) -> DataFrame:
    """For each column set (``holders``), count the distinct values that occur in exactly those columns."""

    def word_index(column_index: Column) -> Column:
        return F.shiftright(column_index, 6)

    def bit_offset(column_index: Column) -> Column:
        return column_index.bitwiseAND(63)

    # Encode the set as 64-bit masks, which Spark aggregates much faster than it collects sets.
    column_no = F.col("column_no")
    flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset(column_no))
    masks = F.array(
        *(
            F.bit_or(F.when(word_index(column_no) == i, flag))
            for i in range(column_count // 64 + 1)
        )
    )
    column_indices = F.filter(
        F.sequence(F.lit(0), F.lit(column_count - 1)),
        lambda column_index: F.getbit(
            F.get("masks", word_index(column_index)), bit_offset(column_index)
        )
        == 1,
    )
    return (
        values.withColumn("key", match_key("value"))
        .groupBy(compact_key(F.col("key")))
        .agg(masks.alias("masks"))
        .groupBy("masks")
        .count()
        .select(column_indices.alias("holders"), "count")
    )
