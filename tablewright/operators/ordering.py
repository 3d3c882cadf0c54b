"""Row numbers and running aggregates that avoid sending a whole table, or a hot key, to one task.

Rows are range-partitioned into sorted blocks, one per shuffle task. Each block is then processed
independently, seeded with the aggregate of all preceding blocks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.frames import union_all
from tablewright.runtime import materialize

BLOCK = "_block"

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_INDEX_MASK = (1 << 33) - 1
_MIN_BIGINT = -(1 << 63)


def index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[str], index: str | None = None
) -> DataFrame:
    """Sort the rows and add a block ID and, optionally, a 0-based ``index`` column within each block.

    ``order_by`` must have no ties. The result is materialized because Spark resamples the range
    boundaries on every sort.
    """
    blocks = df.orderBy(*order_by).withColumn(BLOCK, F.spark_partition_id())
    if index:
        blocks = blocks.withColumn(index, index_in_partition())
    return materialize(blocks)


def _compute_block_prefix(
    blocks: DataFrame,
    block_agg: Column,
    combine: Callable[[int, int], int],
    initial: int,
) -> Column:
    """Combine ``initial`` with the aggregates of all preceding blocks. Collects one value per block to the driver."""
    if len(blocks.inputFiles()) == 1:
        return F.lit(initial).cast("bigint")
    block_totals = dict(blocks.groupBy(BLOCK).agg(block_agg).collect())
    block_ids = range(max(block_totals, default=0))
    prefixes = accumulate(
        (block_totals.get(block_id) for block_id in block_ids),
        lambda acc, value: acc if value is None else combine(acc, value),
        initial=initial,
    )
    return F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in prefixes)})"), F.col(BLOCK)
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, independent of partitioning."""
    blocks = sort_into_blocks(df, order_by, index=output_column)
    block_offset = _compute_block_prefix(blocks, F.count("*"), operator.add, start)
    return blocks.withColumn(output_column, F.col(output_column) + block_offset).drop(
        BLOCK
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Add the sum of the integer ``value`` over all preceding rows (0 for the first row)."""
    blocks = sort_into_blocks(df, order_by)
    local_sum = F.coalesce(
        F.sum(value).over(_preceding_rows_window([BLOCK], order_by)), F.lit(0)
    )
    return blocks.withColumn(
        output_column,
        local_sum + _compute_block_prefix(blocks, F.sum(value), operator.add, 0),
    ).drop(BLOCK)


def with_exclusive_prefix_max(
    df: DataFrame, order_by: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Add the maximum of the integer ``value`` over all preceding rows (null for the first row)."""
    blocks = sort_into_blocks(df, order_by)
    local_max = F.max(value).over(_preceding_rows_window([BLOCK], order_by))
    prefix_max = F.nullif(
        _compute_block_prefix(blocks, F.max(value), max, _MIN_BIGINT),
        F.lit(_MIN_BIGINT),
    )
    return blocks.withColumn(output_column, F.greatest(local_max, prefix_max)).drop(
        BLOCK
    )


def with_running_aggregate(
    blocks: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value: Column,
    output_column: str,
    backwards: bool = False,
) -> DataFrame:
    """Add a running aggregate of ``value`` per ``key``, excluding the current row.

    Equivalent to a window partitioned by ``key``, but no task holds more than one block of any key.

    Args:
        blocks: The output of ``sort_into_blocks(df, [key, *order_by])``.
        agg_func: ``F.sum``, ``F.min`` or ``F.max``.
        backwards: Aggregate over the following rows instead of the preceding ones.
    """
    direction = F.desc if backwards else F.asc
    data_rows = blocks.withColumns({output_column: value, "_is_row": F.lit(True)})
    seed_rows = (
        data_rows.groupBy(key, BLOCK)
        .agg(agg_func(output_column).alias(output_column))
        .withColumn(
            output_column,
            agg_func(output_column).over(
                _preceding_rows_window([key], [direction(BLOCK)])
            ),
        )
        .filter(F.isnotnull(output_column))
        .withColumn("_is_row", F.lit(False))
    )
    block_window = _preceding_rows_window(
        [key, BLOCK], ["_is_row", *map(direction, order_by)]
    )
    aggregated = union_all([data_rows, seed_rows]).withColumn(
        output_column, agg_func(output_column).over(block_window)
    )
    return aggregated.filter("_is_row").drop("_is_row")
