"""Operators for versioned records: deduplication, snapshot diffs, change history and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.frames import union_all
from tablewright.operators.ordering import (
    BLOCK,
    with_running_aggregate,
    sort_into_blocks,
)
from tablewright.runtime import materialize


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    selector,
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    record = F.struct(*(column for column in df.columns if column != key))
    deduplicated = df.groupBy(key).agg(
        selector(record, F.struct(*order_by)).alias("_record"), *aggregates
    )
    return deduplicated.select(key, "_record.*", *deduplicated.columns[2:])


def get_last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full last row for each ``key``, plus any ``aggregates`` over all rows with that key.

    Unlike a ranking window, partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, key, F.max_by, order_by, aggregates)


def get_first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row for each ``key``. See ``get_last_per_key``."""
    return _deduplicate_by_key(df, key, F.min_by, order_by, aggregates)


def differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed``, with ``changed_columns`` for changed keys."""
    columns = before.drop(key).columns
    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",",
        *(F.when(~old[column].eqNullSafe(new[column]), column) for column in columns),
    )
    return (
        before.select(key, F.struct(*columns).alias("old"))
        .join(after.select(key, F.struct(*columns).alias("new")), key, "full")
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed"),
        )
        .select(
            key,
            "change",
            F.when(F.col("change") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def build_change_history(
    records: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns``, with ``version_no``, ``valid_from`` and ``valid_to``.

    ``records`` must have one row per key and timestamp. A null timestamp precedes all other records.
    """
    values = F.struct(*tracked_columns)
    blocks = sort_into_blocks(
        records.select(key, time_column, *tracked_columns), [key, time_column]
    )
    with_previous = with_running_aggregate(
        blocks,
        key,
        [time_column],
        F.max,
        F.struct(time_column, values.alias("values")),
        "_previous",
    )
    changes = materialize(
        with_previous.filter(~values.eqNullSafe(F.col("_previous.values"))).drop(
            "_previous"
        )
    )
    numbered = with_running_aggregate(
        changes, key, [time_column], F.sum, F.lit(1).cast("bigint"), "_earlier"
    )
    intervals = with_running_aggregate(
        numbered,
        key,
        [time_column],
        F.min,
        F.col(time_column),
        "valid_to",
        backwards=True,
    )
    version_no = F.zeroifnull("_earlier") + 1
    return intervals.select(
        key,
        version_no.alias("version_no"),
        *tracked_columns,
        F.col(time_column).alias("valid_from"),
        "valid_to",
    )


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    id_columns: Sequence[str],
) -> DataFrame:
    """Join each event to the latest version of its key with ``valid_from`` at or before ``time_column``.

    Events and versions are unioned into one timeline and versions are forward-filled, so the cost
    scales with the sum of their row counts rather than the product, as it would in a range join.
    The version columns are null for an event that precedes every version.
    """
    version_columns = [
        column for column in history.columns if column not in (key, "valid_from")
    ]
    versions = history.select(
        key,
        F.col("valid_from").alias(time_column),
        F.struct("valid_from", *version_columns).alias("_version"),
        F.lit(False).alias("_is_event"),
    )
    order_by = [time_column, "_is_event", *id_columns]
    timeline = sort_into_blocks(
        union_all([events.withColumn("_is_event", F.lit(True)), versions]),
        [key, *order_by],
    )
    filled = with_running_aggregate(
        timeline, key, order_by, F.max, F.col("_version"), "_version"
    ).drop(BLOCK)
    return filled.filter("_is_event").select(
        *events.columns, *(f"_version.{column}" for column in version_columns)
    )
