"""Find minimal approximate keys: the smallest column sets that are nearly unique.

An exact distinct count of every column set would shuffle the table once per set. However, a superset
of a key is a key and a subset of a non-key is not, so exact counts are only needed along the boundary
between the two. Estimates only locate that boundary; if one is wrong, the boundary moves and more
sets are counted. Column sets are represented as bitmasks, with the first column in the lowest bit.

A set can also be ruled out once a sample of its value combinations has more duplicates than a key
allows in total. Sets far from the boundary are therefore counted on a sample that grows until conclusive.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.frames import create_literal_df
from tablewright.operators.sketches import estimate_frequent_values
from tablewright.profiling.cells import normalize_cells
from tablewright.runtime import materialize, estimate_partitions

# With this many hashes per set, estimates near the boundary are accurate to about 1%.
_HASHES_PER_SET = 1 << 14
# The initial sample of a non-key should contain this multiple of the duplicates needed to rule it out.
_REPEAT_MARGIN = 2
_SHARE_STEPS = 1 << 16
# A column with this many distinct values distributes records evenly enough across partitions.
_HIGH_CARDINALITY = 256
# Memory needed to count one set, as a fraction of the memory needed to sort the records.
_GROWTH_PER_SET = 0.25
# A partition key value is hot when its records would fill this many tasks.
_HOT_PART_TASKS = 3
_MAX_HOT_PARTS = 1_000


def find_minimal_keys(
    rows: DataFrame, min_percent: int = 98, max_columns: int = 12
) -> DataFrame:
    """Find the minimal column sets whose cardinality is at least ``min_percent`` of the distinct record count.

    Each column doubles the search space, so a table wider than ``max_columns`` raises ``ValueError``.
    """
    columns = rows.columns
    if len(columns) > max_columns:
        raise ValueError(
            f"every column doubles the search; choose at most {max_columns}, or raise max_columns"
        )
    records = materialize(normalize_cells(rows).distinct())
    record_count = records.count()
    min_distinct = -(-record_count * min_percent // 100)
    keys = (
        verify_keys(
            records, _estimate_cardinalities(records, record_count), min_distinct
        )
        if record_count
        else {}
    )
    return create_literal_df(
        rows.sparkSession,
        [
            (",".join(_names(key, columns)), key.bit_count(), count, record_count)
            for key, count in keys.items()
        ],
        {
            "key_columns": "string",
            "key_size": "int",
            "distinct_count": "bigint",
            "record_count": "bigint",
        },
    )


def verify_keys(
    records: DataFrame, estimates: Mapping[int, float], needed: int
) -> dict[int, int]:
    """Return exact counts for the minimal sets with at least ``needed`` distinct values, even given bad estimates."""
    all_masks = range(1, 1 << len(records.columns))
    record_count = records.count()
    target_duplicates = _REPEAT_MARGIN * max(record_count - needed + 1, 1)
    duplicates = {mask: record_count - estimates.get(mask, 0) for mask in all_masks}
    fractions = {
        mask: target_duplicates / count
        for mask, count in duplicates.items()
        if count > target_duplicates
    }
    counts: dict[int, int] = {}
    while True:
        rejected = [mask for mask, count in counts.items() if count < needed]
        candidates = [
            mask for mask in all_masks if not _is_subset_of_any(mask, rejected)
        ]
        keys, non_keys = [], []
        for mask in candidates:
            if (
                mask in counts or estimates.get(mask, 0) >= needed
            ) and not _is_superset_of_any(mask, keys):
                keys.append(mask)
        for mask in reversed(candidates):
            if not _is_superset_of_any(mask, keys) and not _is_subset_of_any(
                mask, non_keys
            ):
                non_keys.append(mask)
        unverified = [mask for mask in keys + non_keys if mask not in counts]
        if not unverified:
            return {key: counts[key] for key in keys}
        for family in _group_by_shared_column(
            [mask for mask in unverified if mask not in fractions], estimates
        ):
            counts |= dict.fromkeys(family, 0) | _exact_counts(records, family)
        pending_fractions = {
            mask: fractions[mask] for mask in unverified if mask in fractions
        }
        for mask, upper_bound in _compute_upper_bounds(
            records, record_count, pending_fractions
        ).items():
            if upper_bound < needed or fractions[mask] == 1:
                counts[mask] = upper_bound
            else:
                fractions[mask] = min(1.0, 4 * fractions[mask])


def _is_superset_of_any(mask: int, others: Collection[int]) -> bool:
    return any(mask & other == other for other in others)


def _is_subset_of_any(mask: int, others: Collection[int]) -> bool:
    return any(mask & other == mask for other in others)


def _names(mask: int, columns: Sequence[str]) -> list[str]:
    return [column for bit, column in enumerate(columns) if mask >> bit & 1]


def _estimate_cardinalities(records: DataFrame, record_count: int) -> dict[int, float]:
    """Estimate the cardinality of every column set in one scan by scaling up one hash bucket's distinct count."""
    columns = records.columns
    num_buckets = 1 << (record_count // (2 * _HASHES_PER_SET)).bit_length()
    hashes = records.select(*(F.xxhash64(column).alias(column) for column in columns))
    combined_hash = F.xxhash64(
        *(
            F.col(column) * F.getbit("_set", F.lit(bit))
            for bit, column in enumerate(columns)
        )
    )
    sample = (
        hashes.withColumn(
            "_set", F.explode(F.sequence(F.lit(1), F.lit((1 << len(columns)) - 1)))
        )
        .select("_set", combined_hash.alias("_hash"))
        .filter(F.col("_hash").bitwiseAND(num_buckets - 1) == 0)
    )
    return {
        mask: count * num_buckets
        for mask, count in sample.distinct().groupBy("_set").count().collect()
    }


def _expand_column_sets(
    rows: DataFrame, columns: Sequence[str], column_sets: Collection[int]
) -> DataFrame:
    """Replicate each row once per column set (``_set``), nulling the ``columns`` outside that set."""
    masked_columns = {
        column: F.when(F.getbit("_set", F.lit(bit)) == 1, F.col(column))
        for bit, column in enumerate(columns)
        if column in rows.columns
    }
    return rows.withColumn("_set", F.explode(F.lit(list(column_sets)))).withColumns(
        masked_columns
    )


def _compute_upper_bounds(
    records: DataFrame, record_count: int, fractions: Mapping[int, float]
) -> dict[int, int]:
    """Bound each set's cardinality by ``record_count`` minus its sampled duplicates. Exact for a fraction of 1."""
    if not fractions:
        return {}
    fraction = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )[F.col("_set")]
    in_sample = (
        F.pmod(F.xxhash64(*records.columns), F.lit(_SHARE_STEPS))
        < fraction * _SHARE_STEPS
    )
    groups = (
        _expand_column_sets(records, records.columns, fractions)
        .filter(in_sample)
        .groupBy("_set", *records.columns)
    )
    duplicates = dict(
        groups.agg((F.count("*") - 1).alias("_repeats"))
        .groupBy("_set")
        .sum("_repeats")
        .collect()
    )
    return {mask: record_count - duplicates.get(mask, 0) for mask in fractions}


def _group_by_shared_column(
    column_sets: Sequence[int], estimates: Mapping[int, float]
) -> Iterator[list[int]]:
    """Greedily group column sets by a shared column, preferring high-cardinality columns."""
    while column_sets:
        columns = [1 << bit for bit in range(max(column_sets).bit_length())]
        groups = {
            column: [mask for mask in column_sets if mask & column]
            for column in columns
        }
        preferred = [
            column
            for column in columns
            if groups[column] and estimates.get(column, 0) >= _HIGH_CARDINALITY
        ]
        family = max((groups[column] for column in preferred or columns), key=len)
        yield family
        column_sets = [mask for mask in column_sets if mask not in family]


def _exact_counts(records: DataFrame, family: Sequence[int]) -> dict[int, int]:
    """Compute exact distinct counts for the column sets in ``family`` with one shuffle on their shared columns.

    Only records with hot partition keys, which would overload a task, are shuffled once per set.
    """
    shared, used = (
        _names(reduce(op, family), records.columns)
        for op in (operator.and_, operator.or_)
    )
    num_partitions = estimate_partitions(records, growth=len(family) * _GROWTH_PER_SET)
    keyed = records.select(F.xxhash64(*shared).alias("_part"), *used)
    top_keys = estimate_frequent_values(
        keyed.select("_part", F.lit(0).alias("all")), ["all"], "_part", _MAX_HOT_PARTS
    )
    hot_keys = [
        key
        for _, key, count, total in top_keys.collect()
        if count * num_partitions > _HOT_PART_TASKS * total
    ]

    def count_distinct(rows: DataFrame) -> Counter[int]:
        return Counter(
            dict(
                _expand_column_sets(rows, records.columns, family)
                .distinct()
                .groupBy("_set")
                .count()
                .collect()
            )
        )

    counts = count_distinct(
        keyed.filter(~F.col("_part").isin(hot_keys)).repartition(
            num_partitions, "_part"
        )
    )
    return (
        counts + count_distinct(keyed.filter(F.col("_part").isin(hot_keys)))
        if hot_keys
        else counts
    )
