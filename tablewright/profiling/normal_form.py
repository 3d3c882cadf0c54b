"""Infer a normalized schema from flat tables and split the data accordingly.

Inference uses only the values, never the column names:

* a column of packed (item, number) pairs becomes a bridge table;
* a nearly unique column is a candidate key;
* a column whose values mostly occur in another table's string key references that table;
* an integer column ranging from 1 to the row count of a keyless table references its rows by position;
* any other low-cardinality string column becomes a lookup table.

No rows are dropped. Cells that fail type conversion are saved in ``unconverted_cells``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.convert import to_bigint
from tablewright.functions.text import trim_text
from tablewright.operators.frames import create_literal_df, union_all
from tablewright.operators.lookups import Lookup
from tablewright.operators.ordering import number_rows
from tablewright.operators.packed import unpack_pairs
from tablewright.operators.validation import Conversion, RecordRules
from tablewright.plans.flat_tables import normalize_table
from tablewright.profiling.cells import Cells, ColumnName
from tablewright.profiling.dependencies import find_foreign_key_candidates
from tablewright.profiling.estimates import estimate_column_cardinality
from tablewright.profiling.statistics import column_types
from tablewright.runtime import run_concurrently
from tablewright.sources.warehouse import Warehouse

KEY = "candidate_key"
FOREIGN_KEY = "foreign_key"
LOOKUP = "lookup"
PACKED = "packed"
ATTRIBUTE = "attribute"
POSITION = "position"

_MIN_KEY_DISTINCT_SHARE = 0.9
_MAX_LOOKUP_DISTINCT_SHARE = 0.1
_MIN_PACKED_SHARE = 0.8
# Identifiers such as postal codes look numeric but would lose their leading zeros if cast.
_MAX_LEADING_ZERO_SHARE = 0.01
# Nearly all positional references must be in range, and they must reach the first and last 5% of the table.
_MIN_EXISTING_SHARE, _END_SHARE = 0.95, 0.05
_STARTS_WITH_PAIR = r"\A[^,]+, *[0-9]+ *(,|\z)"
_CONVERSION_KINDS = {"integer": "bigint", "decimal": "decimal", "date": "date"}


@dataclass(frozen=True)
class ColumnPlan:
    """Normalization plan for a source column. ``kind`` is its target type and ``parent`` the column it references."""

    table: str
    column: str
    role: str
    kind: str | None = None
    parent: ColumnName | None = None

    @property
    def side_table(self) -> str:
        return f"{self.table}_{self.column}"


def plan_columns(cells: Cells) -> list[ColumnPlan]:
    """Infer the role of every column. Only a few statistics per column are collected to the driver."""
    profiles = _collect_profiles(cells)
    distinct_ratios = {
        name: stats.distinct_estimate / max(stats.value_count, 1)
        for name, stats in profiles.items()
    }
    types = {
        name: (
            None
            if stats.zero_led_share > _MAX_LEADING_ZERO_SHARE
            else _CONVERSION_KINDS.get(stats.suggested_type)
        )
        for name, stats in profiles.items()
    }
    packed = [
        name
        for name in cells.columns
        if profiles[name].packed_share >= _MIN_PACKED_SHARE
    ]
    keys = {
        name
        for name, ratio in distinct_ratios.items()
        if ratio >= _MIN_KEY_DISTINCT_SHARE and name not in packed
    }
    integer_columns = [
        name for name in cells.columns if types[name] == "bigint" and name not in keys
    ]
    keyless_tables = [
        table
        for table in cells.tables
        if all(key_table != table for key_table, _ in keys)
    ]
    # Small integers would match any sequential ID column, so only string keys are matched by value.
    parents = _infer_parents_by_value(
        cells, packed, {key for key in keys if types[key] is None}
    )
    parents |= _infer_parents_by_position(cells, integer_columns, keyless_tables)

    def infer_role(name: ColumnName) -> str:
        if name in packed:
            return PACKED
        if name in keys:
            return KEY
        if name in parents:
            return FOREIGN_KEY
        return (
            LOOKUP
            if types[name] is None
            and 0 < distinct_ratios[name] <= _MAX_LOOKUP_DISTINCT_SHARE
            else ATTRIBUTE
        )

    return [
        ColumnPlan(
            *name,
            infer_role(name),
            types[name],
            None if name in keys else parents.get(name),
        )
        for name in cells.columns
    ]


def _collect_profiles(cells: Cells) -> dict[ColumnName, Row]:
    value = trim_text("value")
    ratios = {
        "packed_share": F.avg(value.rlike(_STARTS_WITH_PAIR).cast("int")),
        "zero_led_share": F.avg(value.rlike(r"\A0[0-9]+\z").cast("int")),
    }
    non_blank = cells.values().filter(value != "")
    pattern_stats = non_blank.groupBy("column_no").agg(
        *(ratio.alias(name) for name, ratio in ratios.items())
    )
    join_keys = ["table_name", "column_name"]
    profiles = cells.report(pattern_stats, ratios).join(
        column_types(cells).drop("value_count"), join_keys
    )
    return {
        (row.table_name, row.column_name): row
        for row in profiles.join(
            estimate_column_cardinality(cells), join_keys
        ).collect()
    }


def _infer_parents_by_value(
    cells: Cells, packed: Collection[ColumnName], keys: Collection[ColumnName]
) -> dict[ColumnName, ColumnName]:
    """Map each column to the key it overlaps most, provided that key contains at least half of its values."""
    candidates = sorted(
        find_foreign_key_candidates(cells, packed).collect(),
        key=lambda row: (row.shared_values, row),
    )
    pairs = (
        ((row.child_table, row.child_column), (row.parent_table, row.parent_column))
        for row in candidates
    )
    return {child: parent for child, parent in pairs if parent in keys}


def _infer_parents_by_position(
    cells: Cells, integer_columns: Sequence[ColumnName], keyless_tables: Sequence[str]
) -> dict[ColumnName, ColumnName]:
    def spans_row_range(name: ColumnName, row_count: int) -> bool:
        position = to_bigint(name[1])
        valid_position = F.when(position.between(1, row_count), position)
        aggregates = (
            F.count(valid_position) / F.count(position),
            F.min(valid_position),
            F.max(valid_position),
        )
        valid_ratio, min_pos, max_pos = cells.tables[name[0]].agg(*aggregates).first()
        return (
            valid_ratio >= _MIN_EXISTING_SHARE
            and max(min_pos - 1, row_count - max_pos) <= row_count * _END_SHARE
        )

    row_counts = {table: cells.tables[table].count() for table in keyless_tables}
    return {
        name: (table, POSITION)
        for table, row_count in row_counts.items()
        for name in integer_columns
        if name[0] != table and spans_row_range(name, row_count)
    }


def split_tables(
    tables: Mapping[str, DataFrame],
    row_id: str,
    plans: Sequence[ColumnPlan],
    warehouse: Warehouse,
) -> None:
    """Write the entity, lookup and bridge tables defined by ``plans``. Columns without a plan are unchanged."""
    writes, malformed_dfs = [], []

    def convert_columns(
        name: str, df: DataFrame, types: Mapping[str, str], *id_columns: str
    ) -> DataFrame:
        rules = RecordRules(
            conversions=tuple(
                Conversion(column, column, kind) for column, kind in types.items()
            )
        )
        if types:
            malformed_dfs.append(
                rules.malformed_cells(df, *id_columns).withColumn(
                    "table_name", F.lit(name)
                )
            )
        return df.withColumns(
            {conversion.target: conversion.value() for conversion in rules.conversions}
        )

    for table, flat_df in tables.items():
        table_plans = [plan for plan in plans if plan.table == table]
        for plan in (plan for plan in table_plans if plan.role == PACKED):
            pairs = unpack_pairs(
                flat_df.select(row_id, plan.column),
                plan.column,
                "item",
                "quantity",
                width=None,
            )
            bridge_df = convert_columns(
                plan.side_table, pairs, {"quantity": "bigint"}, row_id, "pair_no"
            )
            writes.append(partial(warehouse.save, plan.side_table, bridge_df))
            flat_df = flat_df.drop(plan.column)
        if any(plan.parent == (table, POSITION) for plan in plans):
            flat_df = number_rows(flat_df, [row_id], POSITION)
        types = {
            plan.column: plan.kind
            for plan in table_plans
            if plan.kind and plan.role != PACKED
        }
        typed_df = convert_columns(table, flat_df, types, row_id)
        lookups = [
            Lookup(plan.side_table, plan.column, plan.column)
            for plan in table_plans
            if plan.role == LOOKUP
        ]
        writes.append(
            partial(
                normalize_table,
                typed_df,
                table,
                row_id,
                lookups,
                warehouse,
                keep_nulls=True,
            )
        )
    if malformed_dfs:
        writes.append(
            partial(warehouse.save, "unconverted_cells", union_all(malformed_dfs))
        )
    run_concurrently(warehouse.spark, writes)


def _proposed_columns(row_id: str, plans: Sequence[ColumnPlan]) -> Iterator[tuple]:
    """Yield (table, table kind, column, role, parent) for the columns that the proposed tables may have."""
    for table in dict.fromkeys(plan.table for plan in plans):
        yield table, "entity", row_id, "primary_key", None
        yield table, "entity", POSITION, KEY, None
    for plan in plans:
        side_table = plan.side_table
        parent = plan.parent and ".".join(plan.parent)
        if plan.role == PACKED:
            yield side_table, "bridge", row_id, "primary_key", f"{plan.table}.{row_id}"
            yield side_table, "bridge", "pair_no", "primary_key", None
            yield side_table, "bridge", "item", (
                FOREIGN_KEY if parent else ATTRIBUTE
            ), parent
        elif plan.role == LOOKUP:
            yield plan.table, "entity", f"{plan.column}_id", FOREIGN_KEY, f"{side_table}.{plan.column}_id"
            yield side_table, "lookup", f"{plan.column}_id", "primary_key", None
            yield side_table, "lookup", f"{plan.column}_name", KEY, None
        else:
            yield plan.table, "entity", plan.column, plan.role, parent


def describe_schema(
    row_id: str, plans: Sequence[ColumnPlan], warehouse: Warehouse
) -> DataFrame:
    """Return one row per column of the tables written by ``split_tables``, with each table's row count."""
    proposed = list(_proposed_columns(row_id, plans))
    table_kinds = {table: kind for table, kind, *_ in proposed}
    roles = {
        (table, column): (role, parent) for table, _, column, role, parent in proposed
    }
    columns = [
        (table, kind, column, data_type, *roles.get((table, column), (ATTRIBUTE, None)))
        for table, kind in table_kinds.items()
        for column, data_type in warehouse.read(table).dtypes
    ]
    field_names = (
        "table_name",
        "table_kind",
        "column_name",
        "data_type",
        "column_role",
        "refers_to",
    )
    schema_df = create_literal_df(
        warehouse.spark, columns, dict.fromkeys(field_names, "string")
    )
    return schema_df.join(warehouse.row_counts(table_kinds), "table_name")
