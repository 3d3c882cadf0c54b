"""Extract lookup tables from any flat table, given only column names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablewright.operators.lookups import Lookup, resolve
from tablewright.runtime import run_concurrently
from tablewright.sources.warehouse import Warehouse


def normalize_table(
    flat: DataFrame,
    name: str,
    row_id: str,
    lookups: Sequence[Lookup],
    warehouse: Warehouse,
    keep_nulls: bool = False,
) -> DataFrame:
    """Save each lookup table, then save ``flat`` as ``name`` with its lookup columns replaced by foreign keys.

    Rows with a null in any lookup column are dropped unless ``keep_nulls`` is set.
    """

    def save_lookup(lookup: Lookup) -> DataFrame:
        return warehouse.save(lookup.table, lookup.extract(flat))

    lookup_tables = dict(
        zip(
            lookups,
            run_concurrently(
                warehouse.spark, [partial(save_lookup, lookup) for lookup in lookups]
            ),
        )
    )
    resolved = resolve(
        flat, lookup_tables, "left" if keep_nulls else "inner", spread_by=[row_id]
    )
    return warehouse.save(name, resolved.drop(*(lookup.name for lookup in lookups)))
