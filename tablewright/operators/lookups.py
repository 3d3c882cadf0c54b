"""Lookup tables: extract repeated names from a denormalized table and replace them with surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import match_key, trim_text
from tablewright.operators.joins import join_lookups
from tablewright.operators.ordering import number_rows


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table`` built from one source ``column``, with columns ``<stem>_id`` and ``<stem>_name``."""

    table: str
    column: str
    stem: str
    case_sensitive: bool = False

    @property
    def id(self) -> str:
        return f"{self.stem}_id"

    @property
    def name(self) -> str:
        return f"{self.stem}_name"

    def key_of(self, text: Column | str) -> Column:
        """Return the normalized key that this lookup uses to match names."""
        return match_key(text, self.case_sensitive)

    def names(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate the non-null values by match key, keeping the trimmed spelling that sorts first."""
        spellings = (
            source_df.filter(F.isnotnull(self.column))
            .select(trim_text(self.column).alias(self.name))
            .distinct()
        )
        return (
            spellings.groupBy(self.key_of(self.name))
            .agg(F.min(self.name).alias(self.name))
            .select(self.name)
        )

    def extract(self, source_df: DataFrame) -> DataFrame:
        """Build the lookup table. Ids are assigned in name order, so they are deterministic."""
        return number_rows(self.names(source_df), [self.name], self.id).select(
            self.id, self.name
        )

    def additions(self, lookup_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the names in ``source_df`` missing from ``lookup_df``, with ids starting after its maximum id."""
        existing_keys = lookup_df.select(self.key_of(self.name).alias("_known"))
        new_names = self.names(source_df).join(
            existing_keys, self.key_of(self.name) == F.col("_known"), "left_anti"
        )
        return number_rows(
            new_names, [self.name], self.id, get_next_id(lookup_df, self.id)
        ).select(self.id, self.name)


def get_next_id(df: DataFrame, column: str) -> int:
    """Return the maximum id in ``column`` plus one, or 1 for an empty table."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1


def resolve(
    source_df: DataFrame,
    lookup_tables: Mapping[Lookup, DataFrame],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Replace each lookup's source column with its lookup table's columns. An ``inner`` join drops unmatched rows."""
    join_keys = {lookup: f"_{lookup.stem}_key" for lookup in lookup_tables}
    keyed_df = source_df.withColumns(
        {key: lookup.key_of(lookup.column) for lookup, key in join_keys.items()}
    )
    keyed_df = keyed_df.drop(*(lookup.column for lookup in lookup_tables))
    tables_by_key = {
        key: lookup_tables[lookup].withColumn(key, lookup.key_of(lookup.name))
        for lookup, key in join_keys.items()
    }
    return join_lookups(keyed_df, tables_by_key, how, spread_by=spread_by).drop(
        *join_keys.values()
    )


def assign_surrogate_keys(
    source_df: DataFrame, column: str, position_column: str, id_column: str
) -> DataFrame:
    """Assign ids to the distinct values of ``column`` (as ``name_key``), ordered by minimum ``position_column``.

    Existing ids stay stable when rows with higher positions are appended.
    """
    first_positions = (
        source_df.filter(F.isnotnull(column))
        .groupBy(match_key(column).alias("name_key"))
        .agg(F.min(position_column).alias("_first"))
    )
    return number_rows(first_positions, ["_first"], id_column).select(
        id_column, "name_key"
    )
