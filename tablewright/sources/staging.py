"""Read staged exports and feeds and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.sheets import Sheet


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class Staging:
    """The string-typed input tables of a migration, loaded by name with ``read_table``.

    Use ``Staging(spark.table)`` for catalog tables and ``Staging(warehouse.read)`` for imported tables.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Staging:
        """Create a ``Staging`` for tables stored as ``<folder>/<name>.parquet``."""
        return cls(lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    def rows(self, sheet: Sheet) -> DataFrame:
        """Read a sheet's main export."""
        return self._open(sheet.table, sheet.staged_types)

    def with_rows(self, sheet: Sheet, df: DataFrame) -> Staging:
        """Return a copy that uses ``df`` as the main export of ``sheet``."""
        return Staging(lambda name: df if name == sheet.table else self._read(name))

    def check(self, sheets: Iterable[Sheet]) -> None:
        """Validate the schema of each main export, to fail fast before anything is written."""
        for sheet in sheets:
            self.rows(sheet)

    def feed(self, sheet: Sheet) -> DataFrame:
        """Read a sheet's incremental feed. Rows with the same ``feed_id`` are redelivered duplicates."""
        return self._open(sheet.feed, sheet.feed_types)

    def _open(self, table: str, expected_types: Mapping[str, str]) -> DataFrame:
        """Open a table once and reuse its DataFrame, so all loads in a run see the same files."""
        if table not in self._opened:
            self._opened.setdefault(table, self._checked(table, expected_types))
        return self._opened[table]

    def _checked(self, table: str, expected_types: Mapping[str, str]) -> DataFrame:
        df = self._read(table)
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in expected_types.items()
            if actual_types.get(column) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
        return df.select(*expected_types)
