"""Output storage for Parquet tables with atomic writes.

Overwriting a Parquet folder in place destroys the table if the job fails, and is not possible when
the job also reads that table. Each write therefore goes to a new folder and is committed with a small,
versioned JSON manifest that lists the table's folders and any files in them superseded by a merge.
Uncommitted folders are never read.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import files
from tablewright.operators.frames import count_rows
from tablewright.runtime import write_parquet

FILE = "_file"

Folders = dict[str, list[str]]


@dataclass(frozen=True, eq=False)
class Table:
    """The name and column types of a stored table; ``optional`` columns default to null.

    A table with a ``key`` is range-partitioned on write, so each file covers one key range. A merge
    then rewrites only the files containing changed keys, and inserting new keys rewrites none.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    key: str | None = None

    @classmethod
    def like(cls, name: str, rows: DataFrame) -> Table:
        return cls(name, dict(rows.dtypes))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        missing_optional = set(self.optional) - set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({'NULL' if column in missing_optional else f'`{column}`'} AS {dtype}) AS `{column}`"
                for column, dtype in self.columns.items()
            )
        )


class Journal:
    """A commit log of versioned JSON entries in a folder. The highest version is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _last_number(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so the log need not be listed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"

    def latest(self) -> dict:
        version = self._last_number()
        return (
            json.loads(files.read_text(self._spark, self._path(version)))
            if version
            else {}
        )

    def add(self, entry: Mapping) -> None:
        files.write_text(
            self._spark, self._path(self._last_number() + 1), json.dumps(entry)
        )


class Warehouse:
    """The tables under ``root``. Each table supports one writer at a time, and files are never deleted.

    If the tables will never be merge targets, disable ``in_key_order`` to save a shuffle per write.
    """

    def __init__(self, spark: SparkSession, root: str, in_key_order: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self._in_key_order = in_key_order

    def exists(self, name: str) -> bool:
        return bool(self._state(name))

    def labels(self, name: str) -> dict:
        """Return a table's commit metadata, with the latest value for each label."""
        return self._state(name).get("labels", {})

    def read(self, name: str, file_paths: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally limited to ``file_paths``. Later writes do not affect the result."""
        manifest = self._state(name)
        if not manifest:
            raise FileNotFoundError(f"{self.root} has no table {name}")
        paths = (
            f"{self.root}/{name}/{path}"
            for path in (manifest["folders"] if file_paths is None else file_paths)
        )
        df = self.spark.read.schema(manifest["schema"]).parquet(*paths)
        superseded = ", ".join(
            f"'{file}'" for names in manifest["folders"].values() for file in names
        )
        return (
            df.filter(f"_metadata.file_name NOT IN ({superseded})")
            if superseded and file_paths is None
            else df
        )

    def read_near(self, table: Table, keys: DataFrame | Column) -> DataFrame:
        """Read the rows within the range of ``keys``, or matching an ``in_key_range`` predicate.

        Adds each row's source file as the ``FILE`` column. Files outside the range are skipped.
        """
        df = self.read(table.name).withColumn(
            FILE, F.substring_index("_metadata.file_path", "/", -2)
        )
        return df.filter(
            keys if isinstance(keys, Column) else in_key_range(table, keys)
        )

    def files_holding(self, table: Table, keys: DataFrame) -> set[str]:
        """Return the paths of the files that contain any of ``keys``."""
        stored_keys = self.read_near(table, keys).select(table.key, FILE).distinct()
        return collect_file_paths(
            stored_keys.join(keys.select(table.key).distinct(), table.key, "left_semi")
        )

    def row_counts(self, names: Collection[str]) -> DataFrame:
        """Return the ``row_count`` for each ``table_name``, computed from its data files."""
        return count_rows({name: self.read(name).select() for name in names})

    def create_if_absent(self, table: Table) -> None:
        """Create an empty table if it does not exist, so it can be read before the first load."""
        if not self.exists(table.name):
            self.commit(table, {}, {})

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with the data and schema of ``rows``, and read it back."""
        self.replace(Table.like(name, rows), rows)
        return self.read(name)

    def replace(
        self, table: Table, rows: DataFrame, kept: DataFrame | None = None, **labels
    ) -> None:
        """Overwrite a table. Existing rows passed as ``kept`` are copied over without a shuffle."""
        self.commit(table, self._write(table, rows, kept), labels)

    def append(self, table: Table, rows: DataFrame, **labels) -> None:
        """Append rows to a table, creating it if needed."""
        self.commit(
            table, self._folders_to_extend(table) | self._write(table, rows), labels
        )

    def replace_files(
        self,
        table: Table,
        file_paths: Collection[str],
        rows: DataFrame,
        kept: DataFrame | None = None,
        **labels,
    ) -> None:
        """Replace the contents of ``file_paths`` with ``rows``, without reading the table's other files.

        Existing rows passed as ``kept`` are copied without a shuffle, so key ranges may overlap until ``compact``.
        """
        folders = self._folders_to_extend(table)
        for folder, name in (path.split("/") for path in file_paths):
            folders[folder].append(name)
        for folder in {path.split("/")[0] for path in file_paths}:
            file_names = files.list_names(
                self.spark, f"{self.root}/{table.name}/{folder}"
            )
            if len(folders[folder]) == sum(
                name.endswith(".parquet") for name in file_names
            ):
                del folders[folder]
        self.commit(table, folders | self._write(table, rows, kept), labels)

    def compact(self, table: Table) -> None:
        """Rewrite a table fragmented by appends and merges into a single folder."""
        self._require_same_columns(table)
        self.replace(table, self.read(table.name))

    def commit(self, table: Table, folders: Folders, labels: dict) -> None:
        """Commit fully written ``folders`` as the table's current snapshot. This is the last step of every write."""
        manifest = {
            "schema": table.schema,
            "folders": folders,
            "labels": self.labels(table.name) | labels,
        }
        self._journal(table.name).add(manifest)

    def withdraw(self, name: str) -> None:
        """Soft-delete a table so that it is treated as never written."""
        if self.exists(name):
            self._journal(name).add({})

    def unused_folders(self, name: str) -> list[str]:
        """List superseded and orphaned folders, which the storage owner can delete while no job is running."""
        active_folders = self._state(name).get("folders", {})
        listing = files.list_names(self.spark, f"{self.root}/{name}")
        return [
            f"{self.root}/{name}/{folder}"
            for folder in listing
            if folder.startswith("rows-") and folder not in active_folders
        ]

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/{name}/_journal")

    def _state(self, name: str) -> dict:
        return self._journal(name).latest()

    def _require_same_columns(self, table: Table) -> None:
        manifest = self._state(table.name)
        if manifest and manifest["schema"] != table.schema:
            raise ValueError(
                f"{table.name} is stored as ({manifest['schema']}), not as ({table.schema})"
            )

    def _folders_to_extend(self, table: Table) -> Folders:
        self._require_same_columns(table)
        return self._state(table.name).get("folders", {})

    def _write(
        self, table: Table, rows: DataFrame, kept: DataFrame | None = None
    ) -> Folders:
        folder = f"rows-{uuid.uuid4().hex}"
        rows = table.conform(rows)
        if table.key and self._in_key_order:
            # Salt with a row hash so that a hot key can be spread across several tasks.
            rows = rows.repartitionByRange(table.key, F.xxhash64(*table.columns))
        if kept is not None:
            rows = rows.union(table.conform(kept))
        write_parquet(rows, f"{self.root}/{table.name}/{folder}")
        return {folder: []}


def in_key_range(table: Table, keys: DataFrame) -> Column:
    """Build a predicate for rows with a key between the min and max of ``keys``; null if either side has no key."""
    min_key, max_key = keys.agg(F.min(table.key), F.max(table.key)).first()
    return F.col(table.key).between(F.lit(min_key), F.lit(max_key))


def collect_file_paths(df: DataFrame) -> set[str]:
    """Collect the distinct source file paths of rows returned by ``read_near``."""
    return {row[0] for row in df.select(FILE).dropna().distinct().collect()}
