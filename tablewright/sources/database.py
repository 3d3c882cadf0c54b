"""Publish tables atomically to an existing relational database over JDBC.

Spark commits each partition separately and retries tasks after executor loss, so writing directly
to a live table can leave partial or duplicate data. Instead, executors load new and changed rows
into staging tables, the row counts are verified, and a single database transaction applies the
changes to the target tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.runtime import run_concurrently, materialize, scratch_scope

_SETTINGS = "spark.tablewright.database"
URL_SETTING = f"{_SETTINGS}.url"

_FILL_ATTEMPTS = 3
# String keys need a type the database can compare; Spark's default mapping may be a CLOB.
KEY_TEXT_LENGTH = 2_000
KEY_TEXT_TYPE = f"VARCHAR({KEY_TEXT_LENGTH})"


class KeyConflictError(ValueError):
    """Raised when the database already has different rows with the keys being published."""


@dataclass(frozen=True)
class Publication:
    """The ``rows`` to publish to an existing ``table``.

    Attributes:
        updatable: Whether to upsert on ``key``. If false, a different row with the same key is a
            conflict, which suits surrogate keys that have no business meaning.
        empty_first: Whether to delete all existing rows before loading.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    updatable: bool = False
    empty_first: bool = False


@dataclass(frozen=True)
class _Changes:
    """A publication's pending inserts and updates, distinguished by the ``is_new`` column."""

    publication: Publication
    rows: DataFrame
    inserted: int
    updated: int


@dataclass(frozen=True)
class Database:
    """A JDBC target. The URL and properties may contain credentials, so they are excluded from ``repr``.

    Attributes:
        connections: Maximum number of concurrent connections for reading or writing one table.
        identity_tables: Tables that require ``SET IDENTITY_INSERT`` to insert explicit keys.
        names: Maps a ``table`` or ``table.column`` to its case-sensitive name in the database, or to
            ``None`` if the column does not exist there. Unmapped names are the same on both sides.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    identity_tables: Sequence[str] = ()
    names: Mapping[str, str | None] = field(default_factory=dict)

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Build a target from the ``spark.tablewright.database.*`` settings, or return ``None`` if ``url`` is unset.

        The optional settings are ``connections``, ``identityTables`` (comma-separated) and ``names`` (JSON).
        """

        def get_conf(name: str, default: str) -> str:
            return spark.conf.get(f"{_SETTINGS}.{name}", default)

        if not (url := get_conf("url", "")):
            return None
        identity_tables = get_conf("identityTables", "").replace(",", " ").split()
        connections = int(get_conf("connections", str(cls.connections)))
        names = json.loads(get_conf("names", "{}"))
        return cls(
            spark,
            url,
            connections=connections,
            identity_tables=identity_tables,
            names=names,
        )

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.execute(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def read(self, table: str, **partitioning) -> DataFrame:
        """Read a table or a parenthesized, aliased subquery."""
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, properties=properties, **partitioning
        )

    def count(self, table: str) -> int:
        return int(
            self.read(f"(SELECT COUNT(*) AS total FROM {table}) counted").first()[0]
        )

    def name_of(self, table: str, column: str | None = None) -> str | None:
        """Return the quoted database identifier for a table or one of its columns."""
        _, fold_case = self._conventions
        if column is None:
            return ".".join(
                map(self._quoted, self.names.get(table, fold_case(table)).split("."))
            )
        name = self.names.get(f"{table}.{column}", fold_case(column))
        return name and self._quoted(name)

    def publish(
        self, publications: Sequence[Publication]
    ) -> dict[str, tuple[int, int]]:
        """Publish the tables in the given order and return the inserted and updated row counts for each.

        Raises:
            KeyConflictError: If keys conflict. Raised before any write, with the conflict count per table.
        """
        with scratch_scope(), ExitStack() as cleanup:
            diffs = run_concurrently(
                self.spark,
                [partial(self._compare, publication) for publication in publications],
            )
            conflicting = (
                changes
                for changes in diffs
                if changes.updated and not changes.publication.updatable
            )
            if conflicts := [
                f"{changes.updated} in {changes.publication.table}"
                for changes in conflicting
            ]:
                raise KeyConflictError(
                    f"the database holds other rows under the same keys: {', '.join(conflicts)}"
                )
            run_id = uuid.uuid4().hex[:8]
            staging_tables = {
                f"{changes.publication.table}_{run_id}": changes for changes in diffs
            }
            for name, changes in staging_tables.items():
                self._write(
                    changes.publication, changes.rows.limit(0), name, "errorifexists"
                )
                cleanup.callback(self.execute, f"DROP TABLE {name}")
            run_concurrently(
                self.spark,
                [
                    partial(self._fill, name, changes)
                    for name, changes in staging_tables.items()
                ],
            )
            self.execute(*self._moves(staging_tables))
        return {
            changes.publication.table: (changes.inserted, changes.updated)
            for changes in diffs
        }

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @cached_property
    def _conventions(self) -> tuple[str, Callable[[str], str]]:
        """The database's identifier quote string and its case-folding function for unquoted identifiers."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            fold_case = str.upper if metadata.storesUpperCaseIdentifiers() else str
            return metadata.getIdentifierQuoteString(), fold_case

    def _quoted(self, name: str) -> str:
        quote, _ = self._conventions
        return quote + name.replace(quote, quote * 2) + quote

    def _compare(self, publication: Publication) -> _Changes:
        table = publication.table
        key_cols = list(publication.key)
        df = publication.rows.select(
            [
                column
                for column in publication.rows.columns
                if self.name_of(table, column)
            ]
        )
        if publication.empty_first or not self.count(self.name_of(table)):
            return _Changes(
                publication, df.withColumn("is_new", F.lit(1)), df.count(), 0
            )
        target_df = self._stored(publication, df).select(
            *key_cols, F.struct(*df.columns).alias("stored")
        )
        diff_df = df.join(target_df, key_cols, "left").filter(
            ~F.struct(*df.columns).eqNullSafe(F.col("stored"))
        )
        changes_df = materialize(
            diff_df.select(*df.columns, F.isnull("stored").cast("int").alias("is_new"))
        )
        inserted, updated = changes_df.selectExpr(
            "count_if(is_new = 1)", "count_if(is_new = 0)"
        ).first()
        return _Changes(publication, changes_df, inserted, updated)

    def _stored(self, publication: Publication, source_df: DataFrame) -> DataFrame:
        """Read the target table with the schema of ``source_df``, in parallel if the leading key is an integer."""
        table, key = publication.table, publication.key[0]
        columns = ", ".join(
            f"{self.name_of(table, column)} AS {self._quoted(column)}"
            for column in source_df.columns
        )
        min_key, max_key = source_df.agg(F.min(key), F.max(key)).first()
        partitioning = {
            "column": key,
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": self.connections,
        }
        query = f"(SELECT {columns} FROM {self.name_of(table)}) stored"
        target_df = (
            self.read(query, **partitioning)
            if isinstance(min_key, int)
            else self.read(query)
        )
        return target_df.select(
            [F.col(column).cast(dtype) for column, dtype in source_df.dtypes]
        )

    def _write(
        self, publication: Publication, df: DataFrame, table: str, mode: str
    ) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        string_keys = [
            column
            for column, dtype in df.dtypes
            if column in publication.key and dtype == "string"
        ]
        if string_keys:
            options["createTableColumnTypes"] = ", ".join(
                f"{column} {KEY_TEXT_TYPE}" for column in string_keys
            )
        df.write.jdbc(self.url, table, mode, options)

    def _fill(self, staging_table: str, changes: _Changes) -> None:
        expected_count = changes.inserted + changes.updated
        for _ in range(_FILL_ATTEMPTS):
            self._write(changes.publication, changes.rows, staging_table, "append")
            if self.count(staging_table) == expected_count:
                return
            self.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"could not hand the database exactly {expected_count} rows for {changes.publication.table}"
        )

    def _moves(self, staging_tables: Mapping[str, _Changes]) -> Iterator[str]:
        for changes in reversed(staging_tables.values()):
            if changes.publication.empty_first:
                yield f"DELETE FROM {self.name_of(changes.publication.table)}"
        for name, changes in staging_tables.items():
            yield from self._statements(name, changes)

    def _statements(self, staging_table: str, changes: _Changes) -> Iterator[str]:
        table = changes.publication.table
        key_cols = changes.publication.key
        target = self.name_of(table)
        columns = changes.rows.drop("is_new").columns
        target_cols = {col: self.name_of(table, col) for col in columns}
        source_cols = {col: f"held.{self._quoted(col)}" for col in columns}
        if changes.updated:
            merge_condition = " AND ".join(
                f"stored.{target_cols[col]} = {source_cols[col]}" for col in key_cols
            )
            set_clause = ", ".join(
                f"{target_cols[col]} = {source_cols[col]}"
                for col in columns
                if col not in key_cols
            )
            terminator = ";" if self.url.startswith("jdbc:sqlserver:") else ""
            merge_clause = f"MERGE INTO {target} stored USING {staging_table} held ON ({merge_condition})"
            yield f"{merge_clause} WHEN MATCHED THEN UPDATE SET {set_clause}{terminator}"
        if changes.inserted:
            query = f"SELECT {', '.join(source_cols.values())} FROM {staging_table} held WHERE held.{self._quoted('is_new')} = 1"
            insert = f"INSERT INTO {target} ({', '.join(target_cols.values())}) {query}"
            set_identity = f"SET IDENTITY_INSERT {target}"
            yield from (
                (f"{set_identity} ON", insert, f"{set_identity} OFF")
                if table in self.identity_tables
                else (insert,)
            )
