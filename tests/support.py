"""Helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.warehouse import Warehouse

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_counter(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def collect_dict(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict mapping each key to its value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key_column, *value_columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


class Outage(Exception):
    """A simulated failure injected by a test."""


class FailingWarehouse(Warehouse):
    """Warehouse that raises ``Outage`` before committing a write to ``table``, or after it if ``after`` is set."""

    def __init__(self, warehouse: Warehouse, table: str, after: bool = False):
        super().__init__(warehouse.spark, warehouse.root)
        self._table, self._after = table, after

    def commit(self, table, folders, labels) -> None:
        should_fail = table.name == self._table and folders
        if self._after or not should_fail:
            super().commit(table, folders, labels)
        if should_fail:
            raise Outage(table.name)
