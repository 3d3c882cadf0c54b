"""Publish the ten tables as standard catalog tables for consumers that don't use this library."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import files
from tablewright.operators.frames import union_all
from tablewright.plans.model import PUBLIC_COLUMNS
from tablewright.runtime import run_concurrently, write_parquet
from tablewright.sources.warehouse import Warehouse


def publish_tables(warehouse: Warehouse, namespace: str, location: str) -> None:
    """Publish each table as an external table, ``namespace.table``, backed by plain Parquet files.

    Each call writes a snapshot to new directories under ``location`` and updates the table locations
    only after all ten writes complete. Old files are retained for running queries; the storage owner
    is responsible for expiring them.
    """
    spark = warehouse.spark
    location = files.qualify_path(spark, location)
    dataframes = {
        name: warehouse.read(name).select(columns)
        for name, columns in PUBLIC_COLUMNS.items()
    }
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )
    tables = {name: _quote_identifier(f"{namespace}.{name}") for name in dataframes}
    existing = [
        name for name, table in tables.items() if spark.catalog.tableExists(table)
    ]
    for name in existing:
        is_external = spark.catalog.getTable(tables[name]).tableType == "EXTERNAL"
        if (
            not is_external
            or spark.table(tables[name]).dtypes != dataframes[name].dtypes
        ):
            raise ValueError(f"{namespace}.{name} exists, and is not a published table")

    snapshot_path = f"{location}/edition-{uuid.uuid4().hex}"
    run_concurrently(
        spark,
        [
            partial(write_parquet, df, f"{snapshot_path}/{name}")
            for name, df in dataframes.items()
        ],
    )
    for name, table in tables.items():
        if name in existing:
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_literal(f'{snapshot_path}/{name}')}"
            )
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(
                table, f"{snapshot_path}/{name}", "parquet", dataframes[name].schema
            )


def describe_published_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the position, data type, table row count and non-null count of each published column."""

    def profile_table(name: str) -> DataFrame:
        df = spark.table(_quote_identifier(f"{namespace}.{name}"))
        column_stats = (
            F.struct(
                *map(F.lit, (name, column, position, data_type)),
                F.count("*"),
                F.count(column),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    stats = union_all(map(profile_table, PUBLIC_COLUMNS))
    return stats.toDF(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "value_count",
    )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
