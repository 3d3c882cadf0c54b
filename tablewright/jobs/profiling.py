"""Profile the staging tables to inform the target schema design. Passwords are never profiled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.workspace import Workspace
from tablewright.operators.packed import explode_odd_tokens
from tablewright.plans.model import ORDER_SHEET, PRODUCT_SHEET, SHEETS
from tablewright.profiling import dependencies, estimates, keys, normal_form, statistics
from tablewright.profiling.cells import Cells
from tablewright.sources.staging import Staging


def _read_staged_cells(spark: SparkSession, data_dir: str) -> Cells:
    return Cells.of_sheets(Staging.in_folder(spark, data_dir), SHEETS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged column for nulls, blanks, padding, distinct values and length."""
    return statistics.column_profile(_read_staged_cells(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for every staged column from all of its values."""
    return statistics.column_types(_read_staged_cells(spark, data_dir))


def hidden_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invisible characters that remain after trimming and break name matching."""
    return statistics.hidden_characters(_read_staged_cells(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish lookups from keys in very large exports."""
    return estimates.estimate_column_cardinality(_read_staged_cells(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute string length quantiles per column to size the target's text columns."""
    return estimates.compute_length_quantiles(_read_staged_cells(spark, data_dir))


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot join keys: clients, pickup points and articles that make up 1% or more of the orders."""
    orders = Staging.in_folder(spark, data_dir).rows(ORDER_SHEET)
    join_keys = {
        column: orders.select(column) for column in ("client_name", "pickup_point")
    }
    return estimates.find_hot_keys(
        join_keys | {"article": explode_odd_tokens(orders, "items")}
    )


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between product columns."""
    return dependencies.find_functional_dependencies(
        Staging.in_folder(spark, data_dir).rows(PRODUCT_SHEET).drop("src_row")
    )


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate candidate keys for orders: minimal column sets that are nearly unique."""
    return keys.find_minimal_keys(
        Staging.in_folder(spark, data_dir).rows(ORDER_SHEET).drop("src_row")
    )


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys between the exports."""
    return dependencies.find_foreign_key_candidates(
        _read_staged_cells(spark, data_dir), packed=[(ORDER_SHEET.table, "items")]
    )


def propose_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer entity, lookup and bridge tables from the data alone, populate them and describe the schema."""
    job = Workspace(spark, data_dir)
    column_plans = normal_form.plan_columns(Cells.of_sheets(job.staging, SHEETS))
    tables = {sheet.table: job.staging.rows(sheet) for sheet in SHEETS}
    normal_form.split_tables(tables, "src_row", column_plans, job.warehouse)
    return normal_form.describe_schema("src_row", column_plans, job.warehouse)
