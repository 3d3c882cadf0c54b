"""CSV jobs: import and audit delivered files, and export orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.workspace import Workspace
from tablewright.plans.extracts import flat_orders
from tablewright.plans.model import (
    ORDER_SHEET,
    POINT_SHEET,
    PRODUCT_SHEET,
    SHEETS,
    USER_SHEET,
)
from tablewright.runtime import scratch_dir
from tablewright.sources import line_archive
from tablewright.sources.csv_export import read_sheet, write_sheet
from tablewright.sources.csv_import import import_sheet
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging


def _import_sheet(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    job = Workspace(spark, data_dir)
    import_sheet(job.restored_files(sheet), sheet, job.warehouse)
    return Staging(job.warehouse.read).rows(sheet)


def import_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pickup point files, keeping ragged rows to preserve row positions."""
    return _import_sheet(spark, data_dir, POINT_SHEET)


def import_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the user files as text, in source order."""
    return _import_sheet(spark, data_dir, USER_SHEET)


def import_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product files, including quoted free-text fields, in source order."""
    return _import_sheet(spark, data_dir, PRODUCT_SHEET)


def import_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order files, including delimited item lists, in source order."""
    return _import_sheet(spark, data_dir, ORDER_SHEET)


def import_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of each delivered file to validate the import."""
    return line_archive.audit_files(Workspace(spark, data_dir).archive(), SHEETS)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each delivered file's headers and map them to staging columns."""
    return line_archive.describe_header_columns(
        Workspace(spark, data_dir).archive(), SHEETS
    )


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the migrated orders in the order sheet's CSV format and read the files back."""
    export_dir = f"{scratch_dir(spark, 'export')}/orders_export.csv"
    write_sheet(
        flat_orders(Workspace(spark, data_dir).dry_run), ORDER_SHEET, export_dir
    )
    return read_sheet(spark, ORDER_SHEET, export_dir)
