"""Input tables and temporary warehouse for a single job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.migration import Migration
from tablewright.plans.shop import StagedShop, StoredShop
from tablewright.runtime import scratch_dir
from tablewright.sources.line_archive import restore_files
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse

# Tables grouped with the tables they reference, for passing to ``Workspace.load``.
USER_TABLES = ("roles", "users")
PRODUCT_TABLES = ("categories", "manufacturers", "suppliers", "products")
ORDER_TABLES = (*USER_TABLES, "order_statuses", "sales_orders")


class Workspace:
    """Job context that opens input tables lazily and creates a warehouse only on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.staging = Staging.in_folder(spark, data_dir)
        self.dry_run = StagedShop(self.staging)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, scratch_dir(self.spark, "warehouse"))

    def load(self, *table_names: str, unique_keys: bool = False) -> StoredShop:
        """Migrate only the specified tables."""
        Migration(self.staging, self.warehouse, unique_keys).load(table_names)
        return StoredShop(self.warehouse)

    def archive(self, sheet: Sheet | None = None) -> DataFrame:
        """Read the archived CSV files, one row per line, optionally filtered to a single sheet."""
        reader = self.spark.read.schema("line_id bigint, file_name string, line string")
        lines = reader.parquet(f"{self.data_dir}/export_lines.parquet")
        return (
            lines.filter(lines["file_name"].startswith(f"{sheet.name}_"))
            if sheet
            else lines
        )

    def restored_files(self, sheet: Sheet | None = None) -> str:
        """Restore the files from ``archive`` to a temporary folder and return its path."""
        folder = f"{scratch_dir(self.spark, 'exports')}/files"
        restore_files(self.archive(sheet), folder)
        return folder
