"""Data quality checks to run before signing off a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.workspace import Workspace
from tablewright.plans.catch_up import apply_feeds
from tablewright.plans.migration import REJECTED_RECORDS
from tablewright.plans.model import ORDER_RULES, ORDER_SHEET, TABLES, USER_SHEET
from tablewright.quality import constraints, names, reconciliation, rejects, stored_rows
from tablewright.runtime import scratch_dir


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every user, product and order record that the migration rejects, with the reason."""
    shop = Workspace(spark, data_dir).load(*REJECTED_RECORDS)
    return rejects.combine_rejects(
        {sheet: shop.read(name) for name, sheet in REJECTED_RECORDS.items()}
    )


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every item list entry that produces no order line, with the rejection reason."""
    return (
        Workspace(spark, data_dir)
        .load("rejected_order_lines")
        .read("rejected_order_lines")
    )


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every cell that fails strict type conversion, so the sheets can be fixed in one pass."""
    return rejects.malformed_cells(Workspace(spark, data_dir).staging)


def load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per load: output = input - rejects + join fan-out from duplicate names."""
    return reconciliation.load_balance(Workspace(spark, data_dir).staging)


def monthly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order counts and quantities between the export and the migrated tables."""
    return reconciliation.monthly_totals(Workspace(spark, data_dir).staging)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would violate a primary key or unique constraint."""
    return constraints.duplicate_keys(Workspace(spark, data_dir).dry_run)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned references in unenforced foreign keys: unknown pickup points and rejected orders."""
    return constraints.orphans(Workspace(spark, data_dir).dry_run)


def stored_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the migration, then check the referential integrity of the stored tables."""
    job = Workspace(spark, data_dir)
    job.load(*TABLES)
    return constraints.check_referential_integrity(job.warehouse)


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incremental feeds, then compare the stored tables with the export row by row."""
    job = Workspace(spark, data_dir)
    job.load(*TABLES, unique_keys=True)
    apply_feeds(job.staging, job.warehouse)
    return stored_rows.write_differences(
        job.staging, job.warehouse, f"{scratch_dir(spark, 'differences')}/rows"
    )


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that load successfully but would violate database check constraints."""
    job = Workspace(spark, data_dir)
    orders = ORDER_RULES.accepted(job.staging.rows(ORDER_SHEET))
    return constraints.find_range_violations(
        job.dry_run.read("products"), orders, job.dry_run.read("order_lines")
    )


def client_match_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every unmatched or ambiguous client name in the orders, with the reason."""
    staging = Workspace(spark, data_dir).staging
    return names.find_client_match_problems(
        staging.rows(ORDER_SHEET), staging.rows(USER_SHEET)
    )


def lookup_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup values with variants that a case-sensitive database would treat as distinct."""
    return names.find_spelling_variants(Workspace(spark, data_dir).staging)
