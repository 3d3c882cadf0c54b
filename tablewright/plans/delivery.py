"""Ingest a delivery of arbitrarily named CSV files and record the outcome of each line."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.frames import union_all
from tablewright.plans.migration import REJECTED_RECORDS, Migration, stage
from tablewright.plans.model import SHEETS
from tablewright.runtime import run_concurrently, scratch_scope
from tablewright.sources.csv_import import BLANK, RAGGED, Delivery
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DeliveryResult:
    """The result of ingesting a delivery.

    Attributes:
        missing_sheets: The sheets without an accepted file. If there are any, nothing was migrated.
        refused_files: The ``file_name`` and rejection ``reason`` of each file not accepted for any sheet.
        lines: One row per non-blank, non-header line, with ``file_name``, ``line_no``, ``sheet``,
            ``src_row`` and ``outcome`` (``refused``, ``ragged``, ``held``, ``loaded`` or a rejection reason).
    """

    missing_sheets: list[str]
    refused_files: DataFrame
    lines: DataFrame


def ingest_delivery(
    input_dir: str,
    warehouse: Warehouse,
    patterns: Mapping[str, str] | None = None,
    migrate: Callable[[Staging], None] | None = None,
) -> DeliveryResult:
    """Stage and migrate the files in ``input_dir``. If any sheet is missing, migrated tables are left unchanged.

    The audit trail is saved to ``delivery_refusals`` and ``delivery_lines``, and rejected records are
    annotated with their source file and line number.

    Args:
        patterns: A file name or glob pattern (``*`` and ``?``) for some or all sheets. Files for the
            remaining sheets are identified by their headers.
        migrate: A callback to run on the staged sheets instead of the default ``Migration.run``.
    """
    with scratch_scope():
        delivery = Delivery.in_folder(
            warehouse.spark, input_dir, SHEETS, patterns or {}
        )
        refused_files = union_all(
            [
                delivery.refused_files().filter(F.isnotnull("sheet")),
                delivery.stray_files(),
            ]
        )
        refused_files = warehouse.save(
            "delivery_refusals", refused_files.select("file_name", "reason")
        )
        lines = delivery.data_lines().filter(F.col("shape") != BLANK)
        if missing_sheets := delivery.missing_sheets():
            lines = lines.withColumn("reason", F.lit("held"))
        else:
            staging = stage(delivery, warehouse)
            (migrate or partial(_migrate, warehouse))(staging)
            lineage_tasks = [
                partial(_locate_rejects, warehouse, name) for name in REJECTED_RECORDS
            ]
            rejected = run_concurrently(warehouse.spark, lineage_tasks)
            lines = lines.join(union_all(rejected), ["file_name", "line_no"], "left")
        outcome = F.when(F.isnotnull("fault"), "refused").when(
            F.col("shape") == RAGGED, "ragged"
        )
        outcome = outcome.otherwise(F.coalesce("reason", F.lit("loaded"))).alias(
            "outcome"
        )
        line_outcomes = lines.select(
            "file_name", "line_no", "sheet", "src_row", outcome
        )
        return DeliveryResult(
            missing_sheets,
            refused_files,
            warehouse.save("delivery_lines", line_outcomes),
        )


def _migrate(warehouse: Warehouse, staging: Staging) -> None:
    Migration(staging, warehouse).run()


def _locate_rejects(warehouse: Warehouse, report: str) -> DataFrame:
    lineage = warehouse.read(REJECTED_RECORDS[report].table).select(
        "src_row", "file_name", "line_no"
    )
    rejects_with_lineage = (
        warehouse.read(report).drop("file_name", "line_no").join(lineage, "src_row")
    )
    return warehouse.save(report, rejects_with_lineage).select(
        "file_name", "line_no", "reason"
    )
