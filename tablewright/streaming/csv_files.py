"""Streaming ingestion of CSV exports from a drop folder into staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.lookups import get_next_id
from tablewright.runtime import run_concurrently
from tablewright.sources.csv_import import (
    LAST_ROW,
    NAME_LABEL,
    Delivery,
    default_patterns,
    problems_table,
    read_lines,
    staging_table,
)
from tablewright.sources.sheets import Sheet
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.batches import Batch, create_file_stream_reader, start_stream


def stage_arriving_files(
    folder: str, sheet: Sheet, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each new file for ``sheet`` to its staging table exactly once, using the batch import rules.

    Files must appear in ``folder`` atomically. ``src_row`` numbering continues in arrival order.
    """
    spark = warehouse.spark
    target_table = staging_table(sheet)
    error_table = problems_table(sheet)
    patterns = default_patterns([sheet])

    def process_batch(batch: Batch) -> None:
        delivery = Delivery(batch.rows, folder, [sheet], patterns)
        row_offset = (
            warehouse.labels(target_table.name).get(LAST_ROW)
            or get_next_id(warehouse.read(target_table.name), "src_row") - 1
        )
        rows = delivery.rows(sheet, start=row_offset + 1)
        labels = {LAST_ROW: row_offset + delivery.row_count()}
        append_rows = partial(batch.append, target_table, rows, **labels)
        run_concurrently(
            spark,
            [append_rows, partial(batch.append, error_table, delivery.problems(sheet))],
        )

    warehouse.create_if_absent(target_table)
    warehouse.create_if_absent(error_table)
    lines = read_lines(
        create_file_stream_reader(spark),
        f"{folder}/{{,{NAME_LABEL},*/{NAME_LABEL}}}{patterns[sheet.name]}",
    )
    return start_stream(
        lines, warehouse, target_table.name, process_batch, every, has_state=False
    )
