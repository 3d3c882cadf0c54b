"""Audit and restore CSV deliveries archived as a single table of (line_id, file_name, line)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup_join, with_size_estimate
from tablewright.operators.ordering import index_in_partition
from tablewright.sources.csv_import import (
    BLANK,
    RAGGED,
    describe_headers,
    header_rejection_reason,
    value_by_sheet,
    required_names,
    split_lines,
)
from tablewright.sources.sheets import Sheet

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _summarize_files(archive: DataFrame) -> DataFrame:
    return archive.groupBy("file_name").agg(
        F.min_by("line", "line_id").alias("header"), F.min("line_id").alias("header_id")
    )


def _parse_headers(archive: DataFrame) -> DataFrame:
    headers = _summarize_files(archive).select(
        "file_name",
        "header_id",
        F.substring_index("file_name", "_", 1).alias("sheet"),
        F.col("header").startswith(_BYTE_ORDER_MARK).alias("has_bom"),
        F.regexp_replace("header", f"^{_BYTE_ORDER_MARK}", "").alias("header"),
    )
    return describe_headers(headers)


def describe_header_columns(archive: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Return one row per header field in each file, with its raw name, normalized name and staging column."""
    staging_names = value_by_sheet(
        sheets,
        lambda sheet: F.map_from_arrays(required_names(sheet), F.lit(sheet.columns)),
    )
    fields = _parse_headers(archive).select(
        "*", F.posexplode("names").alias("index", "column_name")
    )
    return fields.select(
        "file_name",
        (F.col("index") + 1).alias("column_no"),
        F.get("raw_names", "index").alias("raw_name"),
        "column_name",
        F.try_element_at(staging_names, F.col("column_name")).alias("staging_name"),
    )


def audit_files(archive: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Return one row per file with its counts of data, blank, ragged and staged lines."""
    required = value_by_sheet(sheets, required_names)
    layouts = _parse_headers(archive).select(
        "file_name",
        "sheet",
        "separator",
        "has_bom",
        (required.isNotNull() & header_rejection_reason(required).isNull()).alias(
            "accepted"
        ),
        "header_id",
        F.array_size("names").alias("width"),
    )
    lines = split_lines(
        lookup_join(
            archive, with_size_estimate(layouts), "file_name", spread_by=["line_id"]
        )
    )
    is_data = F.col("line_id") != F.col("header_id")
    counts = lines.groupBy(
        "file_name", "sheet", "separator", "has_bom", "accepted"
    ).agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (F.col("shape") == BLANK)).alias("blank_lines"),
        F.count_if(is_data & (F.col("shape") == RAGGED)).alias("ragged_lines"),
    )
    dropped_count = value_by_sheet(
        sheets, lambda sheet: F.lit(0) if sheet.positional else F.col("ragged_lines")
    )
    staged_count = F.when(
        F.col("accepted"), F.col("data_lines") - F.col("blank_lines") - dropped_count
    ).otherwise(0)
    return counts.withColumn("staged_rows", staged_count)


def restore_files(
    archive: DataFrame,
    folder: str,
    num_partitions: int | None = None,
    subfolders: Sequence[str] = (),
) -> None:
    """Write the archived files to a new ``folder`` in the layout expected by the CSV import.

    Lines are range-partitioned so that a very large file is not written by a single task. Each file becomes
    a ``file_name=<name>`` folder with one part file per partition it spans, each starting with the header.

    Args:
        num_partitions: Number of range partitions. Chosen by Spark by default.
        subfolders: Additional output partition columns, which must be constant within a file.
    """
    lines = lookup_join(
        archive,
        with_size_estimate(_summarize_files(archive)),
        "file_name",
        spread_by=["line_id"],
    )
    sort_cols = [*subfolders, "file_name", "line_id"]
    df = lines.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    partition_id = F.format_string("%08d", F.spark_partition_id())
    df = df.withColumns({"part": partition_id, "place": index_in_partition()})
    line = F.struct("line_id", "line")
    header = F.struct(
        F.col("header_id").alias("line_id"), F.col("header").alias("line")
    )
    needs_header = (F.col("place") == 0) & (F.col("line_id") != F.col("header_id"))
    partition_cols = [*subfolders, "file_name", "part"]
    with_headers = df.select(
        *partition_cols,
        F.inline(F.when(needs_header, F.array(header, line)).otherwise(F.array(line))),
    )
    sorted_df = with_headers.sortWithinPartitions(*partition_cols, "line_id").drop(
        "line_id"
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(*partition_cols).text(
        folder
    )
