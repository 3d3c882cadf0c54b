"""Import CSV exports whose delimiter, column order and line endings vary between files.

Spark's CSV reader applies one layout to all files and does not track row positions, so files are
read as text, one input split at a time, and each line is parsed using its own file's header. Row
numbers are derived from per-split counts. This avoids a global sort, and also avoids a shuffle as
long as the counts are small enough to broadcast.

An export is a single UTF-8 file or a Spark-style folder of part files that each start with the header.
A ``file_name=<name>`` partition folder is treated as a file with that name. Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tablewright import files
from tablewright.functions.delimited import (
    column_name,
    detect_separator,
    split_fields,
    unquote,
    strip_carriage_return,
)
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join
from tablewright.runtime import run_concurrently, materialize
from tablewright.sources.sheets import Sheet
from tablewright.sources.warehouse import Table, Warehouse

BLANK = "blank"
RAGGED = "ragged"
COMPLETE = "complete"
UNKNOWN_SHEET = "unknown_sheet"
NAME_LABEL = "file_name="
# Commit label that stores a stream's src_row high-water mark, to avoid scanning the table in every batch.
LAST_ROW = "last_src_row"

_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})
_PROBLEM_COLUMNS = {
    "file_name": "string",
    "path": "string",
    "line_no": "bigint",
    "reason": "string",
    "line": "string",
}
UNMATCHED_FILES = Table("stray_files", _PROBLEM_COLUMNS, optional=("line_no", "line"))


def staging_table(sheet: Sheet) -> Table:
    return Table(
        sheet.table, sheet.staged_types | {"file_name": "string", "line_no": "bigint"}
    )


def problems_table(sheet: Sheet) -> Table:
    return Table(f"{sheet.table}_problems", _PROBLEM_COLUMNS, optional=("line",))


def read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read text files as lines, each with its file ``path`` and the byte offset of its input ``split``.

    Spark's text source already strips the byte-order mark.
    """
    lines = reader.schema("value string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def describe_headers(headers: DataFrame) -> DataFrame:
    """Add the ``separator``, ``raw_names`` and column ``names`` of each ``header`` line."""
    header = strip_carriage_return(F.col("header"))
    return (
        headers.withColumn("separator", detect_separator(header))
        .withColumn(
            "raw_names", F.transform(split_fields(header, F.col("separator")), unquote)
        )
        .withColumn("names", F.transform("raw_names", column_name))
    )


def required_names(sheet: Sheet) -> Column:
    """Return the column names required in a header for ``sheet``, in table order."""
    return F.transform(F.lit(list(sheet.headers.values())), column_name)


def header_rejection_reason(required: Column) -> Column:
    """Return a header's rejection reason, or null if ``names`` contains each required name exactly once."""
    counts = F.transform(
        required,
        lambda expected: F.array_size(F.filter("names", lambda name: name == expected)),
    )
    return F.when(F.array_min(counts) == 0, "missing_header").when(
        F.array_max(counts) > 1, "repeated_header"
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` and ``shape`` of each ``line``, given its file's ``separator`` and ``width``."""
    shape = F.when(F.trim("line") == "", BLANK).when(
        F.array_size("fields") != F.col("width"), RAGGED
    )
    return (
        lines.withColumn("line", strip_carriage_return(F.col("line")))
        .withColumn("fields", split_fields(F.col("line"), F.col("separator")))
        .withColumn("shape", shape.otherwise(COMPLETE))
    )


def default_patterns(sheets: Sequence[Sheet]) -> dict[str, str]:
    """Return the default file name glob for each sheet."""
    return {sheet.name: f"{sheet.name}_*" for sheet in sheets}


def _export_name(spark: SparkSession, folder: str) -> Column:
    """Extract the export name from ``path``: its ``file_name`` partition value, or its top-level name in ``folder``."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    segments = F.slice(
        F.split(F.parse_url("path", F.lit("PATH")), "/"),
        files.depth(spark, folder) + 2,
        2,
    )
    partition = F.get(
        F.filter(segments, lambda segment: segment.startswith(NAME_LABEL)), 0
    )
    return F.coalesce(
        percent_decode(percent_decode(F.substr(partition, F.lit(len(NAME_LABEL) + 1)))),
        percent_decode(segments[0]),
    )


def value_by_sheet(
    sheets: Sequence[Sheet], value_fn: Callable[[Sheet], Column]
) -> Column:
    """Return ``value_fn(sheet)`` for the sheet named in each row's ``sheet`` column."""
    return F.coalesce(
        *(F.when(F.col("sheet") == sheet.name, value_fn(sheet)) for sheet in sheets)
    )


class Delivery:
    """The files in ``folder``, parsed once from ``read_lines`` output into staging rows and errors.

    A file is assigned to the sheet whose glob in ``patterns`` matches its name (``*`` and ``?`` are
    supported). Sheets without a pattern are matched by header, and the first match takes precedence.
    An export's part files are treated as one file, so ``line_no`` is relative to the whole export.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        sheets: Sequence[Sheet],
        patterns: Mapping[str, str],
    ):
        self._spark = lines.sparkSession
        self._folder = folder
        self._sheets = sheets
        # The only assumption about these IDs is that they are consecutive within an input split.
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
        headers = (
            lines.filter(F.col("split") == 0)
            .groupBy("path")
            .agg(F.min_by("line", "line_id").alias("header"))
        )
        self._layouts = materialize(self._lay_out(headers, patterns))
        self._lines = materialize(
            self._parse(lookup_join(lines, self._layouts, "path", spread_by=["split"]))
        )
        self._splits = materialize(self._count_splits())

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        sheets: Sequence[Sheet],
        patterns: Mapping[str, str],
    ) -> Delivery:
        """Read a delivery from ``folder``. If every sheet has a pattern, unmatched files are not opened."""
        if not files.exists(spark, folder):
            raise FileNotFoundError(folder)
        if unknown_sheets := set(patterns) - {sheet.name for sheet in sheets}:
            raise ValueError(
                f"there is no sheet named {', '.join(sorted(unknown_sheets))}"
            )
        if len(patterns) < len(sheets):
            return cls(read_lines(spark.read, folder), folder, sheets, patterns)
        name_globs = ",".join(
            prefix + pattern
            for pattern in patterns.values()
            for prefix in ("", NAME_LABEL)
        )
        glob = f"{folder}/{{{name_globs}}}"
        return cls(
            read_lines(spark.read, [glob] if files.glob_exists(spark, glob) else []),
            folder,
            sheets,
            patterns,
        )

    def _lay_out(self, headers: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
        by_name = (
            F.when(F.col("file_name").like(glob.translate(_GLOB_TO_LIKE)), sheet)
            for sheet, glob in patterns.items()
        )
        without_pattern = (
            sheet for sheet in self._sheets if sheet.name not in patterns
        )
        by_header = (
            F.when(header_rejection_reason(required_names(sheet)).isNull(), sheet.name)
            for sheet in without_pattern
        )
        indexes = F.transform(
            "required", lambda name: (F.array_position("names", name) - 1).cast("int")
        )
        return (
            describe_headers(headers)
            .withColumn("file_name", _export_name(self._spark, self._folder))
            .withColumn("sheet", F.coalesce(*by_name, *by_header))
            .withColumn("required", value_by_sheet(self._sheets, required_names))
            .select(
                "path",
                "file_name",
                "sheet",
                "separator",
                F.array_size("names").alias("width"),
                indexes.alias("indexes"),
                F.when(F.isnull("sheet"), UNKNOWN_SHEET)
                .otherwise(header_rejection_reason(F.col("required")))
                .alias("fault"),
            )
        )

    def _parse(self, lines: DataFrame) -> DataFrame:
        is_positional = F.col("sheet").isin(
            [sheet.name for sheet in self._sheets if sheet.positional]
        )
        is_sensitive = F.col("sheet").isin(
            [sheet.name for sheet in self._sheets if sheet.secret]
        )
        is_complete, is_ragged = (
            F.isnull("fault") & (F.col("shape") == shape)
            for shape in (COMPLETE, RAGGED)
        )
        cells = {
            f"cell_{index}": F.when(
                is_complete, F.get("fields", F.get("indexes", index))
            )
            for index in range(max(len(sheet.columns) for sheet in self._sheets))
        }
        parsed_df = (
            split_lines(lines)
            .withColumns(cells)
            .select(
                *("sheet", "file_name", "path", "split", "line_id", "fault", "shape"),
                (is_complete | is_ragged & is_positional).alias("kept"),
                F.when(is_ragged & ~is_sensitive, F.col("line")).alias("line"),
                *(
                    F.nullif(unquote(F.col(cell)), F.lit("")).alias(cell)
                    for cell in cells
                ),
            )
        )
        # A split never spans partitions, so sorting within partitions gives its retained lines consecutive slot IDs.
        sorted_df = parsed_df.sortWithinPartitions(
            F.when(F.col("kept"), F.col("line_id"))
        )
        return sorted_df.withColumn("slot", F.monotonically_increasing_id())

    def _count_splits(self) -> DataFrame:
        """Compute offsets from ``line_id`` and ``slot`` to line and row numbers, windowing over one row per split."""

        def sum_preceding(count_col: str, *partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                "file_name", "path", "split"
            )
            return F.sum(count_col).over(window) - F.col(count_col)

        header_lines = (F.col("split") == 0).cast("int")
        split_stats = self._lines.groupBy("sheet", "file_name", "path", "split").agg(
            (F.min("line_id") + header_lines).alias("first_id"),
            (F.count("*") - header_lines).alias("line_count"),
            (F.min(F.when(F.col("kept"), F.col("slot"))) + header_lines).alias(
                "first_slot"
            ),
            F.greatest(F.count_if("kept") - header_lines, F.lit(0)).alias("row_count"),
        )
        return split_stats.select(
            *("path", "split", "first_id", "row_count"),
            (sum_preceding("line_count", "file_name") - F.col("first_id") + 2).alias(
                "to_line_no"
            ),
            (sum_preceding("row_count", "sheet") - F.col("first_slot") + 1).alias(
                "to_src_row"
            ),
        )

    def data_lines(self) -> DataFrame:
        """Return non-header lines with ``file_name``, ``line_no``, ``sheet``, ``shape``, ``fault`` and ``src_row``."""
        position_cols = {
            "line_no": F.col("line_id") + F.col("to_line_no"),
            "src_row": F.when(F.col("kept"), F.col("slot") + F.col("to_src_row")),
        }
        return (
            self._lines.join(self._splits, ["path", "split"])
            .filter("line_id >= first_id")
            .withColumns(position_cols)
        )

    def rows(self, sheet: Sheet, start: int = 1) -> DataFrame:
        """Return a sheet's staging rows, with ``src_row`` numbered from ``start`` in file name and line order."""
        cells = (
            F.col(f"cell_{index}").alias(column)
            for index, column in enumerate(sheet.columns)
        )
        staged_df = self.data_lines().filter(
            F.col("kept") & (F.col("sheet") == sheet.name)
        )
        return staged_df.select(
            (F.col("src_row") + (start - 1)).alias("src_row"),
            *cells,
            "file_name",
            "line_no",
        )

    def row_count(self) -> int:
        """Return the total number of staging rows across all sheets."""
        return self._splits.agg(F.sum("row_count")).first()[0] or 0

    def refused_files(self) -> DataFrame:
        """Return the opened files whose header was rejected, with their ``sheet`` (if any) and the ``reason``."""
        rejected_df = self._layouts.filter(F.isnotnull("fault")).withColumnRenamed(
            "fault", "reason"
        )
        by_file = rejected_df.groupBy("file_name", "sheet", "reason")
        return by_file.agg(F.min("path").alias("path"), F.lit(1).alias("line_no"))

    def stray_files(self) -> DataFrame:
        """Return the files in the folder that match no sheet, including those that were never opened."""
        files_df = self._spark.read.load(
            self._folder, format="binaryFile", recursiveFileLookup=True
        )
        paths = files_df.select(F.col("_metadata.file_path").alias("path"))
        unmatched_df = paths.join(
            self._layouts.filter(F.isnotnull("sheet")), "path", "left_anti"
        )
        by_name = unmatched_df.groupBy(
            _export_name(self._spark, self._folder).alias("file_name")
        )
        return by_name.agg(
            F.min("path").alias("path"), F.lit(UNKNOWN_SHEET).alias("reason")
        )

    def problems(self, sheet: Sheet) -> DataFrame:
        """Return a sheet's rejected files and ragged lines, omitting line text that may contain sensitive data."""
        ragged_df = self.data_lines().filter(
            F.isnull("fault") & (F.col("shape") == RAGGED)
        )
        errors_df = union_all(
            [ragged_df.withColumn("reason", F.lit("ragged_line")), self.refused_files()]
        )
        return errors_df.filter(F.col("sheet") == sheet.name).select(*_PROBLEM_COLUMNS)

    def missing_sheets(self) -> list[str]:
        """Return the names of sheets with no accepted file. A header-only file counts as present."""
        present = {
            row.sheet
            for row in self._layouts.filter(F.isnull("fault"))
            .select("sheet")
            .distinct()
            .collect()
        }
        return [sheet.name for sheet in self._sheets if sheet.name not in present]

    def stage(self, warehouse: Warehouse) -> None:
        """Overwrite the staging and problems tables of every sheet."""

        def write(
            table_fn: Callable[[Sheet], Table],
            rows_fn: Callable[[Sheet], DataFrame],
            sheet: Sheet,
        ) -> None:
            warehouse.replace(table_fn(sheet), rows_fn(sheet), **{LAST_ROW: None})

        outputs = (staging_table, self.rows), (problems_table, self.problems)
        run_concurrently(
            self._spark,
            [
                partial(write, *output, sheet)
                for output in outputs
                for sheet in self._sheets
            ],
        )


def import_sheet(folder: str, sheet: Sheet, warehouse: Warehouse) -> None:
    """Overwrite the staging and problems tables of ``sheet`` from the files matching its default pattern."""
    Delivery.in_folder(
        warehouse.spark, folder, [sheet], default_patterns([sheet])
    ).stage(warehouse)
