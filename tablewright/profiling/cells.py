"""Unpivot tables into long format, so that all columns can be profiled with one scan per table."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import compact_key, match_key
from tablewright.operators.frames import union_all
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging

# A (table name, column name) pair.
ColumnName = tuple[str, str]


def normalize_cells(df: DataFrame) -> DataFrame:
    """Replace every cell with a compact comparison key derived from its trimmed, lowercase text."""
    normalized = df.select(*(match_key(column).alias(column) for column in df.columns))
    return normalized.select(
        *(compact_key(F.col(column)).alias(column) for column in df.columns)
    )


class Cells:
    """The text columns of ``tables``, indexed by a zero-based ``column_no``; ``row_id`` is not profiled."""

    def __init__(self, tables: Mapping[str, DataFrame], row_id: str = "src_row"):
        self.tables = tables
        self.row_id = row_id
        self.spark = next(iter(tables.values())).sparkSession
        self.columns = [
            (table, column)
            for table, df in tables.items()
            for column in df.drop(row_id).columns
        ]

    @classmethod
    def of_sheets(cls, staging: Staging, sheets: Sequence[Sheet]) -> Cells:
        """Create an instance from the staged ``sheets``, excluding their sensitive columns."""
        return cls(
            {sheet.table: staging.rows(sheet).drop(*sheet.secret) for sheet in sheets}
        )

    def values(self, skip: Collection[ColumnName] = ()) -> DataFrame:
        """Return one row per cell with its row id, ``column_no`` and ``value``. Columns in ``skip`` yield nulls."""

        def unpivot_table(table: str) -> DataFrame:
            table_columns = [name for name in self.columns if name[0] == table]
            value_array = F.array(
                *(
                    F.lit(None).cast("string") if name in skip else name[1]
                    for name in table_columns
                )
            )
            cells = self.tables[table].select(
                self.row_id, F.posexplode(value_array).alias("column_no", "value")
            )
            return cells.withColumn(
                "column_no", F.col("column_no") + self.columns.index(table_columns[0])
            )

        return union_all(map(unpivot_table, self.tables))

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``column_no`` with ``table_name`` and ``column_name``."""
        table_name, column_name = (
            F.get(F.lit(list(names)), "column_no") for names in zip(*self.columns)
        )
        return df.select(
            table_name.alias("table_name"), column_name.alias("column_name"), "*"
        ).drop("column_no")

    def report(
        self, column_stats: DataFrame, count_columns: Iterable[str]
    ) -> DataFrame:
        """Like ``named``, but include every profiled column, filling ``count_columns`` with 0 where it has no cells."""
        all_columns = self.spark.range(0, len(self.columns), numPartitions=1).select(
            F.col("id").cast("int")
        )
        return self.named(
            all_columns.toDF("column_no").join(column_stats, "column_no", "left")
        ).fillna(0, list(count_columns))
