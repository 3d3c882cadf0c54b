"""Write and read rows in the CSV format of their source spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.sources.sheets import Sheet

_FORMAT = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheet(df: DataFrame, sheet: Sheet, output_dir: str) -> None:
    """Write the sheet's columns from ``df`` to a new CSV directory, with a header in every part file."""
    columns = (
        F.nullif(F.col(column), F.lit("")).alias(header)
        for column, header in sheet.headers.items()
    )
    df.select(*columns).write.csv(output_dir, **_FORMAT)


def read_sheet(spark: SparkSession, sheet: Sheet, input_dir: str) -> DataFrame:
    """Read the output of ``write_sheet``, failing on mismatched headers or malformed records."""
    schema = StructType(
        [StructField(header, StringType()) for header in sheet.headers.values()]
    )
    df = spark.read.csv(
        input_dir,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_FORMAT,
    )
    return df.toDF(*sheet.columns)
