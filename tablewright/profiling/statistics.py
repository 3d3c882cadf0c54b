"""Exact column statistics: value profiles, inferred types and invisible characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import to_bigint, to_date, to_decimal
from tablewright.functions.text import (
    INVISIBLE_CHARACTER_PATTERN,
    compact_key,
    match_key,
    trim_text,
)
from tablewright.profiling.cells import Cells

# Candidate types for inference, narrowest first.
_TYPE_CONVERTERS = {"integer": to_bigint, "decimal": to_decimal, "date": to_date}
# Most cells contain only these characters, and character ranges match much faster than Unicode categories.
_VISIBLE_TEXT_PATTERN = r"\A[ -~А-я]*+\z"


def column_profile(cells: Cells) -> DataFrame:
    """Return each column's null, blank, padded and distinct counts, top value frequency and maximum length."""
    trimmed = trim_text("value")
    key = F.col("key")
    frequency = F.col("rows")
    value_stats = (
        cells.values()
        .groupBy("column_no", compact_key(match_key("value")).alias("key"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(trimmed != F.col("value")).alias("padded"),
            F.max(F.length(trimmed)).alias("length"),
        )
    )
    counts = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(key.isNull(), frequency)),
        "blank_count": F.sum(F.when(F.length(key) == 0, frequency)),
        "padded_count": F.sum(F.when(F.length(key) > 0, F.col("padded"))),
        "distinct_count": F.count(key),
        "top_count": F.max(F.when(key.isNotNull(), frequency)),
    }
    column_stats = value_stats.groupBy("column_no").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max("length").alias("max_length"),
    )
    return cells.report(column_stats, counts)


def column_types(cells: Cells, min_percent: int = 95) -> DataFrame:
    """Count each column's convertible values per type and suggest the first type that reaches ``min_percent``."""
    counts = {"value_count": F.count("*")}
    counts |= {
        f"{name}_count": F.count(convert("value"))
        for name, convert in _TYPE_CONVERTERS.items()
    }
    non_blank = cells.values().filter(trim_text("value") != "")
    column_stats = non_blank.groupBy("column_no").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    threshold = F.greatest(F.col("value_count") * min_percent, F.lit(1))
    matching_types = (
        F.when(F.col(f"{name}_count") * 100 >= threshold, name)
        for name in _TYPE_CONVERTERS
    )
    return cells.report(column_stats, counts).withColumn(
        "suggested_type", F.coalesce(*matching_types, F.lit("string"))
    )


def hidden_characters(cells: Cells) -> DataFrame:
    """Report each column's invisible characters left after trimming, and how often they start or end a value."""
    character = F.col("character")
    trimmed = trim_text("value")
    invisible_characters = F.array_distinct(
        F.regexp_extract_all("value", F.lit(INVISIBLE_CHARACTER_PATTERN), 0)
    )
    character_stats = (
        cells.values()
        .filter(~F.col("value").rlike(_VISIBLE_TEXT_PATTERN))
        .withColumn("character", F.explode(invisible_characters))
        .groupBy("column_no", F.ascii(character).alias("code_point"))
        .agg(
            F.count("*").alias("cell_count"),
            F.sum(F.length("value") - F.length(F.replace("value", character))).alias(
                "occurrences"
            ),
            F.count_if(
                trimmed.startswith(character) | trimmed.endswith(character)
            ).alias("edge_count"),
            F.min(cells.row_id).alias(f"first_{cells.row_id}"),
        )
    )
    return cells.named(character_stats)
