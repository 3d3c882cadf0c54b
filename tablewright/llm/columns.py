"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
ROW_KEY_TYPE = "struct<id: long, tie: long>"

_WORD_PATTERN = f"[^{WHITE_SPACE}]+"
_MAX_ID = (1 << 63) - 1


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("long")


def make_row_key(id_col: Column | str, *content_cols: Column | str) -> Column:
    """Build an operator's internal row key from the row id and a content hash.

    Keys are never null and sort by id, nulls last. The hash distinguishes different rows with the same id.
    """
    # Cast to the type the key has when read back. Joining on mismatched types would add a shuffle.
    return F.struct(F.coalesce(id_col, F.lit(_MAX_ID)), F.xxhash64(*content_cols)).cast(
        ROW_KEY_TYPE
    )


def extract_row_id(key: Column) -> Column:
    """Return the original id from a key built by ``make_row_key``."""
    return F.nullif(key["id"], F.lit(_MAX_ID))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
