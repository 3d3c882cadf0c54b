"""Operators for comma-separated list columns, such as ``article, quantity, article, quantity``.

Each row is unpacked independently, so unpacking needs no window, join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import trim_text

# Maximum token length in the list format, in characters, including padding.
TOKEN_WIDTH = 100


def split_tokens(column: Column | str) -> Column:
    """Split on commas. Empty tokens are kept because dropping one would misalign all later pairs."""
    return F.split(column, ",", -1)


def clean_token(token: Column, width: int | None = TOKEN_WIDTH) -> Column:
    """Truncate a raw token to ``width`` and then trim it, as the list format requires."""
    return trim_text(token if width is None else F.substring(token, 1, width))


def explode_tokens(
    df: DataFrame, column: str, width: int | None = TOKEN_WIDTH
) -> DataFrame:
    """Explode ``column`` into one row per token, with a 1-based ``token_no``, ``token`` and ``next_token``."""
    other_columns = [name for name in df.columns if name != column]
    tokens = F.col("_tokens")
    adjacent_pairs = F.arrays_zip(
        tokens.alias("this"), F.slice(tokens, 2, F.array_size(tokens)).alias("next")
    )
    return (
        df.withColumn("_tokens", split_tokens(column))
        .select(*other_columns, F.posexplode(adjacent_pairs).alias("_index", "_pair"))
        .select(
            *other_columns,
            (F.col("_index") + 1).alias("token_no"),
            clean_token(F.col("_pair.this"), width).alias("token"),
            clean_token(F.col("_pair.next"), width).alias("next_token"),
        )
    )


def explode_odd_tokens(
    df: DataFrame, column: str, width: int | None = TOKEN_WIDTH
) -> DataFrame:
    """Return only ``column``, with one row per token at an odd position (first, third, fifth, ...)."""
    tokens = df.select(F.posexplode(split_tokens(column)).alias("_index", "_token"))
    return tokens.filter(F.col("_index") % 2 == 0).select(
        clean_token(F.col("_token"), width).alias(column)
    )


def unpack_pairs(
    df: DataFrame, column: str, first: str, second: str, width: int | None = TOKEN_WIDTH
) -> DataFrame:
    """Explode ``column`` into one row per token pair, with a 1-based ``pair_no``, ``first`` and ``second``.

    An unpaired trailing token gets a null ``second``, or is dropped if it is empty.
    """
    return (
        explode_tokens(df, column, width)
        .filter(
            (F.col("token_no") % 2 != 0)
            & (F.isnotnull("next_token") | (F.col("token") != ""))
        )
        .withColumn("token_no", F.shiftright(F.col("token_no") + 1, 1))
        .withColumnsRenamed(
            {"token_no": "pair_no", "token": first, "next_token": second}
        )
    )


def pack_pairs(
    pairs: DataFrame,
    group_by: Sequence[str],
    first: str,
    second: str,
    output_column: str,
) -> DataFrame:
    """Concatenate pairs into one comma-separated string per group; the inverse of ``unpack_pairs``.

    ``group_by`` must identify the source cell of the pairs so that group sizes stay bounded.
    """
    pair = F.struct(
        "pair_no",
        F.concat(first, F.lit(", "), F.col(second).cast("string")).alias("text"),
    )
    return pairs.groupBy(*group_by).agg(
        F.array_join(F.sort_array(F.collect_list(pair))["text"], ", ").alias(
            output_column
        )
    )
