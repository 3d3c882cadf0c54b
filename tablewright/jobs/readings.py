"""Jobs that show how the loads parse individual cells, with raw text next to the parsed value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.convert import (
    to_bigint,
    to_date,
    to_decimal,
    to_int,
    to_quantity,
)
from tablewright.functions.text import has_homoglyph, trim_text
from tablewright.jobs.workspace import Workspace
from tablewright.operators.joins import lookup_join
from tablewright.operators.packed import (
    TOKEN_WIDTH,
    clean_token,
    split_tokens,
    unpack_pairs,
)
from tablewright.plans.model import LOOKUP_SHEETS, ORDER_SHEET, PRODUCT_SHEET, SHEETS
from tablewright.profiling.cells import Cells
from tablewright.quality.names import count_spellings
from tablewright.repair.corrections import find_comma_prices
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging


def _read_staged_rows(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    return Staging.in_folder(spark, data_dir).rows(sheet)


def _count_distinct_values(rows: DataFrame, *columns: str) -> DataFrame:
    cells = rows.unpivot([], list(columns), "column_name", "text").dropna()
    return cells.groupBy("column_name", "text").agg(F.count("*").alias("cell_count"))


def padded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells changed by trimming, with their original and trimmed values."""
    cells = Cells.of_sheets(Staging.in_folder(spark, data_dir), SHEETS)
    padded = (
        cells.values()
        .withColumn("trimmed", trim_text("value"))
        .filter(F.col("trimmed") != F.col("value"))
    )
    return cells.named(padded)


def mixed_script_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup names with a Latin homoglyph in Cyrillic text, or vice versa."""
    return count_spellings(Staging.in_folder(spark, data_dir), LOOKUP_SHEETS).filter(
        has_homoglyph("spelling")
    )


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's formatted pickup point address, or null if any component is missing."""
    job = Workspace(spark, data_dir)
    separator = F.lit(", ")
    label = F.concat(
        "postal_code", separator, "city", separator, "street", separator, "house"
    )
    labels = job.dry_run.read("pickup_points").select(
        "pickup_point_id", label.alias("label")
    )
    orders = job.staging.rows(ORDER_SHEET).select(
        "src_row", to_bigint("pickup_point").alias("pickup_point_id")
    )
    return lookup_join(
        orders, labels, "pickup_point_id", "left", spread_by=["src_row"]
    ).select("src_row", "label")


def price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed amount for each distinct price string, or null if it is malformed."""
    return _count_distinct_values(
        _read_staged_rows(spark, data_dir, PRODUCT_SHEET), "price"
    ).withColumn("amount", to_decimal("text"))


def grouped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices with spaces between digits, which fail a plain cast, and their parsed amounts."""
    spaced_prices = _read_staged_rows(spark, data_dir, PRODUCT_SHEET).filter(
        F.col("price").rlike(r"[0-9]\p{Zs}+[0-9]")
    )
    return spaced_prices.select("src_row", "price", to_decimal("price").alias("amount"))


def decimal_comma_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed prices that would load if their comma were a decimal point."""
    comma_prices = find_comma_prices(Staging.in_folder(spark, data_dir))
    return comma_prices.select("src_row", "old_value", to_decimal("new_value")).toDF(
        "src_row", "price", "suggested_amount"
    )


def whole_number_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed integer for each distinct discount and stock string, or null if malformed."""
    value_counts = _count_distinct_values(
        _read_staged_rows(spark, data_dir, PRODUCT_SHEET), "discount", "stock"
    )
    return value_counts.withColumn("number", to_int("text"))


def quantity_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each distinct quantity token; null means the order line is dropped."""
    pairs = unpack_pairs(
        _read_staged_rows(spark, data_dir, ORDER_SHEET), "items", "article", "quantity"
    )
    return _count_distinct_values(pairs, "quantity").withColumn(
        "number", to_quantity("text")
    )


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date for each distinct date string, or null if it is malformed."""
    value_counts = _count_distinct_values(
        _read_staged_rows(spark, data_dir, ORDER_SHEET), "order_date", "delivery_date"
    )
    return value_counts.withColumn("day", to_date("text"))


def _count_item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    item_lists = _read_staged_rows(spark, data_dir, ORDER_SHEET).filter(
        F.isnotnull("items")
    )
    return item_lists.select(
        "src_row", F.array_size(split_tokens("items")).alias("token_count")
    )


def list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the item lists by their number of tokens."""
    return (
        _count_item_tokens(spark, data_dir)
        .groupBy("token_count")
        .agg(F.count("*").alias("list_count"))
    )


def uneven_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item lists with an odd token count, and the number of complete pairs in each."""
    odd_length_lists = _count_item_tokens(spark, data_dir).filter(
        F.col("token_count") % 2 != 0
    )
    return odd_length_lists.withColumn(
        "pair_count", F.shiftright(F.col("token_count") - 1, 1)
    )


def truncated_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens longer than ``TOKEN_WIDTH``, with their truncated values."""
    orders = _read_staged_rows(spark, data_dir, ORDER_SHEET)
    tokens = orders.select(
        "src_row", F.posexplode(split_tokens("items")).alias("index", "raw")
    )
    return tokens.filter(F.length("raw") > TOKEN_WIDTH).select(
        "src_row",
        (F.col("index") + 1).alias("token_no"),
        F.length("raw").alias("full_length"),
        clean_token(F.col("raw")).alias("token"),
    )
