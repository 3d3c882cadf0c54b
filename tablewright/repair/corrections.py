"""Propose cell-level corrections as a table that can be reviewed, edited and then applied.

A correction is (``table_name``, ``src_row``, ``column_name``, ``old_value``, ``new_value``). The
staging tables themselves are never modified, so a correction can always be reverted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import to_decimal
from tablewright.functions.text import match_key
from tablewright.operators.frames import union_all
from tablewright.operators.joins import is_broadcastable, lookup_join
from tablewright.operators.key_filter import KeyBloomFilter
from tablewright.plans.model import ORDER_SHEET, PRODUCT_LOOKUPS, PRODUCT_SHEET, SHEETS
from tablewright.plans.shop import StagedShop
from tablewright.quality.names import count_spellings
from tablewright.repair.duplicates import suggest_clients, cluster_typos
from tablewright.runtime import run_concurrently, materialize
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging

# Two similar names that are both frequent are more likely distinct companies than a typo.
TYPO_FREQUENCY_RATIO = 5


def _build_corrections(
    df: DataFrame, sheet: Sheet, column: str, rule: str
) -> DataFrame:
    return df.select(
        F.lit(sheet.table).alias("table_name"),
        "src_row",
        F.lit(column).alias("column_name"),
        F.col(column).alias("old_value"),
        "new_value",
        F.lit(rule).alias("rule"),
    )


def _build_name_corrections(
    staging: Staging, sheet: Sheet, column: str, name_mapping: DataFrame, rule: str
) -> DataFrame:
    keyed_rows = staging.rows(sheet).withColumn("name_key", match_key(column))
    if not is_broadcastable(name_mapping):
        keyed_rows = KeyBloomFilter(name_mapping, "name_key").candidates(keyed_rows)
    return _build_corrections(
        lookup_join(keyed_rows, name_mapping, "name_key", spread_by=["src_row"]),
        sheet,
        column,
        rule,
    )


def find_comma_prices(staging: Staging) -> DataFrame:
    """Return corrections for prices that parse once the comma is replaced with a decimal point."""
    comma_prices = staging.rows(PRODUCT_SHEET).filter(F.col("price").contains(","))
    normalized = comma_prices.withColumn(
        "new_value", F.replace("price", F.lit(","), F.lit("."))
    )
    return _build_corrections(
        normalized.filter(to_decimal("new_value").isNotNull()),
        PRODUCT_SHEET,
        "price",
        "decimal_comma",
    )


def find_decimal_commas(staging: Staging) -> DataFrame:
    """Return the unambiguous corrections from ``find_comma_prices``.

    A comma followed by exactly three digits may be a thousands separator, so those prices are excluded.
    """
    return find_comma_prices(staging).filter(
        F.length(_extract_digits(F.substring_index("old_value", ",", -1))) != 3
    )


def _extract_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\P{Nd}", "")


def _has_same_digits() -> Column:
    """Check that both names have the same digits; a different digit indicates numbering, not a typo."""
    return _extract_digits("name_key") == _extract_digits("new_value")


def find_lookup_typos(staging: Staging) -> DataFrame:
    """Return corrections for rare lookup names that are one edit from, or a prefix of, a much more frequent name."""
    spellings = materialize(count_spellings(staging, PRODUCT_LOOKUPS))
    name_counts = spellings.groupBy(
        F.concat_ws("/", "lookup_name", F.lower("spelling")).alias("leader")
    ).agg(F.min("spelling").alias("new_value"), F.sum("row_count").alias("leader_rows"))
    clustered = cluster_typos(spellings).withColumn(
        "leader", F.concat_ws("/", "lookup_name", "group_key")
    )
    candidates = lookup_join(clustered, name_counts, "leader", spread_by=["name_key"])
    is_rare = F.col("row_count") * TYPO_FREQUENCY_RATIO <= F.col("leader_rows")
    is_similar = (F.levenshtein("name_key", "group_key", 1) == 1) | F.startswith(
        "group_key", "name_key"
    )
    typos = materialize(candidates.filter(is_rare & is_similar & _has_same_digits()))
    return union_all(
        _build_name_corrections(
            staging,
            PRODUCT_SHEET,
            lookup.column,
            typos.filter(F.col("lookup_name") == lookup.table),
            "typo",
        )
        for lookup in PRODUCT_LOOKUPS
    )


def find_client_typos(staging: Staging) -> DataFrame:
    """Return corrections for unmatched client names that are one edit away from exactly one client."""
    suggestions = suggest_clients(
        staging.rows(ORDER_SHEET), StagedShop(staging).read("users")
    )
    unique_matches = suggestions.filter(F.col("candidates") == 1).select(
        "name_key", F.col("full_name").alias("new_value")
    )
    return _build_name_corrections(
        staging,
        ORDER_SHEET,
        "client_name",
        materialize(unique_matches.filter(_has_same_digits())),
        "typo",
    )


def propose_corrections(staging: Staging) -> DataFrame:
    """Return the corrections found by all rules in this module, each tagged with its ``rule``."""
    spark = staging.rows(PRODUCT_SHEET).sparkSession
    rules = [
        lambda: find_decimal_commas(staging),
        lambda: find_lookup_typos(staging),
        lambda: find_client_typos(staging),
    ]
    return union_all(run_concurrently(spark, rules))


def with_corrections(staging: Staging, corrections: DataFrame) -> Staging:
    """Return the staging tables with ``corrections`` applied, skipping any whose ``old_value`` no longer matches."""
    sheets = {sheet.table: sheet for sheet in SHEETS}

    def correct_table(table: str) -> DataFrame:
        columns = sheets[table].columns
        change = F.struct("old_value", "new_value")
        row_changes = (
            corrections.filter(F.col("table_name") == table)
            .groupBy(F.col("src_row").cast("bigint").alias("src_row"))
            .agg(
                *(
                    F.max(F.when(F.col("column_name") == column, change)).alias(
                        f"_{column}"
                    )
                    for column in columns
                )
            )
        )

        def correct_column(column: str) -> Column:
            should_apply = F.isnotnull(f"_{column}") & F.col(column).eqNullSafe(
                F.col(f"_{column}.old_value")
            )
            return (
                F.when(should_apply, F.col(f"_{column}.new_value"))
                .otherwise(F.col(column))
                .alias(column)
            )

        staged = staging.rows(sheets[table])
        bloom_filter = KeyBloomFilter(row_changes, "src_row")
        corrected = (
            bloom_filter.candidates(staged)
            .join(row_changes, "src_row", "left")
            .select("src_row", *map(correct_column, columns))
        )
        return corrected.unionByName(bloom_filter.others(staged))

    return Staging(correct_table)
