"""Rejected data and rejection reasons. Every record or order item is either loaded or reported here."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import to_bigint
from tablewright.functions.text import match_key, trim_text
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join
from tablewright.plans import loads
from tablewright.plans.model import (
    ORDER_RULES,
    ORDER_SHEET,
    PRODUCT_RULES,
    PRODUCT_SHEET,
    USER_SHEET,
)
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging

_RULES = {PRODUCT_SHEET: PRODUCT_RULES, ORDER_SHEET: ORDER_RULES}


def get_rejected_records(records: DataFrame, sheet: Sheet) -> DataFrame:
    """Return rejected user, product or order records with a ``reason``, excluding sensitive columns."""
    records = records.drop(*sheet.secret)
    if sheet is not USER_SHEET:
        return _RULES[sheet].rejected(records)
    reason = F.when(F.isnull("role_name"), "missing_role").otherwise("unknown_role")
    return records.filter(loads.role_id("role_name").isNull()).withColumn(
        "reason", reason
    )


def combine_rejects(rejects_by_sheet: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Union the ``get_rejected_records`` results of several staging tables, identifying records by natural key."""
    return union_all(
        records.select(
            F.lit(sheet.table).alias("table_name"),
            "src_row",
            "reason",
            trim_text(sheet.natural_key).alias("natural_key"),
        )
        for sheet, records in rejects_by_sheet.items()
    )


def validate_order_lines(staging: Staging) -> DataFrame:
    """Return one row per order item with its rejection ``reason``, which is null for valid items."""
    articles = (
        PRODUCT_RULES.judged(staging.rows(PRODUCT_SHEET))
        .groupBy(match_key("article").alias("article_key"))
        .agg(F.bool_or(F.isnull("reason")).alias("is_loaded"))
    )
    orders = staging.rows(ORDER_SHEET).select(
        "src_row", "items", to_bigint("order_no").alias("order_id")
    )
    reason = (
        F.when(F.isnull("order_id"), "bad_order_no")
        .when(F.isnull("quantity_text"), "no_quantity")
        .when(F.isnull("quantity"), "bad_quantity")
        .when(F.isnull("is_loaded"), "unknown_article")
        .when(~F.col("is_loaded"), "dropped_product")
    )
    items = loads.explode_order_items(orders)
    item_keys = loads.extract_article_keys(orders)
    joined = lookup_join(
        items,
        articles,
        "article_key",
        "left",
        spread_by=["src_row", "pair_no"],
        keys_like=item_keys,
    )
    columns = "src_row", "pair_no", "order_id", "article", "quantity", "quantity_text"
    return joined.select(*columns, reason.alias("reason"))


def malformed_cells(staging: Staging) -> DataFrame:
    """Return one row per cell that fails strict numeric or date conversion."""
    return union_all(
        rules.malformed_cells(staging.rows(sheet), "src_row").select(
            F.lit(sheet.table).alias("table_name"), "*"
        )
        for sheet, rules in _RULES.items()
    )
