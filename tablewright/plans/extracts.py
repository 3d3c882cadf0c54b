"""Flat extracts: migrated orders in their source spreadsheet format, and a sample for trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import format_date, to_bigint
from tablewright.functions.text import match_key
from tablewright.operators.joins import lookup_join
from tablewright.operators.packed import explode_odd_tokens, pack_pairs
from tablewright.plans.model import ORDER_SHEET, POINT_SHEET, PRODUCT_SHEET, USER_SHEET
from tablewright.plans.shop import Shop
from tablewright.runtime import run_concurrently
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse


def flat_orders(shop: Shop) -> DataFrame:
    """Return one row per order in the order sheet format, with its lines packed into ``items``."""
    columns = [
        "order_date",
        "delivery_date",
        "pickup_point_id",
        "user_id",
        "receive_code",
        "status_name",
    ]
    shop = shop.settled(*columns)
    orders = shop.orders(*columns)
    user_names = shop.read("users").select("user_id", "full_name")
    items = pack_pairs(shop.lines(), ["order_id"], "article", "quantity", "items")
    return (
        lookup_join(orders, user_names, "user_id", "left", spread_by=["order_id"])
        .join(items, "order_id", "left")
        .select(
            F.col("order_id").cast("string").alias("order_no"),
            "items",
            format_date("order_date").alias("order_date"),
            format_date("delivery_date").alias("delivery_date"),
            F.col("pickup_point_id").cast("string").alias("pickup_point"),
            F.col("full_name").alias("client_name"),
            F.col("receive_code").cast("string"),
            F.col("status_name").alias("status"),
        )
    )


def write_sample_subset(
    staging: Staging, target: Warehouse, modulus: int = 20
) -> Staging:
    """Write the orders whose number is divisible by ``modulus``, plus the users and products they reference.

    Duplicate order numbers are sampled together. All pickup points are kept because orders reference them by position.
    """
    orders = target.save(
        ORDER_SHEET.table,
        staging.rows(ORDER_SHEET).filter(to_bigint("order_no") % modulus == 0),
    )

    def save_referenced_rows(
        sheet: Sheet, column: str, referencing_df: DataFrame, foreign_key: str
    ) -> None:
        referenced_keys = referencing_df.select(
            match_key(foreign_key).alias("_key")
        ).distinct()
        df = staging.rows(sheet).withColumn("_key", match_key(column))
        target.save(
            sheet.table,
            lookup_join(
                df, referenced_keys, "_key", "left_semi", spread_by=["src_row"]
            ).drop("_key"),
        )

    run_concurrently(
        target.spark,
        [
            lambda: save_referenced_rows(
                USER_SHEET, "full_name", orders, "client_name"
            ),
            lambda: save_referenced_rows(
                PRODUCT_SHEET, "article", explode_odd_tokens(orders, "items"), "items"
            ),
            lambda: target.save(POINT_SHEET.table, staging.rows(POINT_SHEET)),
        ],
    )
    return Staging(target.read)
