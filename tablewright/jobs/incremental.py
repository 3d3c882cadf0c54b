"""Jobs that apply incremental feeds to freshly migrated tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.workspace import (
    ORDER_TABLES,
    PRODUCT_TABLES,
    USER_TABLES,
    Workspace,
)
from tablewright.operators.frames import union_all
from tablewright.operators.versions import differences
from tablewright.plans import catch_up, history
from tablewright.plans.model import (
    ORDER_SHEET,
    PRODUCT_LOOKUPS,
    PRODUCT_SHEET,
    PUBLIC_COLUMNS,
    STATUS,
    USER_SHEET,
)
from tablewright.runtime import run_concurrently, materialize


def migrate_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three feeds to the migrated tables and return row counts before and after."""
    job = Workspace(spark, data_dir)
    job.load("roles", *catch_up.MERGED_TABLES, unique_keys=True)
    before = job.warehouse.row_counts(catch_up.MERGED_TABLES).toDF(
        "table_name", "rows_before"
    )
    catch_up.apply_feeds(job.staging, job.warehouse)
    return before.join(
        job.warehouse.row_counts(catch_up.MERGED_TABLES).toDF(
            "table_name", "rows_after"
        ),
        "table_name",
    )


def append_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the user feed, assigning surrogate keys after the current maximum."""
    job = Workspace(spark, data_dir)
    shop = job.load(*USER_TABLES)
    catch_up.append_users(job.warehouse, job.staging.feed(USER_SHEET))
    return shop.read("users").select(
        "user_id", "role_id", "full_name", "login", "feed_id"
    )


def _extend_product_lookups(job: Workspace) -> None:
    feed = job.staging.feed(PRODUCT_SHEET)
    tasks = [
        partial(catch_up.extend_lookup, job.warehouse, lookup, feed)
        for lookup in PRODUCT_LOOKUPS
    ]
    run_concurrently(job.spark, tasks)


def append_lookup_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new categories, manufacturers and suppliers from the feed, preserving existing keys."""
    job = Workspace(spark, data_dir)
    shop = job.load(*(lookup.table for lookup in PRODUCT_LOOKUPS))
    lookups_before = {lookup: shop.read(lookup.table) for lookup in PRODUCT_LOOKUPS}
    _extend_product_lookups(job)
    return union_all(
        shop.read(lookup.table)
        .join(lookups_before[lookup].toDF(lookup.id, "earlier_name"), lookup.id, "left")
        .select(
            F.lit(lookup.table).alias("lookup_name"),
            F.col(lookup.name).alias("member_name"),
            F.col(lookup.id).alias("member_id"),
            F.isnull("earlier_name").alias("is_new"),
        )
        for lookup in PRODUCT_LOOKUPS
    )


def _merge_product_feed(job: Workspace) -> None:
    _extend_product_lookups(job)
    catch_up.upsert_products(job.warehouse, job.staging.feed(PRODUCT_SHEET))


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed, keeping the latest valid record for each article."""
    job = Workspace(spark, data_dir)
    shop = job.load(*PRODUCT_TABLES, unique_keys=True)
    _merge_product_feed(job)
    columns = ["title", "price", "current_discount", "quantity_in_stock"]
    merged = catch_up.with_merge_action(
        shop.catalogue(*columns, "category_name", "src_row", "feed_id")
    )
    return merged.select(
        "article_key",
        *columns,
        F.lower("category_name").alias("category_key"),
        "feed_id",
        "action",
    )


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the products before and after merging the feed; many records are re-exported unchanged."""
    job = Workspace(spark, data_dir)
    shop = job.load(*PRODUCT_TABLES, unique_keys=True)
    compare_columns = PUBLIC_COLUMNS["products"]
    before = shop.catalogue(*compare_columns)
    _merge_product_feed(job)
    return differences(before, shop.catalogue(*compare_columns), "article_key")


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed, keeping the latest valid record for each order."""
    job = Workspace(spark, data_dir)
    shop = job.load(*ORDER_TABLES, unique_keys=True)
    feed = job.staging.feed(ORDER_SHEET)
    run_concurrently(
        spark,
        [
            partial(catch_up.append_users, job.warehouse, job.staging.feed(USER_SHEET)),
            partial(catch_up.extend_lookup, job.warehouse, STATUS, feed),
        ],
    )
    catch_up.upsert_orders(job.warehouse, feed)
    columns = [
        "order_date",
        "delivery_date",
        "pickup_point_id",
        "user_id",
        "receive_code",
    ]
    merged = catch_up.with_merge_action(
        shop.orders(*columns, "status_name", "src_row", "feed_id")
    )
    return merged.select(
        "order_id",
        *columns,
        F.lower("status_name").alias("status_key"),
        "feed_id",
        "action",
    )


def refresh_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the order lines of re-exported orders only."""
    job = Workspace(spark, data_dir)
    shop = job.load(*PRODUCT_TABLES, "order_lines", unique_keys=True)
    _merge_product_feed(job)
    catch_up.refresh_order_lines(job.warehouse, job.staging.feed(ORDER_SHEET))
    return shop.read("order_lines").select(
        "order_id", "pair_no", "article", "quantity", "feed_id"
    )


def relink_late_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing clients on migrated orders from late-arriving user records."""
    job = Workspace(spark, data_dir)
    job.load(*ORDER_TABLES, unique_keys=True)
    catch_up.append_users(job.warehouse, job.staging.feed(USER_SHEET))
    return catch_up.backfill_order_clients(job.warehouse)


def _build_price_history(job: Workspace) -> DataFrame:
    return history.build_price_history(
        job.staging.rows(PRODUCT_SHEET), job.staging.feed(PRODUCT_SHEET)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each article's price and discount history with validity intervals (SCD Type 2)."""
    job = Workspace(spark, data_dir)
    return job.warehouse.save("product_price_history", _build_price_history(job))


def price_lines_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the feed's order lines as of each order's first export time."""
    job = Workspace(spark, data_dir)
    return history.lines_priced_as_of(
        job.staging.feed(ORDER_SHEET), materialize(_build_price_history(job))
    )


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving order records that lag previously received ones by an hour or more."""
    return history.find_late_arrivals(
        Workspace(spark, data_dir).staging.feed(ORDER_SHEET)
    )
