"""Merge incremental exports (feeds) into migrated tables.

Each step compares the feed with the existing data and commits its table atomically. Steps are
therefore idempotent: redelivered rows have no effect, and an interrupted run can be rerun to finish.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import match_key
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join
from tablewright.operators.key_filter import KeyBloomFilter
from tablewright.operators.lookups import Lookup, get_next_id, resolve
from tablewright.operators.ordering import number_rows
from tablewright.operators.versions import get_last_per_key
from tablewright.plans import loads, model
from tablewright.plans.migration import read_lookup_tables
from tablewright.plans.model import FEED_VERSION, ORDER_SHEET, PRODUCT_SHEET, USER_SHEET
from tablewright.plans.shop import require_unique_keys
from tablewright.quality.rejects import get_rejected_records
from tablewright.runtime import run_concurrently, materialize, scratch_scope
from tablewright.sources.sheets import Sheet
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import (
    FILE,
    Table,
    Warehouse,
    collect_file_paths,
    in_key_range,
)

MERGED_TABLES = (
    *(lookup.table for lookup in model.LOOKUP_SHEETS),
    "users",
    "products",
    "sales_orders",
    "order_lines",
)


def apply_feeds(staging: Staging, warehouse: Warehouse) -> None:
    """Apply all three feeds to a warehouse that was migrated with unique keys."""
    require_unique_keys(warehouse, "products", "sales_orders")
    feeds = {
        sheet: staging.feed(sheet) for sheet in (USER_SHEET, PRODUCT_SHEET, ORDER_SHEET)
    }
    dimension_tasks = [
        partial(append_users, warehouse, feeds[USER_SHEET]),
        *(
            partial(extend_lookup, warehouse, lookup, feeds[sheet])
            for lookup, sheet in model.LOOKUP_SHEETS.items()
        ),
    ]
    upsert_tasks = [
        partial(upsert_products, warehouse, feeds[PRODUCT_SHEET]),
        partial(upsert_orders, warehouse, feeds[ORDER_SHEET]),
    ]
    with scratch_scope():
        run_concurrently(warehouse.spark, dimension_tasks)
        run_concurrently(warehouse.spark, upsert_tasks)
        order_records = feeds[ORDER_SHEET].drop("client_name").distinct()
        current_records = order_records.join(
            warehouse.read("sales_orders"), "feed_id", "left_semi"
        )
        refresh_order_lines(warehouse, current_records)


def _with_quarantine(sheet: Sheet):
    """Return a decorator that quarantines a feed's invalid records concurrently with the wrapped step."""

    def decorator(step: Callable[[Warehouse, DataFrame], None]):
        @wraps(step)
        def wrapper(warehouse: Warehouse, feed: DataFrame) -> None:
            run_concurrently(
                warehouse.spark,
                [
                    partial(step, warehouse, feed),
                    partial(quarantine, warehouse, sheet, feed),
                ],
            )

        return wrapper

    return decorator


def quarantine(warehouse: Warehouse, sheet: Sheet, feed: DataFrame) -> None:
    """Append the feed's invalid records to ``rejected_<feed>``, deduplicated and with a rejection reason."""
    rejected = get_rejected_records(feed, sheet)
    if sheet is PRODUCT_SHEET:
        missing_article = model.PRODUCT_RULES.judged(feed).filter(
            F.isnull("article") & F.isnull("reason")
        )
        rejected = rejected.unionByName(
            missing_article.withColumn("reason", F.lit("missing_article"))
        )
    table = Table.like(f"rejected_{sheet.feed}", rejected)
    if warehouse.exists(table.name):
        _append_if_not_empty(
            warehouse, table, _filter_new_records(rejected, warehouse.read(table.name))
        )
    else:
        warehouse.append(table, rejected.distinct())


@_with_quarantine(USER_SHEET)
def append_users(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append each new feed record as a user, assigning sequential IDs after the current maximum."""
    existing = warehouse.read("users")
    new_users = _filter_new_records(loads.clean_user_records(feed), existing)
    _append_if_not_empty(
        warehouse,
        model.USERS,
        number_rows(
            new_users, ["feed_id"], "user_id", get_next_id(existing, "user_id")
        ),
    )


def extend_lookup(warehouse: Warehouse, lookup: Lookup, feed: DataFrame) -> None:
    """Append new names to a lookup table. Existing entries keep their IDs and spellings."""
    _append_if_not_empty(
        warehouse,
        model.lookup_table(lookup),
        lookup.additions(warehouse.read(lookup.table), feed),
    )


@_with_quarantine(PRODUCT_SHEET)
def upsert_products(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the latest valid record for each article. The three lookups must be extended first."""
    latest = get_last_per_key(
        loads.get_keyed_products(feed), "article_key", FEED_VERSION
    )
    resolved = resolve(
        latest,
        read_lookup_tables(warehouse, *model.PRODUCT_LOOKUPS),
        spread_by=["feed_id"],
    )
    _upsert(
        warehouse,
        model.UNIQUE_PRODUCTS,
        resolved,
        feed.select(match_key("article").alias("article_key")),
    )


@_with_quarantine(ORDER_SHEET)
def upsert_orders(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the latest valid record for each order. New users and statuses must be loaded first."""
    valid = model.ORDER_RULES.accepted(feed.drop("items"))
    latest = loads.join_first_matching_client(
        get_last_per_key(valid, "order_id", FEED_VERSION), warehouse.read("users"), feed
    )
    resolved = resolve(
        latest, read_lookup_tables(warehouse, model.STATUS), spread_by=["feed_id"]
    )
    _upsert(warehouse, model.UNIQUE_ORDERS, resolved, loads.with_order_id(feed))


def refresh_order_lines(warehouse: Warehouse, feed: DataFrame) -> None:
    """Replace the lines of each order in the feed with those from its latest valid record.

    Only files with changed lines are rewritten. The feed must contain each order's current record;
    ``apply_feeds`` ensures this by filtering out records superseded by a stored version.
    """
    table = model.LINES_BY_ORDER
    valid = model.ORDER_RULES.accepted(feed).select("order_id", "items", *FEED_VERSION)
    latest = materialize(get_last_per_key(valid, "order_id", FEED_VERSION))
    new_lines = materialize(
        loads.order_lines(
            latest, loads.get_known_articles(warehouse.read("products")), "feed_id"
        )
    )

    def filter_by_orders(lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            lines,
            orders.select("order_id"),
            "order_id",
            how,
            spread_by=["src_row", "pair_no"],
        )

    bloom_filter = KeyBloomFilter(latest, "order_id")
    in_range = in_key_range(table, latest)
    candidates = materialize(
        bloom_filter.candidates(warehouse.read_near(table, in_range))
    )
    # Products are never deleted, so lines are up to date if the old and new counts match per source record.
    old_lines = filter_by_orders(candidates, latest, "left_semi")
    signed_lines = union_all(
        [
            old_lines.withColumn("sign", F.lit(-1)),
            new_lines.withColumn("sign", F.lit(1)),
        ]
    )
    lines_by_record = signed_lines.groupBy("order_id", "feed_id")
    count_diffs = lines_by_record.agg(
        F.sum("sign").alias("balance"), F.collect_set(FILE).alias(FILE)
    )
    stale_orders = materialize(count_diffs.filter(F.col("balance") != 0))
    if not stale_orders.isEmpty():
        affected_files = collect_file_paths(
            stale_orders.select(F.explode(FILE).alias(FILE))
        )
        unchanged = filter_by_orders(
            candidates.filter(F.col(FILE).isin(affected_files)),
            stale_orders,
            "left_anti",
        )
        lines = union_all(
            [unchanged, new_lines.join(stale_orders, "order_id", "left_semi")]
        )
        non_candidates = bloom_filter.others(
            warehouse.read(table.name, affected_files),
            spared=~in_range.eqNullSafe(True),
        )
        warehouse.replace_files(table, affected_files, lines, kept=non_candidates)


def backfill_order_clients(warehouse: Warehouse) -> DataFrame:
    """Link orders that have no client to late-arriving client accounts, and return the new links."""
    new_clients = (
        loads.get_clients(warehouse.read("users").filter(F.isnotnull("feed_id")))
        .groupBy(F.col("client_key").alias("unmatched_client"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.min_by("feed_id", "user_id").alias("feed_id"),
            F.count("*").alias("client_matches"),
        )
    )
    unmatched_orders = (
        warehouse.read("sales_orders").select("order_id", "unmatched_client").dropna()
    )
    links = lookup_join(
        unmatched_orders, new_clients, "unmatched_client", spread_by=["order_id"]
    )
    links = materialize(
        links.select("order_id", "user_id", "feed_id", "client_matches")
    )
    if affected_files := warehouse.files_holding(model.UNIQUE_ORDERS, links):
        updates = links.select(
            "order_id", F.struct("user_id", "client_matches").alias("link")
        )
        updated_orders = (
            warehouse.read("sales_orders", affected_files)
            .join(updates, "order_id", "left")
            .withColumns(
                {
                    "user_id": F.coalesce("link.user_id", "user_id"),
                    "client_matches": F.coalesce(
                        "link.client_matches", "client_matches"
                    ),
                    "unmatched_client": F.when(
                        F.isnull("link"), F.col("unmatched_client")
                    ),
                }
            )
        )
        warehouse.replace_files(model.UNIQUE_ORDERS, affected_files, updated_orders)
    return links


def with_merge_action(merged: DataFrame) -> DataFrame:
    """Add an ``action`` column marking each product or order as ``kept``, ``updated`` or ``inserted`` by the feeds."""
    action = F.when(F.isnull("feed_id"), "kept").when(F.isnull("src_row"), "inserted")
    return merged.withColumn("action", action.otherwise("updated"))


def _filter_new_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    return records.distinct().join(
        existing.select("feed_id").dropna(), "feed_id", "left_anti"
    )


def _append_if_not_empty(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    if not df.isEmpty():
        warehouse.append(table, df)


def _upsert(
    warehouse: Warehouse, table: Table, updates: DataFrame, keys: DataFrame
) -> None:
    """Upsert ``updates``, whose keys must all be in ``keys``. Both sides are unique by key, so joins cannot skew."""
    version = F.struct(*FEED_VERSION)
    bloom_filter = KeyBloomFilter(keys, table.key)
    candidates = bloom_filter.candidates(warehouse.read_near(table, keys))
    current_versions = candidates.select(
        table.key, "src_row", "copies", FILE, version.alias("stored")
    )
    is_newer = F.col("stored.feed_id").isNull() | (version > F.col("stored"))
    changes = materialize(
        updates.join(current_versions, table.key, "left")
        .filter(is_newer)
        .drop("stored")
    )
    if (affected_files := collect_file_paths(changes)) or not changes.isEmpty():
        existing = warehouse.read(table.name, affected_files)
        unchanged = bloom_filter.candidates(existing).join(
            changes, table.key, "left_anti"
        )
        merged = unchanged.unionByName(table.conform(changes))
        warehouse.replace_files(
            table, affected_files, merged, kept=bloom_filter.others(existing)
        )
