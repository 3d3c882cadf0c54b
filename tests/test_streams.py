"""Test stream restarts after a failure just before or just after a micro-batch commit."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.jobs import streams
from tablewright.jobs.expected import build_expected_sql
from tablewright.plans.model import MANUFACTURER, ORDER_SHEET, PRODUCT_SHEET, USER_SHEET
from tablewright.sources.sheets import Sheet
from tablewright.streaming import feeds
from tablewright.streaming.batches import BATCH_SIZE_SETTING
from tablewright.streaming.csv_files import stage_arriving_files
from tablewright.streaming.replay import DropFolder
from tests import shops
from tests.support import (
    FailingWarehouse,
    collect_counter,
    connect_duckdb,
    collect_dict,
    create_session,
)

before_and_after_commit = pytest.mark.parametrize(
    "after", [False, True], ids=["before_commit", "after_commit"]
)


def run_with_outage(
    start_query, warehouse, table: str, after: bool, deliveries
) -> None:
    deliver_first, deliver_second = deliveries
    deliver_first()
    with pytest.raises(StreamingQueryException, match="Outage"):
        start_query(FailingWarehouse(warehouse, table, after)).awaitTermination()
    deliver_second()
    start_query(warehouse).awaitTermination()


def prepare_feed_stream(spark, staging, sheet):
    folder = DropFolder.of_feed(staging.feed(sheet))
    return feeds.read_feed(spark, sheet, folder.path), (
        lambda: folder.deliver(2),
        lambda: folder.deliver(1),
    )


@before_and_after_commit
def test_order_versions_are_counted_exactly_once(spark, small, warehouse, after):
    orders_df, deliveries = prepare_feed_stream(spark, small, ORDER_SHEET)
    run_with_outage(
        partial(feeds.track_current_orders, orders_df),
        warehouse,
        "current_orders",
        after,
        deliveries,
    )
    current_orders = collect_dict(
        warehouse.read("current_orders"),
        "order_id",
        "feed_id",
        "status_key",
        "versions",
    )
    assert current_orders == {1: (10, "done", 2), 5: (30, "new", 1)}


@before_and_after_commit
def test_order_lines_are_logged_exactly_once(spark, small, keyed, warehouse, after):
    shutil.copytree(keyed.root, warehouse.root)
    orders_df, deliveries = prepare_feed_stream(spark, small, ORDER_SHEET)
    run_with_outage(
        partial(feeds.log_order_lines, orders_df),
        warehouse,
        "order_line_log",
        after,
        deliveries,
    )
    assert collect_counter(
        warehouse.read("order_line_log"), "feed_id", "quantity"
    ) == Counter([(20, 9), (30, 2), (40, 1)])


@pytest.mark.parametrize("table", ["manufacturers", "manufacturer_assignments"])
def test_lookup_ids_have_no_gaps_or_duplicates(spark, small, keyed, warehouse, table):
    shutil.copytree(keyed.root, warehouse.root)
    products_df, deliveries = prepare_feed_stream(spark, small, PRODUCT_SHEET)
    run_with_outage(
        partial(feeds.assign_lookup_keys, MANUFACTURER, products_df),
        warehouse,
        table,
        True,
        deliveries,
    )
    assert collect_counter(warehouse.read("manufacturers")) == Counter(
        [(1, "Acme"), (2, "Zenith"), (3, "Borealis")]
    )
    assigned_ids = collect_dict(
        warehouse.read("manufacturer_assignments"), "feed_id", "manufacturer_id"
    )
    assert assigned_ids == {10: 2, 20: 3, 30: 1, 40: 1, 50: 1}


@before_and_after_commit
def test_files_are_staged_exactly_once_regardless_of_age(tmp_path, warehouse, after):
    sheet = Sheet("notes", {"text": "Text"})
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()

    def deliver_backdated_file() -> None:
        (landing_dir / "notes_1.csv").write_text("Extra;Text\nx;late")
        os.utime(landing_dir / "notes_1.csv", (1e9, 1e9))

    deliveries = (
        lambda: (landing_dir / "notes_2.csv").write_text("Text\nsame\nsame"),
        deliver_backdated_file,
    )
    run_with_outage(
        partial(stage_arriving_files, str(landing_dir), sheet),
        warehouse,
        "stg_notes",
        after,
        deliveries,
    )
    assert collect_dict(warehouse.read("stg_notes"), "src_row", "text") == {
        1: "same",
        2: "same",
        3: "late",
    }


def test_backlog_is_processed_in_bounded_batches(spark, small, warehouse):
    orders_df, deliveries = prepare_feed_stream(
        create_session(spark, {BATCH_SIZE_SETTING: "1"}), small, ORDER_SHEET
    )
    for deliver in deliveries:
        deliver()
    feeds.track_current_orders(orders_df, warehouse).awaitTermination()
    assert warehouse.labels("current_orders") == {"current_orders_batch": 1}
    assert collect_dict(warehouse.read("current_orders"), "order_id", "versions") == {
        1: 2,
        5: 1,
    }


def test_running_stream_ingests_new_files_and_preserves_session_config(
    spark, small, warehouse
):
    original_conf = spark.conf.getAll
    orders_df, deliveries = prepare_feed_stream(spark, small, ORDER_SHEET)
    query = feeds.monitor_order_feed(orders_df, warehouse, every="100 milliseconds")
    try:
        for deliver in deliveries:
            deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_counter(warehouse.read("order_feed_quality")) == {
        (shops.timestamp_at_hour(0).date(), 5, 4, 0, 1, 3): 1
    }
    assert spark.conf.getAll == original_conf


def test_lookup_stream_reuses_existing_ids_and_assigns_new_ids_sequentially(
    spark, sample_data
):
    folder = str(sample_data / "sf0.01")
    with connect_duckdb(folder) as connection:
        existing_ids = {
            name.lower(): manufacturer_id
            for manufacturer_id, name in connection.sql(
                build_expected_sql("load_manufacturers")
            ).fetchall()
        }
        feed_rows = connection.sql(
            "SELECT feed_id, manufacturer FROM product_feed WHERE manufacturer IS NOT NULL"
        ).fetchall()
    resolved_df = streams.stream_lookup_keys(spark, folder)
    assert collect_dict(resolved_df, "feed_id", "manufacturer_key") == {
        feed_id: name.strip(" ").lower() for feed_id, name in feed_rows
    }
    assignments = collect_dict(
        resolved_df.drop("feed_id").distinct(),
        "manufacturer_key",
        "manufacturer_id",
        "is_new",
    )
    new_assignments = sorted(
        assignment
        for name, assignment in assignments.items()
        if name not in existing_ids
    )
    assert new_assignments and new_assignments == [
        (len(existing_ids) + offset, True)
        for offset in range(1, len(new_assignments) + 1)
    ]
    assert all(
        assignment == (existing_ids[name], False)
        for name, assignment in assignments.items()
        if name in existing_ids
    )


def test_only_hot_clients_are_salted_and_salts_persist_across_restarts(
    spark, small, warehouse
):
    orders_df, order_deliveries = prepare_feed_stream(spark, small, ORDER_SHEET)
    users_df, user_deliveries = prepare_feed_stream(spark, small, USER_SHEET)
    skewed_df = spark.range(300).selectExpr(
        "if(id < 150, 'Cy Ito', string(id)) AS client_name"
    )
    for deliveries, sample_df in (
        (order_deliveries, skewed_df),
        (user_deliveries, None),
    ):
        for deliver in deliveries:
            deliver()
        feeds.match_new_clients(
            orders_df, users_df, warehouse, orders_like=sample_df
        ).awaitTermination()
    assert warehouse.labels("new_client_matches")["salts"] == {"cy ito": 32}
    assert collect_counter(warehouse.read("new_client_matches")) == {
        (30, 10, "5", "cy@shop.test"): 1
    }
