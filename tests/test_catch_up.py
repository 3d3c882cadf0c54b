from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest

from tablewright.plans import catch_up
from tablewright.plans.migration import Migration
from tablewright.plans.shop import StoredShop
from tablewright.quality.constraints import check_referential_integrity
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse
from tests import shops
from tests.support import FailingWarehouse, Outage, collect_counter, collect_dict

QUARANTINE_TABLES = (
    "rejected_user_feed",
    "rejected_product_feed",
    "rejected_order_feed",
)


def snapshot_tables(
    warehouse, table_names=catch_up.MERGED_TABLES + QUARANTINE_TABLES
) -> dict[str, Counter]:
    return {name: collect_counter(warehouse.read(name)) for name in table_names}


@pytest.fixture(scope="module")
def copy_of_keyed(keyed, tmp_path_factory):
    return lambda: Warehouse(
        keyed.spark,
        str(shutil.copytree(keyed.root, tmp_path_factory.mktemp("copy") / "tables")),
    )


@pytest.fixture(scope="module")
def caught_up(small, copy_of_keyed) -> Warehouse:
    warehouse = copy_of_keyed()
    catch_up.apply_feeds(small, warehouse)
    return warehouse


def test_keeps_latest_valid_record_despite_out_of_order_arrival(caught_up):
    products = collect_dict(
        catch_up.with_merge_action(caught_up.read("products")),
        "article_key",
        "feed_id",
        "action",
    )
    assert products == {
        "a": (10, "updated"),
        "b": (None, "kept"),
        "e": (30, "inserted"),
    }
    orders = collect_dict(
        caught_up.read("sales_orders"), "order_id", "feed_id", "user_id"
    )
    assert orders == {
        1: (10, 2),
        2: (None, 3),
        3: (None, None),
        5: (30, 5),
        70000: (None, None),
    }


def test_order_lines_reflect_upserted_orders(caught_up):
    lines = collect_counter(
        StoredShop(caught_up).lines(), "order_id", "article", "quantity"
    )
    assert lines == Counter(
        [(2, "a", 1), (3, "B", 4), (5, "E", 1), (5, "A", 2), (70000, "A", 7)]
    )


def test_merge_does_not_rewrite_unaffected_files(as_if_large, small_dir, tmp_path):
    staging = Staging.in_folder(as_if_large, small_dir)
    warehouse = Warehouse(as_if_large, str(tmp_path))
    unchanged_filters = {
        "products": "article_key = 'b'",
        "sales_orders": "order_id = 70000",
        "order_lines": "order_id = 70000",
    }

    def get_file_paths() -> list[Counter]:
        return [
            collect_counter(
                warehouse.read(name).filter(condition), "_metadata.file_path"
            )
            for name, condition in unchanged_filters.items()
        ]

    Migration(staging, warehouse, unique_keys=True).run()
    paths_before = get_file_paths()
    catch_up.apply_feeds(staging, warehouse)
    assert all(paths_before)
    assert get_file_paths() == paths_before


def test_inserts_rewrite_no_files_and_single_update_rewrites_one(as_if_large, tmp_path):
    sparse_order_ids = range(0, 2**32, 2**28)
    tables = {
        "stg_products": [
            (src_row, *shops.make_product(f"A{src_row:02d}")) for src_row in range(16)
        ],
        "stg_orders": [
            (src_row, *shops.make_order(str(order_id), "A01, 1"))
            for src_row, order_id in enumerate(sparse_order_ids)
        ],
        "product_feed": [
            (1, shops.timestamp_at_hour(1), *shops.make_product("A07", price="99"))
        ],
        "order_feed": [
            (
                order_id,
                shops.timestamp_at_hour(1),
                *shops.make_order(str(order_id + 1), "A02, 2"),
            )
            for order_id in sparse_order_ids
        ],
    }
    staging = Staging.in_folder(as_if_large, shops.write_shop(tmp_path, tables))
    warehouse = Warehouse(as_if_large, str(tmp_path / "tables"))

    def get_file_paths() -> list[set[str]]:
        return [
            set(collect_counter(warehouse.read(name), "_metadata.file_path"))
            for name in catch_up.MERGED_TABLES[-3:]
        ]

    Migration(staging, warehouse, unique_keys=True).run()
    paths_before = get_file_paths()
    catch_up.apply_feeds(staging, warehouse)
    assert [len(old) for old in paths_before] == [4, 4, 4]
    assert [
        len(old - new) for old, new in zip(paths_before, get_file_paths(), strict=True)
    ] == [1, 0, 0]
    assert [
        warehouse.read(name).count()
        for name in ("products", "sales_orders", "order_lines")
    ] == [16, 32, 32]


def test_merge_preserves_referential_integrity(caught_up):
    violations_df = check_referential_integrity(caught_up).filter("broken_rows > 0")
    # The one orphaned row comes from the migration, which keeps the line for order 4 (an order with no status).
    assert collect_counter(
        violations_df, "table_name", "column_name", "broken_rows"
    ) == {("order_lines", "order_id", 1): 1}


def test_invalid_records_are_quarantined_without_passwords(caught_up):
    assert [
        collect_dict(caught_up.read(name), "feed_id", "reason")
        for name in QUARANTINE_TABLES
    ] == [
        {20: "missing_role"},
        {40: "malformed_value", 50: "missing_article"},
        {40: "malformed_value"},
    ]
    assert shops.PASSWORD not in str(snapshot_tables(caught_up, QUARANTINE_TABLES))


@pytest.mark.parametrize(
    ("stopped_in", "after"),
    [("users", False), ("products", False), ("order_lines", True)],
)
def test_rerun_recovers_from_partial_failure(
    small, copy_of_keyed, caught_up, stopped_in, after
):
    warehouse = copy_of_keyed()
    with pytest.raises(Outage):
        catch_up.apply_feeds(small, FailingWarehouse(warehouse, stopped_in, after))
    catch_up.apply_feeds(small, warehouse)
    assert snapshot_tables(warehouse) == snapshot_tables(caught_up)


def test_rerun_writes_no_files(small, caught_up):
    paths_before = set(Path(caught_up.root).rglob("*"))
    catch_up.apply_feeds(small, caught_up)
    assert set(Path(caught_up.root).rglob("*")) == paths_before


def test_feeds_can_be_applied_incrementally(spark, small_dir, copy_of_keyed, caught_up):
    def stage_batch(condition: str) -> Staging:
        return Staging(
            lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").filter(
                condition
            )
        )

    warehouse = copy_of_keyed()
    catch_up.apply_feeds(stage_batch("feed_id <= 10"), warehouse)
    catch_up.apply_feeds(stage_batch("feed_id > 10"), warehouse)
    table_names = ("users", "sales_orders", "order_lines", *QUARANTINE_TABLES)
    assert snapshot_tables(warehouse, table_names) == snapshot_tables(
        caught_up, table_names
    )
    columns = ("price", "manufacturer_name", "src_row", "feed_id")
    assert collect_counter(
        StoredShop(warehouse).catalogue(*columns)
    ) == collect_counter(StoredShop(caught_up).catalogue(*columns))


def test_backfill_updates_only_missing_clients(small, copy_of_keyed, caught_up):
    warehouse = copy_of_keyed()
    catch_up.apply_feeds(small, warehouse)
    assert collect_counter(catch_up.backfill_order_clients(warehouse)) == {
        (3, 5, 10, 1): 1
    }
    assert catch_up.backfill_order_clients(warehouse).isEmpty()
    changed_df = warehouse.read("sales_orders").exceptAll(
        caught_up.read("sales_orders")
    )
    assert collect_counter(
        changed_df, "order_id", "user_id", "pickup_point_id", "feed_id"
    ) == {(3, 5, 2, None): 1}
    assert (
        warehouse.read("sales_orders").count() == caught_up.read("sales_orders").count()
    )


def test_rejects_tables_loaded_without_unique_keys(small, copy_of_keyed):
    warehouse = copy_of_keyed()
    Migration(small, warehouse).load(["products"])
    with pytest.raises(ValueError, match="unique_keys=True"):
        catch_up.apply_feeds(small, warehouse)
