from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tablewright.plans.migration import REJECT_REPORTS, Migration
from tablewright.plans.model import TABLES
from tablewright.plans.shop import StagedShop, StoredShop
from tablewright.quality import constraints, reconciliation
from tablewright.sources.staging import SchemaMismatchError, Staging
from tablewright.sources.warehouse import Warehouse
from tests import shops
from tests.support import FailingWarehouse, Outage, collect_counter, collect_dict


def snapshot_tables(warehouse) -> dict[str, Counter]:
    return {
        name: collect_counter(warehouse.read(name)) for name in TABLES + REJECT_REPORTS
    }


@pytest.fixture(scope="module")
def migrated(spark, small, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("migrated")))
    Migration(small, warehouse).run()
    return warehouse


def test_pickup_points_are_keyed_by_position_not_line_number(migrated):
    assert collect_dict(migrated.read("pickup_points"), "pickup_point_id", "city") == {
        1: "Northam",
        2: "Southam",
    }


def test_orders_join_only_to_clients_and_fan_out_on_duplicate_names(migrated):
    expected = Counter([(1, 2), (1, 2), (2, 3), (2, 4), (3, None), (70000, None)])
    assert (
        collect_counter(migrated.read("sales_orders"), "order_id", "user_id")
        == expected
    )


def test_products_are_cast_or_quarantined(migrated):
    assert collect_dict(migrated.read("products"), "src_row", "price") == {
        1: 1414,
        2: 10,
        3: Decimal("12.51"),
    }
    rejected = collect_dict(
        migrated.read("rejected_products"), "article", "price", "reason"
    )
    assert rejected == {
        "C": ("ten", "malformed_value"),
        "D": ("10", "missing_category"),
    }


def test_passwords_are_written_only_to_users_table(migrated):
    assert [
        name
        for name, rows in snapshot_tables(migrated).items()
        if shops.PASSWORD in str(rows)
    ] == ["users"]


def test_quality_check_results_match_before_and_after_migration(small, migrated):
    before = StagedShop(small)
    after = StoredShop(migrated)
    for check in (constraints.duplicate_keys, constraints.orphans):
        assert collect_counter(check(before)) == collect_counter(check(after))
    for check in (reconciliation.load_balance, reconciliation.monthly_totals):
        assert collect_counter(check(small)) == collect_counter(check(small, migrated))


def test_missing_column_fails_before_any_write(spark, small_dir, warehouse):
    staging = Staging(
        lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").drop("status")
    )
    with pytest.raises(
        SchemaMismatchError, match="stg_orders: status must be string but is missing"
    ):
        Migration(staging, warehouse).run()
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("stopped_in", ["roles", "products", "order_lines"])
def test_resume_matches_full_run_regardless_of_failure_point(
    small, migrated, warehouse, stopped_in
):
    with pytest.raises(Outage):
        Migration(small, FailingWarehouse(warehouse, stopped_in)).run()
    committed_files = {
        name: warehouse.read(name).inputFiles()
        for name in TABLES
        if warehouse.exists(name)
    }
    assert stopped_in not in committed_files

    Migration(small, warehouse).resume()
    assert snapshot_tables(warehouse) == snapshot_tables(migrated)
    assert {
        name: warehouse.read(name).inputFiles() for name in committed_files
    } == committed_files

    paths_before = set(Path(warehouse.root).rglob("*"))
    Migration(small, warehouse).resume()
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_resumed_rerun_leaves_no_stale_tables(
    spark, small, migrated, untidy_dir, warehouse
):
    Migration(Staging.in_folder(spark, untidy_dir), warehouse).run()
    with pytest.raises(Outage):
        Migration(small, FailingWarehouse(warehouse, "users")).run()
    with pytest.raises(ValueError, match="unique_keys=False"):
        Migration(small, warehouse, unique_keys=True).resume()
    Migration(small, warehouse).resume()
    assert snapshot_tables(warehouse) == snapshot_tables(migrated)


def test_strict_run_loads_clean_input_and_drops_failed_and_skipped_tables(
    spark, tmp_path_factory, warehouse
):
    def run_strict_migration(tables) -> list[str]:
        staging = Staging.in_folder(
            spark, shops.write_shop(tmp_path_factory.mktemp("strict"), tables)
        )
        return [
            row.outcome
            for row in Migration(staging, warehouse)
            .run_strict()
            .orderBy("step_no")
            .collect()
        ]

    clean_tables = shops.SMALL_SHOP | {
        "stg_products": [
            (1, *shops.make_product("A")),
            (2, *shops.make_product("B", "ten", None)),
        ]
    }
    assert run_strict_migration(clean_tables) == ["loaded"] * 10
    assert run_strict_migration(
        clean_tables | {"stg_orders": [(1, *shops.make_order(None, "A, 1"))]}
    ) == ["loaded"] * 8 + ["failed", "skipped"]
    assert [name for name in TABLES if not warehouse.exists(name)] == [
        "sales_orders",
        "order_lines",
    ]
