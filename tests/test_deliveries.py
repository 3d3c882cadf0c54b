"""Migration inputs and outputs: ingesting arbitrarily named files and publishing tables for downstream consumers."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.cli import main
from tablewright.plans import catalog, model
from tablewright.plans.delivery import ingest_delivery
from tablewright.plans.second_shop import get_key_mapping, merge_shop
from tablewright.plans.shop import StoredShop
from tablewright.quality.reconciliation import load_balance
from tablewright.sources.warehouse import Warehouse
from tests import shops
from tests.support import FailingWarehouse, Outage, collect_counter, collect_dict

# Source files for a second shop. The accounts and passwords are synthetic test data.
FILES = {
    "where.csv": (model.POINT_SHEET, ["000009;Easton;Mill St;3"]),
    "who.txt": (
        model.USER_SHEET,
        [
            "Guest;No One;no@shop.test;x",
            f"{shops.CLIENT};Eve Ng;eve@shop.test;{shops.PASSWORD}",
        ],
    ),
    "what.csv": (
        model.PRODUCT_SHEET,
        [
            "a;Other;box;1;Depot;Nadir;Drums;0;1;;",
            "Z;Zither;box;2;DEPOT;Nadir;KITES;0;1;;",
        ],
    ),
    "sold 1.csv": (
        model.ORDER_SHEET,
        [
            "2;Z, 1;;;1;Eve Ng;;NEW",
            "",
            "ragged",
            "8;A, 9;;;1;;;",
            "9;A, 2;;;2;Ann Lee;;Lost",
        ],
    ),
}


@pytest.fixture
def delivered(tmp_path) -> Path:
    (tmp_path / "files").mkdir()
    for name, (sheet, lines) in FILES.items():
        (tmp_path / "files" / name).write_text(
            "\n".join([";".join(sheet.headers.values()), *lines])
        )
    (tmp_path / "files" / "notes.csv").write_text("Note\nnot an export")
    return tmp_path / "files"


@pytest.fixture
def stored(keyed, tmp_path) -> Warehouse:
    return Warehouse(keyed.spark, str(shutil.copytree(keyed.root, tmp_path / "tables")))


def test_ingest_identifies_files_by_header_and_tracks_row_lineage(delivered, warehouse):
    report = ingest_delivery(str(delivered), warehouse, {"orders": "sold ?.csv"})
    assert collect_counter(report.refused_files) == {("notes.csv", "unknown_sheet"): 1}
    assert sorted(collect_counter(report.lines)) == [
        ("notes.csv", 2, None, None, "refused"),
        ("sold 1.csv", 2, "orders", 1, "loaded"),
        ("sold 1.csv", 4, "orders", None, "ragged"),
        ("sold 1.csv", 5, "orders", 2, "missing_status"),
        ("sold 1.csv", 6, "orders", 3, "loaded"),
        ("what.csv", 2, "products", 1, "loaded"),
        ("what.csv", 3, "products", 2, "loaded"),
        ("where.csv", 2, "points", 1, "loaded"),
        ("who.txt", 2, "users", 1, "unknown_role"),
        ("who.txt", 3, "users", 2, "loaded"),
    ]
    assert collect_counter(
        warehouse.read("rejected_orders"), "file_name", "line_no"
    ) == {("sold 1.csv", 5): 1}


def test_incomplete_delivery_exits_without_modifying_tables(delivered, stored, capsys):
    files_before = [stored.read(name).inputFiles() for name in model.TABLES]
    file_args = [
        "--points",
        "where.csv",
        "--users",
        "users.csv",
        "--products",
        "what.*",
        "--orders",
        "notes.csv",
    ]
    with pytest.raises(SystemExit, match="no file for users, orders"):
        main(["migrate", str(delivered), stored.root, "--csv", *file_args])
    assert [stored.read(name).inputFiles() for name in model.TABLES] == files_before
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("who.txt", "sold 1.csv", "missing_header", "held")
    )


def test_merge_shop_is_idempotent_after_partial_failure(delivered, stored):
    rows_before = {name: collect_counter(stored.read(name)) for name in model.TABLES}
    with pytest.raises(Outage):
        merge_shop(
            str(delivered), FailingWarehouse(stored, "sales_orders", after=True), {}
        )
    shop = merge_shop(str(delivered), stored, {})
    assert all(
        rows_before[name] <= collect_counter(stored.read(name)) for name in model.TABLES
    )
    assert collect_dict(
        get_key_mapping(stored, shop, "sales_orders"), "source_id", "merged_id"
    ) == {2: 70001, 9: 9}

    order_columns = ["user_id", "pickup_point_id", "status_name"]
    product_columns = ["category_name", "manufacturer_name"]
    lines = (
        StoredShop(stored)
        .lines(order_columns, product_columns)
        .filter("order_id IN (9, 70001)")
    )
    assert collect_counter(
        lines, "order_id", "article_key", "quantity", *order_columns, *product_columns
    ) == Counter(
        [
            (70001, "z", 1, 5, 3, "New", "Kites", "Nadir"),
            (9, "a", 2, None, None, "Lost", "Kites", "Acme"),
        ]
    )
    assert collect_dict(stored.read("categories"), "category_id", "category_name") == {
        1: "Balls",
        2: "Kites",
        3: "Drums",
    }
    assert collect_counter(stored.read(f"{shop}_rejected_users"), "reason") == {
        ("unknown_role",): 1
    }

    paths_before = set(Path(stored.root).rglob("*"))
    assert merge_shop(str(delivered), stored, {}) == shop
    assert set(Path(stored.root).rglob("*")) == paths_before


def test_reconcile_detects_missing_duplicated_and_changed_rows(
    spark, small, small_dir, stored, tmp_path
):
    main(["reconcile", stored.root, str(tmp_path / "none"), "--staged", small_dir])
    stored.replace(
        model.LINES_BY_ORDER,
        stored.read("order_lines").filter("order_id <> 3 AND quantity <> 6"),
    )
    stored.append(
        model.PICKUP_POINTS, stored.read("pickup_points").filter("pickup_point_id = 2")
    )
    changed_columns = {"role_id": F.lit(2), "password": F.lit("also-made-up")}
    stored.replace(
        model.USERS,
        stored.read("users").filter("user_id = 1").withColumns(changed_columns),
    )

    with pytest.raises(SystemExit, match="7 keys differ"):
        main(["reconcile", stored.root, str(tmp_path / "found"), "--staged", small_dir])
    assert sorted(collect_counter(spark.read.parquet(str(tmp_path / "found")))) == [
        ("order_lines", "1", "changed", None),
        ("order_lines", "3", "missing", None),
        ("pickup_points", "2", "changed", None),
        ("users", "1", "changed", "role_id,password"),
        *(("users", user_id, "missing", None) for user_id in "234"),
    ]
    assert ("order_lines", 8, 1, 0, 5) in collect_counter(load_balance(small, stored))


def test_published_tables_expose_latest_snapshot_to_plain_spark(
    spark, stored, tmp_path
):
    main(["publish-tables", stored.root, "for_readers", str(tmp_path / "it's public")])
    stored.replace(model.ROLES, stored.read("roles").filter("role_id = 3"))
    catalog.publish_tables(stored, "for_readers", str(tmp_path / "it's public"))
    location = (
        spark.sql("DESCRIBE EXTENDED for_readers.roles")
        .filter("col_name = 'Location'")
        .first()
        .data_type
    )
    catalog_df = spark.sql("SELECT * FROM for_readers.roles")
    parquet_df = spark.read.parquet(location)
    assert (
        collect_counter(catalog_df)
        == collect_counter(parquet_df)
        == {(3, shops.CLIENT): 1}
    )
    assert spark.table("for_readers.order_lines").columns == [
        "order_id",
        "article",
        "quantity",
    ]
