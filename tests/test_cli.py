from __future__ import annotations

import pytest

from tablewright.cli import main
from tablewright.plans.model import ORDER_SHEET
from tablewright.sources.csv_export import read_sheet
from tests import shops
from tests.support import collect_dict


def test_migrate_then_catch_up_then_export(spark, small_dir, tmp_path):
    warehouse_dir = str(tmp_path / "tables")
    export_path = str(tmp_path / "orders_1.csv")
    main(["migrate", small_dir, warehouse_dir, "--unique-keys"])
    main(["catch-up", small_dir, warehouse_dir, "--relink"])
    main(["export-orders", warehouse_dir, export_path])
    assert collect_dict(
        read_sheet(spark, ORDER_SHEET, export_path), "order_no", "items", "client_name"
    ) == {
        "1": (None, "Ann Lee"),
        "2": ("a, 1", "Bo Kim"),
        "3": ("B, 4", "Cy Ito"),
        "5": ("E, 1, A, 2", "Cy Ito"),
        "70000": ("A, 7", None),
    }


def test_failed_strict_migration_exits_with_error(spark, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="products was not loaded"):
        main(["migrate", small_dir, str(tmp_path), "--strict"])


def test_preview_does_not_expose_passwords(spark, small_dir, capsys):
    main(["run", "load_users", small_dir])
    stdout = capsys.readouterr().out
    assert "ann@shop.test" in stdout
    assert shops.PASSWORD not in stdout


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "Extract the category lookup" in capsys.readouterr().out
