"""Check the scans and shuffles in the physical plans of the core loads."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablewright.plans import loads
from tablewright.plans.extracts import flat_orders
from tablewright.plans.migration import Migration
from tablewright.plans.model import CATEGORY, ORDER_RULES, ORDER_SHEET, PRODUCT_SHEET
from tablewright.plans.shop import StagedShop, StoredShop
from tablewright.quality import constraints, reconciliation
from tablewright.reports import sales
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse
from tests.support import get_executed_plan


def test_lookup_prunes_columns_and_pushes_down_filter(small):
    plan = get_executed_plan(CATEGORY.names(small.rows(PRODUCT_SHEET)))
    assert (
        "PushedFilters: [IsNotNull(category)], ReadSchema: struct<category:string>"
        in plan
    )


def test_order_validation_parses_each_cell_once_without_shuffle(small):
    plan = get_executed_plan(ORDER_RULES.accepted(small.rows(ORDER_SHEET)))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(order_no)]" in plan
    assert plan.count("RLIKE") == len(ORDER_RULES.conversions)
    assert "Exchange" not in plan


def test_order_lines_read_three_columns_and_shuffle_only_articles(small):
    plan = get_executed_plan(StagedShop(small).read("order_lines"))
    assert "ReadSchema: struct<src_row:bigint,order_no:string,items:string>" in plan
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["article_key"]


def test_deduplication_uses_partial_aggregation_before_shuffle(small):
    plan = get_executed_plan(
        loads.get_last_records(
            ORDER_RULES.accepted(small.rows(ORDER_SHEET)), "order_id"
        )
    )
    assert plan.index("Exchange") < plan.index("partial_max_by")
    assert "Window" not in plan


def test_top_products_use_partial_window_limit_before_shuffle(keyed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        sales.find_top_products(StoredShop(keyed))
    )


def migrate(staging: Staging, folder: str) -> None:
    Migration(staging, Warehouse(staging.rows(ORDER_SHEET).sparkSession, folder)).run()


ORDER_SCAN_JOBS = {
    "migration": migrate,
    "load_balance": lambda staging, _: reconciliation.load_balance(staging).collect(),
    "monthly_totals": lambda staging, _: reconciliation.monthly_totals(
        staging
    ).collect(),
    "orphans": lambda staging, _: constraints.orphans(StagedShop(staging)).collect(),
    "order_totals": lambda staging, _: sales.order_totals(
        StagedShop(staging)
    ).collect(),
    "flat_orders": lambda staging, _: flat_orders(StagedShop(staging)).collect(),
}


@pytest.mark.parametrize("name", ORDER_SCAN_JOBS)
def test_orders_are_scanned_at_most_three_times_without_broadcasts(
    as_if_large, small_dir, tmp_path, name
):
    scan_count = as_if_large.sparkContext.accumulator(0)
    staging = Staging.in_folder(as_if_large, small_dir)

    @F.udf("boolean")
    def count_first_row(src_row: int) -> bool:
        scan_count.add(int(src_row == 1))
        return True

    instrumented_staging = staging.with_rows(
        ORDER_SHEET, staging.rows(ORDER_SHEET).filter(count_first_row("src_row"))
    )
    ORDER_SCAN_JOBS[name](instrumented_staging, str(tmp_path))
    assert 1 <= scan_count.value <= 3
