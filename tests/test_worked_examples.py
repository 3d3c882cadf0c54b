"""Compare reports, quality checks, profiles and parsed values with hand-calculated results."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tablewright.jobs.registry import get_all_jobs
from tablewright.plans.model import PRODUCT_SHEET
from tests import shops
from tests.support import collect_counter

# Maps each job to the columns to compare and all expected rows for the small shop.
SMALL_SHOP_RESULTS = {
    "order_totals": (
        "order_id client_name line_count total_quantity net_amount",
        [
            (1, "Ann Lee", 1, 6, Decimal("75.06")),
            (2, "Bo Kim", 1, 1, 1414),
            (3, None, 1, 4, Decimal("50.04")),
        ]
        + [(70000, None, 1, 7, 9898)],
    ),
    "category_month_rollup": (
        "level category_name order_count total_quantity net_amount",
        [
            (level, "Balls", 2, 10, Decimal("125.10"))
            for level in ("category", "category_month")
        ]
        + [(level, "Kites", 2, 8, 11312) for level in ("category", "category_month")]
        + [(level, None, 4, 18, Decimal("11437.10")) for level in ("month", "total")],
    ),
    "top_products_per_category": (
        "category_name rank_no article_key total_quantity",
        [("Balls", 1, "b", 10), ("Kites", 1, "a", 8)],
    ),
    "pickup_point_lead_times": (
        "city order_count mean_days median_days max_days",
        [("Northam", 3, 11 / 3, 4, 4), ("Southam", 1, 4, 4, 4)],
    ),
    "load_balance": (
        "table_name input_count rejected_count extra_count loaded_count",
        [("pickup_points", 2, 0, 0, 2), ("users", 5, 1, 0, 4), ("products", 5, 2, 0, 3)]
        + [("sales_orders", 6, 1, 1, 6), ("order_lines", 8, 1, 0, 7)],
    ),
    "monthly_control_totals": (
        "order_month staged_orders loaded_orders staged_quantity loaded_quantity stranded_quantity",
        [("2024-02", 6, 6, 29, 28, 5)],
    ),
    "orphan_references": (
        "table_name missing_id row_count first_src_row",
        [("order_lines", 4, 1, 4)],
    ),
    "duplicate_keys": (
        "table_name key_value row_count source_rows",
        [
            ("products", "b", 2, 2),
            ("sales_orders", "1", 2, 2),
            ("sales_orders", "2", 2, 1),
            ("order_lines", "1/b", 2, 2),
        ],
    ),
    "unpacking_funnel": (
        "stage row_count",
        [("lists", 6), ("tokens", 16), ("well_formed_pairs", 8), ("order_lines", 7)],
    ),
}

# Deliberate homoglyph typos: the first name has a Latin o, the second a Cyrillic а. The others are spelled correctly.
MANUFACTURERS = ["Рoмашка", "Nаdir Toys", "LEDлампа", "Фабрика Toy"]
MISTYPED_SHOP = {
    "stg_points": [
        (1, "007", " Town", None, "1"),
        (2, "007", "town", "\xa0Low St\t", "2a"),
        (3, "8", "  ", None, None),
    ],
    "stg_products": [
        (
            row,
            *shops.make_product(article, price, maker=manufacturer, discount=discount),
        )
        for row, (article, price, manufacturer, discount) in enumerate(
            zip(
                "ABCD",
                ["1 414", "1,414", "2.005", "0.25"],
                MANUFACTURERS,
                ["10", " 7", "50", "7%"],
                strict=True,
            )
        )
    ],
    "stg_orders": [
        (
            1,
            *shops.make_order("1", "A, 4, C, 1", status="Оформлен", placed="29.2.2024"),
        ),
        (
            2,
            *shops.make_order(
                "2", "A, 4, C,, A", status="собирается", placed="29.2.2023"
            ),
        ),
        (
            3,
            *shops.make_order(
                "3", f"A, 4, C, 1,{'x' * 101}, 1.5", status="Собирается", placed=None
            ),
        ),
    ],
}
MISTYPED_SHOP_RESULTS = {
    "mixed_script_names": ("spelling", [(MANUFACTURERS[0],), (MANUFACTURERS[1],)]),
    "price_readings": (
        "text amount",
        [("1 414", 1414), ("1,414", None), ("2.005", Decimal("2.01")), ("0.25", 0.25)],
    ),
    "grouped_prices": ("price amount", [("1 414", 1414)]),
    "whole_number_readings": (
        "text number",
        [("10", 10), (" 7", 7), ("50", 50), ("7%", None), ("5", 5)],
    ),
    "quantity_readings": (
        "text cell_count number",
        [("4", 3, 4), ("1", 2, 1), ("", 1, 0), ("1.5", 1, None)],
    ),
    "date_readings": (
        "text day",
        [
            ("29.2.2024", date(2024, 2, 29)),
            ("29.2.2023", None),
            ("05.02.2024", date(2024, 2, 5)),
        ],
    ),
    "list_lengths": ("token_count list_count", [(4, 1), (5, 1), (6, 1)]),
    "uneven_lists": ("src_row pair_count", [(2, 2)]),
    "truncated_tokens": (
        "src_row token_no full_length token",
        [(3, 5, 101, "x" * 100)],
    ),
    "padded_cells": ("value trimmed", [(" Town", "Town"), ("  ", ""), (" 7", "7")]),
    "hidden_characters": (
        "column_name code_point occurrences edge_count",
        [("street", 160, 1, 1), ("street", 9, 1, 1)],
    ),
    "stock_shortfall": (
        "article_key open_quantity open_orders shortfall",
        [("a", 8, 2, 3)],
    ),
    "order_totals": (
        "order_id gross_amount net_amount",
        [(order_id, Decimal("5658.01"), Decimal("5091.41")) for order_id in (1, 3)],
    ),
}


@pytest.fixture(scope="module")
def mistyped_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("mistyped"), MISTYPED_SHOP)


@pytest.mark.parametrize("name", SMALL_SHOP_RESULTS)
def test_job_results_on_small_shop(spark, small_dir, name):
    columns, expected_rows = SMALL_SHOP_RESULTS[name]
    assert collect_counter(
        get_all_jobs()[name](spark, small_dir), *columns.split()
    ) == Counter(expected_rows)


@pytest.mark.parametrize("name", MISTYPED_SHOP_RESULTS)
def test_job_results_on_mistyped_shop(spark, mistyped_dir, name):
    columns, expected_rows = MISTYPED_SHOP_RESULTS[name]
    assert collect_counter(
        get_all_jobs()[name](spark, mistyped_dir), *columns.split()
    ) == Counter(expected_rows)


def test_article_pair_requires_three_orders_with_positive_quantities(spark, tmp_path):
    item_lists = [
        "A, 1, B, 1, C, 1",
        "A, 2, b, 1, B, 1, C, 1",
        "A, 1, B, 1, C,",
        "A, 1",
        "C, 1",
        "C, -1",
    ]
    tables = {
        "stg_products": [
            (row, *shops.make_product(article)) for row, article in enumerate("ABC")
        ],
        "stg_orders": [
            (row, *shops.make_order(str(row), items))
            for row, items in enumerate(item_lists)
        ],
    }
    pairs_df = get_all_jobs()["articles_bought_together"](
        spark, shops.write_shop(tmp_path, tables)
    )
    assert collect_counter(pairs_df) == {("a", "b", 3, 4, 3, 3 * 5 / (4 * 3)): 1}


def test_pickup_point_profiles(spark, mistyped_dir):
    def collect_points_profile(job_name: str, *columns: str) -> list[tuple]:
        profile_df = get_all_jobs()[job_name](spark, mistyped_dir).filter(
            "table_name = 'stg_points'"
        )
        return sorted(collect_counter(profile_df, "column_name", *columns))

    metric_columns = (
        "null_count",
        "blank_count",
        "padded_count",
        "distinct_count",
        "top_count",
        "max_length",
    )
    assert collect_points_profile("column_profile", *metric_columns) == [
        ("city", 0, 1, 1, 2, 2, 4),
        ("house", 1, 0, 0, 2, 1, 2),
        ("postal_code", 0, 0, 0, 2, 2, 3),
        ("street", 2, 0, 0, 1, 1, 8),
    ]
    assert collect_points_profile(
        "infer_column_types", "value_count", "integer_count", "suggested_type"
    ) == [
        ("city", 2, 0, "string"),
        ("house", 2, 1, "string"),
        ("postal_code", 3, 3, "integer"),
        ("street", 1, 0, "string"),
    ]


def test_change_to_any_product_column_is_reported(spark, tmp_path):
    target_columns = [
        "article",
        "title",
        "unit",
        "price",
        "supplier_id",
        "manufacturer_id",
        "category_id",
    ]
    target_columns += ["current_discount", "quantity_in_stock", "description", "photo"]
    products = [shops.make_product(name) for name in [*target_columns, "unchanged"]]
    updated_products = [
        [
            (cell.upper() if col_index == 0 else "77") if col_index == row else cell
            for col_index, cell in enumerate(cells)
        ]
        for row, cells in enumerate(products)
    ]
    tables = {
        PRODUCT_SHEET.table: [(row, *cells) for row, cells in enumerate(products)],
        PRODUCT_SHEET.feed: [
            (row, shops.timestamp_at_hour(1), *cells)
            for row, cells in enumerate(updated_products)
        ],
    }
    changes_df = get_all_jobs()["product_changes"](
        spark, shops.write_shop(tmp_path, tables)
    )
    assert collect_counter(changes_df) == Counter(
        (name, "changed", name) for name in target_columns
    )
