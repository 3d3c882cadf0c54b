from __future__ import annotations

from collections import Counter

from tablewright.jobs import repair
from tablewright.plans.model import PRODUCT_SHEET
from tablewright.repair.corrections import with_corrections
from tests import shops
from tests.support import collect_counter, create_df, collect_dict

# Product counts for synthetic manufacturers. The typos are intentional.
MANUFACTURER_COUNTS = {
    "Firm-100": 50,
    "Firm-101": 10,
    "Firm-111": 10,
    "Firm-211": 10,
    "Firm-10": 1,
}
MANUFACTURER_COUNTS |= {
    "Sunflower": 20,
    "Sunflowr": 2,
    "Sunflowe": 1,
    "Sunflow": 1,
    "Sunflaw": 1,
    "Acorn": 9,
    "Adorn": 8,
}
PRICES = ["1019,50", "7,5", "1,414", "12,345 ", "1,2,3"]


def test_corrects_only_unambiguous_typos_and_decimal_commas(spark, tmp_path):
    products = [
        shops.make_product(f"M{n}", maker=manufacturer)
        for n, manufacturer in enumerate(Counter(MANUFACTURER_COUNTS).elements())
    ]
    products += [
        shops.make_product(f"P{n}", price=price, maker="Acorn")
        for n, price in enumerate(PRICES)
    ]
    user_names = ["Ann Leeds", "Bob Marsh", "Rob Marsh", "Guest 100"]
    client_names = ["Ann Leds", "Cob Marsh", "Guest 101"]
    orders = [
        shops.make_order(str(n), "P0, 1, P2, 1", client)
        for n, client in enumerate(client_names)
    ]
    tables = {
        "stg_products": [(src_row, *fields) for src_row, fields in enumerate(products)],
        "stg_users": [
            (src_row, shops.CLIENT, name, "a@shop.test", shops.PASSWORD)
            for src_row, name in enumerate(user_names)
        ],
        "stg_orders": [(src_row, *fields) for src_row, fields in enumerate(orders)],
    }
    data_dir = shops.write_shop(tmp_path, tables)
    assert collect_counter(
        repair.propose_corrections(spark, data_dir),
        "column_name",
        "old_value",
        "new_value",
    ) == {
        ("price", "1019,50", "1019.50"): 1,
        ("price", "7,5", "7.5"): 1,
        ("manufacturer", "Sunflowr", "Sunflower"): 2,
        ("manufacturer", "Sunflowe", "Sunflower"): 1,
        ("manufacturer", "Sunflow", "Sunflower"): 1,
        ("client_name", "Ann Leds", "Ann Leeds"): 1,
    }
    row_counts = collect_dict(
        repair.migrate_corrected(spark, data_dir), "table_name", "row_count"
    )
    assert (
        row_counts["manufacturers"],
        row_counts["products"],
        row_counts["order_lines"],
    ) == (9, len(products) - 3, 3)


def test_correction_applies_only_when_old_value_matches(spark, small):
    changes = [(4, "price", "ten", "10")] * 2 + [
        (5, "category", None, "Kites"),
        (1, "price", "1414", "0"),
    ]
    corrections_df = create_df(
        spark,
        [("stg_products", *change) for change in [*changes, (2, "price", "10", None)]],
        "table_name string, src_row bigint, column_name string, old_value string, new_value string",
    )
    assert collect_dict(
        with_corrections(small, corrections_df).rows(PRODUCT_SHEET),
        "src_row",
        "price",
        "category",
    ) == {
        1: ("1 414", "Kites"),
        2: (None, " kites"),
        3: ("12.505", "Balls"),
        4: ("10", "Kites"),
        5: ("10", "Kites"),
    }
