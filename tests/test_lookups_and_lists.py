from __future__ import annotations

from collections import Counter

from tablewright.operators.lookups import Lookup, resolve
from tablewright.operators.packed import pack_pairs, unpack_pairs
from tablewright.plans import loads
from tests.support import collect_counter, create_df, collect_dict, get_executed_plan

COLOURS = [(1, "red "), (2, " Red"), (3, "  "), (4, None), (5, "red\xa0"), (6, "blue")]
COLOUR_LOOKUP = Lookup("colours", "colour", "colour")

# Maps each item list to its expected order lines, given that A and B are the known articles.
LINE_PARSING_CASES = {
    "A, 2, B, 3": [("A", 2), ("B", 3)],
    "A, 2, B": [("A", 2)],
    "A, 2,": [("A", 2)],
    "A, x, B, 1": [("B", 1)],
    "A, , B, 1": [("A", 0), ("B", 1)],
    "A,": [("A", 0)],
    "Z&<, 1, A, 4": [("A", 4)],
    "A, 1, A, 1": [("A", 1), ("A", 1)],
    "A, -1, B, 0": [("A", -1), ("B", 0)],
    "a, 7": [("a", 7)],
    "A" + " " * 99 + "overflow, 1": [("A", 1)],
    "A, B, 3": [],
    "A, 2.5": [],
    "A, 2147483648": [],
    "": [],
    None: [],
}


def test_lookup_uses_lexicographically_smallest_variant_as_name(spark):
    lookup_df = COLOUR_LOOKUP.extract(
        create_df(spark, COLOURS, "id int, colour string")
    )
    assert collect_dict(lookup_df, "colour_id", "colour_name") == {
        1: "",
        2: "Red",
        3: "blue",
        4: "red\xa0",
    }


def test_case_sensitive_lookup_keeps_case_variants_distinct(spark):
    df = create_df(spark, COLOURS, "id int, colour string")
    lookup = Lookup("colours", "colour", "colour", True)
    resolved = resolve(df, {lookup: lookup.extract(df)}, spread_by=["id"])
    assert collect_dict(resolved, "id", "colour_name") == {
        1: "red",
        2: "Red",
        3: "",
        5: "red\xa0",
        6: "blue",
    }


def test_new_lookup_ids_start_after_max_existing_id(spark):
    existing = create_df(
        spark, [(1, "RED"), (8, "")], "colour_id bigint, colour_name string"
    )
    added = COLOUR_LOOKUP.additions(
        existing, create_df(spark, COLOURS, "id int, colour string")
    )
    assert collect_dict(added, "colour_id", "colour_name") == {9: "blue", 10: "red\xa0"}


def test_parses_item_lists_into_order_lines(spark):
    orders = create_df(
        spark, enumerate(LINE_PARSING_CASES), "src_row bigint, items string"
    )
    articles = loads.get_known_articles(
        create_df(spark, [("A",), ("B",), ("b",), (None,)], "article string")
    )
    expected = Counter(
        (src_row, *line)
        for src_row, lines in enumerate(LINE_PARSING_CASES.values())
        for line in lines
    )
    assert (
        collect_counter(
            loads.order_lines(orders, articles), "src_row", "article", "quantity"
        )
        == expected
    )


def test_unpack_pairs_avoids_shuffle_and_round_trips(spark):
    item_lists = {1: "A, 2", 2: ", ".join(f"P{i % 7}, {i}" for i in range(20_000))}
    pairs = unpack_pairs(
        create_df(spark, item_lists.items(), "id int, items string"),
        "items",
        "article",
        "quantity",
    )
    assert "Exchange" not in get_executed_plan(pairs)
    assert (
        collect_dict(
            pack_pairs(pairs.repartition(5), ["id"], "article", "quantity", "items"),
            "id",
            "items",
        )
        == item_lists
    )
