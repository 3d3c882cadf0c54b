"""Compare connected components, fuzzy matching and co-occurrence with brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tablewright.operators import cooccurrence
from tablewright.operators.components import (
    build_edges_by_shared_value,
    with_components,
)
from tablewright.operators.near_match import find_one_edit_edges, find_one_edit_pairs
from tests.support import collect_counter, create_df, collect_dict


def compute_expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def generate_random_texts(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return list(
        enumerate(
            sorted(
                {"".join(rng.choices("aя🧸", k=rng.randrange(7))) for _ in range(90)}
            )
        )
    )


def test_connected_components_of_long_chain_large_star_and_random_edges(spark):
    rng = random.Random(8)
    nodes = rng.sample(range(1000), 1000)
    edges = [*pairwise(nodes[:300]), *((nodes[300], node) for node in nodes[300:650])]
    edges += [tuple(rng.choices(nodes[650:], k=2)) for _ in range(150)]
    components = with_components(
        spark.range(1000), "id", create_df(spark, edges, "a bigint, b bigint"), "group"
    )
    assert collect_dict(components, "id", "group") == compute_expected_components(
        nodes, edges
    )


def test_shared_value_produces_one_edge_per_node(as_if_large):
    df = as_if_large.range(3000).selectExpr(
        "id", "if(id < 2000, 'same', NULL) AS value"
    )
    assert collect_counter(build_edges_by_shared_value(df, "id", "value")) == Counter(
        (node, 0) for node in range(2000)
    )


def test_one_edit_pairs_match_brute_force(spark):
    left = generate_random_texts(1)
    right = generate_random_texts(2)
    pairs = find_one_edit_pairs(
        create_df(spark, left, "a int, t string"),
        "a",
        create_df(spark, right, "b int, t string"),
        "b",
        "t",
    )
    assert collect_counter(pairs) == Counter(
        (a, b)
        for a, text_a in left
        for b, text_b in right
        if is_within_one_edit(text_a, text_b)
    )


def test_finds_edit_at_any_position_in_long_text(spark):
    original = "".join(random.Random(4).choices("абвгд", k=700))
    positions = [0, 254, 255, 256, 511, 512, 699]
    edited = [(pos, f"{original[:pos]}?{original[pos + 1 :]}") for pos in positions] + [
        (-1, f"?{original[1:-1]}?")
    ]
    left = create_df(spark, edited, "place int, t string")
    right = create_df(spark, [(1, original)], "id int, t string")
    assert collect_counter(
        find_one_edit_pairs(left, "place", right, "id", "t")
    ) == Counter((pos, 1) for pos in positions)


def test_one_edit_edges_yield_same_components_as_all_pairs(spark):
    texts = generate_random_texts(3)
    all_pairs = [
        (a, b)
        for (a, text_a), (b, text_b) in combinations(texts, 2)
        if is_within_one_edit(text_a, text_b)
    ]
    edges = collect_counter(
        find_one_edit_edges(
            create_df(spark, texts, "id int, text string"), "id", "text"
        )
    )
    assert compute_expected_components(
        dict(texts), edges
    ) == compute_expected_components(dict(texts), all_pairs)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_with_baskets_spanning_multiple_chunks(as_if_large, min_baskets):
    rng = random.Random(9)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 45, 30, 30, 12] + [1, 2, 3, 4, 6] * 15
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ] * 2 + [(None, 1), (0, None)]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in baskets for item in items)
    expected = Counter(
        (
            a,
            b,
            support,
            item_counts[a],
            item_counts[b],
            support * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), support in pair_counts.items()
        if support >= min_baskets
    )
    basket_items = create_df(as_if_large, rows, "cart int, toy int")
    assert (
        collect_counter(
            cooccurrence.find_frequent_pairs(
                basket_items, "cart", "toy", min_baskets, chunk_size=4
            )
        )
        == expected
    )


def test_full_catalog_baskets_do_not_cause_pair_explosion(spark):
    # Generating all item pairs for these two baskets would produce ten billion rows.
    full_baskets = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS cart", "id div 2 AS toy"
    )
    small_baskets = spark.range(100_000).selectExpr("id div 2 AS cart", "id AS toy")
    pairs = cooccurrence.find_frequent_pairs(
        full_baskets.union(small_baskets), "cart", "toy", min_baskets=3
    )
    assert collect_counter(pairs.selectExpr("item_b - item_a", "both_baskets")) == {
        (1, 3): 50_000
    }
