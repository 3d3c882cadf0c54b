from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm.near_dedup import (
    MinHashLSH,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablewright.llm.prob_minhash import ShingleBags
from tests.llm.corpora import DOCUMENT_SCHEMA, replace_words, generate_text
from tests.support import collect_counter, create_df, collect_dict


def weighted_shingles(text: str) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(left: dict, right: dict) -> float:
    x, y = np.array(
        [(left.get(shingle, 0), right.get(shingle, 0)) for shingle in left | right]
        or [(0, 0)]
    ).T
    shared = x * y > 0
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


def classes_by_brute_force(texts: list[str]) -> dict[int, int]:
    bags, class_ids = list(map(weighted_shingles, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            bags[left].keys() & bags[right].keys()
            and probability_jaccard(bags[left], bags[right]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((class_ids[left], class_ids[right]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return dict(enumerate(class_ids))


def test_signatures_approximate_exact_similarity():
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    texts = [
        f"{first} {second}",
        f"{first} " * 30 + second,
        replace_words(first, [9], "x"),
        first.upper(),
        "two words",
        "",
    ]
    bags, (left, right) = ShingleBags(pa.array(texts), 5), np.triu_indices(
        len(texts), 1
    )
    expected = [
        probability_jaccard(weighted_shingles(texts[a]), weighted_shingles(texts[b]))
        for a, b in zip(left, right)
    ]
    assert bags.similarities(left, right) == pytest.approx(expected)
    signatures = bags.signatures(4_000)
    assert (signatures[left] == signatures[right]).mean(axis=1) == pytest.approx(
        expected, abs=0.03
    )
    assert (
        ShingleBags(pa.array(texts[2:3]), 5).signatures(4_000)[0] == signatures[2]
    ).all()


def test_duplicate_classes_match_brute_force(as_if_large):
    rng = random.Random(0)
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 60)
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(replace_words(chain[-1], [12 * step, 12 * step + 6], "step"))
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 4)), f"v{i}")
        for i in range(60)
    ]
    texts += [f"{boilerplate} {generate_text(i, 10 + i)}" for i in range(40)]
    texts += (
        [generate_text("copied", 30)] * 50
        + chain
        + [generate_text("edge", 44), generate_text("edge", 54)]
    )
    rng.shuffle(texts)
    result = find_near_duplicates(
        create_df(as_if_large, enumerate(texts), DOCUMENT_SCHEMA),
        MinHashLSH(block_size=8),
    )
    expected = classes_by_brute_force(texts)
    assert collect_dict(result, "doc_id", "class_id", "kept") == {
        doc_id: (class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (None, "two words"),
        (6, "two"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (8, long_text),
        (9, replace_words(long_text, [5], "x")),
    ]
    rows += [(10, long_text[:500_000] + generate_text("other end", 70_000))]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["_key", "node", "signature", "kept"], F.lit(0))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_counter(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 7, 8, 10)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
