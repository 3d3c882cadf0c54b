from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablewright.llm.embedding_dedup import CosineLSH, find_embedding_duplicates
from tablewright.llm.expected import get_sql_by_job
from tests.support import collect_counter, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def test_links_and_components_match_brute_force(as_if_large):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    neighbors = rotate_vectors(
        base_vectors[:100], rng.uniform(0.9, 0.96, (100, 1)), rng
    )
    cluster = rotate_vectors(np.repeat(base_vectors[-1:], 200, axis=0), 0.965, rng)
    vectors = np.concatenate(
        [
            base_vectors,
            neighbors,
            rotate_vectors(neighbors, 0.95, rng),
            cluster,
            np.repeat(cluster[:1], 30, axis=0),
        ]
    )
    rows = [
        (vec_id, vector, int(vec_id % 9 == 0))
        for vec_id, vector in enumerate(rng.permutation(vectors).tolist())
    ]
    # Thousands of pairs are close to the similarity threshold, so finding them all requires recall near 1.
    df = create_df(as_if_large, rows, SCHEMA)
    lsh = CosineLSH(recall=1 - 1e-7, block_size=20)
    assert lsh.layout(600) > (1, 0)
    with duckdb.connect() as conn:
        conn.register("embeddings", df.toArrow())
        expected = conn.sql(get_sql_by_job()["embedding_duplicates"]).fetchall()
    assert collect_counter(find_embedding_duplicates(df, lsh)) == Counter(expected)


def test_lsh_meets_target_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    lsh = CosineLSH(recall=0.98)
    left = l2_normalize(rng.normal(size=(2_000, 256)))
    right = rotate_vectors(left, 0.93, rng)
    is_candidate = lsh.collisions(left, right) >= lsh.least_collisions
    group_sizes = pa.array([10**6] * 2_000)
    cells = [
        np.array(lsh.cells(pa.array(side.tolist()), group_sizes).to_pylist())
        for side in (left, right)
    ]
    assert (
        is_candidate.diagonal() & (cells[0] == cells[1]).any(axis=1)
    ).mean() >= 0.975
    assert is_candidate.mean() < 0.001


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0], 2),
        (4, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (5, [1e300, 1e300], 1),
        (6, [1e-300, 1e-300], 1),
        (6, [1e-300, 1e-300], 1),
        (None, [1.0, 1.1], 1),
    ]
    df = create_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["node", "count", "n_links"], F.lit(0))
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (1, 2, 3, 4, *range(100, 112))
    ]
    linked = [(5, 3, 5, True), (6, 3, 5, False), (6, 3, 5, False), (None, 3, 5, False)]
    assert collect_counter(find_embedding_duplicates(df)) == Counter(
        singletons + linked
    )


def test_handles_empty_input(spark):
    assert (
        find_embedding_duplicates(
            create_df(spark, [], SCHEMA), label_column=None
        ).collect()
        == []
    )
