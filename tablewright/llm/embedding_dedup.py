"""Near-duplicate detection for embeddings, using LSH collision counting on random projections.

Following Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015), vectors are sorted along random
one-dimensional projections, and two collide on a projection if one lies in a window centred on the
other. Cosine similarity is computed only for candidate pairs that reach a minimum collision count: the
highest count that a pair exactly at the threshold still reaches with the target probability.

A window covers a fixed fraction of all vectors, so collision counting alone is quadratic in the number
of vectors per label. Large labels are therefore first partitioned by random hyperplanes into cells (LSH
buckets) of about one block each, using as many independent hash tables as the target recall requires.
Cells that are still oversized are split into tiles and distributed across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import union_sets
from tablewright.llm.columns import ROW_KEY_TYPE, extract_row_id, make_row_key
from tablewright.llm.execution import checkpoint_and_clean_shuffle, ship_package
from tablewright.llm.tiles import replicate_to_tiles
from tablewright.operators.components import with_components
from tablewright.operators.joins import lookup_join
from tablewright.runtime import get_shuffle_partitions

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 1.5
_VERIFY_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class CosineLSH:
    """Configuration and executor-side logic for an LSH cosine similarity search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Minimum probability of finding a pair at the threshold. More similar pairs have higher recall.
        block_size: Approximate number of vectors per block. A task compares two blocks at a time.
    """

    threshold: float = 0.93
    recall: float = 0.9995
    projections: int = 64
    block_size: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    @property
    def _allowed_miss(self) -> float:
        """False negative budget per stage, split evenly between bucketing and collision counting."""
        return (1 - self.recall) / 2

    @cached_property
    def least_collisions(self) -> int:
        collision_prob = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        trials = self.projections
        miss_prob = 0.0
        for count in range(trials + 1):
            miss_prob += (
                math.comb(trials, count)
                * collision_prob**count
                * (1 - collision_prob) ** (trials - count)
            )
            if miss_prob > self._allowed_miss:
                return count
        return trials

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and of hyperplanes per table for ``num_vectors`` vectors."""
        num_planes = math.ceil(math.log2(num_vectors / self.block_size))
        if num_planes > 0:
            same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
            num_tables = math.ceil(
                math.log(self._allowed_miss) / math.log1p(-same_cell_prob)
            )
            if num_tables < 2**num_planes:
                return num_tables, num_planes
        return 1, 0

    def cells(self, vectors: pa.ListArray, label_sizes: pa.Array) -> pa.ListArray:
        """Return each vector's cell in every hash table, given the number of vectors that share its label."""
        shapes = np.column_stack(
            [pc.list_value_length(vectors).to_numpy(), label_sizes.to_numpy()]
        )
        cells = [None] * len(vectors)
        for dimensions, count in np.unique(shapes, axis=0).tolist():
            indices = np.flatnonzero((shapes == (dimensions, count)).all(axis=1))
            for index, codes in zip(
                indices,
                self._cell_codes(_l2_normalize(vectors.take(indices)), count),
                strict=True,
            ):
                cells[index] = codes
        return pa.array(cells, pa.list_(pa.int64()))

    def _cell_codes(self, vectors: np.ndarray, label_size: int) -> np.ndarray:
        num_tables, num_planes = self.layout(label_size)
        normals = np.random.default_rng([self.seed, 1]).normal(
            size=(vectors.shape[1], num_tables * num_planes)
        )
        return (vectors @ normals > 0).reshape(len(vectors), num_tables, num_planes) @ (
            1 << np.arange(num_planes)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections on which each candidate falls within each query's window."""
        directions = np.random.default_rng([self.seed, 2]).normal(
            size=(self.projections, queries.shape[1])
        )
        half_width = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)
        rank_dtype = np.min_scalar_type(2 * len(candidates))
        counts = np.zeros(
            (len(queries), len(candidates)), np.min_scalar_type(self.projections)
        )
        for centres, points in zip(
            directions @ queries.T, directions @ candidates.T, strict=True
        ):
            order = np.argsort(points)
            start, end = np.searchsorted(
                points[order], [centres - half_width, centres + half_width]
            ).astype(rank_dtype)
            # Unsigned subtraction wraps around for ranks before the window, so one comparison checks both bounds.
            counts += (
                np.argsort(order).astype(rank_dtype) - start[:, None]
                < (end - start)[:, None]
            )
        return counts

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Return each linked vector's match count (``links``) and component root (``hub``) within this tile."""
        tile = tile.take(pc.sort_indices(tile, [("node", "ascending")]))
        vectors = _l2_normalize(tile["vector"].combine_chunks())
        side = tile["side"].to_numpy()
        query_idx = np.flatnonzero(side <= 0)
        candidate_idx = np.flatnonzero(side >= 0)
        left, right = np.nonzero(
            self.collisions(vectors[query_idx], vectors[candidate_idx])
            >= self.least_collisions
        )
        left = query_idx[left]
        right = candidate_idx[right]

        # Count each pair only once, in the first hash table where both vectors share a cell. Cells are
        # recomputed here because, for a large label, they would take more shuffle space than the vectors.
        is_new_pair = (left < right) | (side[left] != 0)
        cells = self._cell_codes(vectors, tile["peers"][0].as_py())
        for previous_codes in cells.T[: tile["way"][0].as_py()]:
            is_new_pair &= previous_codes[left] != previous_codes[right]
        left = left[is_new_pair]
        right = right[is_new_pair]

        is_match = np.zeros(len(left), bool)
        for start in range(0, len(left), _VERIFY_BATCH_SIZE):
            batch = slice(start, start + _VERIFY_BATCH_SIZE)
            is_match[batch] = (
                np.einsum("ij,ij->i", vectors[left[batch]], vectors[right[batch]])
                >= self.threshold
            )
        left = left[is_match]
        right = right[is_match]
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = tile["node"].take(union_sets(np.arange(len(tile)), left, right))
        return pa.table(
            {"node": tile["node"], "hub": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)


def find_embedding_duplicates(
    df: DataFrame,
    lsh: CosineLSH = CosineLSH(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same label and dimension and their cosine similarity, in
    double precision, is at least the threshold. If ``label_column`` is None, labels are ignored. Each
    connected component is identified by its smallest id (nulls last), and that row is kept.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Identical vectors, including duplicate rows, are searched once and linked
    to each other. Other columns are ignored, and empty input returns no rows.
    """
    ship_package(df.sparkSession)
    df = df.select(id_column, vector_column, label_column or F.lit(0)).toDF(
        "id", "vector", "label"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    content_hash = F.concat_ws(
        ":", F.xxhash64("label", "vector"), F.xxhash64("vector", "label")
    )
    df = df.select(
        make_row_key("id", "vector", "label").alias("node"),
        F.when(is_valid, content_hash).alias("content"),
        F.xxhash64("label", F.size("vector")).alias("scope"),
        "vector",
    )
    distinct_vectors = checkpoint_and_clean_shuffle(
        df.dropna(subset="content")
        .groupBy("content", "scope", "vector")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    )
    edges = checkpoint_and_clean_shuffle(_find_edges_in_tiles(distinct_vectors, lsh))

    nodes = with_components(
        distinct_vectors.select("content", "node", "copies"),
        "node",
        edges.select("node", "hub"),
        "lowest",
    )
    link_stats = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).select(
        "content",
        "lowest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component_key = F.coalesce("lowest", "node")
    return lookup_join(
        df.select("node", "content"), link_stats, "content", "left", spread_by=["node"]
    ).select(
        extract_row_id(F.col("node")).alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        extract_row_id(component_key).alias("component_id"),
        (F.col("node.id") == component_key["id"]).alias("kept"),
    )


def _find_edges_in_tiles(distinct_vectors: DataFrame, lsh: CosineLSH) -> DataFrame:
    @F.arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array, sizes: pa.Array) -> pa.Array:
        return lsh.cells(vectors, sizes)

    label_sizes = checkpoint_and_clean_shuffle(
        distinct_vectors.groupBy("scope").agg(F.count("*").alias("peers"))
    )
    bucketed = lookup_join(
        distinct_vectors.drop("content"), label_sizes, "scope", spread_by=["node"]
    )
    bucketed = checkpoint_and_clean_shuffle(
        bucketed.withColumn("cells", assign_cells("vector", "peers"))
    )
    members = bucketed.select("*", F.posexplode("cells").alias("way", "code"))
    members = members.withColumn("cell", F.xxhash64("scope", "way", "code"))

    num_blocks = F.greatest(
        F.round(F.count("*") / lsh.block_size).cast("long"), F.lit(1)
    ).alias("blocks")
    members = lookup_join(
        members,
        checkpoint_and_clean_shuffle(members.groupBy("cell").agg(num_blocks)),
        "cell",
        spread_by=["node"],
    )
    tiles = replicate_to_tiles(
        members,
        F.col("cell"),
        F.pmod(F.xxhash64("node"), "blocks"),
        F.col("blocks"),
        F.col("blocks"),
    )
    tiles = tiles.select("tile", "side", "way", "peers", "node", "copies", "vector")
    by_tile = tiles.repartition(
        get_shuffle_partitions(distinct_vectors.sparkSession), "tile"
    ).groupBy("tile")
    return by_tile.applyInArrow(
        lambda tile: lsh.links_in_tile(tile),
        f"node {ROW_KEY_TYPE}, hub {ROW_KEY_TYPE}, links long",
    )


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Rescale first to avoid overflow and underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
