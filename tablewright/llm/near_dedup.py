"""Near-duplicate detection with ProbMinHash signatures, LSH banding and exact verification of every edge.

Texts whose signatures match in a band share a bucket. Buckets are never expanded into all pairs.

1. Verify each member against its bucket's leader (the smallest node). This resolves groups of exact
   and near duplicates of any size in linear time.
2. Buckets that still span several clusters may contain more edges. Prune members that share too few
   registers with all other clusters combined, which empties the buckets caused by boilerplate.
3. Compare the remaining signatures in tiles of bounded size, and fetch texts only for members of
   candidate pairs. Each tile verifies pairs until no more clusters can be merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    iter_chunk_bounds,
    union_sets,
    iter_text_chunks,
)
from tablewright.llm.columns import ROW_KEY_TYPE, extract_row_id, make_row_key
from tablewright.llm.execution import (
    checkpoint_and_clean_shuffle,
    repartition_if_small,
    prepare_workers,
)
from tablewright.llm.prob_minhash import ShingleBags
from tablewright.llm.selection import filter_retained_rows, select_one_row_per_key
from tablewright.llm.tiles import replicate_to_tiles
from tablewright.operators.components import with_components
from tablewright.operators.joins import lookup_join
from tablewright.runtime import get_shuffle_partitions

_EDGE_SCHEMA = f"left {ROW_KEY_TYPE}, right {ROW_KEY_TYPE}"
_REGISTER_BYTES = 4
_CHUNK_BYTES = 1 << 18
_ROUNDING_TOLERANCE = 1e-9
# A pair at the threshold falls this many standard deviations below its expected agreement about once in 30,000.
_AGREEMENT_DEVIATIONS = 4.3
# When sizing blocks, a text counts as one member per this many bytes, rounded up.
_MEMBER_BYTES = 8 << 10


@dataclass(frozen=True)
class MinHashLSH:
    """LSH parameters and the Arrow batch functions that run on the executors.

    With the defaults, a pair exactly at the threshold is missed about once in 10,000.

    Attributes:
        threshold: Minimum probability Jaccard similarity for two texts to be near duplicates.
        block_size: Approximate number of texts per block. A task compares two blocks at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_registers: int = 5
    block_size: int = 256

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature registers for a candidate pair."""
        std_dev = math.sqrt(self.registers * self.threshold * (1 - self.threshold))
        return math.floor(
            self.registers * self.threshold - _AGREEMENT_DEVIATIONS * std_dev
        )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``signature``, which is null for texts without words."""
        for batch in batches:
            signatures = [pa.array([], pa.binary())]
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                bags = ShingleBags(texts, self.shingle_words)
                offsets = np.arange(len(texts) + 1) * self.registers * _REGISTER_BYTES
                packed = to_binary_array(bags.signatures(self.registers), offsets)
                signatures.append(pc.if_else(bags.sizes > 0, packed, None))
            yield batch.drop_columns("text").append_column(
                "signature", pa.concat_arrays(signatures)
            )

    def verify_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose exact similarity meets the threshold."""
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy() + 64
                for name in ("left_text", "right_text")
            )
            for start, stop in iter_chunk_bounds(sizes, 4 * _CHUNK_BYTES):
                pairs = batch[start:stop]
                texts = pa.concat_arrays(
                    [pairs["left_text"], pairs["right_text"]]
                ).dictionary_encode()
                bags = ShingleBags(texts.dictionary, self.shingle_words)
                left, right = texts.indices.to_numpy().reshape(2, -1)
                yield pairs.select(["left", "right"]).filter(
                    self._similar(bags, left, right)
                )

    def screen_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row for each member that belongs to a candidate pair in its tile."""
        for batch in batches:
            masks = [np.zeros(0, bool)]
            for members in batch["members"]:
                masks.append(
                    np.isin(
                        np.arange(len(members)), self._plausible_pairs(members.values)
                    )
                )
            tiles = batch["tile"].take(pc.list_parent_indices(batch["members"]))
            yield pa.record_batch(
                {"tile": tiles, "member": batch["members"].flatten()}
            ).filter(np.concatenate(masks))

    def verify_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidate pairs and yield edges that span the resulting connected components."""
        for batch in batches:
            members = batch["members"].flatten()
            offset = 0
            roots = [np.zeros(0, np.int64)]
            for tile in batch["members"]:
                roots.append(offset + self._connect(tile.values))
                offset += len(tile)
            nodes = members.field("node")
            roots = np.concatenate(roots)
            yield pa.record_batch({"left": nodes.take(roots), "right": nodes}).filter(
                roots != np.arange(len(roots))
            )

    def _similar(
        self, bags: ShingleBags, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return bags.similarities(left, right) >= self.threshold - _ROUNDING_TOLERANCE

    def _plausible_pairs(self, members: pa.StructArray) -> np.ndarray:
        """Return this tile's cross-cluster candidate pairs as a 2 x n index array, highest agreement first."""
        signatures = (
            to_byte_buffer(members.field("signature"))[0]
            .view(np.uint32)
            .reshape(len(members), -1)
        )
        side = members.field("side").to_numpy()
        cluster_ids = members.field("class").to_numpy()
        lower = np.flatnonzero(side <= 0)
        upper = np.flatnonzero(side >= 0)
        matches = signatures[lower, None] == signatures[upper]
        agreement = matches.view(np.uint8).sum(axis=2, dtype=np.int16)
        rows, columns = np.nonzero(
            (agreement >= self.least_agreement)
            & (cluster_ids[lower, None] != cluster_ids[upper])
        )
        left, right = lower[rows], upper[columns]
        # A pair that shares several buckets is verified only in its first matching band.
        first_band = (
            matches[rows, columns]
            .reshape(-1, self.bands, self.band_registers)
            .all(axis=2)
            .argmax(axis=1)
        )
        in_tile = (first_band == members.field("band")[0].as_py()) & (
            (left < right) | (side[left] != 0)
        )
        return np.stack([left, right])[:, in_tile][
            :, np.argsort(-agreement[rows, columns][in_tile], kind="stable")
        ]

    def _connect(self, members: pa.StructArray) -> np.ndarray:
        """Return the lowest index in each member's component. Pairs that are already connected are skipped."""
        pairs = self._plausible_pairs(members)
        bags = ShingleBags(members.field("text"), self.shingle_words)
        _, first_idx, inverse = np.unique(
            members.field("class").to_numpy(), return_index=True, return_inverse=True
        )
        roots = first_idx[inverse]
        while pairs.size:
            chunk = pairs[:, : len(members)]
            pairs = pairs[:, len(members) :]
            if (is_similar := self._similar(bags, *chunk)).any():
                roots = union_sets(roots, *chunk[:, is_similar])
                pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        return roots


def find_near_duplicates(
    docs: DataFrame,
    lsh: MinHashLSH = MinHashLSH(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, cluster (``class_id``) and ``kept`` flag for each row of ``docs``.

    A cluster is a connected component of near-duplicate texts. It is identified by its smallest id
    (nulls last), and that document is kept. Texts that are null or have no words match nothing.
    Texts are never truncated. Duplicate rows get the same result, while different texts with the same
    id are evaluated separately. Other columns are ignored, and empty input returns no rows.
    """
    node, root = F.col("node"), F.col("lowest")
    clusters = _cluster_documents(docs, lsh, id_column, text_column)
    return clusters.select(
        extract_row_id(node).alias(id_column),
        extract_row_id(root).alias("class_id"),
        (node == root).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    lsh: MinHashLSH = MinHashLSH(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster found by ``find_near_duplicates``, with all columns unchanged."""
    keep_flags = _cluster_documents(docs, lsh, id_column, text_column).select(
        "node", F.col("node") == F.col("lowest")
    )
    return filter_retained_rows(docs, make_row_key(id_column, text_column), keep_flags)


def _cluster_documents(
    docs: DataFrame, lsh: MinHashLSH, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``node`` and the ``lowest`` node in its cluster."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        make_row_key(id_column, text_column), F.make_valid_utf8(text_column)
    ).toDF("node", "text")
    weighted = repartition_if_small(texts).withColumn(
        "weight", F.ceil(F.octet_length("text") / _MEMBER_BYTES)
    )
    signatures = checkpoint_and_clean_shuffle(
        weighted.mapInArrow(
            lsh.sign, f"node {ROW_KEY_TYPE}, weight long, signature binary"
        )
    )

    banded = _explode_bands(signatures.dropna(), lsh.bands, lsh.band_registers).select(
        "bucket", "band", "node"
    )
    members = checkpoint_and_clean_shuffle(
        _filter_multi_owner_buckets(banded, F.xxhash64("node"))
    )
    candidate_texts = checkpoint_and_clean_shuffle(
        select_one_row_per_key(texts, F.col("node"), members.select("node").distinct())
    )
    clusters = with_components(
        signatures.select("node"),
        "node",
        _find_edges_to_leaders(members, candidate_texts, lsh),
        "lowest",
    )

    clustered = members.join(
        clusters.select("node", F.xxhash64("lowest").alias("class")).distinct(), "node"
    )
    unresolved = checkpoint_and_clean_shuffle(
        _filter_multi_owner_buckets(
            checkpoint_and_clean_shuffle(clustered), F.col("class")
        )
    )
    if unresolved.isEmpty():
        return clusters
    tile_edges = _find_edges_in_tiles(
        _filter_plausible_candidates(unresolved, signatures, lsh), candidate_texts, lsh
    )
    return with_components(
        signatures.select("node"), "node", tile_edges.union(clusters), "lowest"
    )


def _explode_bands(
    signatures: DataFrame, num_bands: int, band_registers: int
) -> DataFrame:
    """Explode each signature into one row per band, with its index as ``band`` and its hash as ``bucket``."""
    band_bytes = band_registers * _REGISTER_BYTES
    bands = F.sequence(F.lit(0), F.lit(num_bands - 1))
    hashes = F.transform(
        bands,
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    return signatures.select("*", F.posexplode(hashes).alias("band", "bucket")).drop(
        "signature"
    )


def _filter_multi_owner_buckets(members: DataFrame, owner: Column) -> DataFrame:
    """Keep the members of buckets that have more than one distinct ``owner`` value."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min(owner) != F.max(owner)).alias("mixed"))
        .filter("mixed")
    )
    return lookup_join(
        members,
        mixed_buckets.select("bucket"),
        "bucket",
        "left_semi",
        spread_by=["node"],
    )


def _find_edges_to_leaders(
    members: DataFrame, candidate_texts: DataFrame, lsh: MinHashLSH
) -> DataFrame:
    leaders = members.groupBy("bucket").agg(F.min("node").alias("left"))
    pairs = lookup_join(members, leaders, "bucket", spread_by=["node"]).select(
        "left", F.col("node").alias("right")
    )
    pairs = checkpoint_and_clean_shuffle(
        pairs.filter(F.col("left") != F.col("right")).distinct()
    )
    with_texts = lookup_join(
        pairs.join(candidate_texts.toDF("right", "right_text"), "right"),
        candidate_texts.toDF("left", "left_text"),
        "left",
        spread_by=["right"],
        keys_like=pairs,
    )
    return checkpoint_and_clean_shuffle(
        with_texts.mapInArrow(lsh.verify_pairs, _EDGE_SCHEMA)
    )


def _filter_plausible_candidates(
    unresolved: DataFrame, signatures: DataFrame, lsh: MinHashLSH
) -> DataFrame:
    """Keep members that share enough registers with other clusters to be candidates, and add their signatures."""
    clusters = unresolved.select("node", "class").distinct()
    node_signatures = checkpoint_and_clean_shuffle(
        signatures.join(clusters, "node").dropDuplicates(["node"])
    )
    registers = _explode_bands(node_signatures, lsh.registers, 1).select(
        "bucket", "node", "class"
    )
    shared_counts = (
        _filter_multi_owner_buckets(registers, F.col("class")).groupBy("node").count()
    )
    candidates = node_signatures.join(
        shared_counts.filter(F.col("count") >= lsh.least_agreement), "node", "left_semi"
    )
    return checkpoint_and_clean_shuffle(
        unresolved.join(candidates.drop("class"), "node")
    )


def _find_edges_in_tiles(
    members: DataFrame, candidate_texts: DataFrame, lsh: MinHashLSH
) -> DataFrame:
    """Find edges tile by tile. A bucket's largest cluster fills its last blocks, which need no mutual comparison."""
    cluster_weights = members.groupBy("bucket", "class").agg(
        F.sum("weight").alias("weight")
    )
    layouts = cluster_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "class"))["class"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / lsh.block_size).alias("open"),
        F.ceil(F.max("weight") / lsh.block_size).alias("closed"),
    )
    members = lookup_join(
        members, layouts.filter("open > 0"), "bucket", spread_by=["node"]
    )
    node_hash = F.xxhash64("node")
    open_blocks = F.col("open")
    closed_blocks = F.col("closed")
    block = F.when(F.col("class") != F.col("largest"), F.pmod(node_hash, open_blocks))
    block = block.otherwise(open_blocks + F.pmod(node_hash, closed_blocks))
    tiles = replicate_to_tiles(
        members, F.col("bucket"), block, open_blocks + closed_blocks, open_blocks
    )
    tiles = tiles.select(
        "tile", F.struct("node", "class", "band", "side", "signature").alias("member")
    )

    candidates = checkpoint_and_clean_shuffle(
        _group_by_tile(tiles).mapInArrow(lsh.screen_tiles, tiles.schema.toNullable())
    )
    with_texts = candidates.join(candidate_texts, F.col("member.node") == F.col("node"))
    with_texts = with_texts.select(
        "tile", F.col("member").withField("text", F.col("text")).alias("member")
    )
    return checkpoint_and_clean_shuffle(
        _group_by_tile(with_texts).mapInArrow(lsh.verify_tiles, _EDGE_SCHEMA)
    )


def _group_by_tile(members: DataFrame) -> DataFrame:
    repartitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    )
    return (
        repartitioned.groupBy("tile")
        .agg(F.collect_list("member").alias("members"))
        .filter(F.size("members") > 1)
    )
