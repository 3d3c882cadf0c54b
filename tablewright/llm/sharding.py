"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Identical texts form a group, and each group is assigned to the shard whose remaining capacity has the
highest dot product with its load (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). That
heuristic is sequential, so groups are hash-partitioned into bounded-size lanes that are packed in parallel,
each into its own slice of every shard. Groups too large for a slice are packed first, in fewer lanes,
and later lanes fill the remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.columns import (
    null_to_empty,
    make_row_key,
    get_unused_column_name,
    word_count,
)
from tablewright.llm.execution import (
    checkpoint_and_clean_shuffle,
    repartition_if_small,
    ship_package,
)
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import with_running_aggregate, sort_into_blocks

ROW_OVERHEAD_BYTES = 16

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
# Bytes take priority when the three dimensions cannot all be balanced.
_LOAD_WEIGHTS = np.array([8.0, 1.0, 1.0])
# A group is large if it exceeds this fraction of one lane's capacity in one shard.
_LARGE_GROUP_FRACTION = 1 / 16
_NUM_SWEEPS = 4


def stored_size(text: Column | str) -> Column:
    """Return a row's size in a shard, in bytes: its UTF-8 text length plus a fixed overhead."""
    return F.octet_length(null_to_empty(text)).cast("long") + ROW_OVERHEAD_BYTES


def with_shards(
    docs: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_tokens: Callable[[Column], Column] = word_count,
    groups_per_lane_and_shard: int = 500,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Identical texts get consecutive slots in the same shard, with null treated as empty. A group is split,
    by id, only if it alone exceeds a shard's capacity. Individual texts are never split. Null and duplicate
    ids are allowed, and each duplicate row gets its own slot. With fewer groups than shards, some shards
    are empty; empty input returns no rows. Ties are broken by content hashes, so the result does not
    depend on the input partitioning.
    """
    if num_shards < 1 or groups_per_lane_and_shard * _LARGE_GROUP_FRACTION < 2:
        raise ValueError(
            f"need at least one shard and {2 / _LARGE_GROUP_FRACTION:.0f} groups per lane and shard"
        )
    ship_package(docs.sparkSession)
    text = null_to_empty(text_column)
    row_key = make_row_key(id_column, text)
    load_exprs = row_key, stored_size(text), count_tokens(text), F.lit(1).cast("long")
    loads = checkpoint_and_clean_shuffle(
        repartition_if_small(docs).select(*load_exprs).toDF("key", *_LOAD_COLUMNS)
    )
    loads = loads.withColumn("group", _get_packing_unit(loads, num_shards))
    group_shards = _assign_shards(
        checkpoint_and_clean_shuffle(loads.groupBy("group").agg(*_totals())),
        num_shards,
        groups_per_lane_and_shard * num_shards,
    )

    row_shards = lookup_join(
        loads.select("key", "group"),
        group_shards.select("group", "shard"),
        "group",
        spread_by=["key"],
    )
    sort_columns = ["group", "key"]
    blocks = sort_into_blocks(
        row_shards.groupBy("shard", *sort_columns).count(), ["shard", *sort_columns]
    )
    slot_offsets = with_running_aggregate(
        blocks, "shard", sort_columns, F.sum, F.col("count"), "before"
    )

    join_key = get_unused_column_name(docs, "_key")
    position_column = get_unused_column_name(docs, "_place")
    joined = docs.withColumn(join_key, row_key).join(
        slot_offsets.select("key", F.struct("shard", "before")).toDF(
            join_key, position_column
        ),
        join_key,
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy(join_key).orderBy(join_key)) - 1
    )
    slot = F.coalesce(F.col(position_column)["before"], F.lit(0)) + duplicate_index
    return joined.withColumns(
        {"shard": F.col(position_column)["shard"], "slot": slot}
    ).drop(join_key, position_column)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``with_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _totals() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _LOAD_COLUMNS]


def _normalize_loads(totals: list[int]) -> list[Column]:
    return [
        F.col(name) / max(total, 1)
        for name, total in zip(_LOAD_COLUMNS, totals, strict=True)
    ]


def _get_packing_unit(loads: DataFrame, num_shards: int) -> Column:
    """Return each row's group key: its text hash, salted by id if the group exceeds a shard's capacity.

    The collect is bounded, since there are fewer than three oversized groups per shard.
    """
    text_hash = F.col("key.tie")
    groups = loads.groupBy(text_hash.alias("group")).agg(*_totals())
    shards_needed = (
        F.greatest(*_normalize_loads(list(loads.agg(*_totals()).first()))) * num_shards
    )
    oversized_groups = groups.filter((shards_needed > 1) & (F.col("rows") > 1))
    salt_counts = dict(
        oversized_groups.select(
            "group", F.ceil(shards_needed / _LARGE_GROUP_FRACTION)
        ).collect()
    )
    if not salt_counts:
        return text_hash
    num_salts = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<long>"), F.lit(list(salt_counts.values()))
    )[text_hash]
    salted_hash = F.xxhash64(text_hash, F.pmod(F.xxhash64("key.id"), num_salts))
    return F.when(text_hash.isin(list(salt_counts)), salted_hash).otherwise(text_hash)


def _assign_shards(groups: DataFrame, num_shards: int, lane_size: int) -> DataFrame:
    """Assign each group to a shard. Only three totals per shard are collected to the driver between tiers."""
    tiers, capacity = [], None
    while True:
        num_groups, *totals = groups.agg(F.count("*"), *_totals()).first()
        capacity = np.maximum(totals, 1) / num_shards if capacity is None else capacity
        num_lanes = math.ceil(num_groups / lane_size)
        if num_lanes <= 1:
            tiers.append((groups, 1))
            break
        is_large = sum(_normalize_loads(totals)) / len(
            _LOAD_COLUMNS
        ) > _LARGE_GROUP_FRACTION / (num_lanes * num_shards)
        tiers.append((groups.filter(~is_large), num_lanes))
        groups = groups.filter(is_large)

    remaining_capacity = np.ones((num_shards, len(_LOAD_COLUMNS)))
    assignments = []
    for tier, num_lanes in reversed(tiers):
        if assignments:
            for shard, *load in (
                assignments[-1].groupBy("shard").agg(*_totals()).collect()
            ):
                remaining_capacity[shard] -= np.array(load) / capacity
        grouped_by_lane = tier.withColumn(
            "lane", F.pmod("group", F.lit(num_lanes))
        ).groupBy("lane")
        pack = partial(_pack_lane, capacity=capacity, room=remaining_capacity.copy())
        schema = "group long, bytes long, tokens long, rows long, shard int"
        assignments.append(
            checkpoint_and_clean_shuffle(
                grouped_by_lane.applyInArrow(lambda lane: pack(lane), schema)
            )
        )
    return union_all(assignments)


def _pack_lane(lane: pa.Table, capacity: np.ndarray, room: np.ndarray) -> pa.Table:
    """Assign one lane's groups to shards.

    Loads and ``room``, the remaining capacity, are expressed as fractions of a shard's capacity per resource.
    """
    group_keys = lane["group"].to_numpy()
    loads = (
        np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS]) / capacity
    )
    room = np.maximum(room, 1e-9)
    # Permute the shards per lane so that tie-breaking doesn't always favour the same shard.
    shard_order = np.random.default_rng(lane["lane"][0].as_py()).permutation(len(room))
    residual = (room / room.sum(axis=0) * loads.sum(axis=0))[shard_order]

    # Pack large groups first, then the rest in several sweeps of descending size, so that a shard
    # that is low on rows or bytes can still get groups with the load profile it needs.
    weighted_loads = loads * _LOAD_WEIGHTS
    sizes = weighted_loads.sum(axis=1)
    sweep_ids = np.where(
        sizes > _LARGE_GROUP_FRACTION * sizes.sum() / len(room),
        -1,
        (group_keys >> 32) % _NUM_SWEEPS,
    )
    assigned_shards = np.empty(len(group_keys), np.int32)
    for group_index in np.lexsort((group_keys, -sizes, sweep_ids)).tolist():
        best_index = (residual @ weighted_loads[group_index]).argmax()
        residual[best_index] -= loads[group_index]
        assigned_shards[group_index] = shard_order[best_index]
    return lane.drop_columns("lane").append_column("shard", pa.array(assigned_shards))
