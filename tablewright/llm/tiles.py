"""Distribute the pairwise comparisons of a skewed bucket across multiple tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(
    df: DataFrame,
    bucket: Column,
    block: Column,
    num_blocks: Column,
    num_probe_blocks: Column,
) -> DataFrame:
    """Replicate each row to every ``tile`` that pairs its block with a block in the same bucket.

    A tile contains at most two blocks. ``side`` is -1 for the lower block, 1 for the higher, and 0 for a
    self-pair. Only the first ``num_probe_blocks`` are paired with all blocks; pairs among the rest are skipped.
    """
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(block < num_probe_blocks, num_blocks).otherwise(num_probe_blocks) - 1,
    )
    partner_block = F.col("partner")
    tile = F.xxhash64(
        bucket, F.least(block, partner_block), F.greatest(block, partner_block)
    )
    replicated_df = df.withColumn("partner", F.explode(partner_blocks))
    return replicated_df.withColumns(
        {"tile": tile, "side": F.sign(block - partner_block).cast("byte")}
    ).drop("partner")
