"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Three optimisations bound the cost without missing any pair:

* Support pruning: items that appear in too few baskets are dropped before pairs are generated.
* Prefix filtering: a pair that shares s baskets shares one that is not among the s - 1 largest of
  either item. An item therefore generates no pairs in those baskets; they are only probed for
  candidates found elsewhere. A basket that contains the whole catalogue thus generates no pairs.
* Chunking: the remaining items of a large basket are split into chunks, and each pair of chunks
  gets its own join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup_join, join_lookups
from tablewright.runtime import materialize, get_shuffle_partitions

CHUNK_SIZE = 128

_PAIR = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame,
    basket_column: str,
    item_column: str,
    min_baskets: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that share at least ``min_baskets`` baskets, with counts and lift."""
    basket_items = materialize(
        df.select(basket_column, item_column).toDF("basket", "item").dropna().distinct()
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    large_baskets = materialize(basket_sizes.filter(F.col("size") > chunk_size))
    items = frequent_items.join(
        _get_largest_baskets(basket_items, large_baskets, min_baskets - 1),
        "item",
        "left",
    )
    items = materialize(items.withColumn("probed", F.coalesce("probed", F.array())))

    enriched_df = lookup_join(
        basket_items, large_baskets, "basket", "left", spread_by=["item"]
    )
    enriched_df = lookup_join(
        enriched_df, items, "item", spread_by=["basket"], keys_like=basket_items
    )
    candidate_counts = (
        _generate_pairs_by_chunk(
            enriched_df.filter(~F.array_contains("probed", F.col("basket"))), chunk_size
        )
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("counted"), F.max("probes").alias("probes"))
        .filter(F.col("counted") + F.col("probes") >= min_baskets)
    )
    item_lookups = {
        f"item_{side}": items.toDF(f"item_{side}", f"{side}_baskets", f"{side}_probed")
        for side in "ab"
    }
    candidates = join_lookups(
        materialize(candidate_counts), item_lookups, spread_by=_PAIR
    )

    pair_count = F.col("counted") + F.zeroifnull("confirmed")
    lift = (
        pair_count.cast("double")
        * basket_sizes.count()
        / (F.col("a_baskets").cast("double") * F.col("b_baskets"))
    )
    return (
        candidates.join(
            _count_probed_matches(candidates, enriched_df.filter(F.isnotnull("size"))),
            _PAIR,
            "left",
        )
        .filter(pair_count >= min_baskets)
        .select(
            *_PAIR,
            pair_count.alias("both_baskets"),
            "a_baskets",
            "b_baskets",
            lift.alias("lift"),
        )
    )


def _get_largest_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, top_n: int
) -> DataFrame:
    """Return each item's ``top_n`` largest baskets among ``large_baskets``, as the array column ``probed``."""
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    return (
        lookup_join(basket_items, large_baskets, "basket", spread_by=["item"])
        .withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") <= top_n)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("probed"))
    )


def _generate_pairs_by_chunk(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate one row per basket and item pair, with the number of baskets left to probe for the pair.

    Each join key has about ``chunk_size`` items per side. Baskets within that size form a single chunk.
    """
    num_chunks = F.coalesce(F.ceil(F.col("size") / chunk_size), F.lit(1))
    join_keys = ["basket", "first", "second"]
    replicated_df = (
        basket_items.select(
            "basket",
            "item",
            F.array_size("probed").alias("probes"),
            F.pmod(F.xxhash64("item"), num_chunks).alias("own"),
            F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("other"),
        )
        .withColumns(
            {"first": F.least("own", "other"), "second": F.greatest("own", "other")}
        )
        .repartition(get_shuffle_partitions(basket_items.sparkSession), *join_keys)
    )
    return (
        replicated_df.alias("a")
        .hint("merge")
        .join(replicated_df.alias("b"), join_keys)
        .filter("a.item < b.item AND a.other = b.own AND a.own = b.other")
        .selectExpr(
            "a.item AS item_a", "b.item AS item_b", "a.probes + b.probes AS probes"
        )
    )


def _count_probed_matches(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Count the probed baskets that contain both items of each candidate pair."""
    entries = materialize(
        large_basket_items.select(F.struct("basket", "item").alias("entry"))
    )
    probes = candidates.select(
        *_PAIR, F.explode(F.array_union("a_probed", "b_probed")).alias("basket")
    )
    probes = probes.withColumns(
        {
            f"{item_column}_entry": F.struct("basket", F.col(item_column).alias("item"))
            for item_column in _PAIR
        }
    )
    lookups = {
        f"{item_column}_entry": entries.toDF(f"{item_column}_entry")
        for item_column in _PAIR
    }
    matched_df = join_lookups(probes, lookups, "left_semi", spread_by=_PAIR)
    return matched_df.groupBy(*_PAIR).agg(F.count("*").alias("confirmed"))
