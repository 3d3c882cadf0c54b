"""Connected components, for grouping records that match transitively.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of the longest
path, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup_join, with_size_estimate
from tablewright.runtime import materialize


def build_edges_by_shared_value(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Build edges (``high``, ``low``) connecting all nodes that share a non-null ``value_column``.

    Each node is connected to the smallest node with the same value, so n nodes need n edges, not n squared.
    """
    members = df.select(F.col(node_column).alias("high"), value_column).dropna()
    groups = members.groupBy(value_column).agg(
        F.min("high").alias("low"), F.count("*").alias("_members")
    )
    min_nodes = with_size_estimate(
        groups.filter(F.col("_members") > 1).drop("_members")
    )
    return lookup_join(members, min_nodes, value_column, spread_by=["high"]).select(
        "high", "low"
    )


def with_components(
    nodes: DataFrame, node_column: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add each node's component id: the smallest node reachable from it. ``edges`` has two node columns."""
    endpoint_columns = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    labelled_df = nodes.join(
        edges.toDF(node_column, output_column), node_column, "left"
    )
    return labelled_df.withColumn(output_column, F.coalesce(output_column, node_column))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(
        edges, _get_min_neighbours(edges, "low"), "low", "left", spread_by=["high"]
    )
    return materialize(
        joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined_df = lookup_join(
        edges, _get_min_neighbours(edges, "high"), "high", spread_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return materialize(
        joined_df.select(
            new_high.alias("high"), F.col("lowest").alias("low")
        ).distinct()
    )
