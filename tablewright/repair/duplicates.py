"""Entity resolution for linked accounts, misspelled names and duplicate addresses."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import match_key, squeeze_spaces
from tablewright.operators.components import (
    build_edges_by_shared_value,
    with_components,
)
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join
from tablewright.operators.near_match import find_one_edit_edges, find_one_edit_pairs
from tablewright.operators.ordering import number_rows
from tablewright.operators.versions import get_first_per_key
from tablewright.plans import loads
from tablewright.plans.model import CLIENT_ROLE, POINT_SHEET
from tablewright.quality.names import summarize_order_client_names
from tablewright.runtime import materialize

# Shorter names produce too many false positives at an edit distance of one.
MIN_TYPO_LENGTH = 5


def cluster_users(users: DataFrame) -> DataFrame:
    """Cluster the loaded users into connected components linked by a shared name or login."""
    edges = union_all(
        build_edges_by_shared_value(
            users.filter(F.col(column) != "").withColumn(column, F.lower(column)),
            "user_id",
            column,
        )
        for column in ("full_name", "login")
    )
    clustered = materialize(
        with_components(
            users.select("user_id", "role_id"), "user_id", edges, "group_id"
        )
    )
    cluster_stats = clustered.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_if(F.col("role_id") == CLIENT_ROLE).alias("client_count"),
    )
    joined = lookup_join(clustered, cluster_stats, "group_id", spread_by=["user_id"])
    return joined.select("user_id", "group_id", "group_size", "client_count")


def cluster_typos(spellings: DataFrame) -> DataFrame:
    """Cluster each lookup's names transitively by single edits, using the most frequent name as canonical.

    ``spellings`` comes from ``quality.names.count_spellings``.
    """
    by_name = spellings.groupBy("lookup_name", F.lower("spelling").alias("name_key"))
    name_counts = by_name.agg(F.sum("row_count").alias("row_count")).withColumn(
        "rarity", -F.col("row_count")
    )
    # More frequent names get lower IDs, so the lowest ID in a cluster identifies its canonical name.
    names = number_rows(name_counts, ["lookup_name", "rarity", "name_key"], "name_id")
    edges = find_one_edit_edges(
        names.filter(F.length("name_key") >= MIN_TYPO_LENGTH),
        "name_id",
        "name_key",
        ["lookup_name"],
    )
    clustered = materialize(with_components(names, "name_id", edges, "group_id"))
    cluster_stats = clustered.groupBy("group_id").agg(
        F.min_by("name_key", "name_id").alias("group_key"),
        F.count("*").alias("group_size"),
    )
    joined = lookup_join(clustered, cluster_stats, "group_id", spread_by=["name_id"])
    return joined.select(
        "lookup_name", "name_key", "row_count", "group_key", "group_size"
    )


def suggest_clients(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Match unknown client names in the staged orders to clients one edit away.

    Return the candidate with the lowest ``user_id`` for each name, along with the number of candidates.
    """
    named_clients = (
        loads.get_clients(users)
        .filter(F.col("client_key") != "")
        .withColumnRenamed("client_key", "name_key")
    )
    named_clients = named_clients.select("name_key", "user_id", "full_name")
    clients = get_first_per_key(
        named_clients, "name_key", ["user_id"], F.count("*").alias("namesakes")
    )
    order_names = summarize_order_client_names(orders).filter(F.col("name_key") != "")
    unmatched_names = materialize(order_names.join(clients, "name_key", "left_anti"))
    pairs = find_one_edit_pairs(
        unmatched_names, "first_src_row", clients, "user_id", "name_key"
    )
    candidates = pairs.join(clients.drop("name_key"), "user_id")
    suggestions = get_first_per_key(
        candidates, "first_src_row", ["user_id"], F.sum("namesakes").alias("candidates")
    )
    return unmatched_names.join(suggestions, "first_src_row").select(
        "name_key", "user_id", "full_name", "candidates", "order_rows"
    )


def with_canonical_point(points: DataFrame) -> DataFrame:
    """Add ``kept_point_id``, the lowest ID among pickup points with the same complete, normalized address."""
    address_parts = [
        match_key(squeeze_spaces(column)) for column in POINT_SHEET.columns
    ]
    is_complete = reduce(operator.and_, (part != "" for part in address_parts))
    # Normalized parts contain no tabs, so a tab delimiter prevents collisions between different addresses.
    keyed_points = points.withColumn(
        "address", F.when(is_complete, F.concat_ws("\t", *address_parts))
    )
    canonical_ids = keyed_points.groupBy("address").agg(
        F.min("pickup_point_id").alias("kept_point_id")
    )
    joined = lookup_join(
        keyed_points, canonical_ids, "address", "left", spread_by=["pickup_point_id"]
    )
    return joined.withColumn(
        "kept_point_id", F.coalesce("kept_point_id", "pickup_point_id")
    ).drop("address")


def remap_order_points(orders: DataFrame, points: DataFrame) -> DataFrame:
    """Add each order's ``kept_point_id`` from ``with_canonical_point``; unknown points keep their original ID."""
    id_mapping = points.select("pickup_point_id", "kept_point_id")
    remapped = lookup_join(
        orders, id_mapping, "pickup_point_id", "left", spread_by=["order_id"]
    )
    return remapped.withColumn(
        "kept_point_id", F.coalesce("kept_point_id", "pickup_point_id")
    )


def summarize_merge_impact(points: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the orders from ``remap_order_points`` that reference each point before and after the merge."""

    def count_orders(key_column: str, output_column: str) -> DataFrame:
        return orders.groupBy(key_column).count().toDF("pickup_point_id", output_column)

    return (
        points.select("pickup_point_id", "kept_point_id")
        .join(
            count_orders("pickup_point_id", "orders_before"), "pickup_point_id", "left"
        )
        .join(count_orders("kept_point_id", "orders_after"), "pickup_point_id", "left")
        .fillna(0, ["orders_before", "orders_after"])
    )
