"""Name matching checks: unmatched or ambiguous client names, and spelling variants."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import match_key, trim_text
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join, with_size_estimate
from tablewright.operators.lookups import Lookup
from tablewright.plans import loads
from tablewright.plans.model import CLIENT_ROLE, LOOKUP_SHEETS
from tablewright.sources.staging import Staging


def summarize_order_client_names(orders: DataFrame) -> DataFrame:
    """Return ``order_rows`` and ``first_src_row`` for each distinct client name in the staged orders."""
    by_name = orders.filter(F.isnotnull("client_name")).groupBy(
        match_key("client_name").alias("name_key")
    )
    return by_name.agg(
        F.count("*").alias("order_rows"), F.min("src_row").alias("first_src_row")
    )


def find_client_match_problems(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Find names in the staged orders that match zero or multiple clients, with the likely cause."""
    role = F.col("role_id")
    account_counts = (
        users.withColumn("role_id", loads.role_id("role_name"))
        .groupBy(match_key("full_name").alias("name_key"))
        .agg(
            F.count_if(role == CLIENT_ROLE).alias("clients"),
            F.count_if(role != CLIENT_ROLE).alias("staff"),
        )
    )
    problem = (
        F.when(F.isnull("clients"), "unknown")
        .when(F.col("clients") > 1, "ambiguous")
        .when(F.col("staff") > 0, "staff_only")
        .otherwise("dropped_user")
    )
    return (
        summarize_order_client_names(orders)
        .join(account_counts, "name_key", "left")
        .select(
            "name_key",
            problem.alias("problem"),
            F.zeroifnull("clients").alias("client_count"),
            "order_rows",
        )
        .filter(F.col("client_count") != 1)
    )


def count_spellings(staging: Staging, lookups: Iterable[Lookup]) -> DataFrame:
    """Return the ``row_count`` of each trimmed ``spelling`` in the source columns of ``lookups``."""
    values = union_all(
        staging.rows(LOOKUP_SHEETS[lookup])
        .filter(F.isnotnull(lookup.column))
        .select(
            F.lit(lookup.table).alias("lookup_name"),
            trim_text(lookup.column).alias("spelling"),
        )
        for lookup in lookups
    )
    return values.groupBy("lookup_name", "spelling").agg(
        F.count("*").alias("row_count")
    )


def find_spelling_variants(staging: Staging) -> DataFrame:
    """Find lookup values that differ only by case, which a case-sensitive database would treat as distinct."""
    member_key = F.concat_ws("/", "lookup_name", F.lower("spelling"))
    spelling_counts = with_size_estimate(
        count_spellings(staging, LOOKUP_SHEETS)
    ).withColumn("member", member_key)
    members = spelling_counts.groupBy("member").agg(
        F.min("spelling").alias("member_name"),
        F.sum("row_count").alias("member_rows"),
        F.count("*").alias("variants"),
    )
    variants = lookup_join(
        spelling_counts,
        members.filter(F.col("variants") > 1),
        "member",
        spread_by=["spelling"],
    )
    return variants.select(
        "lookup_name", "spelling", "member_name", "row_count", "member_rows"
    )
