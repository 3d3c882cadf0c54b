from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.operators.joins import left_join_all, lookup_join, compute_salt_counts
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_counter,
    get_executed_plan,
    create_session,
)

NUM_PARTITIONS = 16


@pytest.fixture(scope="module")
def wide(spark):
    return create_session(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)},
    )


def make_skewed_df(spark, num_rows: int, id_column: str, hot: str = "7"):
    """Build a DataFrame where a third of the rows have the hot key and a sixth have a null key."""
    key = F.expr(
        f"CASE WHEN id % 3 = 0 THEN '{hot}' WHEN id % 6 != 1 THEN string(id % 500) END"
    )
    return spark.range(num_rows).select(F.col("id").alias(id_column), key.alias("key"))


def get_largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(wide, how):
    df = make_skewed_df(wide, 3000, "row")
    lookup = wide.range(300).selectExpr("string(id) AS key", "id AS value")
    joined = lookup_join(df, lookup, "key", how, spread_by=["row"])
    assert "_salt" in get_executed_plan(joined)
    assert collect_counter(joined) == collect_counter(df.join(lookup, "key", how))


def test_salting_distributes_hot_and_null_keys_across_partitions(wide):
    df = make_skewed_df(wide, 30_000, "row")
    lookup = wide.range(300).selectExpr("string(id) AS key", "id AS value")
    assert set(compute_salt_counts(df, "key")) == {"7", None}
    assert get_largest_partition_share(df.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_share(
            lookup_join(df, lookup, "key", "left", spread_by=["row"])
        )
        < 2 / NUM_PARTITIONS
    )


@pytest.mark.parametrize("crowded", ["7", "8", "unmatched"])
def test_left_join_handles_skew_on_either_side(wide, crowded):
    left = make_skewed_df(wide, 450, "row")
    right = make_skewed_df(wide, 240, "match", hot=crowded)
    joined = left_join_all(left, right, "key", spread_by=["row"])
    assert collect_counter(joined) == collect_counter(left.join(right, "key", "left"))
    assert get_largest_partition_share(joined) < 2 / NUM_PARTITIONS


def test_small_lookup_is_broadcast_without_a_shuffle(spark):
    lookup = spark.range(300).selectExpr("string(id) AS key", "id AS value")
    plan = get_executed_plan(
        lookup_join(
            make_skewed_df(spark, 10**12, "row"), lookup, "key", spread_by=["row"]
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
