"""Compare sorted-block operators with plain Python results, using a skewed key that spans several blocks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tablewright.operators import ordering, versions
from tablewright.operators.medians import compute_medians, compute_histogram_medians
from tests.support import collect_counter, create_df, collect_dict, get_executed_plan

KEYS = ["hot"] * 6 + ["a", "b", "x", "z"]


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return (key, time, value) tuples with distinct times, duplicate values and nulls."""
    rng = random.Random(5)
    times = rng.sample(range(-100, 2000), 400) + [2**62]
    return [
        (rng.choice(KEYS), time, rng.choice([None, -4, 1, 1, 1, time % 97]))
        for time in times
    ]


@pytest.fixture(scope="module")
def rows(as_if_large, readings):
    return create_df(as_if_large, readings, "key string, time bigint, value bigint")


def sort_by_time(readings) -> list[tuple]:
    return sorted(readings, key=lambda reading: reading[1])


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_gapless_and_independent_of_partitioning(
    rows, readings, partitions
):
    numbered_df = ordering.number_rows(
        rows.repartition(partitions), ["time"], "number", start=10
    )
    assert collect_dict(numbered_df, "number", "time") == {
        n: time for n, (_, time, _) in enumerate(sort_by_time(readings), 10)
    }
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_hot_key_is_split_across_blocks(rows):
    blocks_df = ordering.sort_into_blocks(rows, ["key", "time"])
    assert len(collect_counter(blocks_df.filter("key = 'hot'"), ordering.BLOCK)) >= 3


def test_exclusive_prefix_sum(rows, readings):
    sorted_readings = sort_by_time(readings)
    prefix_sums = accumulate((value or 0 for _, _, value in sorted_readings), initial=0)
    result_df = ordering.with_exclusive_prefix_sum(
        rows, ["time"], F.col("value"), "before"
    )
    assert collect_dict(result_df, "time", "before") == {
        time: total for (_, time, _), total in zip(sorted_readings, prefix_sums)
    }


def test_exclusive_prefix_max(rows, readings):
    expected = {
        time: max(
            (
                value
                for _, other_time, value in readings
                if other_time < time and value is not None
            ),
            default=None,
        )
        for _, time, _ in readings
    }
    assert (
        collect_dict(
            ordering.with_exclusive_prefix_max(
                rows, ["time"], F.col("value"), "before"
            ),
            "time",
            "before",
        )
        == expected
    )


def test_medians(rows, readings):
    values_by_key = defaultdict(list)
    for key, _, value in readings:
        values_by_key[key] += [] if value is None else [value]
    expected = {
        key: (len(values), median_low(values)) for key, values in values_by_key.items()
    }
    histogram_medians_df = compute_histogram_medians(
        rows.withColumn("weight", F.lit(1)), ["key"], "value", "weight"
    )
    assert (
        collect_dict(
            compute_medians(rows, "key", "value"), "key", "value_count", "median"
        )
        == expected
    )
    assert (
        collect_dict(histogram_medians_df, "key", "value_count", "median") == expected
    )


def test_last_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        [("a", 1, 5), ("a", 2, None), ("b", 1, 6)],
        "key string, time int, value int",
    )
    latest_df = versions.get_last_per_key(
        df, "key", ["time"], F.count("*").alias("copies")
    )
    assert collect_counter(latest_df) == Counter([("a", 2, None, 2), ("b", 1, 6, 1)])


def test_differences_use_null_safe_comparison(spark):
    before_df = create_df(
        spark, [(1, None, None), (2, 1, None), (3, None, None)], "key int, a int, b int"
    )
    after_df = create_df(
        spark, [(1, None, None), (2, 1, 0), (4, None, None)], "key int, a int, b int"
    )
    actual = collect_dict(
        versions.differences(before_df, after_df, "key"),
        "key",
        "change",
        "changed_columns",
    )
    assert actual == {2: ("changed", "b"), 3: ("removed", None), 4: ("added", None)}


def test_change_history(rows, readings):
    expected = []
    for key in set(KEYS):
        key_readings = [
            reading for reading in sort_by_time(readings) if reading[0] == key
        ]
        changes = [
            next(run)
            for _, run in groupby(key_readings, key=lambda reading: reading[2])
        ]
        end_times = [time for _, time, _ in changes[1:]] + [None]
        expected += [
            (key, n, value, time, end)
            for n, ((_, time, value), end) in enumerate(zip(changes, end_times), 1)
        ]
    assert collect_counter(
        versions.build_change_history(rows, "key", "time", ["value"])
    ) == Counter(expected)


def test_join_as_of_with_events_skewed_to_one_key_and_time(as_if_large, rows, readings):
    rng = random.Random(6)
    hot_time = next(time for key, time, _ in readings if key == "hot")
    events = [("hot", hot_time)] * 300
    events += [
        (rng.choice([*KEYS, "new"]), rng.randint(-200, 2000)) for _ in range(200)
    ]
    events_df = create_df(
        as_if_large,
        [(n, *event) for n, event in enumerate(events)],
        "id int, key string, time bigint",
    )
    history_df = rows.select(
        "key", F.col("time").alias("valid_from"), F.col("time").alias("since")
    )
    expected = {
        event_id: max(
            (
                since
                for history_key, since, _ in readings
                if history_key == key and since <= time
            ),
            default=None,
        )
        for event_id, (key, time) in enumerate(events)
    }
    assert (
        collect_dict(
            versions.join_as_of(events_df, history_df, "key", "time", ["id"]),
            "id",
            "since",
        )
        == expected
    )
