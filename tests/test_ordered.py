"""Test that operators which avoid a single task per key match naive implementations."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate, pairwise, product
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at
from tests.support import values
from towerlake.operators.components import connected_components
from towerlake.operators.intervals import range_join, range_min
from towerlake.operators.ordered import (
    exact_percentiles,
    with_running_count,
    with_running_max,
)
from towerlake.runtime import configured


def _random_timestamp(rng):
    """Return a timestamp randomly offset by seconds to centuries, possibly before 1970."""
    return timestamp_at(seconds=rng.randint(-9, 9) * 10 ** rng.randrange(10))


def test_running_aggregates_accumulate_across_time_buckets(spark):
    rng = Random(0)
    events = sorted(
        (
            rng.randrange(3),
            _random_timestamp(rng),
            number,
            rng.choice([None, *range(50)]),
        )
        for number in range(400)
    )
    df = spark.createDataFrame(
        events, "key int, time timestamp_ntz, number int, value int"
    )
    order_by = "time", F.col("number")
    df = with_running_count(df, "even", F.col("number") % 2 == 0, ["key"], *order_by)
    df = with_running_max(df, "most", F.col("value"), ["key"], *order_by)
    actual = values(df, "key", "time", "number", "even", "coalesce(most, -1)")
    for key in range(3):
        key_events = [event for event in events if event[0] == key]
        counts = accumulate(int(number % 2 == 0) for _, _, number, _ in key_events)
        maxima = accumulate(
            (-1 if value is None else value for *_, value in key_events), max
        )
        assert [row[3:] for row in actual if row[0] == key] == list(zip(counts, maxima))


def test_exact_percentiles_use_nearest_rank(spark):
    rng = Random(0)
    groups = {
        size: sorted(
            rng.randint(-5, 40) * 10.0 ** rng.randint(-6, 6) for _ in range(size)
        )
        for size in (1, 2, 20, 21, 500)
    }
    pairs = [
        (size, value) for size, numbers in groups.items() for value in [*numbers, None]
    ]
    df = spark.createDataFrame(pairs, "key int, value double")
    percentiles_df = exact_percentiles(df, ["key"], "value", {"p50": 50, "p95": 95})
    assert values(percentiles_df, "key", "p50", "p95") == [
        (size, numbers[ceil(size / 2) - 1], numbers[ceil(95 * size / 100) - 1])
        for size, numbers in groups.items()
    ]


@pytest.mark.parametrize("unequal", [None, ("visitor", "owner")])
def test_range_join_matches_each_containing_interval_once(spark, unequal):
    rng = Random(0)
    points = [(n % 2, n, n % 3, _random_timestamp(rng)) for n in range(100)]
    intervals = [
        (n % 2, n, n % 5, _random_timestamp(rng), _random_timestamp(rng))
        for n in range(100)
    ]
    interval_schema = "key int, span int, owner int, a timestamp_ntz, b timestamp_ntz"
    joined_df = range_join(
        spark.createDataFrame(
            points, "key int, moment int, visitor int, time timestamp_ntz"
        ),
        spark.createDataFrame(intervals, interval_schema),
        ["key"],
        "time",
        "a",
        "b",
        unequal,
    )
    assert values(joined_df, "moment", "span") == [
        (point_id, interval_id)
        for (key, point_id, visitor, time), (
            interval_key,
            interval_id,
            owner,
            start,
            end,
        ) in product(points, intervals)
        if key == interval_key
        and start <= time <= end
        and not (unequal and visitor == owner)
    ]


def test_range_min_returns_minimum_of_points_in_each_interval(spark):
    rng = Random(0)

    def make_jittered_timestamp():
        return _random_timestamp(rng) + timedelta(microseconds=rng.randint(-1, 1))

    points = [
        (n % 2, make_jittered_timestamp(), rng.randrange(10_000)) for n in range(300)
    ]
    starts = [(key, time) for key, time, _ in points]
    intervals = {
        (key, start, rng.choice([start, make_jittered_timestamp()]))
        for key, start in starts
    }
    result_df = range_min(
        spark.createDataFrame(points, "key int, time timestamp_ntz, value int"),
        spark.createDataFrame(
            list(intervals), "key int, a timestamp_ntz, b timestamp_ntz"
        ),
        ["key"],
        "time",
        "a",
        "b",
        F.col("value"),
    )
    assert values(result_df, "key", "a", "b", "least") == [
        (
            key,
            start,
            end,
            min(
                value
                for point_key, time, value in points
                if point_key == key and start <= time <= end
            ),
        )
        for key, start, end in sorted(intervals)
        if start <= end
    ]


def test_range_min_does_not_broadcast_buckets_of_parquet_intervals(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, timestamp_at(), timestamp_at(1))],
        "key int, a timestamp_ntz, b timestamp_ntz",
    )
    df.write.parquet(str(tmp_path / "spans"))
    intervals_df = spark.read.parquet(str(tmp_path / "spans"))
    points_df = intervals_df.selectExpr("key", "a AS time", "7 AS value")
    result_df = range_min(
        points_df, intervals_df, ["key"], "time", "a", "b", F.col("value")
    )
    assert [row.least for row in result_df.collect()] == [7]
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_merge_across_arrow_batches(spark):
    path_vertices = Random(0).sample(range(60), 60)
    star_edges = [(100, leaf) for leaf in range(101, 130)]
    edges_df = spark.createDataFrame(
        [*pairwise(path_vertices), *star_edges, (7, 7)], "source int, target int"
    )
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        labels_df = connected_components(edges_df.orderBy(F.hash("source", "target")))
    members_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("vertex")).alias("all")
    )
    assert values(members_df, "`all`") == [list(range(60)), list(range(100, 130))]
