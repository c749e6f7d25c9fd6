from __future__ import annotations

import math
from datetime import date, datetime
from random import Random

import numpy as np
import pytest

from tests.builders import epoch
from tests.support import values
from towerlake.functions.robust import EXTREME_SCORE, robust_z, with_medians_and_mads
from towerlake.functions.sums import stable_sum
from towerlake.functions.times import FIRST_SECOND, LAST_SECOND, event_times
from towerlake.runtime import create_local_dataframe


def column(spark, column_values, data_type="double"):
    return create_local_dataframe(
        spark, ({"x": value} for value in column_values), {"x": data_type}
    )


def collect_event_times(spark, epoch_seconds, timezone="UTC"):
    df = column(spark, epoch_seconds, "bigint").withColumns(event_times("x", timezone))
    return [tuple(row) for row in df.drop("x").collect()]


def test_stable_sum_is_exact_regardless_of_partitioning(spark):
    rng = Random(0)
    numbers = [round(rng.uniform(0, 10 ** rng.randrange(10)), 1) for _ in range(5_000)]
    df = column(spark, numbers)
    sums = {
        df.repartition(num_partitions).agg(stable_sum("x")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert sums == {math.fsum(numbers)}


@pytest.mark.parametrize(
    "odd", [[math.inf], [-math.inf], [math.nan], [math.inf, -math.inf]]
)
def test_stable_sum_propagates_non_finite_values(spark, odd):
    total = column(spark, [1.5, *odd]).agg(stable_sum("x")).first()[0]
    assert total == pytest.approx(sum(odd), nan_ok=True)


def test_event_times_are_null_only_for_null_or_out_of_range_epochs(spark):
    actual = collect_event_times(
        spark, [-1, LAST_SECOND, LAST_SECOND + 1, FIRST_SECOND - 1, 2**63 - 1, None]
    )
    assert actual == [
        (
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(1969, 12, 31, 23),
            date(1969, 12, 31),
        ),
        (
            datetime(9999, 12, 31, 23, 59, 59),
            datetime(9999, 12, 31, 23),
            date(9999, 12, 31),
        ),
        *[(None, None, None)] * 4,
    ]


def test_repeated_hour_at_dst_end_maps_to_distinct_utc_hours(spark):
    timestamps = [datetime(2024, 10, 27, hour, 30) for hour in (0, 1)]
    actual = collect_event_times(spark, map(epoch, timestamps), "Europe/Berlin")
    assert [hour for _, hour, _ in actual] == [
        timestamp.replace(minute=0) for timestamp in timestamps
    ]


def test_hours_and_dates_are_truncated_in_given_timezone(spark):
    timestamp = datetime(2024, 11, 4, 19, 10)
    assert collect_event_times(spark, [epoch(timestamp)], "Asia/Kolkata") == [
        (timestamp, datetime(2024, 11, 4, 18, 30), date(2024, 11, 5))
    ]


@pytest.mark.parametrize("longest", [1, 2, 8, 30])
def test_median_and_mad_are_lower_medians_with_nan_sorting_last(spark, longest):
    rng = Random(longest)
    pools = (
        [0.0, 1.0, 2.5],
        [-math.inf, 1.0, math.inf, math.nan],
        [-math.inf, 1.0],
        range(999),
    )
    histories = [
        np.sort(np.array(rng.choices(pool, k=rng.randint(1, longest + 4)), float))
        for pool in pools * 250
    ]
    df = column(spark, map(list, histories), "array<double>").toDF("x_history")
    actual = with_medians_and_mads(df, ["x"]).collect()
    for history, row in zip(histories, actual, strict=True):
        median_index = (len(history) - 1) // 2
        with np.errstate(invalid="ignore"):
            mad = np.sort(np.abs(history - history[median_index]))[median_index]
        np.testing.assert_equal(tuple(row), (history[median_index], mad), str(history))


def test_median_and_mad_are_null_for_empty_history(spark):
    df = spark.sql("SELECT array()::array<bigint> AS x_history")
    assert values(with_medians_and_mads(df, ["x"]), "x_median", "x_mad") == [
        (None, None)
    ]


@pytest.mark.parametrize(
    ("value", "median", "mad", "score"),
    [
        (14, 10, 2, 1.349),
        (10 + 1e-10, 10, 0, 0),
        (11, 10, 0, EXTREME_SCORE),
        (9, 10, 0, -EXTREME_SCORE),
        (11, "NULL", "NULL", -EXTREME_SCORE),
    ],
)
def test_robust_z(spark, value, median, mad, score):
    df = spark.sql(
        f"SELECT double({value}) AS x, double({median}) AS m, double({mad}) AS d"
    )
    assert df.select(robust_z("x", "m", "d")).first()[0] == score
