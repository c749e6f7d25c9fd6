"""Tests for Gold aggregates and their reconciliation against Silver and across grains."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import nan

import pytest

from tests.builders import (
    timestamp_at,
    bronze,
    day,
    epoch,
    make_table_df,
    gold_row,
    reading,
    silver_row,
)
from tests.support import values
from towerlake.layers import GOLD_MEASURE_COLUMNS
from towerlake.operators.reconcile import find_grain_mismatches, find_mismatches
from towerlake.operators.rollups import (
    DAILY_GRAIN,
    HOURLY_GRAIN,
    roll_up_by_local_day,
    rollup,
    pivot_daily_volume,
)


def test_daily_rollup_aggregates_readings_not_hourly_totals(spark):
    rows = [
        silver_row(signal_strength=-80.0),
        silver_row(
            timestamp_at(minutes=30),
            signal_strength=-70.0,
            data_volume_mb=50.0,
            tower_id=2,
        ),
        silver_row(timestamp_at(hours=1), signal_strength=-60.0),
    ]
    silver_df = make_table_df(spark, "silver_archive", rows)
    assert values(rollup(silver_df, HOURLY_GRAIN), *GOLD_MEASURE_COLUMNS) == [
        (100, -60, 1, 1),
        (150, -75, 2, 2),
    ]
    assert values(rollup(silver_df, DAILY_GRAIN), *GOLD_MEASURE_COLUMNS) == [
        (250, -70, 3, 2)
    ]


def test_local_day_has_25_hours_at_dst_end(spark):
    timestamps = (
        datetime(2024, 10, 26, 21) + timedelta(minutes=30 * step) for step in range(54)
    )
    bronze_df = bronze(
        spark, *(reading(epoch_seconds=epoch(timestamp)) for timestamp in timestamps)
    )
    hours_per_day = values(
        roll_up_by_local_day(bronze_df, "Europe/Berlin"),
        "local_date",
        "hours_with_data",
    )
    assert hours_per_day == [
        (date(2024, 10, 26), 1),
        (date(2024, 10, 27), 25),
        (date(2024, 10, 28), 1),
    ]


def test_volume_pivot_returns_null_for_missing_days(spark):
    daily_df = make_table_df(
        spark,
        "daily_archive",
        [gold_row(), gold_row(timestamp_at(days=9), region="South")],
    )
    pivot_df = pivot_daily_volume(daily_df, [day(0), day(1)])
    assert pivot_df.columns == ["region", "d_20241104", "d_20241105"]
    assert values(pivot_df, *pivot_df.columns) == [
        ("North", 100.0, None),
        ("South", None, None),
    ]


@pytest.mark.parametrize(
    ("readings", "groups", "reasons"),
    [
        ([silver_row()], [gold_row(volume=100.0000005)], []),
        ([silver_row(data_volume_mb=0.0)], [], ["missing_in_gold"]),
        ([], [gold_row(volume=0.0)], ["missing_in_silver"]),
        ([silver_row()], [gold_row(signal=-70.0, records=2)], ["signal,records"]),
        ([silver_row()], [gold_row(volume=100.00001, towers=2)], ["volume,towers"]),
        ([silver_row(data_volume_mb=nan)], [gold_row(volume=nan)], ["volume"]),
    ],
)
def test_reconciliation_reports_mismatch_reasons(spark, readings, groups, reasons):
    silver_df = make_table_df(spark, "silver_archive", readings)
    gold_df = make_table_df(spark, "daily_archive", groups)
    assert (
        values(find_mismatches(silver_df, gold_df, DAILY_GRAIN), "reasons") == reasons
    )


@pytest.mark.parametrize("absent", ["tower_id", "distinct_tower_count"])
def test_reconciliation_skips_tower_count_when_either_column_is_missing(spark, absent):
    silver_df = make_table_df(spark, "silver_archive", [silver_row()]).drop(absent)
    gold_df = make_table_df(
        spark, "daily_archive", [gold_row(records=2, towers=2)]
    ).drop(absent)
    assert values(find_mismatches(silver_df, gold_df, DAILY_GRAIN), "reasons") == [
        "records"
    ]


@pytest.mark.parametrize(
    ("towers", "reasons"), [(2, ["towers"]), (3, []), (5, []), (6, ["towers"])]
)
def test_daily_tower_count_must_be_between_hourly_max_and_sum(spark, towers, reasons):
    hourly_rows = [
        gold_row(timestamp_at(), 1.0, -60.0, 3, 3),
        gold_row(timestamp_at(hours=1), 2.0, -85.0, 2, 2),
    ]
    daily_df = make_table_df(
        spark, "daily_archive", [gold_row(timestamp_at(), 3.0, -70.0, 5, towers)]
    )
    mismatches_df = find_grain_mismatches(
        make_table_df(spark, "hourly_archive", hourly_rows), daily_df
    )
    assert values(mismatches_df, "reasons") == reasons
