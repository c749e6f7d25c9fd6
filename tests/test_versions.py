from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import timestamp_at, bronze, day, epoch, reading
from tests.support import values
from towerlake.feeds import TOWER_FEED, tower_feed
from towerlake.operators.dates import affected_dates, filter_bronze_by_dates
from towerlake.operators.versions import (
    DateDistribution,
    build_silver,
    by_key,
    by_sender,
    get_latest_run_id,
)
from towerlake.settings import FeedPolicy


def collect_silver_values(spark, *rows):
    return values(
        build_silver(bronze(spark, *rows), TOWER_FEED), "run_id", "data_volume_mb"
    )


def test_correction_replaces_earlier_version(spark):
    assert collect_silver_values(
        spark, reading(2, data_volume_mb=125.0), reading(1)
    ) == [("run-2", 125.0)]


def test_invalid_correction_removes_reading_from_silver(spark):
    assert (
        collect_silver_values(spark, reading(1), reading(2, signal_strength=0.0)) == []
    )


def test_valid_correction_supersedes_duplicates_from_earlier_run(spark):
    assert collect_silver_values(spark, reading(1), reading(1), reading(2)) == [
        ("run-2", 100.0)
    ]


def test_timestamp_ties_are_broken_by_lexicographic_run_id(spark):
    rows = reading(run_id="9"), reading(run_id="10")
    assert collect_silver_values(spark, *rows) == [("9", 100.0)]
    assert get_latest_run_id(bronze(spark, *rows)) == "9"


def test_detects_duplicates_when_run_id_spans_ingestion_dates(spark):
    assert (
        collect_silver_values(spark, reading(1), reading(2), reading(3, run_id="run-1"))
        == []
    )


_HISTORIES = st.lists(
    st.builds(
        reading,
        st.integers(1, 3),
        run_id=st.sampled_from("abc"),
        tower_id=st.integers(1, 4),
        data_volume_mb=st.sampled_from([-1.0, 1.0, 2.0, 3.0]),
    ),
    max_size=12,
)


@pytest.mark.parametrize(
    "layout", [by_key, by_sender, DateDistribution({day(0): 10**5}, True).by_date]
)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=_HISTORIES)
def test_silver_matches_python_reference_implementation(spark, layout, rows):
    key_counts = Counter((row["tower_id"], row["run_id"]) for row in rows)
    sorted_rows = sorted(
        rows, key=lambda row: (row["processed_timestamp_utc"], row["run_id"])
    )
    latest_by_tower = {row["tower_id"]: row for row in sorted_rows}
    expected = sorted(
        (tower_id, row["run_id"], row["data_volume_mb"])
        for tower_id, row in latest_by_tower.items()
        if key_counts[tower_id, row["run_id"]] == 1 and row["data_volume_mb"] >= 0
    )
    silver_df = build_silver(bronze(spark, *rows), TOWER_FEED, layout)
    assert values(silver_df, "tower_id", "run_id", "data_volume_mb") == expected


def test_affected_dates_include_dates_of_invalid_rows(spark):
    late_invalid_row = reading(
        epoch_seconds=epoch(timestamp_at(days=-3)), tower_id=None
    )
    bronze_df = bronze(spark, reading(), late_invalid_row, reading(epoch_seconds=None))
    assert affected_dates(bronze_df, TOWER_FEED) == [day(-3), day(0)]


@pytest.mark.parametrize(
    "timezone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"]
)
@pytest.mark.parametrize("offsets", [[], [0, 1, 3], range(0, 200, 2)])
def test_epoch_filter_selects_exactly_the_target_dates(spark, timezone, offsets):
    feed = tower_feed(FeedPolicy(timezone=timezone))
    target_dates = [day(offset) for offset in offsets]
    timestamps = (
        timestamp_at(hours=hour, seconds=second)
        for hour in range(-24, 120)
        for second in (-1, 0)
    )
    bronze_df = bronze(
        spark, *(reading(epoch_seconds=epoch(timestamp)) for timestamp in timestamps)
    )
    epoch_date_pairs = values(
        feed.standardise(bronze_df), "epoch_seconds", "event_date"
    )
    expected = [
        seconds
        for seconds, event_date in epoch_date_pairs
        if event_date in target_dates
    ]
    assert (
        values(filter_bronze_by_dates(bronze_df, target_dates, feed), "epoch_seconds")
        == expected
    )
