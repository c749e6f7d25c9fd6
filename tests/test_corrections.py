from __future__ import annotations

from functools import partial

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
from towerlake.feeds import TOWER_FEED
from towerlake.layers import (
    ANOMALIES,
    BRONZE,
    GOLD_DAILY,
    GOLD_HOURLY,
    QUALITY_LOG,
    QUARANTINE,
    SILVER,
)
from towerlake.plans import corrections
from towerlake.plans.bronze import index_runs, read_history
from towerlake.plans.publish import publish_silver
from towerlake.settings import SignalRange

YESTERDAY = epoch(timestamp_at(-1))


def index_bronze_rows(store, *rows):
    store.append(BRONZE, bronze(store.spark, *rows))
    index_runs(store, bronze(store.spark, *rows), TOWER_FEED)


def list_yesterday_files(store, table=SILVER):
    return store.read(table, event_date=[day(-1)]).inputFiles()


def test_read_history_scans_only_runs_with_requested_dates(store):
    index_bronze_rows(
        store, reading(1, epoch_seconds=YESTERDAY), reading(2), reading(3)
    )
    index_bronze_rows(store, reading(3, epoch_seconds=YESTERDAY))
    store.append(
        BRONZE,
        bronze(store.spark, reading(run_id="unindexed", epoch_seconds=YESTERDAY)),
    )
    history_df, stats = read_history(store, TOWER_FEED, [day(-1)])
    assert values(history_df, "run_id") == ["run-1", "run-3", "unindexed"]
    assert stats.rows_by_date == {day(-1): 3}
    assert not any("run-2" in path for path in history_df.inputFiles())


def test_merge_reports_changed_measures_and_is_idempotent(store):
    index_bronze_rows(store, *(reading(1, tower_id=tower_id) for tower_id in (1, 2, 3)))
    publish_silver(store)
    volumes = {1: 100.0, 2: 5.0, 3: -1.0, 4: 7.0}
    index_bronze_rows(
        store, *(reading(2, tower_id=n, data_volume_mb=mb) for n, mb in volumes.items())
    )
    merge = partial(corrections.merge_run, run_id="run-2")
    assert values(merge(store), "tower_id", "change_type", "new_data_volume_mb") == [
        (2, "UPDATE", 5.0),
        (3, "DELETE", None),
        (4, "INSERT", 7.0),
    ]
    assert merge(store).isEmpty()


def test_rolled_back_run_is_retained_in_bronze_but_excluded_from_rebuilds(store):
    valid_rows = [
        reading(1, tower_id=1),
        reading(1, tower_id=2),
        reading(1, epoch_seconds=YESTERDAY),
    ]
    failed_run_rows = [
        reading(2, tower_id=n, data_volume_mb=mb)
        for n, mb in {1: 5, 2: -1, 3: 5}.items()
    ]
    index_bronze_rows(
        store,
        *valid_rows,
        *failed_run_rows,
        reading(2, epoch_seconds=YESTERDAY, tower_id=0),
    )
    corrections.rebuild_layers(store)
    files_before = list_yesterday_files(store)
    changes_df = corrections.roll_back_failed_runs(store)
    effects = values(changes_df, "tower_id", "effect")
    assert effects == [(1, "REVERTED"), (2, "RESTORED"), (3, "REMOVED")]
    assert list_yesterday_files(store) == files_before
    for table in (GOLD_DAILY, ANOMALIES):
        assert values(store.read(table), "total_data_volume_mb") == [100, 200]
    assert store.read(BRONZE, run_id=["run-2"]).count() == 4
    publish_silver(store)
    assert values(store.read(SILVER), "run_id") == ["run-1"] * 3


def test_widening_signal_range_releases_quarantined_rows_except_duplicates(store):
    weak_reading = partial(reading, signal_strength=-145.0)
    versions = [weak_reading(1, tower_id=2), reading(2, tower_id=2)]
    duplicates = [weak_reading(2, tower_id=3)] * 2
    index_bronze_rows(
        store,
        weak_reading(1),
        *versions,
        *duplicates,
        reading(1, epoch_seconds=YESTERDAY),
    )
    corrections.rebuild_layers(store)
    files_before = list_yesterday_files(store)
    released_df = corrections.widen_signal_range(store, wider=SignalRange(-150, -10))
    assert values(released_df, "tower_id", "published") == [(1, True), (2, False)]
    assert values(store.read(QUARANTINE), "run_id", "tower_id") == [("run-2", 3)] * 2
    counts = values(store.read(GOLD_DAILY), "event_date", "record_count")
    assert counts == [(day(-1), 1), (day(0), 2)]
    assert list_yesterday_files(store) == files_before


def test_incremental_rescore_matches_full_rescore_and_skips_unaffected_dates(store):
    index_bronze_rows(
        store,
        *(
            reading(1, epoch_seconds=epoch(timestamp_at(days)))
            for days in (-31, -30, -2, -1)
        ),
    )
    corrections.rebuild_layers(store)
    files_before = list_yesterday_files(store, ANOMALIES)
    index_bronze_rows(
        store, reading(2, epoch_seconds=epoch(timestamp_at(-30)), data_volume_mb=5.0)
    )
    corrections.merge_run(store, "run-2")
    assert corrections.rescore_dependent_dates(store, [day(-30)]) == [day(-2)]
    medians = dict(values(store.read(ANOMALIES), "event_date", "volume_median"))
    assert medians == {day(-31): None, day(-30): 100, day(-2): 5, day(-1): 100}
    assert list_yesterday_files(store, ANOMALIES) == files_before


def test_narrower_signal_range_is_rejected(store):
    with pytest.raises(ValueError, match="full rebuild"):
        corrections.widen_signal_range(store, wider=SignalRange(-100, -10))


def test_repair_overwrites_only_partitions_inconsistent_with_silver(spark, store):
    readings = [silver_row(timestamp_at(-1)), silver_row(), silver_row(region="East")]
    silver_df = make_table_df(spark, "silver_archive", readings)
    expired_row = gold_row(timestamp_at(-9))
    matching_row = gold_row(timestamp_at(-1))
    gold_rows = [
        expired_row,
        matching_row,
        gold_row(volume=1.0),
        gold_row(region="West"),
    ]
    for table in (GOLD_HOURLY, GOLD_DAILY):
        store.replace(table, make_table_df(spark, "hourly_archive", gold_rows))
    files_before = list_yesterday_files(store, GOLD_DAILY)
    repair = partial(corrections.repair_gold, silver=silver_df, run_id="repair")
    report_df = repair(store)
    assert values(report_df, *report_df.columns) == [
        (grain, day(0), 1, 1, 1, 2, 2) for grain in ("daily", "hourly")
    ]
    assert list_yesterday_files(store, GOLD_DAILY) == files_before
    assert values(store.read(GOLD_DAILY), "event_date") == [
        day(-9),
        day(-1),
        day(0),
        day(0),
    ]
    assert values(store.read(QUALITY_LOG), "status") == ["PASS", "PASS"]
    assert repair(store).isEmpty()
