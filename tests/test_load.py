"""End-to-end tests for loading daily files into a store, individually or as a backlog."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, timestamp_at, day, write_landing_file, csv_line
from tests.support import values
from towerlake.layers import (
    ANOMALIES,
    BRONZE,
    GOLD_DAILY,
    GOLD_HOURLY,
    MANIFEST,
    QUALITY_LOG,
    QUARANTINE,
    RUN_LOG,
    SILVER,
)
from towerlake.operators.health import STAGES
from towerlake.plans.backlog import load_backlog
from towerlake.plans.errors import (
    GateFailed,
    ReconciliationFailed,
    SourceRejectedError,
    UnknownRunError,
)
from towerlake.plans.journal import Journal
from towerlake.plans.load import DailyLoad
from towerlake.plans.stages import Run
from towerlake.settings import QualityGate, FeedPolicy, LoadSettings

LENIENT_POLICY = FeedPolicy(gate=QualityGate(failure=0.6))
DATE_PARTITIONED_LAYERS = (SILVER, GOLD_HOURLY, GOLD_DAILY, ANOMALIES)


@pytest.fixture
def submit(spark, store, tmp_path):
    """Return a factory that writes the landing file for ``DAY`` and creates its load.

    Higher run numbers get later timestamps.
    """

    def create_load(run_number, *lines, policy=LENIENT_POLICY, run_id=None):
        landing_dir = write_landing_file(
            tmp_path / f"landing-{run_number}", lines
        ).parent
        settings = LoadSettings(str(landing_dir), store.root, DAY, policy)
        return DailyLoad.from_settings(
            spark, settings, run_id or f"run-{run_number}", timestamp_at(run_number)
        )

    return create_load


def daily_volumes(store):
    return dict(values(store.read(GOLD_DAILY), "event_date", "total_data_volume_mb"))


def get_manifest_history(store):
    events = values(store.read(MANIFEST), "event_timestamp_utc", "run_id", "status")
    return [f"{run_id} {status}" for _, run_id, status in events]


def test_load_populates_all_tables_and_skips_duplicate_file(store, submit):
    lines = (
        csv_line(1),
        csv_line(2, volume=50),
        csv_line(1, timestamp_at(days=1)),
        csv_line(3, signal=0),
    )
    results = submit(1, *lines).run()
    assert list(results) == list(STAGES)
    assert (results["bronze"]["rows"], results["silver"]["published_rows"]) == (4, 3)
    assert daily_volumes(store) == {day(0): 150, day(1): 100}
    assert values(store.read(QUARANTINE), "quality_errors") == [
        ["signal_strength_out_of_range"]
    ]
    assert (
        values(store.read(ANOMALIES), "anomaly_status") == ["INSUFFICIENT_HISTORY"] * 2
    )
    assert values(store.read(QUALITY_LOG), "check_name", "status") == [
        ("historical_anomaly_detection", "INSUFFICIENT_HISTORY"),
        ("row_quality_summary", "WARN"),
        ("silver_gold_daily_reconciliation", "PASS"),
        ("silver_gold_hourly_reconciliation", "PASS"),
    ]
    assert values(store.read(RUN_LOG), "status") == ["SUCCESS"] * 5

    assert submit(2, *lines).run() == {}
    (skip_entry,) = store.read(RUN_LOG).filter("run_id = 'run-2'").collect()
    assert (skip_entry.stage, skip_entry.status) == ("all", "SKIPPED")
    assert json.loads(skip_entry.details_json)["original_run_id"] == "run-1"
    assert get_manifest_history(store) == ["run-1 RUNNING", "run-1 SUCCESS"]


def test_later_file_upserts_and_deletes_only_in_affected_partitions(store, submit):
    submit(1, *(csv_line(1, timestamp_at(days)) for days in (-3, -2, -1, 0))).run()
    files_before = [
        store.read(table, event_date=[day(-3)]).inputFiles()
        for table in DATE_PARTITIONED_LAYERS
    ]
    submit(
        2,
        csv_line(1, volume=125),
        csv_line(2, timestamp_at(-1)),
        csv_line(1, timestamp_at(-2), volume=-1),
    ).run()
    assert daily_volumes(store) == {day(-3): 100, day(-1): 200, day(0): 125}
    for table, expected_files in zip(
        DATE_PARTITIONED_LAYERS, files_before, strict=True
    ):
        parquet_df = store.spark.read.parquet(store.location(table))
        assert set(values(parquet_df, "event_date")) == {day(-3), day(-1), day(0)}
        assert parquet_df.count() == (4 if table is SILVER else 3)
        assert store.read(table, event_date=[day(-3)]).inputFiles() == expected_files


def test_quality_gate_failure_writes_quarantine_and_logs_but_not_silver(store, submit):
    with pytest.raises(GateFailed, match="1 of 2 rows"):
        submit(1, csv_line(1), csv_line(0), policy=FeedPolicy()).run()
    assert not store.has(SILVER)
    assert values(store.read(QUARANTINE), "tower_id") == [0]
    assert values(store.read(QUALITY_LOG), "status", "severity") == [("FAIL", "ERROR")]
    assert values(store.read(RUN_LOG), "stage", "error_type") == [
        ("bronze", None),
        ("silver", "GateFailed"),
    ]
    assert get_manifest_history(store) == ["run-1 RUNNING", "run-1 FAILED"]


def test_missing_file_writes_only_run_log(spark, store, tmp_path):
    with pytest.raises(SourceRejectedError, match="MISSING"):
        DailyLoad.from_settings(
            spark, LoadSettings(str(tmp_path), store.root, DAY)
        ).run()
    assert store.files.find(store.root, "*") == [RUN_LOG.name]
    assert values(store.read(RUN_LOG), "stage", "status") == [("landing", "FAILED")]


def test_retry_on_later_day_overwrites_incomplete_attempt(store, submit):
    incomplete_load = submit(1, csv_line(1), csv_line(0))
    assert incomplete_load.begin()
    for stage in STAGES[:2]:
        incomplete_load.run_stage(stage)
    submit(2, csv_line(1), csv_line(2), run_id="run-1").run()
    assert values(store.read(BRONZE), "ingestion_date", "tower_id") == [
        (day(2), 1),
        (day(2), 2),
    ]
    assert store.read(QUARANTINE).isEmpty()
    assert daily_volumes(store) == {day(0): 200}
    assert get_manifest_history(store) == [
        "run-1 RUNNING",
        "run-1 RUNNING",
        "run-1 SUCCESS",
    ]


def test_retry_with_corrected_file_removes_stale_partitions(store, submit):
    submit(1, csv_line(1), csv_line(1, timestamp_at(days=-90))).run()
    submit(2, csv_line(1), run_id="run-1").run()
    for table in DATE_PARTITIONED_LAYERS:
        assert values(store.read(table), "event_date") == [day(0)]


def test_retry_with_header_only_file_fails_and_leaves_layers_unchanged(store, submit):
    submit(1, csv_line(1), csv_line(2), csv_line(0)).run()
    layers = (BRONZE, QUARANTINE, *DATE_PARTITIONED_LAYERS)
    files_before = [set(store.read(table).inputFiles()) for table in layers]
    with pytest.raises(UnknownRunError):
        submit(2, run_id="run-1").run()
    assert (
        all(files_before)
        and [set(store.read(table).inputFiles()) for table in layers] == files_before
    )


@pytest.mark.parametrize("stage", STAGES[1:])
def test_stage_with_unknown_run_id_fails_and_writes_only_run_log(store, submit, stage):
    with pytest.raises(UnknownRunError, match="same run id"):
        submit(1).run_stage(stage)
    assert store.files.find(store.root, "*") == [RUN_LOG.name]


def test_logging_failure_does_not_mask_stage_error(submit, monkeypatch):
    def raise_log_error(*args):
        raise OSError("The log is unavailable")

    monkeypatch.setattr(Journal, "record", raise_log_error)
    with pytest.raises(UnknownRunError):
        submit(1).run_stage("gold-daily")


def test_monitoring_persists_results_before_raising(store, submit):
    load = submit(1, csv_line(1))
    for stage in STAGES[:-1]:
        load.run_stage(stage)
    corrupted_df = store.read(GOLD_DAILY).withColumn("record_count", F.lit(2))
    store.replace(GOLD_DAILY, corrupted_df)
    with pytest.raises(ReconciliationFailed, match="daily"):
        load.run_stage("monitoring")
    (failed_check,) = store.read(QUALITY_LOG).filter("status = 'FAIL'").collect()
    assert (failed_check.check_name, failed_check.observed_value) == (
        "silver_gold_daily_reconciliation",
        "1",
    )
    assert store.read(ANOMALIES).count() == 1
    assert not store.has(MANIFEST)


def test_timezone_shifts_date_boundary(store, submit):
    berlin_policy = replace(LENIENT_POLICY, timezone="Europe/Berlin")
    submit(
        1,
        csv_line(1, timestamp_at(hours=22)),
        csv_line(1, timestamp_at(hours=23), volume=5),
        policy=berlin_policy,
    ).run()
    assert daily_volumes(store) == {day(0): 100, day(1): 5}


def test_backlog_logs_counts_timestamps_and_outcome_per_run(store, submit):
    valid_lines = (csv_line(1), csv_line(1, timestamp_at(1)))
    nan_lines = (
        csv_line(4, timestamp_at(2)),
        csv_line(5, timestamp_at(2), volume="NaN"),
    )
    gate_failure_lines = (
        csv_line(2),
        csv_line(2, timestamp_at(1)),
        csv_line(0),
        csv_line(-1),
        csv_line(-2),
    )
    files = [
        valid_lines,
        gate_failure_lines,
        valid_lines,
        (),
        (csv_line(3), csv_line(3, timestamp_at(2))),
        nan_lines,
        nan_lines,
    ]
    deliveries = [
        submit(run_number, *lines).delivery for run_number, lines in enumerate(files)
    ]
    assert [
        entry.outcome for entry in load_backlog(store, deliveries, LENIENT_POLICY)
    ] == [
        *("SUCCESS", "GATE_FAILED", "SKIPPED", "NO_ROWS", "SUCCESS"),
        *["RECONCILIATION_FAILED"] * 2,
    ]
    assert [daily_volumes(store)[day(offset)] for offset in (0, 1)] == [300, 100]
    terminal_events = [
        event for event in get_manifest_history(store) if "RUNNING" not in event
    ]
    assert terminal_events == [
        f"run-{n} {'FAILED' if n % 4 else 'SUCCESS'}" for n in (0, 1, 3, 4, 5, 6)
    ]
    attempts = store.read(RUN_LOG).orderBy("started_timestamp_utc").collect()
    timestamps = [
        t
        for a in attempts
        for t in (a.started_timestamp_utc, a.completed_timestamp_utc)
    ]
    assert timestamps == sorted(set(timestamps))
    published_counts = {
        attempt.run_id: json.loads(attempt.details_json)["published_rows"]
        for attempt in attempts
        if (attempt.stage, attempt.status) == ("silver", "SUCCESS")
    }
    assert published_counts == {"run-0": 2, "run-4": 4, "run-5": 3, "run-6": 3}


def test_unexpected_stage_error_is_logged_and_aborts_backlog(
    store, submit, monkeypatch
):
    def raise_storage_error(*args):
        raise OSError("The storage is gone")

    monkeypatch.setattr(Run, "silver", raise_storage_error)
    with pytest.raises(OSError, match="storage"):
        load_backlog(
            store,
            [
                submit(run_number, csv_line(run_number)).delivery
                for run_number in (1, 2)
            ],
        )
    assert values(store.read(RUN_LOG), "stage", "error_type") == [
        ("bronze", None),
        ("silver", "OSError"),
    ]
    assert get_manifest_history(store) == ["run-1 RUNNING", "run-1 FAILED"]
