"""Streaming tests. Each job is stopped after every batch and resumed from its checkpoint."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    timestamp_at,
    day,
    write_landing_file,
    epoch,
    make_table_df,
    gold_row,
    csv_line,
    reading,
    silver_row,
    stage_row,
)
from tests.support import get_archive_path, measured, values
from towerlake.layers import GOLD_HOURLY, SILVER
from towerlake.sources.archive import read_table
from towerlake.streaming import landing, monitors, provisional, readings
from towerlake.streaming.runner import process_wave, replay_history


@pytest.fixture(autouse=True)
def every_batch_twice(monkeypatch):
    """Process each micro-batch twice, as Spark does if a job fails before checkpointing."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_twice(writer, batch_fn):
        return original_foreach_batch(
            writer, lambda *args: [batch_fn(*args) for _ in range(2)]
        )

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_twice)


def sender(store, table_name, job):
    def send_batch(*rows):
        process_wave(
            make_table_df(store.spark, table_name, rows),
            f"{store.root}/_inbox",
            store,
            job,
        )

    return send_batch


def test_silver_upsert_handles_out_of_order_versions(store):
    send_batch = sender(store, "bronze_readings", readings.maintain_silver)
    invalid_row = reading(2, tower_id=2, signal_strength=0.0)
    send_batch(reading(2, tower_id=1), invalid_row, reading(2, tower_id=3))
    assert values(store.read(SILVER), "tower_id") == [1, 3]
    send_batch(reading(1, tower_id=1), reading(1, tower_id=2), reading(2, tower_id=3))
    assert values(store.read(SILVER), "tower_id", "run_id") == [(1, "run-2")]


@pytest.mark.parametrize(
    ("job", "table"),
    [(readings.maintain_silver, SILVER), (readings.maintain_hourly_gold, GOLD_HOURLY)],
)
def test_single_row_batch_shuffles_only_affected_key_or_hour(
    store, tmp_path, job, table
):
    send_batch = sender(store, "bronze_readings", job)
    send_batch(
        *(reading(1, region=f"r{n // 2}", tower_id=1 + n % 2) for n in range(4_000))
    )
    initial_count = store.read(table).count()
    with measured(store.spark, tmp_path) as metrics:
        send_batch(reading(2, region="r7", tower_id=3))
    assert metrics["shuffled"] < 40
    assert store.read(table).count() == initial_count + (table is SILVER)


def test_silver_inserts_require_one_shuffle(store, tmp_path):
    send_batch = sender(store, "bronze_readings", readings.maintain_silver)
    with measured(store.spark, tmp_path) as metrics:
        send_batch(
            *(reading(1, epoch_seconds=epoch() + second) for second in range(2_000))
        )
    assert store.read(SILVER).count() == 2_000
    assert metrics["shuffled"] / 2 < 1.1 * 2_000


def test_hourly_gold_retracts_superseded_readings(store):
    send_batch = sender(store, "bronze_readings", readings.maintain_hourly_gold)
    send_batch(reading(1), reading(1, epoch_seconds=epoch(timestamp_at(1))))
    invalid_correction = reading(
        2, epoch_seconds=epoch(timestamp_at(1)), signal_strength=0.0
    )
    send_batch(reading(2, data_volume_mb=5.0), invalid_correction)
    gold_rows = values(
        store.read(GOLD_HOURLY), "event_date", "total_data_volume_mb", "record_count"
    )
    assert gold_rows == [(day(0), 5.0, 1)]


def test_anomaly_alerts_once_using_baseline_from_earlier_batches(store):
    send_batch = sender(store, "hourly_archive", monitors.raise_anomalies)
    send_batch(*(gold_row(timestamp_at(days)) for days in range(6)))
    send_batch(gold_row(timestamp_at(7), volume=0.0), gold_row(timestamp_at(6)))
    send_batch(gold_row(timestamp_at(8)))
    assert values(store.read(monitors.ALERTS), "event_hour_utc", "baseline_count") == [
        (timestamp_at(7), 7)
    ]


def test_incident_tracking_handles_out_of_order_log_rows(store):
    send_batch = sender(store, "run_log", monitors.track_incidents)

    def read_incidents():
        return values(
            store.read(monitors.INCIDENTS), "failures", "recovered_at", "state"
        )

    send_batch(stage_row("SUCCESS", 20), stage_row("SUCCESS", 40))
    assert read_incidents() == []
    send_batch(stage_row("FAILED", 10))
    assert read_incidents() == [(1, timestamp_at(minutes=20), "RECOVERED")]
    send_batch(stage_row("FAILED", 30), stage_row("FAILED", 10))
    assert read_incidents() == [(2, timestamp_at(minutes=40), "RECOVERED")]
    send_batch(stage_row("FAILED", 50))
    assert read_incidents() == [(3, None, "OPEN")]


def test_inactivity_period_extends_across_batches_and_closes_once(store):
    send_batch = sender(store, "silver_archive", monitors.detect_silences)

    def read_inactivity_periods():
        periods_df = store.read(monitors.INACTIVITY_PERIODS).where("tower_id = 1")
        return values(periods_df, "last_seen", "resumed_at", "silent_seconds / 3600")

    send_batch(
        silver_row(timestamp_at()),
        silver_row(timestamp_at(hours=3)),
        silver_row(timestamp_at(hours=8), tower_id=2),
    )
    assert read_inactivity_periods() == [(timestamp_at(hours=3), None, 5)]
    send_batch(silver_row(timestamp_at(2, 6)))
    assert read_inactivity_periods() == [
        (timestamp_at(hours=3), timestamp_at(2, 6), 51)
    ]
    send_batch(silver_row(timestamp_at(2, 4)))
    assert read_inactivity_periods() == [
        (timestamp_at(hours=3), timestamp_at(2, 4), 49)
    ]


def test_each_reading_is_aggregated_once_or_excluded(store):
    send_batch = sender(store, "bronze_readings", provisional.emit_provisional_hours)

    def reading_at(hours, run=1, **overrides):
        return reading(run, epoch_seconds=epoch(timestamp_at(hours=hours)), **overrides)

    def read_hourly_totals():
        hourly_df = store.read(provisional.PROVISIONAL_HOURS)
        return values(
            hourly_df, "hour(event_hour_utc)", "total_data_volume_mb", "record_count"
        )

    send_batch(
        reading_at(0),
        reading_at(0.5),
        reading_at(1.1),
        reading_at(24_000),
        reading(epoch_seconds=None),
    )
    assert read_hourly_totals() == []
    invalid_rows = (
        reading_at(0, tower_id=0),
        reading_at(0, tower_id=2),
        reading_at(0, tower_id=2),
    )
    send_batch(
        reading_at(0.5, run=2, data_volume_mb=1.0), reading_at(1.25), *invalid_rows
    )
    assert read_hourly_totals() == [(0, 101.0, 2)]
    send_batch(reading_at(0.75), reading_at(1), reading_at(3))
    assert read_hourly_totals() == [(0, 101.0, 2), (1, 300.0, 3)]
    single_row_reasons = dict.fromkeys(
        ["clock_ahead", "corrected", "invalid", "late", "no_event_time"], 1
    )
    reason_counts = values(
        store.read(provisional.EXCLUDED_READINGS), "reason", "copies"
    )
    assert reason_counts == sorted((single_row_reasons | {"duplicate": 2}).items())


def test_open_window_state_does_not_grow_with_row_count(store):
    queries = []

    def start_query(stream_df, store):
        queries.append(provisional.emit_provisional_hours(stream_df, store))
        return queries[-1]

    sender(store, "bronze_readings", start_query)(
        *(reading(tower_id=n) for n in range(1, 2_001))
    )
    state_operators = [
        operator
        for progress in queries[0].recentProgress
        for operator in progress.stateOperators
    ]
    assert 0 < max(operator.numRowsTotal for operator in state_operators) < 200
    assert store.read(provisional.PENDING_READINGS, batch_id=[0]).count() == 2_000


def test_provisional_hours_reconcile_with_archive_row_count(spark, store):
    bronze_df = read_table(spark, get_archive_path("sf0.001"), "bronze_readings")
    job = provisional.emit_provisional_hours
    replay_history(bronze_df, F.col("ingestion_date"), store, job)
    sender(store, "bronze_readings", job)(
        reading(31, epoch_seconds=epoch(timestamp_at(30)))
    )
    hourly_pdf = store.read(provisional.PROVISIONAL_HOURS).toPandas()
    excluded_count = sum(values(store.read(provisional.EXCLUDED_READINGS), "copies"))
    assert not hourly_pdf.duplicated(["region", "event_hour_utc"]).any()
    assert (
        0
        < excluded_count
        < hourly_pdf.record_count.sum()
        == bronze_df.count() - excluded_count
    )


def test_ingests_backdated_hidden_and_completed_files_and_tolerates_malformed_files(
    store, tmp_path
):
    landing_dir = tmp_path / "landing"
    old_mtime = time.time() - 30 * 86_400
    landing_dir.mkdir()
    landing.ingest_available_files(landing_dir.as_uri(), store)
    write_landing_file(landing_dir / "new", [csv_line(1)])
    write_landing_file(landing_dir / "slow", []).write_text("")
    landing.ingest_available_files(landing_dir.as_uri(), store)
    os.utime(
        write_landing_file(landing_dir / "old", [csv_line(2)]), (old_mtime, old_mtime)
    )
    write_landing_file(landing_dir / "new" / "_resend", [csv_line(3)])
    write_landing_file(landing_dir / "slow", [csv_line(4)])
    write_landing_file(landing_dir / "junk", ["," * 200_000], header="," * 200_000)
    for _ in range(2):
        landing.ingest_available_files(landing_dir.as_uri(), store)
    assert values(store.read(landing.LANDED_BRONZE), "tower_id") == [1, 2, 3, 4]


def test_landed_files_are_loaded_once_and_rejections_recorded(store, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir / "a", [csv_line(1)])
    write_landing_file(landing_dir / "b", [csv_line(2)], header="tower,region")
    landing.ingest_available_files(landing_dir.as_uri(), store)
    write_landing_file(landing_dir / "a" / "resent", [csv_line(1)])
    landing.ingest_available_files(landing_dir.as_uri(), store)
    (landing_dir / "a" / "notes.txt").touch()
    landing.ingest_available_files(landing_dir.as_uri(), store)
    assert values(store.read(landing.LANDED_BRONZE), "source_path", "tower_id") == [
        ("a/readings_20241104.csv", 1),
        ("a/resent/readings_20241104.csv", 1),
    ]
    problems = values(store.read(landing.LANDED_FILES), "problems")
    assert problems == ["", "", "bad_header", "bad_name,empty_file"]
