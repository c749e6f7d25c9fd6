"""Query tests on small inputs with hand-computed results. Corrupt lines are synthetic."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_table
from tests.builders import (
    DAY,
    timestamp_at,
    check_row,
    day,
    epoch,
    make_table_df,
    gold_row,
    landing_file_row,
    csv_line,
    manifest_row,
    reading,
    stage_row,
)
from tests.support import values
from towerlake.layers import GOLD_DAILY, MANIFEST, QUALITY_LOG
from towerlake.operators.health import STAGES
from towerlake.plans.side_feeds import FOLDER_GOLD, FOLDER_QUARANTINE, LandingSweep
from towerlake.queries.catalogue import QUERIES
from towerlake.sources.archive import SCHEMAS
from towerlake.sources.csv_format import HEADER, file_name
from towerlake.sources.unpack import unpack_files


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes rows to an archive and returns a query runner for it."""

    def write_archive(**tables):
        for name in SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return lambda query_name, **options: QUERIES[query_name](
            spark, str(tmp_path), **options
        )

    return write_archive


def collect_all_columns(df):
    return values(df, *df.columns)


def read_outbox_payloads(outbox_dir):
    return [
        json.loads(line)
        for path in outbox_dir.glob("part-*")
        for line in path.read_bytes().splitlines()
    ]


def test_header_drift(given):
    header = "Region, tower_id,timestamp,rssi,data_volume_mb,"
    run_query = given(
        landing_files=[
            landing_file_row(0, []),
            *(landing_file_row(n, [], file_text=header) for n in (1, 2)),
        ]
    )
    expected = 1, header, "signal_strength", "rssi", True, 2, timestamp_at(1, minutes=1)
    assert collect_all_columns(run_query("header_drift")) == [expected]


def test_reports_late_and_missing_files_including_feeds_without_files(given):
    files = [
        landing_file_row(0, [], modified_at=timestamp_at(1, 8)),
        landing_file_row(1, [], 1, modified_at=timestamp_at(2, 8, 1)),
    ]
    run_query = given(
        landing_files=files, manifest_events=[manifest_row("SUCCESS", 0, feed_id=2)]
    )
    assert values(
        run_query("file_freshness", period=(DAY, day(2))), "status", "seconds_late"
    ) == [
        ("LATE", 60),
        ("MISSING", None),
        ("ON_TIME", 0),
    ]
    overdue_df = run_query("missing_file_alerts", as_of=timestamp_at(2, 8, seconds=1))
    assert values(overdue_df, "feed_id", "processing_date") == [
        (1, day(1)),
        (2, DAY),
        (2, day(1)),
    ]


def test_quality_status_is_reported_per_landed_file(given):
    run_query = given(
        landing_files=[
            landing_file_row(
                0, [csv_line(1)], source_path=f"a/_resend/{file_name(DAY)}"
            ),
            landing_file_row(1, [csv_line(1)], 1),
            landing_file_row(
                2,
                [
                    csv_line(1, timestamp_at(2)),
                    csv_line(1, timestamp_at(2)),
                    csv_line(2, timestamp_at(2)),
                    "," * 200_000,
                ],
                2,
            ),
            landing_file_row(3, [], 3),
            landing_file_row(4, [], 4, file_text="," * 200_000),
        ]
    )
    assert collect_all_columns(
        run_query("landing_folder_ingest").drop("feed_id", "file_date")
    ) == [
        (0, 1, 0, 0, 0, "PASS"),
        (1, 1, 0, 0, 1, "WARN"),
        (2, 4, 1, 3, 0, "FAIL"),
        (3, 0, 0, 0, 0, "FAIL"),
    ]


def test_side_feeds_are_isolated_and_publish_failed_run_rows_only_on_later_rebuild(
    given,
):
    initial_lines = [csv_line(1, volume=10), csv_line(1, timestamp_at(1), volume=20)]
    failed_run_lines = [
        csv_line(2, volume=1),
        csv_line(2, timestamp_at(1), volume=2),
        csv_line(0),
    ]
    loaded_file = landing_file_row(5, [csv_line(9)], 5)
    files = [
        landing_file_row(0, initial_lines),
        landing_file_row(1, failed_run_lines, 1),
        landing_file_row(2, [csv_line(1, volume=30)], 2),
    ]
    files += [
        landing_file_row(3, initial_lines, 3),
        landing_file_row(4, initial_lines, feed_id=2),
        loaded_file,
    ]
    digest = hashlib.sha256(loaded_file["file_text"].encode()).hexdigest()
    previous_load_event = manifest_row("SUCCESS", 0, source_sha256=digest)
    run_query = given(landing_files=files, manifest_events=[previous_load_event])
    columns = "feed_id", "event_date", "total_data_volume_mb", "last_file_id"
    assert values(run_query("side_feeds_load"), *columns) == [
        (1, day(0), 31, 2),
        (1, day(1), 20, 0),
        (2, day(0), 10, 4),
        (2, day(1), 20, 4),
    ]


def test_incremental_sweep_corrects_one_feed_and_logs_every_run(spark, store, tmp_path):
    landing_root = (tmp_path / "landing").as_uri()
    initial_files = [
        landing_file_row(0, [csv_line(1), csv_line(2)]),
        landing_file_row(1, [csv_line(1)], feed_id=2),
    ]
    new_files = [
        landing_file_row(2, [csv_line(1, volume=5)], 1),
        landing_file_row(3, [csv_line(1, volume="NaN")], feed_id=3),
    ]
    new_files += [
        landing_file_row(file_id, [csv_line(0)], file_id, feed_id=4)
        for file_id in (4, 5)
    ]
    for sweep_id, available_files in (
        ("first", initial_files),
        ("second", initial_files + new_files),
    ):
        registry_df = make_table_df(spark, "landing_files", available_files)
        unpack_files(registry_df, landing_root)
        LandingSweep(store, landing_root, registry_df, sweep_id).load()
    gold_df = store.read(FOLDER_GOLD[GOLD_DAILY]).filter("feed_id < 3")
    assert values(gold_df, "feed_id", "total_data_volume_mb") == [(1, 105), (2, 100)]
    assert values(store.read(FOLDER_QUARANTINE), "feed_id") == [4, 4]
    statuses = F.array_join(F.sort_array(F.collect_list("status")), " ")
    runs_df = (
        store.read(MANIFEST).groupBy("feed_id", "run_id").agg(statuses.alias("story"))
    )
    assert values(runs_df, "feed_id", "story") == [
        *((feed_id, "RUNNING SUCCESS") for feed_id in (1, 1, 2)),
        *((feed_id, "FAILED RUNNING") for feed_id in (3, 4, 4)),
    ]
    failed_checks = values(
        store.read(QUALITY_LOG).filter("status = 'FAIL'"), "feed_id", "stage"
    )
    assert failed_checks == [(3, "gold"), (3, "gold"), (4, "silver"), (4, "silver")]


def test_landing_stage_alerts_on_rejected_and_overdue_files(given, tmp_path):
    def make_delivery(delivery_id, day_offset, arrived_at, **overrides):
        return {
            "delivery_id": delivery_id,
            "file_name": file_name(day(day_offset)),
            "processing_date": day(day_offset),
            "run_id": f"run-{delivery_id}",
            "arrived_at": arrived_at,
            "header_line": HEADER,
        } | overrides

    deliveries = [
        make_delivery(1, 0, timestamp_at(1, 8), header_line=None),
        make_delivery(2, 1, timestamp_at(2, 1), file_name="data.csv"),
        make_delivery(3, 1, timestamp_at(2, 8, seconds=0.5)),
        make_delivery(4, 2, timestamp_at(3, 7)),
    ]
    lines = [{"line_id": 1, "delivery_id": 3, "line_text": "ø"}]
    run_query = given(deliveries=deliveries, delivery_lines=lines)
    result_df = run_query(
        "landing_stage", outbox=str(tmp_path / "outbox"), as_of=timestamp_at(3, 6)
    )
    assert collect_all_columns(result_df.drop("payload_json")) == [
        (day(0), 1, "EMPTY", 0, timestamp_at(1, 8)),
        (day(1), None, "MISSING", None, None),
        (day(1), 2, "BAD_NAME", None, None),
        (day(1), 3, "ACCEPTED", len(HEADER) + 4, timestamp_at(2, 8)),
    ]
    payloads = {
        p["message"].partition(":")[0]: p
        for p in read_outbox_payloads(tmp_path / "outbox")
    }
    assert payloads.keys() == {"EMPTY", "MISSING", "BAD_NAME"}
    field_values = map(
        payloads["EMPTY"].get,
        ("status", "stage", "channel", "run_id", "processing_date"),
    )
    assert list(field_values) == ["FAILED", "landing", "on_call", "run-1", "2024-11-04"]


def test_notices_include_context_and_are_deduplicated(given, tmp_path):
    error = {"error_type": "GateFailed", "error_message": 'too "bad"\n東'}
    attempts = [
        stage_row("FAILED", 10, **error),
        stage_row("FAILED", 20),
        stage_row("SUCCESS", 30),
    ]
    checks = [
        check_row("FAIL", 9.5, observed_value="5%", expected_value="1%"),
        check_row("FAIL", 19.5, observed_value="4%"),
        *(
            check_row("WARN", minute, observed_value=str(minute))
            for minute in (29.5, 35)
        ),
    ]
    events = [manifest_row("RUNNING", 1), manifest_row("SUCCESS", 10, run_id="run-0")]
    run_query = given(
        run_log=attempts * 2, quality_log=checks * 2, manifest_events=events
    )
    for _ in range(2):
        notices_df = run_query("notice_outbox", outbox=str(tmp_path / "outbox"))
    columns = (
        "status",
        "channel",
        "observed_value",
        "expected_value",
        "last_success_run_id",
    )
    expected = [
        ("FAILED", "on_call", "5%", "1%", None),
        ("RECOVERED", "on_call", "5%", "1%", "run-0"),
        ("WARN", "operations", "29.5", None, "run-0"),
    ]
    payloads = sorted(
        read_outbox_payloads(tmp_path / "outbox"), key=lambda payload: payload["status"]
    )
    assert (
        values(notices_df, *columns)
        == [tuple(map(p.get, columns)) for p in payloads]
        == expected
    )
    assert (
        error.items() <= payloads[0].items()
        and set(notices_df.columns[:-1]) <= payloads[0].keys()
    )
    assert payloads[0]["text"] == f"[FAILED] feed-1 / silver: {error['error_message']}"


def test_rerun_plan_assigns_action_to_each_incomplete_date(given):
    def make_events(day_offset, *minutes, status="RUNNING"):
        run_fields = {"run_id": str(day_offset), "processing_date": day(day_offset)}
        return [manifest_row(status, minute, **run_fields) for minute in minutes]

    events = (
        make_events(0, 1, status="SUCCESS")
        + make_events(1, 1)
        + make_events(2, 1, 2, 3)
    )
    run_query = given(
        manifest_events=events + make_events(3, 1, 2, 3) + make_events(4, 1, 2, 2),
        run_log=[stage_row("SUCCESS", 9, run_id="1", stage=stage) for stage in STAGES]
        + [stage_row("FAILED", 9, run_id="2")],
        quality_log=[check_row("FAIL", 9, run_id=run_id) for run_id in "24"],
    )
    assert collect_all_columns(run_query("rerun_plan", period=(DAY, day(5)))) == [
        (1, day(1), 1, "1", "MENDED"),
        (1, day(2), 3, "2", "INVESTIGATE"),
        (1, day(3), 3, "3", "ESCALATE"),
        (1, day(4), 2, "4", "RETRY"),
        (1, day(5), 0, None, "NO_RECORD"),
    ]


def test_retracting_large_volume_preserves_precision_and_matches_gold_rebuild(given):
    versions = [(1, 1, 1.8e19), (1, 2, 100.0), (2, 1, 5.0)]
    versions += [(3, 3, 1e300), (4, 3, 1e-7), (4, 1, -1.0)]
    rows = [
        reading(run, tower_id=tower_id, data_volume_mb=volume)
        for run, tower_id, volume in versions
    ]
    run_query = given(bronze_readings=rows)
    columns = "revision", "record_count", "record_change", "total_data_volume_mb"
    assert values(run_query("gold_restatements"), *columns) == [
        (1, 2, 2, 1.8e19),
        (2, 2, 0, 105.0),
        (3, 3, 1, 1e300),
        (4, 2, -1, 100.0000001),
    ]
    assert (
        values(run_query("gold_rebuild"), "total_data_volume_mb") == [100.0000001] * 2
    )


def test_stage_statistics(given):
    def make_attempt(duration_minutes, details_json):
        return stage_row(
            "SUCCESS",
            duration_minutes,
            started_timestamp_utc=timestamp_at(),
            details_json=details_json,
        )

    attempts = [
        make_attempt(1, '{"published_rows": 5, "rows": 9}'),
        make_attempt(2, '{"published_rows": 7, "cut'),
    ]
    attempts += [
        make_attempt(3, None),
        make_attempt(10, '{"published_rows": 1}'),
        stage_row("FAILED", 50),
    ]
    stats_df = given(run_log=attempts * 2)("stage_statistics")
    assert collect_all_columns(stats_df) == [(DAY, "silver", 5, 1, 120, 600, 600, 6)]


def test_reports_invalid_rows_per_tower_clock_skew_and_region_variants(given):
    def reading_at(hours, **overrides):
        return reading(epoch_seconds=epoch(timestamp_at(hours=hours)), **overrides)

    rows = [
        reading_at(0),
        reading_at(1, signal_strength=0.0),
        reading_at(2, data_volume_mb=-1.0),
    ]
    rows += [reading_at(0, tower_id=2)] * 3 + [
        reading_at(0, tower_id=0, region="NORTH\t")
    ]
    rows += [reading_at(24 * days, tower_id=3) for days in (-400, -7, 8)]
    run_query = given(bronze_readings=rows)
    assert collect_all_columns(run_query("worst_towers")) == [
        (1, "North", 2, 3, 3, "duplicate_business_key"),
        (2, "North", 1, 3, 2, "data_volume_mb_negative"),
    ]
    assert collect_all_columns(run_query("wrong_clock_towers")) == [
        ("North", 3, 2, 2, -400, 8, DAY)
    ]
    assert collect_all_columns(run_query("region_name_variants")) == [
        ("NORTH\t", 1, "North", 9)
    ]


def test_best_threshold_separates_true_and_false_positives(given):
    """Use a 7-day baseline (median 100, MAD 2), then scores of 10.1, 5.4 and 33.7 (maintenance)."""
    final_volumes = {"surge": 130, "noise": 116, "work": 0}
    hourly_rows = [
        gold_row(timestamp_at(days), volume, region=region)
        for region in final_volumes
        for days, volume in enumerate(
            [97, 98, 99, 100, 101, 102, 103, final_volumes[region]]
        )
    ]
    ticket_window = {"started_at": timestamp_at(7), "ended_at": timestamp_at(8)}
    tickets = [
        {"ticket_id": n, "region": region, "ticket_kind": kind} | ticket_window
        for n, (region, kind) in enumerate(
            [("surge", "SURGE"), ("work", "MAINTENANCE")]
        )
    ]
    sweep_df = given(hourly_archive=hourly_rows, service_tickets=tickets)(
        "anomaly_threshold_sweep"
    )
    assert values(
        sweep_df, "threshold", "true_positives", "false_positives", "best"
    ) == [
        *((threshold, 1, 1, False) for threshold in (3, 4, 5)),
        *((threshold, 1, 0, threshold == 10) for threshold in (6, 8, 10)),
        (12, 0, 0, False),
    ]
