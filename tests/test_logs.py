"""Tests for run history and health derived from the manifest, run log and quality log."""

from __future__ import annotations

import pytest

from tests.builders import timestamp_at, day, make_table_df, manifest_row, stage_row
from tests.support import values
from towerlake.operators import health, incidents, manifest


def make_manifest_df(spark, *rows):
    return make_table_df(spark, "manifest_events", rows)


def test_killed_attempt_is_unfinished_and_unmatched_end_event_is_ignored(spark):
    events = [
        ("FAILED", 0),
        ("RUNNING", 1),
        ("RUNNING", 5),
        ("SUCCESS", 6.5),
        ("FAILED", 9),
    ]
    attempts_df = manifest.build_attempts(
        make_manifest_df(spark, *(manifest_row(*event) for event in events * 2))
    )
    assert values(attempts_df, "attempt", "outcome", "duration_seconds") == [
        (1, "UNFINISHED", None),
        (2, "SUCCESS", 90.0),
    ]


def test_unfinished_attempt_overlaps_others_until_timeout(spark):
    start_minutes = {"killed": 0, "inside": 119, "after": 239}
    manifest_df = make_manifest_df(
        spark,
        *(
            manifest_row("RUNNING", m, run_id=run_id)
            for run_id, m in start_minutes.items()
        ),
    )
    overlaps_df = manifest.find_overlapping_attempts(
        manifest.build_attempts(manifest_df)
    )
    assert values(overlaps_df, "first_run_id", "second_run_id", "overlap_seconds") == [
        ("killed", "inside", 60.0)
    ]


@pytest.mark.parametrize(
    ("history", "decision"),
    [
        ([manifest_row("SUCCESS", 1, feed_id=2)], ("NEW", None)),
        ([manifest_row("RUNNING", 1)], ("RETRY", None)),
        (
            [manifest_row("SUCCESS", 1), manifest_row("FAILED", 2, run_id="x")],
            ("SKIP", "run-1"),
        ),
    ],
)
def test_file_is_skipped_only_after_successful_load_in_same_feed(
    spark, history, decision
):
    files_df = make_manifest_df(spark, manifest_row("RUNNING", 0)).select(
        *manifest.CONTENT_KEY
    )
    decisions_df = manifest.decide_load_actions(
        files_df, make_manifest_df(spark, *history)
    )
    assert values(decisions_df, "decision", "original_run_id") == [decision]


def test_consecutive_failures_yield_one_recovery_across_run_ids(spark):
    failures = [stage_row("FAILED", 2), stage_row("FAILED", 2), stage_row("FAILED", 3)]
    successes = [stage_row("SUCCESS", minute, run_id="run-2") for minute in (1, 3, 4)]
    manifest_df = make_manifest_df(
        spark, manifest_row("RUNNING", 0), manifest_row("RUNNING", 0, run_id="run-2")
    )
    recoveries_df = incidents.find_recoveries(
        make_table_df(spark, "run_log", failures + successes), manifest_df
    )
    assert values(
        recoveries_df, "run_id", "recovered_at", "failed_attempts", "first_failed_at"
    ) == [("run-2", timestamp_at(minutes=3), 2, timestamp_at(minutes=2))]


_SUCCESSFUL_STAGE_ROWS = [
    stage_row("SUCCESS", 5, stage=stage) for stage in health.STAGES
]


@pytest.mark.parametrize(
    ("attempts", "verdict"),
    [
        ([*_SUCCESSFUL_STAGE_ROWS, stage_row("FAILED", 4)], "HEALTHY"),
        ([*_SUCCESSFUL_STAGE_ROWS, stage_row("FAILED", 5)], "FAILED"),
        (_SUCCESSFUL_STAGE_ROWS[:-1], "INCOMPLETE"),
        ([stage_row("SKIPPED", 1, stage="all")], "SKIPPED"),
    ],
)
def test_run_status_uses_latest_attempt_per_stage(spark, attempts, verdict):
    statuses_df = health.compute_run_statuses(
        make_table_df(spark, "run_log", attempts),
        make_table_df(spark, "quality_log", []),
    )
    assert values(statuses_df, "verdict") == [verdict]


def test_flags_truncated_file_but_not_slightly_larger_file(spark):
    row_counts = [900, 910, 905, 890, 915, 900, 895, 400, 1_000]
    runs = [
        manifest_row("RUNNING", 0, run_id=str(n), processing_date=day(n))
        for n in range(9)
    ]
    checks = [
        {
            "feed_id": 1,
            "run_id": str(n),
            "check_name": health.ROW_QUALITY_CHECK,
            "observed_value": str({"input_rows": row_count, "invalid_rows": 0}),
            "check_timestamp_utc": timestamp_at(n + 1),
        }
        for n, row_count in enumerate(row_counts)
    ]
    scores_df = health.score_file_sizes(
        make_table_df(spark, "quality_log", checks), make_manifest_df(spark, *runs)
    )
    anomalies_df = scores_df.filter("anomaly_status = 'ANOMALY'")
    assert values(anomalies_df, "processing_date", "expected_rows") == [(day(7), 900)]
