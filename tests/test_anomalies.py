from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

import pytest

from tests.builders import timestamp_at, make_table_df, gold_row
from tests.support import get_archive_path, values
from towerlake.operators import anomalies, tickets
from towerlake.operators.baselines import GOLD_METRICS, score_hours
from towerlake.operators.clean_history import score_on_clean_history
from towerlake.settings import DetectorConfig
from towerlake.sources.archive import read_table

ALL_REASONS = [metric.reason for metric in GOLD_METRICS]


def make_hourly_df(spark, *rows):
    return make_table_df(spark, "hourly_archive", rows)


def usual(days, hours=0):
    return gold_row(timestamp_at(days, hours), 100.0, -80.0, 20, 10)


def latest_score(spark, *rows):
    return (
        score_hours(make_hourly_df(spark, *rows))
        .orderBy("event_hour_utc", ascending=False)
        .first()
    )


def test_drop_in_all_metrics_reports_all_reasons(spark):
    score = latest_score(
        spark, *map(usual, range(7)), gold_row(timestamp_at(7), 10.0, -100.0, 2, 2)
    )
    assert (score.anomaly_status, score.anomaly_reasons) == ("ANOMALY", ALL_REASONS)


def test_only_volume_is_flagged_on_increase(spark):
    score = latest_score(
        spark, *map(usual, range(7)), gold_row(timestamp_at(7), 900.0, -50.0, 90, 90)
    )
    assert score.anomaly_reasons == ["data_volume_deviation"]


def test_short_baseline_reports_insufficient_history(spark):
    score = latest_score(spark, *map(usual, range(6)), gold_row(timestamp_at(6)))
    assert (score.baseline_count, score.anomaly_status) == (6, "INSUFFICIENT_HISTORY")


def test_hour_without_history_has_null_baseline_and_all_reasons(spark):
    score = latest_score(spark, usual(0))
    assert (score.baseline_count, score.volume_median, score.volume_mad) == (
        None,
        None,
        None,
    )
    assert score.anomaly_reasons == ALL_REASONS


def test_baseline_uses_same_region_and_hour_within_lookback(spark):
    volumes = {1: 1.0, 5: 2.0, 9: 4.0, 28: 9.0}
    baseline_rows = [
        gold_row(timestamp_at(days), volume) for days, volume in volumes.items()
    ]
    ignored_rows = [
        gold_row(timestamp_at(0)),
        gold_row(timestamp_at(28, hours=1)),
        gold_row(timestamp_at(28), region="north"),
    ]
    score = latest_score(
        spark, *baseline_rows, *ignored_rows, gold_row(timestamp_at(29))
    )
    assert (score.baseline_count, score.volume_median, score.volume_mad) == (
        4,
        2.0,
        1.0,
    )


def test_episode_spans_midnight_but_splits_on_missing_hour(spark):
    history = [usual(days, hours) for days in range(7) for hours in (23, 24, 26)]
    outage = [
        gold_row(timestamp_at(7, hours), 0.0, -80.0, 20, 10) for hours in (23, 24, 26)
    ]
    episodes_df = anomalies.group_anomaly_episodes(
        score_hours(make_hourly_df(spark, *history, *outage))
    )
    assert values(episodes_df, "first_hour", "hour_count", "expected_volume_mb") == [
        (timestamp_at(7, 23), 2, 200.0),
        (timestamp_at(8, 2), 1, 100.0),
    ]


def test_missing_hours_are_reported_while_region_has_enough_history(spark):
    hourly_df = make_hourly_df(
        spark, *map(usual, range(7)), gold_row(timestamp_at(90), region="South")
    )
    missing_hours = values(
        anomalies.find_missing_hours(hourly_df), "event_hour_utc", "expected_volume_mb"
    )
    assert missing_hours == [(timestamp_at(days), 100.0) for days in range(7, 29)]


def test_tickets_cover_overlapping_hours_and_maintenance_takes_precedence(spark):
    intervals = [("OUTAGE", 1, 3), ("MAINTENANCE", 2.5, 3.5), ("OUTAGE", 5, 4)]
    ticket_rows = [
        {"ticket_id": ticket_id, "region": " North", "ticket_kind": kind}
        | {"started_at": timestamp_at(hours=start), "ended_at": timestamp_at(hours=end)}
        for ticket_id, (kind, start, end) in enumerate(intervals)
    ]
    hourly_df = make_hourly_df(spark, *(usual(0, hour) for hour in range(6)))
    coverage_df = tickets.compute_ticket_coverage(
        hourly_df, make_table_df(spark, "service_tickets", ticket_rows)
    )
    assert values(
        coverage_df, "hour(event_hour_utc)", "disposition", "ticket_id", "ticket_count"
    ) == [
        (1, "KNOWN_INCIDENT", 0, 1),
        (2, "MAINTENANCE", 1, 2),
        (3, "MAINTENANCE", 1, 1),
    ]


def _lower_median(numbers):
    return sorted(numbers, key=lambda x: (math.isnan(x), x))[(len(numbers) - 1) // 2]


def _deviates(metric, row, baseline_rows, threshold):
    value = row[metric.column]
    history = [prior_row[metric.column] for prior_row in baseline_rows]
    if not history:
        return True
    median = _lower_median(history)
    mad = _lower_median([abs(x - median) for x in history])
    deviation = value - median
    if mad == 0:
        return not abs(deviation) <= 1e-9 and (metric.two_sided or deviation < 0)
    z = 0.6745 * deviation / mad
    return not abs(z) < threshold if metric.two_sided else z <= -threshold


def _reference_anomaly_statuses(rows, detector):
    scored_by_region_hour = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.event_hour_utc):
        series = scored_by_region_hour[row.region, row.event_hour_utc.hour]
        lookback_window = [
            (prior_row, status)
            for prior_row, status in series
            if 1
            <= (row.event_date - prior_row.event_date).days
            <= detector.lookback_days
        ]
        baseline_rows = [
            prior_row for prior_row, status in lookback_window if status != "ANOMALY"
        ]
        reasons = [
            m.reason
            for m in GOLD_METRICS
            if _deviates(m, row, baseline_rows, detector.threshold)
        ]
        raw_status = "ANOMALY" if reasons else "PASS"
        status = (
            raw_status
            if len(baseline_rows) >= detector.min_history
            else "INSUFFICIENT_HISTORY"
        )
        series.append((row, status))
        counts = len(baseline_rows) or None, len(lookback_window) - len(baseline_rows)
        yield row.region, row.event_hour_utc, *counts, reasons, status


@pytest.mark.parametrize("detector", [DetectorConfig(), DetectorConfig(5, 2, 3.0)])
def test_clean_history_scores_match_sequential_reference(
    spark, awkward_archive, detector
):
    for data_dir in (awkward_archive, get_archive_path("sf0.001")):
        hourly_df = read_table(spark, data_dir, "hourly_archive")
        scores_df = score_on_clean_history(hourly_df, detector)
        expected = sorted(_reference_anomaly_statuses(hourly_df.collect(), detector))
        assert values(scores_df, *scores_df.columns) == expected
        assert any(excluded_count for _, _, _, excluded_count, _, _ in expected)


def test_baseline_includes_multiple_rows_per_hour(spark):
    day_hour_offsets = product(range(35), (0, 0.5))
    hourly_df = make_hourly_df(
        spark,
        *(
            gold_row(timestamp_at(d, h), (d * 7 + h * 6) % 11 + d)
            for d, h in day_hour_offsets
        ),
    )
    history = [row.total_data_volume_mb for row in hourly_df.collect()[12:-2]]
    median = _lower_median(history)
    latest = score_hours(hourly_df).orderBy("event_hour_utc", ascending=False).first()
    assert (latest.baseline_count, latest.volume_median) == (56, median)
    assert latest.volume_mad == _lower_median(
        [abs(volume - median) for volume in history]
    )
    scores_df = score_on_clean_history(hourly_df)
    assert values(scores_df, *scores_df.columns) == sorted(
        _reference_anomaly_statuses(hourly_df.collect(), DetectorConfig())
    )
