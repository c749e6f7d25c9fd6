"""Reconciliation and anomaly detection queries for the archived Gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from towerlake.feeds import TOWER_FEED
from towerlake.functions.labels import join_labels
from towerlake.layers import (
    ANOMALIES,
    BASELINE_COLUMNS,
    GOLD_MEASURE_COLUMNS,
    ANOMALY_SCORE_COLUMNS,
)
from towerlake.operators import anomalies, tickets
from towerlake.operators.baselines import filter_anomalies, score_hours
from towerlake.operators.clean_history import score_on_clean_history
from towerlake.operators.dates import collect_distinct_dates, event_date_in
from towerlake.operators.reconcile import find_grain_mismatches, find_mismatches
from towerlake.operators.rollups import (
    DAILY_GRAIN,
    HOURLY_GRAIN,
    rollup,
    pivot_daily_volume,
)
from towerlake.operators.versions import build_silver
from towerlake.plans.errors import reporting_refusals
from towerlake.plans.load import new_run_id
from towerlake.plans.monitor import monitor_run, require_reconciled
from towerlake.plans.publish import publish_scores
from towerlake.settings import DetectorConfig
from towerlake.sources.archive import read_table, size_tasks_for
from towerlake.sources.store import TableStore

_HOUR = ("region", "event_hour_utc")


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_archive")


def _read_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_archive")


def _read_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_archive")


def _read_ticket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    service_tickets = read_table(spark, data_dir, "service_tickets")
    return tickets.compute_ticket_coverage(
        _read_hourly_gold(spark, data_dir), service_tickets
    )


def _reconcile(silver: DataFrame, gold: DataFrame, grain: Sequence[str]) -> DataFrame:
    return find_mismatches(
        silver, gold.filter(event_date_in(collect_distinct_dates(silver))), grain
    )


def reconcile_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly Gold groups that do not match Silver, for dates present in Silver."""
    return _reconcile(
        _read_silver(spark, data_dir), _read_hourly_gold(spark, data_dir), _HOUR
    )


def reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily Gold groups that do not match Silver, for dates present in Silver."""
    return _reconcile(
        _read_silver(spark, data_dir), _read_daily_gold(spark, data_dir), DAILY_GRAIN
    )


def reconcile_hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly Gold with daily Gold, including dates past Silver's retention period."""
    return find_grain_mismatches(
        _read_hourly_gold(spark, data_dir), _read_daily_gold(spark, data_dir)
    )


def monitoring_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring stage for dates present in Silver and return its three check results."""
    silver, hourly, daily = (
        read(spark, data_dir)
        for read in (_read_silver, _read_hourly_gold, _read_daily_gold)
    )
    dates = collect_distinct_dates(silver)
    checks = monitor_run(
        TableStore.scratch(spark), silver, hourly, daily, new_run_id(), dates
    )
    with reporting_refusals():
        require_reconciled(checks)
    return checks


def hourly_anomaly_scores(
    spark: SparkSession, data_dir: str, detector: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Score each region-hour against the same hour on previous days and publish the scores."""
    store = TableStore.scratch(spark)
    hourly = _read_hourly_gold(spark, data_dir)
    publish_scores(store, hourly, detector)
    return store.read(ANOMALIES).select(
        *_HOUR,
        *BASELINE_COLUMNS,
        *ANOMALY_SCORE_COLUMNS,
        join_labels("anomaly_reasons"),
        "anomaly_status",
    )


@size_tasks_for("bronze_readings")
def bronze_to_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score region-hours from raw Bronze history in one job, without writing any tables."""
    silver = build_silver(read_table(spark, data_dir, "bronze_readings"), TOWER_FEED)
    return score_hours(rollup(silver, HOURLY_GRAIN)).select(
        *_HOUR,
        *GOLD_MEASURE_COLUMNS,
        "baseline_count",
        join_labels("anomaly_reasons"),
        "anomaly_status",
    )


def anomalies_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore without earlier anomalies in the baseline, so one incident doesn't mask the next."""
    return score_on_clean_history(_read_hourly_gold(spark, data_dir)).select(
        *_HOUR,
        "baseline_count",
        "excluded_count",
        join_labels("anomaly_reasons"),
        "anomaly_status",
    )


def next_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next day's expected values and alert thresholds per region and hour of day."""
    return anomalies.compute_next_day_limits(_read_hourly_gold(spark, data_dir))


def anomaly_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's scores into counts per anomaly reason and an overall status."""
    return anomalies.summarise_daily_scores(
        score_hours(_read_hourly_gold(spark, data_dir))
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each region's consecutive anomalous hours into episodes."""
    return anomalies.group_anomaly_episodes(
        score_hours(_read_hourly_gold(spark, data_dir))
    )


def anomaly_tower_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three towers by day-over-day volume change per anomalous region-hour."""
    silver = _read_silver(spark, data_dir)
    scores = score_hours(_read_hourly_gold(spark, data_dir))
    return anomalies.rank_towers_by_volume_change(
        scores, silver, collect_distinct_dates(silver)
    )


def tower_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous hours for each tower."""
    return filter_anomalies(
        anomalies.score_towers(_read_silver(spark, data_dir))
    ).select(
        "region",
        "tower_id",
        "event_hour_utc",
        "volume_mb",
        "signal_strength",
        "baseline_count",
        "volume_median",
        "signal_median",
        join_labels("anomaly_reasons"),
    )


def missing_region_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with no data for a normally active region, which scoring cannot detect."""
    return anomalies.find_missing_hours(_read_hourly_gold(spark, data_dir))


def anomaly_ticket_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify anomalies as maintenance, known incidents or unexplained, using service tickets."""
    anomalous_hours = filter_anomalies(
        score_hours(_read_hourly_gold(spark, data_dir))
    ).select(*_HOUR)
    return tickets.with_disposition(
        anomalous_hours, _read_ticket_coverage(spark, data_dir)
    )


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate anomaly thresholds against known incidents, excluding planned maintenance."""
    scores = score_hours(_read_hourly_gold(spark, data_dir))
    return tickets.evaluate_thresholds(
        tickets.label_incident_hours(scores, _read_ticket_coverage(spark, data_dir))
    )


def volume_pivot(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 9, 2),
    last_date: date = date(2024, 10, 13),
) -> DataFrame:
    """Pivot daily volume over a date range into a region-by-date matrix for charting."""
    day_offsets = range((last_date - first_date).days + 1)
    return pivot_daily_volume(
        _read_daily_gold(spark, data_dir),
        [first_date + timedelta(offset) for offset in day_offsets],
    )
