"""Operational reports and alerts built from the centralised logs of all feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from towerlake.operators import health, incidents, manifest
from towerlake.operators.notices import build_notices
from towerlake.plans.outbox import publish_alerts
from towerlake.runtime import materialise
from towerlake.sources.archive import read_table, size_tasks_for

# Inclusive range of processing dates that every feed is expected to have loaded.
LOGGED_PERIOD = date(2024, 10, 7), date(2024, 11, 3)


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def _read_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_log")


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_events")


def manifest_latest_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful load per feed and source checksum, flagging superseded loads."""
    return manifest.get_latest_successes(_read_manifest(spark, data_dir))


def manifest_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build run attempts from manifest events, including retries and unfinished attempts."""
    return manifest.build_attempts(_read_manifest(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of the same feed."""
    return manifest.find_overlapping_attempts(
        materialise(
            manifest.build_attempts(_read_manifest(spark, data_dir)), "attempts"
        )
    )


def alert_events(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    runbook_url: str | None = None,
) -> DataFrame:
    """Build an alert for each failed stage attempt and publish the payloads to the outbox."""
    logs = _read_run_log(spark, data_dir), _read_manifest(spark, data_dir)
    return publish_alerts(incidents.build_failure_alerts(*logs, runbook_url), outbox)


def recovery_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages that succeeded after failing for the same processing date."""
    return incidents.find_recoveries(
        _read_run_log(spark, data_dir), _read_manifest(spark, data_dir)
    )


def recovery_alerts(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    runbook_url: str | None = None,
) -> DataFrame:
    """Build an alert for each recovery and publish the payloads to the outbox."""
    recoveries = recovery_notices(spark, data_dir)
    return publish_alerts(incidents.recovery_alerts(recoveries, runbook_url), outbox)


def incident_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated failures into one incident per run and stage."""
    return incidents.group_failures_into_incidents(
        _read_run_log(spark, data_dir), _read_manifest(spark, data_dir)
    )


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each failure with the last successful run and the failed check's name and values."""
    return incidents.build_failure_context(
        _read_run_log(spark, data_dir),
        _read_manifest(spark, data_dir),
        _read_quality_log(spark, data_dir),
    )


@size_tasks_for("run_log", "manifest_events", "quality_log")
def notice_outbox(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    runbook_url: str | None = None,
) -> DataFrame:
    """Publish failure, warning and recovery notices, with channel and context, to one outbox."""
    logs = (
        read(spark, data_dir)
        for read in (_read_run_log, _read_manifest, _read_quality_log)
    )
    return publish_alerts(build_notices(*logs, runbook_url), outbox)


def quality_alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route failed checks to the on-call engineer and warnings to the operations channel."""
    return incidents.route_quality_alerts(_read_quality_log(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for five successful stages, no failed checks and no missing stage logs."""
    return health.compute_run_statuses(
        _read_run_log(spark, data_dir), _read_quality_log(spark, data_dir)
    )


def rerun_plan(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = LOGGED_PERIOD
) -> DataFrame:
    """Return each feed's dates without a successful load and whether they are safe to retry."""
    logs = (
        read(spark, data_dir)
        for read in (_read_run_log, _read_manifest, _read_quality_log)
    )
    return health.rerun_plan(*logs, *period)


def stage_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily attempt and failure counts, durations and rows written for each stage."""
    return health.stage_statistics(_read_run_log(spark, data_dir))


def invalid_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's daily and rolling seven-day invalid row rates."""
    return health.compute_invalid_rates(_read_quality_log(spark, data_dir))


def file_size_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed's daily row count to detect truncated files or duplicated data."""
    return health.score_file_sizes(
        _read_quality_log(spark, data_dir), _read_manifest(spark, data_dir)
    )
