"""Build deduplicated failure, warning and recovery notices, each with a channel and context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.operators import incidents
from towerlake.operators.incidents import (
    CHECK_COLUMNS,
    INCIDENT_KEY,
    LANDING_STAGE,
    nulls_last_sort_key,
)
from towerlake.operators.manifest import RUN_KEY, get_processing_dates
from towerlake.runtime import materialise

_DAILY_STAGE_KEY = ["feed_id", "processing_date", "stage"]


def _build_failure_notices(failures: DataFrame) -> DataFrame:
    error_cols = ["error_type", "error_message"]
    sort_key = nulls_last_sort_key(
        "failed_at", "started_at", *error_cols, *CHECK_COLUMNS, "processing_date"
    )
    return (
        failures.groupBy(*INCIDENT_KEY)
        .agg(F.min(sort_key).alias("first"))
        .selectExpr(
            *INCIDENT_KEY,
            "'FAILED' AS status",
            "first.failed_at AS raised_at",
            "coalesce(first.error_message, 'Task completed with status FAILED') AS message",
            *(
                f"first.{name}"
                for name in (*error_cols, *CHECK_COLUMNS, "processing_date")
            ),
        )
    )


def _build_recovery_notices(recoveries: DataFrame, failures: DataFrame) -> DataFrame:
    first_failures = failures.groupBy(
        *_DAILY_STAGE_KEY, F.col("failed_at").alias("first_failed_at")
    ).agg(
        F.min(nulls_last_sort_key("started_at", "run_id", *CHECK_COLUMNS)).alias(
            "first"
        )
    )
    return recoveries.join(
        first_failures, [*_DAILY_STAGE_KEY, "first_failed_at"], "left"
    ).select(
        *INCIDENT_KEY,
        "processing_date",
        F.lit("RECOVERED").alias("status"),
        F.col("recovered_at").alias("raised_at"),
        incidents.recovery_message().alias("message"),
        *(f"first.{name}" for name in CHECK_COLUMNS),
    )


def _build_warning_notices(quality_log: DataFrame) -> DataFrame:
    sort_key = nulls_last_sort_key(
        "check_timestamp_utc", "stage", "observed_value", "expected_value"
    )
    return (
        quality_log.filter("status = 'WARN'")
        .groupBy(*RUN_KEY, "check_name", "status")
        .agg(F.min(sort_key).alias("first"))
        .selectExpr(
            *RUN_KEY,
            "check_name",
            "status",
            "first.check_timestamp_utc AS raised_at",
            "'The check ' || check_name || ' warns' AS message",
            *(
                f"first.{name}"
                for name in ("stage", "observed_value", "expected_value")
            ),
        )
    )


def build_notices(
    run_log: DataFrame,
    manifest: DataFrame,
    quality_log: DataFrame,
    runbook_url: str | None = None,
) -> DataFrame:
    """Build one notice per incident, per recovery and per check that raised a warning in a run.

    Warnings are routed to operations and all other notices to on-call. Each notice includes the
    related check, its observed and expected values, and the feed's previous successful run.
    """
    run_dates = get_processing_dates(manifest)
    # Rejected files never reach the manifest, so read their date from the run log entry.
    logged_date = F.get_json_object("details_json", "$.processing_date").try_cast(
        "date"
    )
    processing_date = F.coalesce(
        F.when(F.col("stage") == LANDING_STAGE, logged_date), "processing_date"
    )
    failures = materialise(
        incidents.with_failed_check(incidents.failed_attempts(run_log), quality_log)
        .join(run_dates, RUN_KEY, "left")
        .withColumn("processing_date", processing_date),
        "failures",
    )
    notices = materialise(
        _build_failure_notices(failures)
        .unionByName(
            _build_recovery_notices(
                incidents.find_recoveries(run_log, manifest), failures
            ),
            True,
        )
        .unionByName(
            _build_warning_notices(quality_log).join(run_dates, RUN_KEY, "left"), True
        )
        .withColumn("channel", F.expr("if(status = 'WARN', 'operations', 'on_call')")),
        "notices",
    )
    context_cols = [
        "raised_at",
        "channel",
        *CHECK_COLUMNS,
        "last_success_run_id",
        "error_type",
        "error_message",
    ]
    enriched = incidents.with_last_success(notices, "raised_at", manifest)
    return incidents.with_alert_payload(
        enriched, "raised_at", runbook_url, *context_cols
    ).select(
        *INCIDENT_KEY,
        *("status", "raised_at", "channel", "processing_date"),
        *CHECK_COLUMNS,
        *("last_success_run_id", "payload_json"),
    )
