"""Build alerts from the logs: failures, incidents, recoveries and their troubleshooting context.

Log rows can be lost, duplicated or delivered out of order, so these operators do not assume that
rows are ordered or unique.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.times import timestamp_literal
from towerlake.operators.intervals import range_min
from towerlake.operators.manifest import RUN_KEY, get_processing_dates
from towerlake.operators.ordered import with_running_count, with_running_max
from towerlake.operators.skew import join_salted

INCIDENT_KEY = [*RUN_KEY, "stage"]
CHECK_COLUMNS = ["check_name", "observed_value", "expected_value"]
LANDING_STAGE = "landing"

_ATTEMPT_KEY = [*INCIDENT_KEY, "started_at", "failed_at"]


def nulls_last_sort_key(*names: str) -> Column:
    """Build a struct sort key that orders by the given columns with nulls last."""
    return F.struct(
        *(field for name in names for field in (F.isnull(name), F.col(name)))
    )


def failed_attempts(run_log: DataFrame) -> DataFrame:
    return run_log.filter("status = 'FAILED'").withColumnsRenamed(
        {"started_timestamp_utc": "started_at", "completed_timestamp_utc": "failed_at"}
    )


def get_stage_outcomes(run_log: DataFrame) -> DataFrame:
    """Return the run log's successes and failures, with the completion timestamp as ``time``."""
    completed = run_log.filter("status IN ('FAILED', 'SUCCESS')")
    return completed.selectExpr(
        *INCIDENT_KEY, "status", "completed_timestamp_utc AS time"
    )


def with_alert_payload(
    events: DataFrame,
    time_col: str,
    runbook_url: str | None,
    *extra_fields: Column | str,
) -> DataFrame:
    """Add an ``alert_text`` summary and a ``payload_json``, with any extra fields, for a relay.

    The payload uses the event timestamp, so rebuilding it produces byte-identical output.
    """
    text = F.format_string(
        "[%s] feed-%s / %s: %s", "status", "feed_id", "stage", "message"
    )
    payload = F.struct(
        text.alias("text"),
        "status",
        *INCIDENT_KEY,
        "processing_date",
        "message",
        F.lit(runbook_url).cast("string").alias("runbook_url"),
        *extra_fields,
        F.col(time_col).alias("event_timestamp_utc"),
    )
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    }
    return events.withColumns(
        {"alert_text": text, "payload_json": F.to_json(payload, json_options)}
    )


def build_failure_alerts(
    run_log: DataFrame, manifest: DataFrame, runbook_url: str | None = None
) -> DataFrame:
    """Build an alert for each failed stage attempt."""
    failures = (
        failed_attempts(run_log)
        .distinct()
        .join(get_processing_dates(manifest), RUN_KEY, "left")
        .withColumn(
            "message",
            F.coalesce("error_message", F.lit("Task completed with status FAILED")),
        )
    )
    details = F.struct("error_type", "started_at").alias("details")
    return with_alert_payload(failures, "failed_at", runbook_url, details).select(
        *INCIDENT_KEY,
        "processing_date",
        "failed_at",
        "message",
        "alert_text",
        "payload_json",
    )


def group_failures_into_incidents(run_log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Group failures into one incident per run and stage, to avoid duplicate pages on retries."""
    first_failure = F.min(nulls_last_sort_key("failed_at", "error_type"))
    incidents = (
        failed_attempts(run_log)
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.count_distinct("failed_at").alias("failures"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            first_failure["error_type"].alias("error_type"),
        )
    )
    return incidents.join(get_processing_dates(manifest), RUN_KEY, "left").select(
        *INCIDENT_KEY,
        "processing_date",
        "failures",
        "first_failed_at",
        "last_failed_at",
        "error_type",
    )


def compute_incident_states(outcomes: DataFrame) -> DataFrame:
    """Mark each incident RECOVERED if it has a success at or after its last failure, else OPEN."""
    failures = (
        outcomes.filter("status = 'FAILED'")
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.count_distinct("time").alias("failures"),
            F.min("time").alias("opened_at"),
            F.max("time").alias("last_failed_at"),
        )
    )
    recoveries = (
        join_salted(
            outcomes.filter("status = 'SUCCESS'"), failures, INCIDENT_KEY, ["time"]
        )
        .filter("time >= last_failed_at")
        .groupBy(*INCIDENT_KEY)
        .agg(F.min("time").alias("recovered_at"))
    )
    return (
        failures.drop("last_failed_at")
        .join(recoveries, INCIDENT_KEY, "left")
        .withColumn("state", F.expr("if(recovered_at IS NULL, 'OPEN', 'RECOVERED')"))
    )


def find_recoveries(run_log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find each success that ends a series of failures for a feed, processing date and stage.

    The number of successes preceding an event identifies its series (gaps and islands).
    """
    daily_stage_key = ["feed_id", "processing_date", "stage"]
    is_success = F.col("status") == "SUCCESS"
    events = (
        get_stage_outcomes(run_log)
        .distinct()
        .join(get_processing_dates(manifest), RUN_KEY)
    )
    tiebreakers = is_success, F.col("run_id")
    return (
        with_running_count(
            events, "successes", is_success, daily_stage_key, "time", *tiebreakers
        )
        .groupBy(
            *daily_stage_key,
            (F.col("successes") - is_success.cast("int")).alias("series"),
        )
        .agg(
            F.expr("max(time) FILTER (WHERE status = 'SUCCESS') AS recovered_at"),
            F.expr("max(run_id) FILTER (WHERE status = 'SUCCESS') AS run_id"),
            F.expr("count_if(status = 'FAILED') AS failed_attempts"),
            F.expr("min(time) AS first_failed_at"),
        )
        .filter("recovered_at IS NOT NULL AND failed_attempts > 0")
        .drop("series")
    )


def recovery_message() -> Column:
    return F.format_string("Succeeded after %s failed attempt(s)", "failed_attempts")


def recovery_alerts(recoveries: DataFrame, runbook_url: str | None = None) -> DataFrame:
    """Build a recovery alert for each row returned by ``find_recoveries``."""
    details = F.struct("failed_attempts", "first_failed_at").alias("details")
    alerts = recoveries.withColumns(
        {"status": F.lit("RECOVERED"), "message": recovery_message()}
    )
    return with_alert_payload(alerts, "recovered_at", runbook_url, details).select(
        *INCIDENT_KEY,
        "processing_date",
        "recovered_at",
        "message",
        "alert_text",
        "payload_json",
    )


def missing_file_alerts(
    freshness: DataFrame, as_of: datetime, runbook_url: str | None = None
) -> DataFrame:
    """Build an alert for each overdue file. Missing files trigger no run, so no log shows them."""
    overdue_files = freshness.filter("status = 'MISSING'").filter(
        F.col("deadline") < timestamp_literal(as_of)
    )
    alerts = overdue_files.withColumns(
        {
            "run_id": F.lit(None).cast("string"),
            "stage": F.lit(LANDING_STAGE),
            "message": F.expr("'No file for ' || processing_date || ' has arrived'"),
        }
    )
    details = F.struct("deadline").alias("details")
    return with_alert_payload(alerts, "deadline", runbook_url, details).select(
        "feed_id",
        "processing_date",
        "deadline",
        "message",
        "alert_text",
        "payload_json",
    )


def with_last_success(
    events: DataFrame, time_col: str, manifest: DataFrame
) -> DataFrame:
    """Add the feed's latest success before each event, using a union-based as-of join."""
    successes = (
        manifest.filter("status = 'SUCCESS'")
        .selectExpr(
            "feed_id", "event_timestamp_utc AS time", "run_id AS success_run_id"
        )
        .distinct()
    )
    timeline = events.withColumn("time", F.col(time_col)).unionByName(
        successes, allowMissingColumns=True
    )
    is_success = F.isnotnull("success_run_id")
    success = F.when(is_success, F.struct("time", "success_run_id"))
    return (
        with_running_max(timeline, "latest", success, ["feed_id"], "time", is_success)
        .filter(~is_success)
        .selectExpr(
            *events.columns,
            "latest.success_run_id AS last_success_run_id",
            "latest.time AS last_success_at",
        )
    )


def with_failed_check(failures: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Enrich each failed attempt with a check from its run that failed during it, if any."""
    failed_checks = range_min(
        quality_log.filter("status = 'FAIL'"),
        failures.select(*_ATTEMPT_KEY).distinct(),
        RUN_KEY,
        moment="check_timestamp_utc",
        start="started_at",
        end="failed_at",
        value=nulls_last_sort_key(*CHECK_COLUMNS),
    ).select(*_ATTEMPT_KEY, *(f"least.{name}" for name in CHECK_COLUMNS))
    return failures.join(failed_checks, _ATTEMPT_KEY, "left")


def build_failure_context(
    run_log: DataFrame, manifest: DataFrame, quality_log: DataFrame
) -> DataFrame:
    """Return each failed attempt with the feed's last success and a check that failed during it."""
    failures = failed_attempts(run_log).select(*_ATTEMPT_KEY).distinct()
    return with_failed_check(
        with_last_success(failures, "failed_at", manifest), quality_log
    )


def route_quality_alerts(quality_log: DataFrame) -> DataFrame:
    """Route each run's failed checks to on-call and its warnings to operations, once per check."""
    raised_at = F.expr("if(status = 'PASS', NULL, check_timestamp_utc)")
    passed_at = F.expr("if(status = 'PASS', check_timestamp_utc, NULL)")
    return (
        quality_log.filter("status IN ('WARN', 'FAIL', 'PASS')")
        .groupBy(*RUN_KEY, "check_name")
        .agg(
            F.expr("if(bool_or(status = 'FAIL'), 'on_call', 'operations') AS channel"),
            F.count_distinct(raised_at).alias("occurrences"),
            F.min(raised_at).alias("first_raised_at"),
            F.coalesce(F.max(passed_at) > F.max(raised_at), F.lit(False)).alias(
                "cleared"
            ),
        )
        .filter("occurrences > 0")
    )
