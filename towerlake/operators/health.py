"""Health metrics for runs, stages and feeds, derived from their logs."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.functions.labels import first_label, label_text
from towerlake.functions.sums import safe_divide
from towerlake.functions.times import seconds_between
from towerlake.operators.baselines import Metric, score_hours
from towerlake.operators.manifest import RUN_KEY, get_processing_dates
from towerlake.operators.ordered import exact_percentiles
from towerlake.settings import DetectorConfig

STAGES = ("bronze", "silver", "gold-hourly", "gold-daily", "monitoring")
ROW_QUALITY_CHECK = "row_quality_summary"
ALLOWED_RETRIES = 2


def _has_latest_status(status: str, time_col: str, predicate: str = "true") -> Column:
    """Return an aggregate that is true if any of the latest matching rows has ``status``.

    The result is null if no row matching ``predicate`` has that status.
    """
    return F.expr(
        f"max({time_col}) FILTER (WHERE {predicate} AND status = '{status}')"
        f" = max({time_col}) FILTER (WHERE {predicate})"
    )


def compute_run_statuses(run_log: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Derive each run's status from the latest attempt of each stage and check.

    Failures resolved by a later attempt are ignored.
    """
    failed = {
        s: _has_latest_status("FAILED", "completed_timestamp_utc", f"stage = '{s}'")
        for s in STAGES
    }
    missing = {stage: F.expr(f"NOT bool_or(stage = '{stage}')") for stage in STAGES}
    runs = run_log.groupBy(*RUN_KEY).agg(
        label_text(failed).alias("failed_stages"),
        label_text(missing).alias("missing_stages"),
        F.expr("bool_or(status = 'SKIPPED') AS skipped"),
    )
    failed_checks = (
        quality_log.groupBy(*RUN_KEY, "check_name")
        .agg(_has_latest_status("FAIL", "check_timestamp_utc").alias("failed"))
        .filter("failed")
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("failed_checks"))
    )
    status_conditions = {
        "FAILED": F.expr("failed_stages <> '' OR failed_checks > 0"),
        "SKIPPED": F.col("skipped") & (F.col("missing_stages") == ",".join(STAGES)),
        "INCOMPLETE": F.col("missing_stages") != "",
    }
    return (
        runs.join(failed_checks, RUN_KEY, "left")
        .fillna({"failed_checks": 0})
        .withColumn("verdict", first_label(status_conditions, "HEALTHY"))
        .drop("skipped")
    )


def _rows_written() -> Column:
    """Extract a stage's row count from ``details_json``; null if truncated or not an integer."""
    json_path = F.expr("if(stage = 'silver', '$.published_rows', '$.rows')")
    value = F.try_variant_get(F.try_parse_json("details_json"), json_path, "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def stage_statistics(run_log: DataFrame) -> DataFrame:
    """Compute daily attempts, failures, durations and rows written per stage, across all feeds."""
    group_keys = ["log_date", "stage"]
    succeeded = F.col("status") == "SUCCESS"
    seconds = seconds_between(
        F.col("started_timestamp_utc"), F.col("completed_timestamp_utc")
    )
    attempts = (
        run_log.filter("status IN ('SUCCESS', 'FAILED')")
        .distinct()
        .withColumns(
            {
                "log_date": F.to_date("started_timestamp_utc"),
                "seconds": F.when(succeeded, seconds),
            }
        )
    )
    totals = attempts.groupBy(*group_keys).agg(
        F.count("*").alias("attempts"),
        F.count_if(~succeeded).alias("failures"),
        F.max("seconds").alias("max_seconds"),
        F.coalesce(F.sum(F.when(succeeded, _rows_written())), F.lit(0)).alias(
            "rows_written"
        ),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    durations = exact_percentiles(attempts, group_keys, "seconds", percentiles)
    return totals.join(durations, group_keys, "left").select(
        *group_keys, "attempts", "failures", *percentiles, "max_seconds", "rows_written"
    )


def _parse_logged_counts(quality_log: DataFrame) -> DataFrame:
    """Parse row counts from deduplicated quality summaries, skipping truncated entries."""

    def extract_count(name: str) -> Column:
        digits = F.regexp_extract("observed_value", rf"'{name}':\s*([0-9]+)", 1)
        return digits.try_cast("bigint").alias(name)

    return (
        quality_log.filter(F.col("check_name") == ROW_QUALITY_CHECK)
        .filter(F.col("observed_value").endswith("}"))
        .distinct()
        .select(
            *RUN_KEY,
            "check_timestamp_utc",
            extract_count("input_rows"),
            extract_count("invalid_rows"),
        )
        .dropna()
    )


def compute_invalid_rates(quality_log: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each feed's invalid row rate per day and over the trailing ``window_days``."""
    window = (
        Window.partitionBy("feed_id")
        .orderBy(F.unix_date("check_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    invalid = F.col("invalid_rows")
    total = F.col("input_rows")
    trailing_rate = safe_divide(
        F.sum(invalid).over(window), F.sum(total).over(window), if_empty=1.0
    )
    return (
        _parse_logged_counts(quality_log)
        .groupBy("feed_id", F.to_date("check_timestamp_utc").alias("check_date"))
        .agg(
            F.count("*").alias("checks"),
            F.sum(total).alias("input_rows"),
            F.sum(invalid).alias("invalid_rows"),
        )
        .withColumn("invalid_rate", safe_divide(invalid, total, if_empty=1.0))
        .withColumn(f"invalid_rate_{window_days}d", trailing_rate)
    )


def score_file_sizes(
    quality_log: DataFrame,
    manifest: DataFrame,
    detector: DetectorConfig = DetectorConfig(),
    min_change_ratio: float = 0.25,
) -> DataFrame:
    """Score the row count of the latest file per feed and date against previous days.

    A truncated file passes the quality gate because its remaining rows are valid. Row counts vary
    so little within a feed that a few rows can produce a high z-score, so an anomaly must also
    deviate from the expected count by a fraction of at least ``min_change_ratio``.
    """
    latest_count = F.expr(
        "max(struct(check_timestamp_utc, input_rows)).input_rows AS input_rows"
    )
    daily_counts = (
        _parse_logged_counts(quality_log)
        .join(get_processing_dates(manifest), RUN_KEY)
        .groupBy("feed_id", F.col("processing_date").alias("event_date"))
        .agg(latest_count)
        .withColumn("event_hour_utc", F.col("event_date").cast("timestamp_ntz"))
    )
    row_count_metric = Metric(
        "rows", "input_rows", "row_count_deviation", two_sided=True
    )
    return score_hours(
        daily_counts, detector, ["feed_id"], [row_count_metric]
    ).selectExpr(
        "feed_id",
        "event_date AS processing_date",
        "input_rows",
        "baseline_count",
        "rows_median AS expected_rows",
        "rows_robust_z AS robust_z",
        f"if(anomaly_status = 'ANOMALY' AND abs(input_rows - rows_median) < {min_change_ratio}"
        " * rows_median, 'PASS', anomaly_status) AS anomaly_status",
    )


def rerun_plan(
    run_log: DataFrame,
    manifest: DataFrame,
    quality_log: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """List each feed's dates in the range without a successful load, and the ``action`` to take.

    MENDED means every stage of the latest run has since succeeded individually. Failed checks are
    marked INVESTIGATE because a retry would fail again. Other failures are marked RETRY, up to
    ``ALLOWED_RETRIES`` times.
    """
    keys = ["feed_id", "processing_date"]
    logs = run_log, manifest, quality_log
    feeds = reduce(DataFrame.union, (log.select("feed_id") for log in logs)).distinct()
    expected = feeds.withColumn(
        "processing_date", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    event = "struct(event_timestamp_utc, run_id)"
    recorded = manifest.groupBy(*keys).agg(
        F.expr("bool_or(status = 'SUCCESS') AS succeeded"),
        F.expr(f"count(DISTINCT if(status = 'RUNNING', {event}, NULL)) AS attempts"),
        F.expr(f"max({event}).run_id AS run_id"),
    )
    actions = {
        "NO_RECORD": F.isnull("run_id"),
        "MENDED": F.col("verdict") == "HEALTHY",
        "INVESTIGATE": F.col("failed_checks") > 0,
        "ESCALATE": F.col("attempts") > ALLOWED_RETRIES,
    }
    return (
        expected.join(
            recorded.join(compute_run_statuses(run_log, quality_log), RUN_KEY, "left"),
            keys,
            "left",
        )
        .filter("succeeded IS NOT TRUE")
        .select(
            *keys,
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("run_id").alias("last_run_id"),
            first_label(actions, "RETRY").alias("action"),
        )
    )
