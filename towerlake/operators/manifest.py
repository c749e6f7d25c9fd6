"""Query the manifest for loaded content, run attempts and overlapping runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.functions.labels import first_label
from towerlake.functions.times import hours_interval, seconds_between
from towerlake.operators.intervals import range_join
from towerlake.operators.ordered import with_running_count

RUN_KEY = ["feed_id", "run_id"]
CONTENT_KEY = ["feed_id", "source_sha256"]

JOB_TIME_LIMIT_HOURS = 2


def get_processing_dates(manifest: DataFrame) -> DataFrame:
    """Return each run's processing date, which the other logs don't record."""
    return manifest.groupBy(*RUN_KEY).agg(
        F.min("processing_date").alias("processing_date")
    )


def decide_load_actions(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each file by content hash as NEW, RETRY or SKIP (already loaded).

    Any earlier successful load counts, even if a correction has since superseded it.
    """
    load_history = manifest.groupBy(*CONTENT_KEY).agg(
        F.count("*").alias("events"),
        F.expr(
            "max(struct(event_timestamp_utc, run_id)) FILTER (WHERE status = 'SUCCESS')"
        )["run_id"].alias("original_run_id"),
    )
    decision = first_label(
        {"SKIP": F.isnotnull("original_run_id"), "RETRY": F.isnotnull("events")}, "NEW"
    )
    return (
        files.join(load_history, CONTENT_KEY, "left")
        .withColumn("decision", decision)
        .drop("events")
    )


def get_latest_successes(manifest: DataFrame) -> DataFrame:
    """Return the latest successful load per feed and content hash, with a ``superseded`` flag.

    Any later success for the same date must have another hash, so one maximum per date is enough.
    """
    successes = manifest.filter("status = 'SUCCESS'").withColumnRenamed(
        "event_timestamp_utc", "succeeded_at"
    )
    latest_by_hash = (
        successes.groupBy(*CONTENT_KEY)
        .agg(
            F.max(F.struct("succeeded_at", "run_id", "processing_date")).alias(
                "latest"
            ),
            F.count_distinct("run_id").alias("successful_runs"),
        )
        .select(*CONTENT_KEY, "latest.*", "successful_runs")
    )
    latest_by_date = successes.groupBy("feed_id", "processing_date").agg(
        F.max("succeeded_at").alias("last")
    )
    return latest_by_hash.join(
        latest_by_date, ["feed_id", "processing_date"]
    ).selectExpr(
        *CONTENT_KEY,
        "run_id",
        "processing_date",
        "succeeded_at",
        "successful_runs",
        "last > succeeded_at AS superseded",
    )


def build_attempts(manifest: DataFrame) -> DataFrame:
    """Pair each RUNNING event with the terminal event directly after it, or mark it UNFINISHED."""
    events = (
        manifest.filter("status IN ('RUNNING', 'FAILED', 'SUCCESS')")
        .select(*RUN_KEY, "status", F.col("event_timestamp_utc").alias("time"))
        .distinct()
    )
    is_start = F.col("status") == "RUNNING"
    time = F.col("time")
    started_at = F.min(F.when(is_start, time))
    ended_at = F.min(F.when(~is_start, time))
    is_failed = F.min(F.when(F.col("status") == "FAILED", time)) == ended_at
    return (
        with_running_count(
            events, "attempt", is_start, RUN_KEY, "time", is_start.desc()
        )
        .filter("attempt > 0")
        .groupBy(*RUN_KEY, F.col("attempt").cast("int").alias("attempt"))
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            first_label(
                {"UNFINISHED": ended_at.isNull(), "FAILED": is_failed}, "SUCCESS"
            ).alias("outcome"),
            seconds_between(started_at, ended_at).alias("duration_seconds"),
        )
    )


def find_overlapping_attempts(
    run_attempts: DataFrame, time_limit_hours: int = JOB_TIME_LIMIT_HOURS
) -> DataFrame:
    """Find concurrent attempts from different runs of the same feed.

    Two intervals overlap if and only if the later one starts within the earlier one. An
    unfinished attempt is treated as active until the job's time limit.
    """
    intervals = run_attempts.withColumn(
        "ended_at",
        F.coalesce("ended_at", F.col("started_at") + hours_interval(time_limit_hours)),
    ).filter("ended_at > started_at")

    def prefix_columns(prefix: str) -> DataFrame:
        columns = ("run_id", "attempt", "started_at", "ended_at", "outcome")
        return intervals.selectExpr(
            "feed_id", *(f"{c} AS {prefix}_{c}" for c in columns)
        )

    pairs = range_join(
        prefix_columns("second"),
        prefix_columns("first"),
        ["feed_id"],
        moment="second_started_at",
        start="first_started_at",
        end="first_ended_at",
        unequal=("second_run_id", "first_run_id"),
    ).filter(
        "second_started_at < first_ended_at"
        " AND (first_started_at < second_started_at OR first_run_id < second_run_id)"
    )
    overlap_end = F.least("first_ended_at", "second_ended_at")
    return pairs.select(
        "feed_id",
        "first_run_id",
        "first_attempt",
        "second_run_id",
        "second_attempt",
        seconds_between(F.col("second_started_at"), overlap_end).alias(
            "overlap_seconds"
        ),
        F.expr(
            "first_outcome = 'SUCCESS' AND second_outcome = 'SUCCESS' AS both_succeeded"
        ),
    )
