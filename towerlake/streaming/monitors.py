"""Streaming monitors for anomaly alerts, incident state and tower inactivity."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerlake import layers
from towerlake.functions.times import (
    hours_interval,
    timestamp_literal,
    unix_minutes,
    whole_seconds_between,
)
from towerlake.operators.baselines import (
    expand_dates_with_lookback,
    filter_anomalies,
    score_hours,
)
from towerlake.operators.incidents import (
    INCIDENT_KEY,
    compute_incident_states,
    get_stage_outcomes,
)
from towerlake.runtime import cached, run_concurrently
from towerlake.settings import DetectorConfig
from towerlake.sources.store import TableStore, Table
from towerlake.streaming.runner import MicroBatch, define_batch_table, start

PROCESSED_HOURS = define_batch_table(
    "seen-hours", layers.REGION_HOUR_COLUMNS | layers.GOLD_MEASURE_COLUMNS, "event_date"
)
ALERTS = define_batch_table(
    "anomaly-alerts",
    layers.REGION_HOUR_COLUMNS
    | {"baseline_count": "bigint"}
    | layers.ANOMALY_SCORE_COLUMNS
    | {"anomaly_reasons": "array<string>"},
)

_STAGE_COLUMNS = {"feed_id": "bigint", "run_id": "string", "stage": "string"}
_OUTCOME_COLUMNS = _STAGE_COLUMNS | {"status": "string", "time": "timestamp_ntz"}
PROCESSED_OUTCOMES = define_batch_table(
    "seen-outcomes", _OUTCOME_COLUMNS | {"log_date": "date"}, "log_date"
)
_INCIDENT_COLUMNS = _STAGE_COLUMNS | {
    "failures": "bigint",
    "opened_at": "timestamp_ntz",
    "recovered_at": "timestamp_ntz",
    "state": "string",
}
INCIDENTS = Table(
    "incidents", _INCIDENT_COLUMNS | {"opened_date": "date"}, ("opened_date",)
)

_TOWER_COLUMNS = {"region": "string", "tower_id": "bigint"}
OPEN_ACTIVITY = define_batch_table(
    "open-activity",
    _TOWER_COLUMNS | {"first_seen": "timestamp_ntz", "last_seen": "timestamp_ntz"},
)
_INACTIVITY_COLUMNS = _TOWER_COLUMNS | {
    "last_seen": "timestamp_ntz",
    "resumed_at": "timestamp_ntz",
    "silent_seconds": "bigint",
}
INACTIVITY_PERIODS = Table(
    "silences", _INACTIVITY_COLUMNS | {"until_date": "date"}, ("until_date",)
)


def raise_anomalies(
    hourly: DataFrame,
    store: TableStore,
    detector: DetectorConfig = DetectorConfig(),
    interval: str | None = None,
) -> StreamingQuery:
    """Score hourly Gold rows arriving in date order and append an alert for each anomaly.

    Each batch reads only the date partitions within the detector's lookback window.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.write(PROCESSED_HOURS, batch.rows)
        batch_dates = store.partitions(
            PROCESSED_HOURS, "event_date", batch_id=[batch.id]
        )
        required_dates = expand_dates_with_lookback(
            [date.fromisoformat(day) for day in batch_dates], detector
        )
        scores_df = score_hours(
            store.read(PROCESSED_HOURS, event_date=required_dates), detector
        )
        batch.write(
            ALERTS, filter_anomalies(scores_df.filter(F.col("batch_id") == batch.id))
        )

    return start(hourly, store, "anomalies", process_batch, interval)


def track_incidents(
    run_log: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of open and recovered incidents from log rows arriving in any order.

    Each batch recomputes only the incident keys it contains. Log rows older than both the batch's
    earliest row and those incidents' first failures can't affect the result, so earlier log
    partitions aren't reread and earlier incident partitions aren't rewritten.
    """

    def process_batch(batch: MicroBatch) -> None:
        outcomes_df = get_stage_outcomes(batch.rows).withColumn(
            "log_date", F.to_date("time")
        )
        batch_keys_df = outcomes_df.select(*INCIDENT_KEY).distinct()
        opened_at_df = (
            store.read(INCIDENTS)
            .join(batch_keys_df, INCIDENT_KEY, "semi")
            .select("opened_at")
        )
        min_time = (
            outcomes_df.select("time").union(opened_at_df).agg(F.min("time")).first()[0]
        )
        if min_time is None:
            return
        batch.write(PROCESSED_OUTCOMES, outcomes_df)
        log_dates = store.partitions(PROCESSED_OUTCOMES, "log_date")
        affected_dates = [day for day in log_dates if day >= str(min_time.date())]
        recent_outcomes_df = store.read(PROCESSED_OUTCOMES, log_date=affected_dates)
        recomputed_df = compute_incident_states(
            recent_outcomes_df.join(batch_keys_df, INCIDENT_KEY, "semi")
        )
        unchanged_df = store.read(INCIDENTS, opened_date=affected_dates).join(
            batch_keys_df, INCIDENT_KEY, "anti"
        )
        incidents_df = unchanged_df.union(
            recomputed_df.withColumn("opened_date", F.to_date("opened_at"))
        )
        store.replace(INCIDENTS, incidents_df, opened_date=affected_dates)

    return start(run_log, store, "incidents", process_batch, interval)


def _merge_activity_intervals(
    activity_df: DataFrame, max_event_time: datetime, limit_hours: int
) -> DataFrame:
    """Merge each tower's activity by time bucket and add the start time of its next interval.

    Buckets are ``limit_hours`` wide, so none can contain a reportable gap, and each tower is
    reduced to a few rows per day regardless of its reporting frequency.
    """
    time_bucket = F.floor(unix_minutes("last_seen") / (60 * limit_hours))
    tower_window = Window.partitionBy(*_TOWER_COLUMNS).orderBy("last_seen")
    return (
        activity_df.groupBy(*_TOWER_COLUMNS, time_bucket.alias("slot"))
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("resumed_at", F.lead("first_seen").over(tower_window))
        .withColumn(
            "until", F.coalesce("resumed_at", timestamp_literal(max_event_time))
        )
    )


def detect_silences(
    silver: DataFrame,
    store: TableStore,
    limit_hours: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Record every gap longer than ``limit_hours`` in a tower's readings, including ongoing gaps.

    Readings must arrive in date order. The latest date may still receive data, so gaps extending
    into it are overwritten after each batch. The state holds that date's activity and each tower's
    last interval before it. The maximum event time is used as the current time.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_activity_df = batch.rows.selectExpr(
            *_TOWER_COLUMNS, "event_timestamp_utc", "event_timestamp_utc"
        )
        prev_state_df = store.read(OPEN_ACTIVITY, batch_id=[batch.id - 1])
        activity_df = prev_state_df.union(
            new_activity_df.withColumn("batch_id", F.lit(batch.id))
        )
        prev_last_seen = F.when(F.col("batch_id") < batch.id, F.col("last_seen"))
        prev_max_event_time, max_event_time = activity_df.agg(
            F.max(prev_last_seen), F.max("last_seen")
        ).first()
        if max_event_time is None:
            return
        prev_max_event_time = prev_max_event_time or max_event_time
        with cached(
            _merge_activity_intervals(activity_df, max_event_time, limit_hours)
        ) as intervals_df:
            last_seen = F.col("last_seen")
            gap_end = F.col("until")
            gaps_df = intervals_df.filter(
                gap_end > last_seen + hours_interval(limit_hours)
            ).withColumns(
                {
                    "silent_seconds": whole_seconds_between(last_seen, gap_end),
                    "until_date": F.to_date(gap_end),
                }
            )
            run_concurrently(
                store.spark,
                lambda: store.replace(
                    INACTIVITY_PERIODS, gaps_df, until_date=[prev_max_event_time.date()]
                ),
                lambda: batch.write(
                    OPEN_ACTIVITY,
                    intervals_df.filter(F.to_date(gap_end) == max_event_time.date()),
                ),
            )

    return start(silver, store, "silences", process_batch, interval)
