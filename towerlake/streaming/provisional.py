"""Provisional hourly aggregates, emitted shortly after each hour ends and before the nightly load.

Spark's state store tracks only the open hours; their readings are buffered in a table. When the
watermark passes an hour, its readings are aggregated as in Gold and evicted from the buffer, so the
state is bounded by the allowed lateness. Every row is either aggregated, excluded or still pending.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerlake import layers
from towerlake.feeds import TOWER_FEED
from towerlake.functions.labels import first_label
from towerlake.operators.rollups import HOURLY_GRAIN, rollup
from towerlake.operators.versions import (
    LOAD_ORDER,
    standardise_versions,
    by_sender,
    merge_run_duplicates,
    with_version_flags,
)
from towerlake.runtime import (
    materialise,
    scratch_space,
    run_concurrently,
    new_work_folder,
)
from towerlake.sources.store import TableStore
from towerlake.streaming.runner import MicroBatch, define_batch_table, start

PROVISIONAL_HOURS = define_batch_table(
    "provisional-hours", layers.REGION_HOUR_COLUMNS | layers.GOLD_MEASURE_COLUMNS
)

# Duplicates within a run are collapsed into one row, with their count in ``copies``.
EXCLUDED_READINGS = define_batch_table(
    "set-aside",
    layers.READING_COLUMNS
    | {name: layers.LINEAGE_COLUMNS[name] for name in LOAD_ORDER}
    | layers.EVENT_TIME_COLUMNS
    | {"copies": "bigint", "reason": "string"},
)

_READING_VERSION_COLUMNS = (
    layers.READING_COLUMNS
    | {name: layers.LINEAGE_COLUMNS[name] for name in LOAD_ORDER}
    | {"event_hour_utc": "timestamp_ntz", "copies": "bigint", "sound": "boolean"}
)

# Buffered readings for the hours that are still open after each batch.
PENDING_READINGS = define_batch_table("waiting-readings", _READING_VERSION_COLUMNS)

_SALT_BUCKETS_PER_HOUR = 64


def _union_hours_and_arrivals(
    bronze: DataFrame, lateness: timedelta, clock_tolerance: timedelta
) -> DataFrame:
    """Union three streams, tagged by ``kind``: closed hours, open hours and incoming readings.

    Spark drops late rows silently, so each batch also emits the hours for which it accepted rows;
    incoming readings for any other hour are late. Future-dated rows are filtered out before the
    watermark, as they would advance it permanently.
    """
    is_future_dated = F.col("event_timestamp_utc") > F.col(
        "processed_timestamp_utc"
    ) + F.lit(clock_tolerance)
    rejection_reason = first_label(
        {"no_event_time": F.isnull("event_date"), "clock_ahead": is_future_dated}
    )
    incoming_df = standardise_versions(bronze, TOWER_FEED).select(
        *_READING_VERSION_COLUMNS, rejection_reason.alias("reason")
    )
    watermarked_df = (
        incoming_df.filter("reason IS NULL")
        .withColumn("event_time", F.timestamp_seconds("epoch_seconds"))
        .withWatermark("event_time", f"{lateness // timedelta(seconds=1)} seconds")
        .withColumn("window", F.window("event_time", "1 hour"))
        .drop("event_time", "reason")
    )
    salt = F.pmod(F.hash(*TOWER_FEED.key), _SALT_BUCKETS_PER_HOUR)
    dedup_columns = {"batch": F.current_timestamp(), "way": salt}
    open_hours_df = (
        watermarked_df.withColumns(dedup_columns)
        .select("window", "event_hour_utc", *dedup_columns)
        .dropDuplicates(["window", *dedup_columns])
        .selectExpr("event_hour_utc", "'open' AS kind")
    )
    closed_hours_df = (
        watermarked_df.groupBy("window")
        .agg(F.max("event_hour_utc").alias("event_hour_utc"))
        .selectExpr("event_hour_utc", "'closed' AS kind")
    )
    return (
        incoming_df.withColumn("kind", F.lit("arrival"))
        .unionByName(closed_hours_df, allowMissingColumns=True)
        .unionByName(open_hours_df, allowMissingColumns=True)
    )


def _finalize_closed_hours(batch: MicroBatch, batch_df: DataFrame) -> None:
    """Aggregate the hours closed by this batch and buffer open-hour readings for the next one."""

    def get_hours(kind: str) -> DataFrame:
        return F.broadcast(
            batch_df.filter(F.col("kind") == kind).select("event_hour_utc").distinct()
        )

    store = batch.store
    incoming_df = batch_df.filter("kind = 'arrival'").drop("kind")
    valid_time_df = incoming_df.filter("reason IS NULL")
    late_df = valid_time_df.join(
        get_hours("open"), "event_hour_utc", "anti"
    ).withColumn("reason", F.lit("late"))
    rejected_df = TOWER_FEED.standardise(
        incoming_df.filter("reason IS NOT NULL").unionByName(late_df)
    )
    on_time_df = valid_time_df.join(get_hours("open"), "event_hour_utc", "semi").select(
        *_READING_VERSION_COLUMNS
    )
    buffered_df = (
        store.read(PENDING_READINGS, batch_id=[batch.id - 1])
        .select(*_READING_VERSION_COLUMNS)
        .union(on_time_df)
    )
    pending_df = buffered_df.join(get_hours("closed"), "event_hour_utc", "anti")
    closed_df = buffered_df.join(get_hours("closed"), "event_hour_utc", "semi")

    flagged_df = with_version_flags(
        TOWER_FEED.standardise(closed_df), TOWER_FEED, by_sender
    )
    exclusion_rules = {
        "duplicate": "is_repeated",
        "invalid": "NOT sound",
        "corrected": "NOT is_latest",
    }
    exclusion_reason = first_label(
        {reason: F.expr(condition) for reason, condition in exclusion_rules.items()}
    )
    classified_df = materialise(
        flagged_df.withColumn("reason", exclusion_reason).select(*rejected_df.columns),
        "judged",
    )
    excluded_df = merge_run_duplicates(
        classified_df.filter("reason IS NOT NULL"), TOWER_FEED
    ).unionByName(rejected_df)
    run_concurrently(
        store.spark,
        lambda: batch.write(PENDING_READINGS, pending_df, rebalance=False),
        lambda: batch.write(EXCLUDED_READINGS, excluded_df),
        lambda: batch.write(
            PROVISIONAL_HOURS,
            rollup(classified_df.filter("reason IS NULL"), HOURLY_GRAIN),
        ),
    )
    # Retain the previous batch's readings in case this batch is retried.
    store.clear(PENDING_READINGS, batch_id=[batch.id - 2])


def _process_batch(batch: MicroBatch) -> None:
    """Process a batch in the table store's session, so tasks aren't tied to state partitions."""
    spark = batch.store.spark
    with scratch_space(spark):
        staging_folder = new_work_folder(spark, "batch")
        batch.rows.write.parquet(staging_folder)
        _finalize_closed_hours(
            batch, spark.read.schema(batch.rows.schema).parquet(staging_folder)
        )


def emit_provisional_hours(
    bronze: DataFrame,
    store: TableStore,
    lateness: timedelta = timedelta(minutes=15),
    clock_tolerance: timedelta = timedelta(minutes=5),
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each hour once event time is ``lateness`` past its end, excluding late readings."""
    stream_df = _union_hours_and_arrivals(bronze, lateness, clock_tolerance)
    return start(stream_df, store, "provisional", _process_batch, interval)
