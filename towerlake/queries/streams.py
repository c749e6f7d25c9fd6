"""Replay archived tables through the streaming jobs and read their output tables.

All rows are replayed in a few batches split by date. The job is stopped and resumed between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions.labels import join_labels
from towerlake.layers import (
    GOLD_HOURLY,
    GOLD_MEASURE_COLUMNS,
    PARSED_LINE_COLUMNS,
    ANOMALY_SCORE_COLUMNS,
    SILVER,
)
from towerlake.queries.publishing import SILVER_COLUMNS
from towerlake.sources.archive import read_table, size_tasks_for
from towerlake.sources.store import TableStore
from towerlake.sources.unpack import create_landing_folder, unpack_files
from towerlake.streaming import landing, monitors, provisional, readings
from towerlake.streaming.runner import StreamJob, replay_history, split_into_waves

# The column that determines each table's arrival date during replay.
_ARRIVAL = {
    "bronze_readings": "ingestion_date",
    "silver_archive": "event_date",
    "hourly_archive": "event_date",
    "run_log": "completed_timestamp_utc",
}
_HOUR = ["region", "event_hour_utc"]


def _replay_into_store(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob
) -> TableStore:
    store = TableStore.scratch(spark)
    replay_history(
        read_table(spark, data_dir, table), F.to_date(_ARRIVAL[table]), store, job
    )
    return store


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest files from the landing folders and return the Bronze table."""
    store = TableStore.scratch(spark)
    landing_root = create_landing_folder(spark)
    for files_df in split_into_waves(
        read_table(spark, data_dir, "landing_files"), F.to_date("modified_at")
    ):
        unpack_files(files_df, landing_root)
        landing.ingest_available_files(landing_root, store)
    return store.read(landing.LANDED_BRONZE).select(
        "source_path", "file_date", *PARSED_LINE_COLUMNS
    )


def stream_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings to the accepted or quarantine sink and count them by sink, run and quality."""
    store = _replay_into_store(spark, data_dir, "bronze_readings", readings.route_rows)
    accepted_df, quarantined_df = (
        store.read(table).select(
            F.lit(sink).alias("sink"),
            "run_id",
            "quality_status",
            join_labels("quality_errors"),
        )
        for sink, table in (
            ("accepted", readings.ACCEPTED),
            ("quarantine", readings.REJECTED),
        )
    )
    routed_df = accepted_df.union(quarantined_df)
    return routed_df.groupBy(*routed_df.columns).agg(F.count("*").alias("row_count"))


@size_tasks_for("bronze_readings")
def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of Bronze rows into Silver and return the resulting table."""
    store = _replay_into_store(
        spark, data_dir, "bronze_readings", readings.maintain_silver
    )
    return store.read(SILVER).select(*SILVER_COLUMNS)


@size_tasks_for("bronze_readings")
def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly Gold from a stream of Bronze rows and return the resulting table."""
    store = _replay_into_store(
        spark, data_dir, "bronze_readings", readings.maintain_hourly_gold
    )
    return store.read(GOLD_HOURLY).select(*_HOUR, *GOLD_MEASURE_COLUMNS)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly Gold as it is published and return one alert per anomaly."""
    store = _replay_into_store(
        spark, data_dir, "hourly_archive", monitors.raise_anomalies
    )
    return store.read(monitors.ALERTS).select(
        *_HOUR, "baseline_count", *ANOMALY_SCORE_COLUMNS, join_labels("anomaly_reasons")
    )


def stream_incident_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the open and recovered incidents."""
    store = _replay_into_store(spark, data_dir, "run_log", monitors.track_incidents)
    return store.read(monitors.INCIDENTS).drop("opened_date")


def stream_tower_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return tower inactivity periods over three hours, with their end times."""
    store = _replay_into_store(
        spark, data_dir, "silver_archive", monitors.detect_silences
    )
    return store.read(monitors.INACTIVITY_PERIODS).drop("until_date")


@size_tasks_for("bronze_readings")
def stream_provisional_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each hour shortly after it ends and return its totals and excluded row count.

    Measures are null for hours with no on-time data. The latest hourly windows are still open.
    """
    job = provisional.emit_provisional_hours
    store = _replay_into_store(spark, data_dir, "bronze_readings", job)
    excluded_counts_df = (
        store.read(provisional.EXCLUDED_READINGS)
        .filter("region <> '' AND event_hour_utc IS NOT NULL")
        .groupBy(*_HOUR)
        .agg(F.sum("copies").alias("rows_set_aside"))
    )
    totals_df = store.read(provisional.PROVISIONAL_HOURS).select(
        *_HOUR, *GOLD_MEASURE_COLUMNS
    )
    return totals_df.join(excluded_counts_df, _HOUR, "full").fillna(
        {"rows_set_aside": 0}
    )
