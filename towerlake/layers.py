"""Table definitions for the tower feed: schemas, partitioning and sort order."""

from __future__ import annotations

from towerlake.sources.store import Table

READING_COLUMNS = {
    "tower_id": "bigint",
    "region": "string",
    "epoch_seconds": "bigint",
    "signal_strength": "double",
    "data_volume_mb": "double",
}
PARSED_LINE_COLUMNS = READING_COLUMNS | {"corrupt_record": "string"}
LINEAGE_COLUMNS = {
    "source_file": "string",
    "file_date": "date",
    "processed_timestamp_utc": "timestamp_ntz",
    "ingestion_date": "date",
    "job_name": "string",
    "run_id": "string",
    "stage_id": "string",
}
EVENT_TIME_COLUMNS = {
    "event_timestamp_utc": "timestamp_ntz",
    "event_hour_utc": "timestamp_ntz",
    "event_date": "date",
}
QUALITY_STATUS_COLUMNS = {
    "quality_warnings": "array<string>",
    "quality_status": "string",
}
VALIDATION_COLUMNS = {"quality_errors": "array<string>"} | QUALITY_STATUS_COLUMNS
QUARANTINE_AUDIT_COLUMNS = {"quarantined_timestamp_utc": "timestamp_ntz"}
UPDATE_AUDIT_COLUMNS = {"updated_timestamp_utc": "timestamp_ntz"}
REGION_HOUR_COLUMNS = {
    "region": "string",
    "event_hour_utc": "timestamp_ntz",
    "event_date": "date",
}
GOLD_MEASURE_COLUMNS = {
    "total_data_volume_mb": "double",
    "average_signal_strength": "double",
    "record_count": "bigint",
    "distinct_tower_count": "bigint",
}
BASELINE_COLUMNS = {
    "baseline_count": "bigint",
    "volume_median": "double",
    "volume_mad": "double",
    "signal_median": "double",
    "signal_mad": "double",
    "records_median": "bigint",
    "records_mad": "bigint",
    "towers_median": "bigint",
    "towers_mad": "bigint",
}
ANOMALY_SCORE_COLUMNS = {
    "volume_robust_z": "double",
    "signal_robust_z": "double",
    "records_robust_z": "double",
    "towers_robust_z": "double",
}

BY_RUN = ("ingestion_date", "run_id")
BY_INGESTION_DATE = ("ingestion_date",)
BY_DATE = ("event_date",)
BY_LOG_DATE = ("log_date",)

# Files are sorted by time, so rebuilding a few dates can skip most historical data pages.
BRONZE = Table(
    "bronze",
    PARSED_LINE_COLUMNS | LINEAGE_COLUMNS | {"file_name_valid": "boolean"},
    BY_RUN,
    ("epoch_seconds", "region", "tower_id"),
    clustered_by=("epoch_seconds",),
)
BRONZE_INDEX = Table(
    "bronze-index",
    {
        "run_id": "string",
        "event_date": "date",
        "row_count": "bigint",
        "busiest_sender_rows": "bigint",
        "timezone": "string",
    },
    ("timezone",),
)
ROLLED_BACK = Table(
    "rolled-back", {"rolled_back_at": "timestamp_ntz", "run_id": "string"}, ("run_id",)
)
QUARANTINE = Table(
    "quarantine",
    BRONZE.columns | EVENT_TIME_COLUMNS | VALIDATION_COLUMNS | QUARANTINE_AUDIT_COLUMNS,
    BY_RUN,
    BRONZE.order_by,
)
SILVER = Table(
    "silver",
    READING_COLUMNS | LINEAGE_COLUMNS | EVENT_TIME_COLUMNS | QUALITY_STATUS_COLUMNS,
    BY_DATE,
    ("event_timestamp_utc", "region", "tower_id"),
)
GOLD_HOURLY = Table(
    "gold-hourly",
    REGION_HOUR_COLUMNS | GOLD_MEASURE_COLUMNS | UPDATE_AUDIT_COLUMNS,
    BY_DATE,
    ("event_hour_utc", "region"),
)
GOLD_DAILY = Table(
    "gold-daily",
    {"region": "string", "event_date": "date"}
    | GOLD_MEASURE_COLUMNS
    | UPDATE_AUDIT_COLUMNS,
    BY_DATE,
    ("event_date", "region"),
)
ANOMALIES = Table(
    "anomalies",
    REGION_HOUR_COLUMNS
    | {"hour_of_day_utc": "int"}
    | GOLD_MEASURE_COLUMNS
    | BASELINE_COLUMNS
    | ANOMALY_SCORE_COLUMNS
    | {"anomaly_reasons": "array<string>", "anomaly_status": "string"}
    | UPDATE_AUDIT_COLUMNS,
    BY_DATE,
    GOLD_HOURLY.order_by,
)

RUN_LOG = Table(
    "run-log",
    {
        "feed_id": "bigint",
        "run_id": "string",
        "stage": "string",
        "status": "string",
        "started_timestamp_utc": "timestamp_ntz",
        "completed_timestamp_utc": "timestamp_ntz",
        "details_json": "string",
        "error_type": "string",
        "error_message": "string",
        "log_date": "date",
    },
    BY_LOG_DATE,
    ("started_timestamp_utc", "stage"),
)
QUALITY_LOG = Table(
    "quality-log",
    {
        "feed_id": "bigint",
        "run_id": "string",
        "stage": "string",
        "check_name": "string",
        "status": "string",
        "severity": "string",
        "observed_value": "string",
        "expected_value": "string",
        "handling": "string",
        "check_timestamp_utc": "timestamp_ntz",
        "log_date": "date",
    },
    BY_LOG_DATE,
    ("check_timestamp_utc", "stage", "check_name"),
)
MANIFEST = Table(
    "manifest",
    {
        "feed_id": "bigint",
        "source_path": "string",
        "source_sha256": "string",
        "processing_date": "date",
        "run_id": "string",
        "status": "string",
        "event_timestamp_utc": "timestamp_ntz",
        "details_json": "string",
        "log_date": "date",
    },
    BY_LOG_DATE,
    ("event_timestamp_utc", "processing_date", "run_id"),
)

# The timestamp column from which each log table's ``log_date`` is derived.
LOG_TIMESTAMP_COLUMNS = {
    RUN_LOG: "completed_timestamp_utc",
    QUALITY_LOG: "check_timestamp_utc",
    MANIFEST: "event_timestamp_utc",
}

DATASETS = {
    table.name: table
    for table in (
        BRONZE,
        QUARANTINE,
        SILVER,
        GOLD_HOURLY,
        GOLD_DAILY,
        ANOMALIES,
        *LOG_TIMESTAMP_COLUMNS,
    )
}
