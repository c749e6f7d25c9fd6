"""Schemas and readers for archived tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from towerlake import layers
from towerlake.runtime import to_ddl, get_session_for_input_size
from towerlake.sources.filesystem import FileSystem
from towerlake.sources.store import Table

Query = Callable[..., DataFrame]


def _without_column(columns: Mapping[str, str], excluded_column: str) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in columns.items()
        if name != excluded_column
    }


ARCHIVE_TABLE_NAMES = {
    layers.BRONZE: "bronze_readings",
    layers.SILVER: "silver_archive",
    layers.GOLD_HOURLY: "hourly_archive",
    layers.GOLD_DAILY: "daily_archive",
    layers.RUN_LOG: "run_log",
    layers.QUALITY_LOG: "quality_log",
    layers.MANIFEST: "manifest_events",
}

SCHEMAS = {
    "bronze_readings": layers.BRONZE.columns,
    "silver_archive": _without_column(layers.READING_COLUMNS, "epoch_seconds")
    | layers.EVENT_TIME_COLUMNS,
    "hourly_archive": layers.GOLD_HOURLY.columns,
    "daily_archive": layers.GOLD_DAILY.columns,
    "run_log": _without_column(layers.RUN_LOG.columns, "log_date"),
    "quality_log": _without_column(layers.QUALITY_LOG.columns, "log_date"),
    "manifest_events": _without_column(layers.MANIFEST.columns, "log_date"),
    "deliveries": {
        "delivery_id": "bigint",
        "file_name": "string",
        "processing_date": "date",
        "run_id": "string",
        "arrived_at": "timestamp_ntz",
        "header_line": "string",
    },
    "delivery_lines": {
        "line_id": "bigint",
        "delivery_id": "bigint",
        "line_text": "string",
    },
    "landing_files": {
        "file_id": "bigint",
        "feed_id": "bigint",
        "source_path": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
    "service_tickets": {
        "ticket_id": "bigint",
        "region": "string",
        "ticket_kind": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "note": "string",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
}
SCHEMAS |= {
    "redeliveries": SCHEMAS["deliveries"],
    "redelivery_lines": SCHEMAS["delivery_lines"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def read_dataset(spark: SparkSession, data_dir: str, table: Table) -> DataFrame | None:
    """Read the archived copy of a stored table, or return None if it does not exist."""
    name = ARCHIVE_TABLE_NAMES.get(table)
    if name and FileSystem(spark, data_dir).exists(table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return None


def size_tasks_for(*tables: str) -> Callable[[Query], Query]:
    """Decorate a query to size tasks for its input tables without modifying the caller's session."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(
            spark: SparkSession, data_dir: str, *args: Any, **kwargs: Any
        ) -> DataFrame:
            filesystem = FileSystem(spark, table_path(data_dir, tables[0]))
            input_bytes = sum(
                filesystem.total_size(table_path(data_dir, name)) for name in tables
            )
            return query(
                get_session_for_input_size(spark, input_bytes),
                data_dir,
                *args,
                **kwargs,
            )

        return wrapper

    return decorator
