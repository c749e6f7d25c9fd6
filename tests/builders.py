"""Test data builders. Rows are valid by default; keyword arguments override individual fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from towerlake.runtime import create_local_dataframe
from towerlake.sources import csv_format
from towerlake.sources.archive import SCHEMAS

Record = dict[str, Any]

DAY = date(2024, 11, 4)
MIDNIGHT = datetime(2024, 11, 4)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def timestamp_at(
    days: float = 0, hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    return MIDNIGHT + timedelta(
        days=days, hours=hours, minutes=minutes, seconds=seconds
    )


def epoch(moment: datetime = MIDNIGHT) -> int:
    return (moment - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_table_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the schema of the given archive table."""
    return create_local_dataframe(spark, records, SCHEMAS[table_name])


def bronze(spark: SparkSession, *records: Record) -> DataFrame:
    return make_table_df(spark, "bronze_readings", records)


def reading(run: int = 1, **changes: Any) -> Record:
    """Build a Bronze row for ``DAY``. Higher run numbers have later ingestion times."""
    return {
        "tower_id": 1,
        "region": "North",
        "epoch_seconds": epoch(),
        "signal_strength": -80.0,
        "data_volume_mb": 100.0,
        "source_file": csv_format.file_name(DAY),
        "file_date": DAY,
        "processed_timestamp_utc": timestamp_at(days=run, hours=2),
        "ingestion_date": day(run),
        "job_name": "tower_feed",
        "run_id": f"run-{run}",
        "stage_id": "bronze",
        "file_name_valid": True,
    } | changes


def silver_row(moment: datetime = MIDNIGHT, **changes: Any) -> Record:
    return {
        "tower_id": 1,
        "region": "North",
        "signal_strength": -80.0,
        "data_volume_mb": 100.0,
        "event_timestamp_utc": moment,
        "event_hour_utc": moment.replace(minute=0, second=0, microsecond=0),
        "event_date": moment.date(),
    } | changes


def gold_row(
    event_hour: datetime = MIDNIGHT,
    volume: float = 100.0,
    signal: float = -80.0,
    records: int = 1,
    towers: int = 1,
    region: str = "North",
) -> Record:
    """Build an hourly or daily Gold row. The defaults match the aggregate of ``silver_row()``."""
    return {
        "region": region,
        "event_hour_utc": event_hour,
        "event_date": event_hour.date(),
        "total_data_volume_mb": volume,
        "average_signal_strength": signal,
        "record_count": records,
        "distinct_tower_count": towers,
        "updated_timestamp_utc": event_hour + timedelta(days=1),
    }


def stage_row(status: str, minute: float, **changes: Any) -> Record:
    """Build a run log row for a one-minute attempt that completed at ``minute``."""
    return {
        "feed_id": 1,
        "run_id": "run-1",
        "stage": "silver",
        "status": status,
        "started_timestamp_utc": timestamp_at(minutes=minute - 1),
        "completed_timestamp_utc": timestamp_at(minutes=minute),
    } | changes


def manifest_row(status: str, minute: float, **changes: Any) -> Record:
    return {
        "feed_id": 1,
        "source_path": csv_format.file_name(DAY),
        "source_sha256": "0" * 64,
        "processing_date": DAY,
        "run_id": "run-1",
        "status": status,
        "event_timestamp_utc": timestamp_at(minutes=minute),
    } | changes


def check_row(status: str, minute: float, **changes: Any) -> Record:
    return {
        "feed_id": 1,
        "run_id": "run-1",
        "stage": "silver",
        "check_name": "row_quality_summary",
        "status": status,
        "check_timestamp_utc": timestamp_at(minutes=minute),
    } | changes


def landing_file_row(
    file_id: int, lines: Iterable[str], days: int = 0, **changes: Any
) -> Record:
    """Build a landing file row dated ``days`` after ``DAY``. Files arrive in ``file_id`` order."""
    return {
        "file_id": file_id,
        "feed_id": 1,
        "source_path": f"{file_id}/{csv_format.file_name(day(days))}",
        "modified_at": timestamp_at(1, minutes=file_id),
        "file_text": "\n".join([csv_format.HEADER, *lines]),
    } | changes


def csv_line(
    tower: Any = 1,
    moment: datetime = MIDNIGHT,
    signal: Any = -80,
    volume: Any = 100,
    region: str = "North",
) -> str:
    return f"{tower},{region},{epoch(moment)},{signal},{volume}"


def write_landing_file(
    landing_dir: Path,
    lines: Iterable[str],
    file_date: date = DAY,
    header: str = csv_format.HEADER,
) -> Path:
    """Write a daily CSV file to the landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    path = landing_dir / csv_format.file_name(file_date)
    path.write_bytes("".join(f"{line}\n" for line in (header, *lines)).encode())
    return path
