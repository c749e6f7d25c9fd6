"""Validate, diagnose and load pending files in the landing folders."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions.times import timestamp_literal, utc_now
from towerlake.layers import GOLD_DAILY, GOLD_MEASURE_COLUMNS, MANIFEST
from towerlake.operators import incidents, landing
from towerlake.operators.manifest import decide_load_actions
from towerlake.plans.journal import with_log_date
from towerlake.plans.load import new_run_id
from towerlake.plans.outbox import publish_alerts
from towerlake.plans.side_feeds import FOLDER_GOLD, LandingSweep
from towerlake.sources.archive import read_table
from towerlake.sources.store import TableStore
from towerlake.sources.unpack import create_landing_folder, unpack_files

# Inclusive range of processing dates for which every feed must deliver a file.
EXPECTED_PERIOD = date(2024, 11, 4), date(2024, 11, 13)


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.with_file_metadata(read_table(spark, data_dir, "landing_files"))


def landing_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the landing contract and list its violations."""
    return landing.audit_files(_read_landing_files(spark, data_dir)).select(
        "file_id", "feed_id", "file_date", "size_bytes", "problems", "accepted"
    )


def sources_to_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide by content hash which accepted files still need loading."""
    files = landing.audit_files(_read_landing_files(spark, data_dir)).filter("accepted")
    return decide_load_actions(
        files, read_table(spark, data_dir, "manifest_events")
    ).select("file_id", "feed_id", "source_sha256", "decision", "original_run_id")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show source owners how rejected headers differ from the expected header."""
    return landing.header_drift(_read_landing_files(spark, data_dir))


def file_freshness(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = EXPECTED_PERIOD
) -> DataFrame:
    """Report whether each daily file expected in the period is on time, late or missing."""
    files = _read_landing_files(spark, data_dir)
    return landing.check_freshness(files, files, *period).drop("deadline")


def missing_file_alerts(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    runbook_url: str | None = None,
    period: tuple[date, date] = EXPECTED_PERIOD,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build an alert for each overdue daily file and write the payloads to the outbox.

    Feeds that appear only in the manifest are also checked. ``as_of`` defaults to the current time.
    """
    files = _read_landing_files(spark, data_dir)
    as_of = as_of or utc_now()
    feeds = read_table(spark, data_dir, "manifest_events").unionByName(files, True)
    arrived_files = files.filter(F.col("modified_at") <= timestamp_literal(as_of))
    freshness = landing.check_freshness(arrived_files, feeds, *period)
    return publish_alerts(
        incidents.missing_file_alerts(freshness, as_of, runbook_url), outbox
    )


def corrupt_line_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt lines by cause for each delivery that meets the landing contract."""
    deliveries = landing.filter_conforming_deliveries(
        read_table(spark, data_dir, "deliveries")
    )
    lines = read_table(spark, data_dir, "delivery_lines").join(
        deliveries, "delivery_id", "semi"
    )
    return landing.count_corrupt_lines_by_cause(lines)


def _prepare_sweep(spark: SparkSession, data_dir: str) -> LandingSweep:
    """Restore the landing folders and return a ``LandingSweep`` that targets a scratch store."""
    files = read_table(spark, data_dir, "landing_files")
    root = create_landing_folder(spark)
    unpack_files(files, root)
    return LandingSweep(TableStore.scratch(spark), root, files, new_run_id())


def landing_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load a folder tree of small daily files and return row counts and status per file."""
    count_columns = ("input_rows", "corrupt_rows", "invalid_rows", "warning_rows")
    file_results = _prepare_sweep(spark, data_dir).ingest()
    return file_results.select(
        "file_id", "feed_id", "file_date", *count_columns, "status"
    )


def side_feeds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending side feed files and return the reconciled daily Gold for each feed."""
    sweep = _prepare_sweep(spark, data_dir)
    events = read_table(spark, data_dir, "manifest_events")
    sweep.store.append(MANIFEST, with_log_date(events, MANIFEST))
    sweep.load()
    gold = sweep.store.read(FOLDER_GOLD[GOLD_DAILY])
    return gold.select(
        "feed_id", "region", "event_date", *GOLD_MEASURE_COLUMNS, "last_file_id"
    )
