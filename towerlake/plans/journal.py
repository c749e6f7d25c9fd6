"""Write a store's three append-only logs: the run log, the quality log and the manifest."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.times import timestamp_literal, utc_now
from towerlake.layers import LOG_TIMESTAMP_COLUMNS, MANIFEST, QUALITY_LOG, RUN_LOG
from towerlake.runtime import create_local_dataframe
from towerlake.sources.deliveries import Delivery, SourceFile
from towerlake.sources.store import TableStore, Table

logger = logging.getLogger(__name__)

Record = dict[str, Any]


def with_log_date(df: DataFrame, log_table: Table) -> DataFrame:
    return df.withColumn("log_date", F.to_date(LOG_TIMESTAMP_COLUMNS[log_table]))


def format_counts(*names: str) -> Column:
    """Format columns as ``{'name': value, ...}`` for a check's observed value."""
    return F.format_string(
        "{" + ", ".join(f"'{name}': %s" for name in names) + "}", *names
    )


def append_checks(
    store: TableStore, checks_df: DataFrame, rebalance: bool = True
) -> None:
    """Append check results for any number of feeds to the quality log."""
    log_df = with_log_date(
        checks_df.withColumn("check_timestamp_utc", timestamp_literal(utc_now())),
        QUALITY_LOG,
    )
    store.append(QUALITY_LOG, log_df, rebalance=rebalance)


def log_checks(store: TableStore, checks_df: DataFrame, feed_id: int) -> None:
    """Append one feed's check results to the quality log as a single file; a run has only a few."""
    append_checks(
        store,
        checks_df.withColumn("feed_id", F.lit(feed_id)).coalesce(1),
        rebalance=False,
    )


def _error_fields(error: Exception) -> Record:
    return {"error_type": type(error).__name__, "error_message": str(error)}


def stage_entry(
    delivery: Delivery, stage: str, started: datetime, result: Record | Exception
) -> Record:
    """Build the run log entry for a finished stage attempt from its result or exception."""
    failed = isinstance(result, Exception)
    details = {"processing_date": delivery.processing_date} if failed else result
    return {
        "run_id": delivery.run_id,
        "stage": stage,
        "status": "FAILED" if failed else "SUCCESS",
        "started_timestamp_utc": started,
        "completed_timestamp_utc": utc_now(),
        "details_json": json.dumps(details, default=str),
        **(_error_fields(result) if failed else {}),
    }


def build_skip_entry(source: SourceFile, original_run_id: str) -> Record:
    details = {
        "reason": "same bytes loaded before",
        "source_sha256": source.sha256,
        "original_run_id": original_run_id,
    }
    return stage_entry(source, "all", utc_now(), details) | {"status": "SKIPPED"}


def manifest_entry(
    source: SourceFile, result: Record | Exception | None = None
) -> Record:
    """Build a file's manifest entry: RUNNING without a result, otherwise SUCCESS or FAILED."""
    if result is None:
        status = "RUNNING"
        details = {"filename": source.name}
    elif isinstance(result, Exception):
        status, details = "FAILED", _error_fields(result)
    else:
        status, details = "SUCCESS", result
    return {
        "source_path": source.path,
        "source_sha256": source.sha256,
        "processing_date": source.processing_date,
        "run_id": source.run_id,
        "status": status,
        "event_timestamp_utc": utc_now(),
        "details_json": json.dumps(details, default=str),
    }


class Journal:
    """Read and write one feed's entries in the run log and the manifest."""

    def __init__(self, store: TableStore, feed_id: int):
        self.store = store
        self.feed_id = feed_id

    def record(self, log_table: Table, entry: Record) -> None:
        entry_df = create_local_dataframe(
            self.store.spark, [{"feed_id": self.feed_id} | entry], log_table.columns
        )
        self.store.append(
            log_table, with_log_date(entry_df, log_table), rebalance=False
        )

    def earlier_load(self, source: SourceFile) -> str | None:
        """Return the id of the latest successful run with the same content hash, or None."""
        same_content = (F.col("feed_id") == self.feed_id) & (
            F.col("source_sha256") == source.sha256
        )
        successful_df = self.store.read(MANIFEST).filter(
            same_content & (F.col("status") == "SUCCESS")
        )
        latest = successful_df.orderBy(
            F.desc("event_timestamp_utc"), F.desc("run_id")
        ).first()
        return latest.run_id if latest else None

    def attempt(
        self, delivery: Delivery, stage: str, stage_fn: Callable[[], Record]
    ) -> Record:
        """Run a stage and record its outcome in the run log."""
        build_entry = partial(stage_entry, delivery, stage, utc_now())
        with self.on_failure(RUN_LOG, build_entry):
            result = stage_fn()
        self.record(RUN_LOG, build_entry(result))
        return result

    @contextmanager
    def on_failure(
        self, log_table: Table, build_entry: Callable[[Exception], Record]
    ) -> Iterator:
        """Record an exception raised in the block and re-raise it, even if the log write fails."""
        try:
            yield
        except Exception as error:
            try:
                self.record(log_table, build_entry(error))
            except Exception:
                logger.exception("Couldn't note a failure in the %s", log_table.name)
            raise
