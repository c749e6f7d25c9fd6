"""Write alerts to a file-based outbox. A relay sends them, so jobs need no network access."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.layers import MANIFEST, QUALITY_LOG, RUN_LOG
from towerlake.operators.notices import build_notices
from towerlake.runtime import to_ddl, materialise, new_work_folder
from towerlake.sources.filesystem import FileSystem, escape_glob
from towerlake.sources.store import TableStore

# Payload fields that uniquely identify an alert.
_ALERT_KEY = (
    "feed_id",
    "run_id",
    "stage",
    "status",
    "event_timestamp_utc",
    "check_name",
)


def read_notices_since(
    store: TableStore, start_date: date, runbook_url: str | None = None
) -> DataFrame:
    """Return the failures, warnings and recoveries logged on or after ``start_date``."""
    log_dfs = (store.read(log_table) for log_table in (RUN_LOG, MANIFEST, QUALITY_LOG))
    return build_notices(*log_dfs, runbook_url).filter(
        F.to_date("raised_at") >= start_date
    )


def write_payloads(alerts_df: DataFrame, outbox_path: str) -> None:
    """Append payloads to the outbox as JSON Lines, skipping alerts that it already contains."""
    spark = alerts_df.sparkSession
    payloads_df = alerts_df.select("payload_json")
    if FileSystem(spark, outbox_path).exists(outbox_path):
        key_schema = to_ddl(dict.fromkeys(_ALERT_KEY, "string"))
        existing_df = spark.read.text(escape_glob(outbox_path)).select(
            F.from_json("value", key_schema).alias("id")
        )
        payloads_df = payloads_df.join(
            existing_df,
            F.from_json("payload_json", key_schema) == existing_df["id"],
            "anti",
        )
    payloads_df.write.mode("append").text(outbox_path)


def publish_alerts(alerts_df: DataFrame, outbox_path: str | None = None) -> DataFrame:
    """Write the payloads, by default to the shared work folder, and return the same alerts."""
    alerts_df = materialise(alerts_df, "alerts")
    write_payloads(
        alerts_df, outbox_path or new_work_folder(alerts_df.sparkSession, "outbox")
    )
    return alerts_df
