"""Tests that larger inputs increase the task count rather than the task size."""

from __future__ import annotations

import sys

import pytest

from towerlake.queries.catalogue import QUERIES
from towerlake.runtime import SPLIT_BYTES, get_session_for_input_size
from towerlake.sources.filesystem import FileSystem

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SIZED_QUERIES = [
    "mended_file_retry",
    "quarantine_publish",
    "daily_load",
    "failed_run_rollback",
    "load_restart",
    "silver_merge_changes",
    "silver_publish",
    "silver_rebuild",
    "stale_anomaly_scores",
    "concurrent_publish",
    "delivery_backfill",
    "quarantine_replay",
    "stream_provisional_hours",
    "staged_load",
    "gold_daily_publish",
    "gold_rebuild",
    "gold_as_of",
    "gold_daily_local_time",
    "bronze_to_anomalies",
    "gold_hourly_publish",
    "notice_outbox",
    "rule_counts",
    "worst_towers",
    "in_run_duplicates",
    "run_quality_gate",
    "delivery_outcomes",
    "bronze_ingest",
    "stream_silver_upsert",
    "stream_gold_hourly",
]


class FirstReadInterrupt(Exception):
    """Raised to abort a query at its first table read and capture its Spark session."""


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_large_archive_uses_small_input_and_shuffle_partitions(
    spark, tmp_path, monkeypatch, name
):
    def interrupt_read(session, *_):
        raise FirstReadInterrupt(session)

    monkeypatch.setattr(FileSystem, "total_size", lambda *_: 2**30)
    monkeypatch.setattr(
        sys.modules[QUERIES[name].__module__], "read_table", interrupt_read
    )
    caller_session = spark.newSession()
    with pytest.raises(FirstReadInterrupt) as exc_info:
        QUERIES[name](caller_session, str(tmp_path))
    conf = exc_info.value.args[0].conf
    assert conf.get(MAX_PARTITION_BYTES_CONF) == str(SPLIT_BYTES)
    assert int(conf.get(INITIAL_PARTITIONS_CONF)) >= 256
    assert (
        not {MAX_PARTITION_BYTES_CONF, INITIAL_PARTITIONS_CONF}
        & caller_session.conf.getAll.keys()
    )


def test_sizing_reuses_session_for_small_input_and_respects_explicit_config(spark):
    assert get_session_for_input_size(spark, SPLIT_BYTES) is spark
    custom_session = spark.newSession()
    custom_session.conf.set(MAX_PARTITION_BYTES_CONF, "1m")
    custom_session.conf.set("spark.sql.shuffle.partitions", 5_000)
    conf = get_session_for_input_size(custom_session, 2**30).conf
    assert (conf.get(MAX_PARTITION_BYTES_CONF), conf.get(INITIAL_PARTITIONS_CONF)) == (
        "1m",
        "5000",
    )


def test_total_size_sums_file_sizes(spark, tmp_path):
    (tmp_path / "a").write_bytes(bytes(3))
    (tmp_path / "b").write_bytes(bytes(4))
    fs = FileSystem(spark, str(tmp_path))
    assert [fs.total_size(str(tmp_path / name)) for name in ("", "a", "c")] == [7, 3, 0]
