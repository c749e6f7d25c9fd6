"""Test that each query expressible in SQL returns the same rows as its reference SQL."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import get_archive_path, assert_same_rows, run_duckdb_query, values
from towerlake.queries import (
    landing_sql,
    loads_sql,
    monitoring_sql,
    operations_sql,
    publishing,
    publishing_sql,
    quality_sql,
    streams_sql,
)
from towerlake.queries.catalogue import QUERIES

_SQL_MODULES = (
    landing_sql,
    loads_sql,
    monitoring_sql,
    operations_sql,
    publishing_sql,
    quality_sql,
)

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
} | {
    "alert_events": operations_sql.FAILURE_HEADLINES,
    "bronze_compaction": publishing_sql.BRONZE_PARTITION_CONTENTS,
    "bronze_ingest": loads_sql.DELIVERED_ROWS,
    "missing_file_alerts": landing_sql.MISSING_FILE_HEADLINES,
    "recovery_alerts": operations_sql.RECOVERY_HEADLINES,
    "stream_anomaly_alerts": streams_sql.ANOMALY_ALERTS,
    "stream_bronze_ingest": streams_sql.LANDED_ROWS,
    "stream_gold_hourly": streams_sql.HOURLY_GOLD,
    "stream_incident_state": streams_sql.INCIDENT_STATES,
    "stream_row_validation": streams_sql.ROUTED_ROW_COUNTS,
    "stream_silver_upsert": publishing_sql.SILVER_REBUILD,
    "stream_tower_silences": streams_sql.TOWER_SILENCES,
}

# File metadata and serialised payload columns, which SQL can't derive from the tables.
NON_SQL_COLUMNS = ("source_file", "files_before", "files_after", "payload_json")

MAIN_JOBS = (
    "daily_load",
    "row_rules",
    "run_quality_gate",
    "silver_publish",
    "gold_rebuild",
    "gold_daily_local_time",
    "reconcile_hourly",
    "reconcile_daily",
    "monitoring_checks",
    "hourly_anomaly_scores",
    "bronze_to_anomalies",
    "sources_to_process",
    "recovery_notices",
    "run_health",
    "mended_file_retry",
)
CASES = [
    *((name, "awkward") for name in STATEMENTS),
    *((name, "sf0.01") for name in MAIN_JOBS),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_archive):
    """Run the selected cases concurrently, since each one leaves most cores idle."""

    def run_case(name, dataset):
        archive_path = (
            awkward_archive if dataset == "awkward" else get_archive_path(dataset)
        )
        result_df = QUERIES[name](spark, archive_path).drop(*NON_SQL_COLUMNS)
        return result_df.toArrow(), run_duckdb_query(archive_path, STATEMENTS[name])

    tests = [test for test in request.session.items if "outcomes" in test.fixturenames]
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(outcomes, name, tables):
    actual, expected = outcomes[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("name", "status"),
    [
        ("alert_events", "FAILED"),
        ("recovery_alerts", "RECOVERED"),
        ("missing_file_alerts", "MISSING"),
    ],
)
def test_outbox_contains_one_json_line_per_alert(
    spark, awkward_archive, tmp_path, name, status
):
    alerts_df = QUERIES[name](
        spark, awkward_archive, str(tmp_path / "outbox"), "runbook.md"
    )
    outbox_bytes = b"".join(
        part.read_bytes() for part in tmp_path.glob("outbox/part-*")
    )
    payloads = [json.loads(line) for line in outbox_bytes.splitlines()]
    decoded = sorted((payload["text"], payload["message"]) for payload in payloads)
    assert decoded == values(alerts_df, "alert_text", "message")
    for payload in payloads:
        assert (payload["status"], payload["runbook_url"]) == (status, "runbook.md")
        assert len(payload) == 10


def test_preview_logs_missing_dataset(spark, tmp_path, caplog):
    assert publishing.dataset_preview(spark, str(tmp_path), "gold-daily").isEmpty()
    assert "no gold-daily dataset yet" in caplog.text


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
