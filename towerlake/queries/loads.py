"""Load archived deliveries as daily files: one at a time, stage by stage, or as a backlog.

Each query runs one load scenario against a scratch store, using the same jobs as the CLI.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions.times import timestamp_literal
from towerlake.layers import (
    ANOMALIES,
    BRONZE,
    GOLD_DAILY,
    GOLD_HOURLY,
    GOLD_MEASURE_COLUMNS,
    PARSED_LINE_COLUMNS,
    RUN_LOG,
    SILVER,
)
from towerlake.operators.anomalies import find_changed_baselines
from towerlake.operators.dates import event_date_in
from towerlake.operators.health import STAGES
from towerlake.operators.landing import filter_conforming_deliveries
from towerlake.plans.backlog import (
    LoadResult,
    try_load,
    get_last_run_by_date,
    load_backlog,
    prepare_loads,
)
from towerlake.plans.bronze import publish_bronze, roll_back_runs
from towerlake.plans.corrections import rescore_dependent_dates
from towerlake.plans.errors import reporting_refusals
from towerlake.plans.landing import check_arrivals
from towerlake.plans.load import DailyLoad, new_run_id
from towerlake.plans.outbox import write_payloads
from towerlake.plans.publish import (
    bootstrap_from_history,
    publish_quarantine,
    publish_scores,
)
from towerlake.runtime import (
    create_local_dataframe,
    materialise,
    run_concurrently,
    new_work_folder,
)
from towerlake.settings import FeedPolicy, LoadSettings
from towerlake.sources.archive import read_table, size_tasks_for
from towerlake.sources.deliveries import Delivery
from towerlake.sources.store import TableStore
from towerlake.sources.unpack import unpack_deliveries

# When loading a queue, an already published NaN volume must not fail reconciliation for every later
# run on that date. Otherwise, each duplicate delivery would be reloaded instead of skipped.
QUEUE_POLICY = FeedPolicy(reconcile_non_finite=True)


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def _get_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest delivery that meets the landing contract."""
    return (
        filter_conforming_deliveries(_read_deliveries(spark, data_dir))
        .orderBy("arrived_at", "delivery_id")
        .limit(1)
    )


def _restore_deliveries(
    deliveries: DataFrame, data_dir: str, lines_table: str = "delivery_lines"
) -> dict[int, Delivery]:
    spark = deliveries.sparkSession
    folder = new_work_folder(spark, "landing")
    return unpack_deliveries(
        deliveries, read_table(spark, data_dir, lines_table), folder
    )


def _prepare_store_and_queue(
    deliveries: DataFrame, data_dir: str, lines_table: str = "delivery_lines"
) -> tuple[TableStore, list[Delivery]]:
    """Bootstrap a store from archived Bronze history and return it with the pending deliveries."""
    store = TableStore.scratch(deliveries.sparkSession)
    deliveries_by_id, _ = run_concurrently(
        store.spark,
        lambda: _restore_deliveries(deliveries, data_dir, lines_table),
        lambda: bootstrap_from_history(
            store, read_table(store.spark, data_dir, "bronze_readings")
        ),
    )
    return store, list(deliveries_by_id.values())


def _configure_load(
    store: TableStore, delivery: Delivery, **overrides: str | datetime
) -> DailyLoad:
    """Configure a load from a settings file with per-run overrides, as a scheduler would."""
    path = f"{new_work_folder(store.spark, 'settings')}/load.json"
    store.files.create_text(path, json.dumps({"output_root": store.root}))
    settings = LoadSettings.from_file(
        store.files.qualify(path),
        input_path=posixpath.dirname(delivery.path),
        processing_date=delivery.processing_date,
    )
    run_kwargs = {
        "run_id": delivery.run_id,
        "processed_at": delivery.processed_at,
    } | overrides
    return DailyLoad.from_settings(store.spark, settings, **run_kwargs)


def _read_daily_gold(store: TableStore) -> DataFrame:
    return store.read(GOLD_DAILY).select("region", "event_date", *GOLD_MEASURE_COLUMNS)


def _with_last_run_id(rows: DataFrame, results: Sequence[LoadResult]) -> DataFrame:
    last_runs = create_local_dataframe(
        rows.sparkSession,
        (
            {"event_date": day, "last_run_id": run_id}
            for day, run_id in get_last_run_by_date(results).items()
        ),
        {"event_date": "date", "last_run_id": "string"},
    )
    return rows.join(last_runs, "event_date", "left").select(
        *rows.columns, "last_run_id"
    )


@size_tasks_for("bronze_readings", "delivery_lines")
def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next daily file end to end and return all hourly Gold, flagging rebuilt dates."""
    store, queue = _prepare_store_and_queue(
        _get_next_delivery(spark, data_dir), data_dir
    )
    rebuilt_dates = get_last_run_by_date(
        [try_load(_configure_load(store, delivery)) for delivery in queue]
    )
    return store.read(GOLD_HOURLY).select(
        "region",
        "event_hour_utc",
        *GOLD_MEASURE_COLUMNS,
        event_date_in(rebuilt_dates).alias("rebuilt"),
    )


@size_tasks_for("bronze_readings", "delivery_lines")
def staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stage separately, then Silver with an unknown run ID, and return the run log."""
    store, queue = _prepare_store_and_queue(
        _get_next_delivery(spark, data_dir), data_dir
    )
    for delivery in queue:
        with reporting_refusals():
            for stage in STAGES:
                _configure_load(store, delivery).run_stage(stage)
    unknown_run_id = new_run_id()
    with reporting_refusals():
        empty_input_settings = LoadSettings(
            new_work_folder(spark, "landing"), store.root, date.today()
        )
        DailyLoad.from_settings(spark, empty_input_settings, unknown_run_id).run_stage(
            "silver"
        )

    stage_position = F.array_position(F.lit(list(STAGES)), F.col("stage"))
    step = F.when(F.col("run_id") == unknown_run_id, len(STAGES) + 1).otherwise(
        stage_position
    )
    details = F.from_json(
        "details_json",
        "rows bigint, published_rows bigint, affected_dates array<string>",
    )
    return store.read(RUN_LOG).select(
        step.cast("int").alias("step"),
        "stage",
        "status",
        F.coalesce(details["published_rows"], details["rows"]).alias("row_count"),
        F.array_join(details["affected_dates"], ",").alias("affected_dates"),
    )


@size_tasks_for("bronze_readings", "delivery_lines")
def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after Silver, retry it a day later, resend the file and return daily Gold."""
    store, queue = _prepare_store_and_queue(
        _get_next_delivery(spark, data_dir), data_dir
    )
    for delivery in queue:
        with reporting_refusals():
            interrupted_load = _configure_load(store, delivery)
            interrupted_load.begin()
            interrupted_load.run_stage("bronze")
            interrupted_load.run_stage("silver")
        next_day = delivery.processed_at + timedelta(days=1)
        for run_id in (delivery.run_id, new_run_id()):
            try_load(
                _configure_load(store, delivery, run_id=run_id, processed_at=next_day)
            )
    return _read_daily_gold(store)


def landing_stage(
    spark: SparkSession,
    data_dir: str,
    outbox: str | None = None,
    runbook_url: str | None = None,
    first_date: date = date(2024, 11, 4),
    as_of: datetime = datetime(2024, 11, 10, 6),
) -> DataFrame:
    """Validate landed files, logging and alerting on any that are rejected or missing."""
    deliveries = _read_deliveries(spark, data_dir).filter(
        F.col("arrived_at") <= timestamp_literal(as_of)
    )
    deliveries_by_id = _restore_deliveries(deliveries, data_dir)
    results = check_arrivals(
        TableStore.scratch(spark), deliveries_by_id, first_date, as_of, runbook_url
    )
    alerts = results.filter("payload_json IS NOT NULL")
    write_payloads(alerts, outbox or new_work_folder(spark, "outbox"))
    return results


@size_tasks_for("delivery_lines")
def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all conforming deliveries into Bronze and return the rows, including corrupt ones."""
    store = TableStore.scratch(spark)
    loads = prepare_loads(
        store,
        list(_restore_deliveries(_read_deliveries(spark, data_dir), data_dir).values()),
    )
    publish_bronze(store, [load.source for load in loads if not load.source.problem])
    lineage_columns = (
        "run_id",
        "file_date",
        "processed_timestamp_utc",
        "ingestion_date",
        "source_file",
    )
    return store.read(BRONZE).select(*PARSED_LINE_COLUMNS, *lineage_columns)


@size_tasks_for("delivery_lines")
def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries through the quality gate into empty Silver and return each outcome."""
    deliveries_by_id = _restore_deliveries(_read_deliveries(spark, data_dir), data_dir)
    results = load_backlog(
        TableStore.scratch(spark), list(deliveries_by_id.values()), stages=STAGES[:2]
    )
    outcomes = (
        {
            "delivery_id": delivery_id,
            "outcome": result.outcome,
            "size_bytes": result.load.source.size_bytes,
            "source_sha256": result.load.source.sha256,
            "original_run_id": result.load.original_run_id,
            "input_rows": result.count("input_rows"),
            "invalid_rows": result.count("invalid_rows"),
        }
        for delivery_id, result in zip(deliveries_by_id, results, strict=True)
    )
    schema = {
        "delivery_id": "bigint",
        "outcome": "string",
        "size_bytes": "bigint",
        "source_sha256": "string",
        "original_run_id": "string",
        "input_rows": "bigint",
        "invalid_rows": "bigint",
    }
    return create_local_dataframe(spark, outcomes, schema)


@size_tasks_for("bronze_readings", "delivery_lines")
def delivery_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all deliveries and return daily Gold with the run that last rebuilt each date."""
    store, queue = _prepare_store_and_queue(_read_deliveries(spark, data_dir), data_dir)
    results = load_backlog(store, queue, QUEUE_POLICY)
    return _with_last_run_id(_read_daily_gold(store), results)


@size_tasks_for("bronze_readings", "redelivery_lines")
def mended_file_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry existing run IDs with corrected files and summarise each layer by region and date."""
    redeliveries = read_table(spark, data_dir, "redeliveries")
    store, queue = _prepare_store_and_queue(redeliveries, data_dir, "redelivery_lines")
    run_concurrently(
        spark,
        lambda: publish_quarantine(store, store.read(BRONZE)),
        lambda: publish_scores(store, store.read(GOLD_HOURLY)),
    )
    results = load_backlog(store, queue, QUEUE_POLICY)
    join_keys = ["region", "event_date"]
    report = _read_daily_gold(store)
    tables_by_count_column = {
        "silver_rows": SILVER,
        "hourly_rows": GOLD_HOURLY,
        "score_rows": ANOMALIES,
    }
    for count_column, table in tables_by_count_column.items():
        counts = (
            store.read(table).groupBy(*join_keys).agg(F.count("*").alias(count_column))
        )
        report = report.join(counts, join_keys, "full")
    report = report.fillna(0, list(tables_by_count_column)).select(
        *join_keys, *tables_by_count_column, *GOLD_MEASURE_COLUMNS
    )
    return _with_last_run_id(report, results)


@size_tasks_for("bronze_readings", "delivery_lines")
def stale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load corrections for past dates, rescore and return the hours whose baseline changed."""
    history = read_table(spark, data_dir, "bronze_readings")
    loaded_dates = history.select(
        F.col("file_date").alias("processing_date")
    ).distinct()
    corrections = _read_deliveries(spark, data_dir).join(
        loaded_dates, "processing_date"
    )
    store, queue = _prepare_store_and_queue(corrections, data_dir)
    publish_scores(store, store.read(GOLD_HOURLY))
    old_scores = materialise(store.read(ANOMALIES), "old-scores")
    rescore_dependent_dates(
        store, get_last_run_by_date(load_backlog(store, queue, QUEUE_POLICY))
    )
    return find_changed_baselines(old_scores, store.read(ANOMALIES))


@size_tasks_for("bronze_readings", "delivery_lines")
def concurrent_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries with two concurrent writers sharing a store lock and return daily Gold.

    Files for adjacent days overlap, so the writers contend for the same dates. Versions are ordered
    by arrival time, duplicate files hash to the same writer, and runs that fail the quality gate
    are rolled back immediately. Gold is therefore independent of lock acquisition order.
    """
    store, queue = _prepare_store_and_queue(_read_deliveries(spark, data_dir), data_dir)
    loads = prepare_loads(store, queue, QUEUE_POLICY)

    def load_shard(shard_id: int) -> None:
        for load in loads:
            if int(load.source.sha256, 16) % 2 == shard_id:
                with store.locked():
                    if try_load(load).outcome == "GATE_FAILED":
                        roll_back_runs(store, [load.source.run_id])

    run_concurrently(spark, partial(load_shard, 0), partial(load_shard, 1))
    return _read_daily_gold(store)
