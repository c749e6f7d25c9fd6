"""Build, republish, correct and compact the stored layers from archived history."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.feeds import EVENT_FEED, READING_KEY, READING_MEASURES, TOWER_FEED
from towerlake.functions.labels import join_labels
from towerlake.functions.times import timestamp_literal
from towerlake.layers import (
    BRONZE,
    BY_RUN,
    DATASETS,
    GOLD_DAILY,
    GOLD_HOURLY,
    GOLD_MEASURE_COLUMNS,
    LOG_TIMESTAMP_COLUMNS,
    PARSED_LINE_COLUMNS,
    QUARANTINE,
    SILVER,
)
from towerlake.operators.dates import filter_bronze_by_dates
from towerlake.operators.preview import DEFAULT_ROWS, preview_rows
from towerlake.operators.rollups import (
    DAILY_GRAIN,
    EVENT_MEASURES,
    HOURLY_GRAIN,
    roll_up_by_local_day,
    rollup,
)
from towerlake.operators.versions import (
    DateDistribution,
    build_silver,
    compute_date_statistics,
    get_latest_run_id,
)
from towerlake.plans import corrections
from towerlake.plans.bronze import index_runs
from towerlake.plans.compaction import compact, compact_log, get_partition_file_stats
from towerlake.plans.errors import reporting_refusals
from towerlake.plans.journal import with_log_date
from towerlake.plans.load import new_run_id
from towerlake.plans.publish import (
    GOLD_GRAINS,
    publish_gold_tables,
    publish_gold,
    publish_quarantine,
    write_silver,
)
from towerlake.plans.side_feeds import validate_and_quarantine_feed
from towerlake.plans.stages import Run
from towerlake.runtime import (
    materialise_summary,
    create_local_dataframe,
    materialise,
    run_concurrently,
)
from towerlake.settings import SignalRange
from towerlake.sources.archive import (
    ARCHIVE_TABLE_NAMES,
    read_dataset,
    read_table,
    size_tasks_for,
)
from towerlake.sources.store import TableStore, Table

logger = logging.getLogger(__name__)

SILVER_COLUMNS = (
    *READING_KEY,
    "event_date",
    *READING_MEASURES,
    "run_id",
    "quality_status",
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_readings")


def _get_latest_run_id_or_placeholder(history: DataFrame) -> str:
    """Return the latest run ID or, for an empty history, a placeholder that every stage rejects."""
    run_id = get_latest_run_id(history)
    return new_run_id() if run_id is None else run_id


def _create_store_with_silver(
    history: DataFrame, excluded_run_id: str | None = None
) -> TableStore:
    """Create a scratch store with all Bronze history and Silver built without the excluded run."""
    store = TableStore.scratch(history.sparkSession)
    included_history = history.filter(~F.col("run_id").eqNullSafe(excluded_run_id))
    run_concurrently(
        store.spark,
        lambda: store.replace(BRONZE, history, rebalance=False),
        lambda: write_silver(
            store, included_history, index_runs(store, history, TOWER_FEED)
        ),
    )
    return store


def _prepare_unpublished_run(history: DataFrame) -> Run:
    run_id = _get_latest_run_id_or_placeholder(history)
    return Run(_create_store_with_silver(history, run_id), run_id)


@size_tasks_for("bronze_readings")
def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all of Silver, keeping each reading's latest version if that version is valid."""
    store = TableStore.scratch(spark)
    history = _history(spark, data_dir)
    write_silver(
        store,
        history,
        DateDistribution.of(compute_date_statistics(history, TOWER_FEED).collect()),
    )
    return store.read(SILVER).select(*SILVER_COLUMNS)


@size_tasks_for("bronze_readings")
def silver_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver stage for the latest run and return the rows for its affected dates.

    The result is empty if the run fails the quality gate.
    """
    run = _prepare_unpublished_run(_history(spark, data_dir))
    affected_dates = []
    with reporting_refusals():
        affected_dates = run.silver()["affected_dates"]
    return run.store.read(SILVER, event_date=affected_dates).select(*SILVER_COLUMNS)


@size_tasks_for("bronze_readings")
def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest run into Silver and return the inserts, updates and deletes."""
    run = _prepare_unpublished_run(_history(spark, data_dir))
    return corrections.merge_run(run.store, run.run_id)


@size_tasks_for("bronze_readings")
def failed_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back runs that failed the quality gate and return the changed Silver readings."""
    return corrections.roll_back_failed_runs(
        _create_store_with_silver(_history(spark, data_dir))
    )


@size_tasks_for("bronze_readings")
def quarantine_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid rows of every run and return them with all their quality errors."""
    store = TableStore.scratch(spark)
    publish_quarantine(store, _history(spark, data_dir))
    return store.read(QUARANTINE).select(
        "run_id", "ingestion_date", *PARSED_LINE_COLUMNS, join_labels("quality_errors")
    )


@size_tasks_for("bronze_readings")
def quarantine_replay(
    spark: SparkSession, data_dir: str, wider: SignalRange = SignalRange(-150.0, -10.0)
) -> DataFrame:
    """Replay quarantined rows with a wider allowed signal range.

    Return the released rows and whether each is published to Silver.
    """
    store = _create_store_with_silver(_history(spark, data_dir))
    publish_quarantine(store, store.read(BRONZE))
    released = corrections.widen_signal_range(store, wider)
    return released.select(
        "run_id", *READING_KEY, "event_date", *READING_MEASURES, "published"
    )


@size_tasks_for("bronze_readings")
def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild hourly and daily Gold and return their union, labelled by ``grain``."""
    store = TableStore.scratch(spark)
    silver = build_silver(_history(spark, data_dir), TOWER_FEED)
    readings = materialise(
        silver.select(*HOURLY_GRAIN, "tower_id", *READING_MEASURES), "readings"
    )
    publish_gold_tables(store, readings)
    hourly = store.read(GOLD_HOURLY).selectExpr(
        "'hourly' AS grain",
        "region",
        "event_hour_utc AS period_start",
        *GOLD_MEASURE_COLUMNS,
    )
    daily = store.read(GOLD_DAILY).selectExpr(
        "'daily'", "region", "CAST(event_date AS timestamp_ntz)", *GOLD_MEASURE_COLUMNS
    )
    return hourly.union(daily)


def _republish_gold(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Seed Gold without the latest run and Silver with it, then run the Gold stage."""
    store = TableStore.scratch(spark)
    history = _history(spark, data_dir)
    run_id, date_distribution = run_concurrently(
        spark,
        lambda: _get_latest_run_id_or_placeholder(history),
        lambda: index_runs(store, history, TOWER_FEED),
    )
    run = Run(store, run_id)
    other_runs = history.filter(F.col("run_id") != run_id)
    previous_silver = build_silver(
        other_runs, run.feed, is_even=date_distribution.is_even
    )
    run_concurrently(
        spark,
        lambda: publish_gold(store, table, previous_silver),
        lambda: write_silver(
            store,
            filter_bronze_by_dates(history, run.dates(), run.feed),
            date_distribution,
        ),
    )
    affected_dates = run.gold(table)["affected_dates"]
    return store.read(table, event_date=affected_dates).select(
        *GOLD_GRAINS[table], *GOLD_MEASURE_COLUMNS
    )


@size_tasks_for("bronze_readings")
def gold_hourly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the hourly Gold rows for the dates affected by the latest run."""
    return _republish_gold(spark, data_dir, GOLD_HOURLY)


@size_tasks_for("bronze_readings")
def gold_daily_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the daily Gold rows for the dates affected by the latest run."""
    return _republish_gold(spark, data_dir, GOLD_DAILY)


def gold_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived Gold dates that do not match Silver and return the changes per date."""
    store = TableStore.scratch(spark)
    silver = read_table(spark, data_dir, "silver_archive")

    def restore_table(table: Table) -> None:
        store.append(table, read_table(spark, data_dir, ARCHIVE_TABLE_NAMES[table]))

    run_concurrently(spark, *(partial(restore_table, table) for table in GOLD_GRAINS))
    return corrections.repair_gold(store, silver, new_run_id())


@size_tasks_for("bronze_readings")
def gold_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 10, 28, 12)
) -> DataFrame:
    """Compute point-in-time daily Gold from the rows processed at or before ``moment`` (UTC)."""
    bronze = _history(spark, data_dir)
    bronze_snapshot = bronze.filter(
        F.col("processed_timestamp_utc") <= timestamp_literal(moment)
    )
    return rollup(build_silver(bronze_snapshot, TOWER_FEED), DAILY_GRAIN)


@size_tasks_for("bronze_readings")
def gold_daily_local_time(
    spark: SparkSession, data_dir: str, timezone: str = "Europe/Berlin"
) -> DataFrame:
    """Aggregate daily Gold by local date in ``timezone``, handling daylight saving transitions."""
    silver = build_silver(_history(spark, data_dir), TOWER_FEED)
    return roll_up_by_local_day(silver, timezone)


def events_feed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user events, quarantine invalid rows and return daily totals of the valid ones."""
    events = read_table(spark, data_dir, "events")
    valid_events = validate_and_quarantine_feed(
        TableStore.scratch(spark), "events", events, EVENT_FEED, new_run_id()
    )
    return rollup(valid_events, ("event_type", "event_date"), EVENT_MEASURES)


def bronze_compaction(
    spark: SparkSession, data_dir: str, writers: int = 3
) -> DataFrame:
    """Simulate multiple Bronze writers, then compact and return row and file counts per run."""
    store = TableStore.scratch(spark)
    bronze = _history(spark, data_dir)
    num_partitions = max(writers, spark.sparkContext.defaultParallelism)
    repartitioned = bronze.repartition(
        num_partitions, "_metadata.file_name", "_metadata.row_index"
    )
    store.append(BRONZE, repartitioned, rebalance=False)

    def get_file_counts(alias: str) -> DataFrame:
        return get_partition_file_stats(store, BRONZE).select(
            *BY_RUN, F.col("files").alias(alias)
        )

    file_counts_before = materialise_summary(get_file_counts("files_before"))
    compact(store, BRONZE)
    run_stats = (
        store.read(BRONZE)
        .groupBy(*BY_RUN)
        .agg(
            F.count("*").alias("row_count"),
            F.count("corrupt_record").alias("corrupt_rows"),
            F.min("epoch_seconds").alias("first_epoch"),
            F.max("epoch_seconds").alias("last_epoch"),
        )
    )
    return run_stats.join(file_counts_before, list(BY_RUN)).join(
        get_file_counts("files_after"), list(BY_RUN)
    )


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three logs by date without exact duplicates and return counts per log and date."""
    store = TableStore.scratch(spark)

    def compact_archived_log(log_table: Table) -> DataFrame:
        entries = with_log_date(
            read_table(spark, data_dir, ARCHIVE_TABLE_NAMES[log_table]), log_table
        )
        report = compact_log(store, log_table, entries)
        return report.select(
            F.lit(ARCHIVE_TABLE_NAMES[log_table]).alias("log_name"), "*"
        )

    reports = run_concurrently(
        spark,
        *(
            partial(compact_archived_log, log_table)
            for log_table in LOG_TIMESTAMP_COLUMNS
        ),
    )
    return reduce(DataFrame.union, reports)


def dataset_preview(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "silver",
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Return a dataset's first rows in its sort order, along with its total row count.

    A missing dataset is treated as empty.
    """
    table = DATASETS[dataset]
    df = read_dataset(spark, data_dir, table)
    if df is None:
        logger.warning("%s has no %s dataset yet", data_dir, dataset)
        df = create_local_dataframe(spark, [], table.columns)
    other_columns = df.drop(*table.order_by, "event_hour_utc", "event_date").columns
    return preview_rows(
        df.select(*table.order_by, *other_columns), table.order_by, rows
    )
