"""Write all ingested rows to Bronze, and read back the history that a rebuild needs.

Bronze is partitioned by run, but rebuilds work by event date. Each run's row counts per date are
therefore indexed at write time. Rebuilds use the index to prune runs and to repartition their rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.feeds import Feed, tower_feed
from towerlake.functions.times import utc_now
from towerlake.layers import BRONZE, BRONZE_INDEX, ROLLED_BACK
from towerlake.operators.dates import event_date_in, filter_bronze_by_dates
from towerlake.operators.versions import DateDistribution, compute_date_statistics
from towerlake.runtime import materialise_summary, create_local_dataframe
from towerlake.settings import FeedPolicy
from towerlake.sources.deliveries import SourceFile, read_bronze
from towerlake.sources.store import TableStore


def _update_run_index(store: TableStore, statistics: DataFrame, feed: Feed) -> None:
    """Add statistics to the append-only index, which retains dates from earlier run attempts."""
    entries = statistics.withColumn("timezone", F.lit(feed.timezone))
    store.append(BRONZE_INDEX, entries.coalesce(1), rebalance=False)


def index_runs(store: TableStore, rows: DataFrame, feed: Feed) -> DateDistribution:
    """Index rows written to Bronze outside a regular load, and return their date distribution."""
    statistics = materialise_summary(compute_date_statistics(rows, feed))
    _update_run_index(store, statistics, feed)
    return DateDistribution.of(statistics.collect())


def publish_bronze(
    store: TableStore, sources: Sequence[SourceFile], policy: FeedPolicy = FeedPolicy()
) -> int:
    """Load files into Bronze and return the number of rows written.

    Each file overwrites its run's existing rows across all dates; an empty file overwrites
    nothing. Input splits are written directly as Parquet files, without a shuffle.
    """
    feed = tower_feed(policy)
    run_ids = [source.run_id for source in sources]
    rows = read_bronze(store.spark, sources, policy)
    row_count = F.count("*").alias("rows")
    write_result = store.replace(
        BRONZE, rows, rebalance=False, totals=[row_count], whole="run_id"
    )
    if write_result.totals["rows"]:
        _update_run_index(
            store,
            compute_date_statistics(store.read(BRONZE, run_id=run_ids), feed),
            feed,
        )
        store.clear(ROLLED_BACK, run_id=run_ids)
    return write_result.totals["rows"]


def roll_back_runs(store: TableStore, run_ids: Collection[str]) -> None:
    """Exclude runs from future rebuilds until they are reloaded. Their rows remain in Bronze."""
    markers = ({"run_id": run_id, "rolled_back_at": utc_now()} for run_id in run_ids)
    store.append(
        ROLLED_BACK,
        create_local_dataframe(store.spark, markers, ROLLED_BACK.columns),
        rebalance=False,
    )


def get_run_distribution(
    store: TableStore, run_id: str, feed: Feed
) -> DateDistribution:
    """Return a run's date distribution across all attempts, scanning its rows only if unindexed."""
    index = store.read(BRONZE_INDEX, timezone=[feed.timezone])
    return DateDistribution.of(
        index.filter(F.col("run_id") == run_id).collect()
        or compute_date_statistics(store.read(BRONZE, run_id=[run_id]), feed).collect()
    )


def read_history(
    store: TableStore, feed: Feed, dates: Collection[date] | None = None
) -> tuple[DataFrame, DateDistribution]:
    """Return Bronze rows and their distribution for some or all dates, minus rolled-back runs."""
    active_runs = store.partitions(BRONZE, "run_id") - store.partitions(
        ROLLED_BACK, "run_id"
    )
    date_filter = (
        F.lit(True) if dates is None else event_date_in(dates) | F.isnull("event_date")
    )
    entries = (
        store.read(BRONZE_INDEX, timezone=[feed.timezone]).filter(date_filter).collect()
    )
    if unindexed_runs := active_runs - {entry.run_id for entry in entries}:
        statistics = compute_date_statistics(
            store.read(BRONZE, run_id=unindexed_runs), feed
        )
        entries += statistics.filter(date_filter).collect()
    entries = [
        entry for entry in entries if entry.event_date and entry.run_id in active_runs
    ]
    history = store.read(BRONZE, run_id={entry.run_id for entry in entries})
    return (
        history if dates is None else filter_bronze_by_dates(history, dates, feed)
    ), DateDistribution.of(entries)
