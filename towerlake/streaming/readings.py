"""Incrementally update the validated layers from a stream of Bronze rows.

There is no watermark, so the state covers the full history. It is stored in a table partitioned by
event date rather than in Spark's state store, and each batch recomputes only the keys or
region-hours it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerlake import layers
from towerlake.feeds import TOWER_FEED, Feed
from towerlake.layers import GOLD_HOURLY, SILVER
from towerlake.operators.rollups import HOURLY_GRAIN, rollup
from towerlake.operators.skew import KeySet
from towerlake.operators.validation import accepted, validate
from towerlake.operators.versions import (
    DateDistribution,
    build_silver,
    compute_date_statistics,
)
from towerlake.plans.publish import build_quarantine_rows, with_update_time
from towerlake.runtime import run_concurrently
from towerlake.sources.store import TableStore, Table
from towerlake.streaming.runner import MicroBatch, define_batch_table, start

_DATED_BRONZE_COLUMNS = layers.BRONZE.columns | layers.EVENT_TIME_COLUMNS

ACCEPTED = define_batch_table(
    "accepted", _DATED_BRONZE_COLUMNS | layers.VALIDATION_COLUMNS
)
REJECTED = define_batch_table("stream-quarantine", layers.QUARANTINE.columns)


def route_rows(
    bronze: DataFrame,
    store: TableStore,
    feed: Feed = TOWER_FEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Route each row to the accepted table or to quarantine, without checking for duplicates."""

    def route_batch(batch: MicroBatch) -> None:
        validated_df = validate(batch.rows, feed, check_duplicates=False)
        run_concurrently(
            store.spark,
            lambda: batch.write(ACCEPTED, accepted(validated_df), rebalance=False),
            lambda: batch.write(REJECTED, build_quarantine_rows(validated_df)),
        )

    return start(bronze, store, "validation", route_batch, interval)


def _merge_batch(
    batch: MicroBatch,
    table: Table,
    key_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    feed: Feed,
) -> None:
    """Recompute the table's rows for each ``key_columns`` value in the batch.

    Invalid and superseded versions are also retained, so that an older row cannot restore a deleted
    key and duplicates are detected across batches. Unchanged rows in an affected date partition are
    copied without a shuffle; partitions missing from the table are built in full.
    ``transform`` must return rows clustered by date, as they are written without another shuffle.
    """
    store = batch.store
    key_hash = F.xxhash64(*key_columns)
    versions_table = define_batch_table(
        f"{table.name}-versions", _DATED_BRONZE_COLUMNS, "event_date"
    )
    batch.write(
        versions_table,
        feed.standardise(batch.rows).filter("event_date IS NOT NULL"),
        rebalance=False,
    )
    batch_dates = store.partitions(versions_table, "event_date", batch_id=[batch.id])
    existing_dates = store.partitions(table, "event_date", event_date=batch_dates)
    incoming_df = store.read(
        versions_table, event_date=existing_dates, batch_id=[batch.id]
    )
    affected_keys = KeySet(incoming_df.select(key_hash))
    history_df = affected_keys.having(
        store.read(versions_table, event_date=existing_dates), key_hash
    )
    recomputed_df = with_update_time(
        transform(
            history_df.union(
                store.read(versions_table, event_date=batch_dates - existing_dates)
            )
        )
    )
    unchanged_df = affected_keys.lacking(
        store.read(table, event_date=existing_dates), key_hash
    )
    merged_df = unchanged_df.union(recomputed_df.select(*table.columns))
    store.replace(table, merged_df, rebalance=False, event_date=batch_dates)


def maintain_silver(
    bronze: DataFrame,
    store: TableStore,
    feed: Feed = TOWER_FEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each batch's inserts, updates and deletes to Silver, handling out-of-order rows."""

    def resolve_versions(history_df: DataFrame) -> DataFrame:
        distribution = DateDistribution.of(
            compute_date_statistics(history_df, feed).collect()
        )
        return build_silver(
            history_df, feed, distribution.by_date, distribution.is_even
        )

    def upsert_batch(batch: MicroBatch) -> None:
        _merge_batch(batch, SILVER, feed.key, resolve_versions, feed)

    return start(bronze, store, "silver", upsert_batch, interval)


def maintain_hourly_gold(
    bronze: DataFrame,
    store: TableStore,
    feed: Feed = TOWER_FEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Update hourly Gold by recomputing affected hours, as distinct counts can't be decremented."""

    def aggregate_hourly(history_df: DataFrame) -> DataFrame:
        return rollup(build_silver(history_df, feed), HOURLY_GRAIN).hint(
            "rebalance", "event_date"
        )

    def upsert_batch(batch: MicroBatch) -> None:
        _merge_batch(batch, GOLD_HOURLY, HOURLY_GRAIN, aggregate_hourly, feed)

    return start(bronze, store, "gold-hourly", upsert_batch, interval)
