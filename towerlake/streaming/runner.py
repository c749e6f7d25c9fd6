"""Apply each micro-batch to the store exactly once, and replay archived tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerlake.operators.dates import collect_distinct_dates
from towerlake.runtime import clone_session_with_defaults
from towerlake.sources.store import TableStore, Table

REPLAY_WAVES = 3

StreamJob = Callable[[DataFrame, TableStore], StreamingQuery]


def define_batch_table(
    name: str, columns: Mapping[str, str], *partition_by: str
) -> Table:
    """Define a streaming output table partitioned by ``partition_by`` and then ``batch_id``."""
    partition_columns = (*partition_by, "batch_id")
    return Table(
        name,
        {**columns, "batch_id": "bigint"},
        partition_columns,
        order_by=partition_columns,
    )


@dataclass(frozen=True)
class MicroBatch:
    store: TableStore
    rows: DataFrame
    id: int

    def write(self, table: Table, df: DataFrame, *, rebalance: bool = True) -> None:
        """Write to a ``define_batch_table`` table, overwriting earlier attempts of this batch."""
        batch_df = df.withColumn("batch_id", F.lit(self.id))
        self.store.replace(table, batch_df, rebalance=rebalance, batch_id=[self.id])


def start(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    The query triggers every ``interval`` (e.g. "1 minute"); without one, it processes the available
    input and stops. Spark replays the last batch after a crash, so ``process_batch`` must be
    idempotent. The checkpoint is kept in the store because it tracks that store's batch IDs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(MicroBatch(store, df, batch_id))
        )
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def split_into_waves(
    df: DataFrame, date_col: Column, max_waves: int = REPLAY_WAVES
) -> Iterator[DataFrame]:
    """Split all rows into consecutive date ranges, oldest first. ``date_col`` must not be null."""
    dates = collect_distinct_dates(df, date_col)
    dates_per_wave = max(math.ceil(len(dates) / max_waves), 1)
    for offset in range(0, len(dates), dates_per_wave):
        wave_dates = dates[offset : offset + dates_per_wave]
        yield df.filter(date_col.between(wave_dates[0], wave_dates[-1]))


def process_wave(
    df: DataFrame, input_path: str, store: TableStore, job: StreamJob
) -> None:
    """Append rows to ``input_path``, then run the job from its checkpoint until it has caught up.

    Adaptive query execution can't coalesce streaming state partitions, so this uses one shuffle
    partition per core unless the session sets the count.
    """
    df.write.mode("append").parquet(input_path)
    num_cores = store.spark.sparkContext.defaultParallelism
    session = clone_session_with_defaults(
        store.spark, {"spark.sql.shuffle.partitions": num_cores}
    )
    job(
        session.readStream.schema(df.schema).parquet(input_path), store
    ).awaitTermination()


def replay_history(
    df: DataFrame, date_col: Column, store: TableStore, job: StreamJob
) -> None:
    """Replay a table's history through a streaming job, restarting it for each date range."""
    for wave_df in split_into_waves(df, date_col):
        process_wave(wave_df, f"{store.root}/_inbox", store, job)
