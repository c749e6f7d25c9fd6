"""Compact the small files produced by frequent loads and log appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.operators.skew import repartition_by_group
from towerlake.runtime import materialise_summary
from towerlake.sources.store import TableStore, Table

MAX_FILE_BYTES = 512 * 2**20


def get_partition_file_stats(store: TableStore, table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each partition."""
    files_by_partition = store.data_files(table).groupBy(*table.partition_by)
    return files_by_partition.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    store: TableStore, table: Table, largest_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Rewrite the partitions that have more files than their size requires.

    Each output file is written by its own task. Rows are assigned to files by a hash of their
    source file name and row index, which avoids skew regardless of the data.
    """
    keys = table.partition_by
    target_file_count = F.ceil(F.col("bytes") / largest_file_bytes)
    fragmented = (
        get_partition_file_stats(store, table)
        .filter(F.col("files") > target_file_count)
        .select(*keys, target_file_count)
    )
    if tasks := {
        tuple(partition): file_count for *partition, file_count in fragmented.collect()
    }:
        stored = store.read(table, **dict(zip(keys, zip(*tasks), strict=True)))
        rows = stored.withColumn(
            "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        # The read can include partitions that need no compaction; drop them via shared task 0.
        rows_to_rewrite = repartition_by_group(
            rows, keys, tasks, F.col("place")
        ).filter("task > 0")
        store.replace(table, rows_to_rewrite, rebalance=False)


def compact_log(store: TableStore, log_table: Table, entries: DataFrame) -> DataFrame:
    """Rewrite log entries by date without exact duplicates, and return counts for each date.

    Only the dates present in ``entries`` are overwritten.
    """
    counts_before = materialise_summary(
        entries.groupBy("log_date").agg(F.count("*").alias("rows_before"))
    )
    store.replace(log_table, entries.distinct())
    counts_after = (
        store.read(log_table)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("feed_id", "run_id").alias("run_count"),
        )
    )
    return counts_before.join(counts_after, "log_date")
