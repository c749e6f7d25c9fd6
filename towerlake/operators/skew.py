"""Mitigate data skew so that hot keys don't overload individual tasks.

Most business keys have a row or two, and aggregating those before a shuffle only doubles the work.
Hot keys are therefore detected from a small sample, and only their rows are pre-aggregated.
Sampling only selects between two exact paths: it never drops rows or affects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.runtime import create_local_dataframe

PROBED_SHARE = 0.001
MOST_NAMED_KEYS = 1_000
MOST_BROADCAST_GROUPS = 100_000
MOST_BROADCAST_KEYS = 1_000_000

# A key is hot if it has at least CROWDED_SHARE of all rows and at least CROWDED_ROWS rows.
# A key with OVERCROWDED_ROWS rows or more is always hot, regardless of its share.
CROWDED_SHARE = 0.001
CROWDED_ROWS = 4_000
OVERCROWDED_ROWS = 1_000_000


class _HotKeyFilter(NamedTuple):
    """A predicate for the rows to pre-aggregate, and whether it matches a bounded set of keys."""

    contains: Column
    is_bounded: bool


def is_hot_key(key_rows: float, total_rows: float) -> bool:
    return key_rows >= min(
        max(total_rows * CROWDED_SHARE, CROWDED_ROWS), OVERCROWDED_ROWS
    )


def _detect_hot_keys(rows: DataFrame, key: Sequence[str]) -> _HotKeyFilter | None:
    """Detect hot keys from a sample; if there are too many to list, treat every key as hot."""
    key_hash_sql = f"xxhash64({', '.join(key)})"
    estimated_counts = (
        rows.sample(PROBED_SHARE, seed=0)
        .selectExpr(f"{key_hash_sql} AS fingerprint")
        .rollup("fingerprint")
        .agg(F.expr(f"count(*) / {PROBED_SHARE}D AS size"))
    )
    top_counts = estimated_counts.orderBy(F.desc("size"), "fingerprint").take(
        1 + MOST_NAMED_KEYS
    )
    total_rows = top_counts[0].size if top_counts else 0
    hot_keys = [row for row in top_counts[1:] if is_hot_key(row.size, total_rows)]
    if not hot_keys:
        return None
    if len(hot_keys) == MOST_NAMED_KEYS and hot_keys[-1].size >= OVERCROWDED_ROWS:
        return _HotKeyFilter(F.lit(True), is_bounded=False)
    hash_literals = ", ".join(f"{row.fingerprint}L" for row in hot_keys)
    return _HotKeyFilter(
        F.expr(f"{key_hash_sql} IN ({hash_literals})"), is_bounded=True
    )


def preaggregate_hot_keys(
    rows: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate the rows of hot keys so that a window partitioned by the key isn't skewed."""
    if hot_key_filter := _detect_hot_keys(rows, key):
        return rows.filter(~hot_key_filter.contains).unionByName(
            aggregate(rows.filter(hot_key_filter.contains))
        )
    return rows


def with_key_count(
    rows: DataFrame, key: Sequence[str], is_even: bool = False
) -> DataFrame:
    """Add ``copies``, the number of rows with the same key; nulls count as equal.

    Hot keys get their count from a join instead of a window. If the set of hot keys is bounded,
    the counts are broadcast so that their rows aren't shuffled.
    """
    # A leading hash lets the sort resolve almost every comparison from an eight-byte prefix.
    key_count = F.count("*").over(Window.partitionBy(F.xxhash64(*key), *key))
    hot_key_filter = None if is_even else _detect_hot_keys(rows, key)
    if hot_key_filter is None:
        return rows.withColumn("copies", key_count)
    hot_rows = rows.filter(hot_key_filter.contains)
    hot_counts = hot_rows.groupBy(
        *(F.col(name).alias(f"crowded_{name}") for name in key)
    ).agg(F.count("*").alias("copies"))
    join_condition = F.expr(" AND ".join(f"{name} <=> crowded_{name}" for name in key))
    hot_with_counts = hot_rows.join(
        F.broadcast(hot_counts) if hot_key_filter.is_bounded else hot_counts,
        join_condition,
    )
    regular_with_counts = rows.filter(~hot_key_filter.contains).withColumn(
        "copies", key_count
    )
    return regular_with_counts.union(
        hot_with_counts.select(*regular_with_counts.columns)
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    num_salts: int = 16,
) -> DataFrame:
    """Inner-join one ``lookup`` row per key, salting the join with a hash of ``salt_columns``.

    Use this before aggregating by the same keys. Without the salt, that aggregation would reuse
    the join's partitioning, and adaptive query execution would leave a hot key in one task.

    The replicated lookup is never broadcast: Spark would estimate its size from a single
    compressed copy.
    """
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = rows.withColumn("salt", F.pmod(F.hash(*salt_columns), num_salts))
    return salted.join(replicated_lookup.hint("merge"), [*join_keys, "salt"]).drop(
        "salt"
    )


class KeySet:
    """Fixed-width keys for semi and anti joins. Small sets are broadcast to avoid a shuffle."""

    def __init__(self, keys: DataFrame):
        keys_df = keys.toDF("listed")
        self._keys = (
            F.broadcast(keys_df) if keys_df.count() <= MOST_BROADCAST_KEYS else keys_df
        )

    def having(self, rows: DataFrame, key: Column) -> DataFrame:
        return rows.join(self._keys, key == self._keys["listed"], "left_semi")

    def lacking(self, rows: DataFrame, key: Column) -> DataFrame:
        return rows.join(self._keys, key == self._keys["listed"], "left_anti")


def repartition_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: Mapping[tuple, int],
    salt: Column,
    shared_tasks: int = 1,
) -> DataFrame:
    """Repartition each group over the number of dedicated tasks in ``tasks``, and add ``task``.

    Groups are the output partitions; each unlisted group goes to one of the ``shared_tasks``.
    Rows are assigned by ``salt``, a deterministic hash, so a retried task gets the same rows.
    """
    task_offsets = list(accumulate(tasks.values(), initial=shared_tasks))
    task_ranges = create_local_dataframe(
        rows.sparkSession,
        (
            dict(zip(keys, group, strict=True), first_task=offset, tasks=count)
            for (group, count), offset in zip(tasks.items(), task_offsets)
        ),
        dict(rows.select(*keys).dtypes) | {"first_task": "int", "tasks": "int"},
    )
    if len(tasks) <= MOST_BROADCAST_GROUPS:
        task_ranges = F.broadcast(task_ranges)
    dedicated_task_id = F.col("first_task") + F.pmod(salt, "tasks")
    task_id = F.coalesce(dedicated_task_id, F.pmod(F.hash(*keys), shared_tasks)).cast(
        "int"
    )
    assigned_rows = rows.join(task_ranges, list(keys), "left").select(
        *rows.columns, task_id.alias("task")
    )
    return assigned_rows.repartitionById(task_offsets[-1], "task")
