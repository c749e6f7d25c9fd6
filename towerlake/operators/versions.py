"""Resolve corrections and late-arriving rows to the current version of each business key.

One shuffle and one sort co-locate the versions of a key. A *layout* chooses the partitioning so
that the next step can reuse it: by date for writes, or by sender for rollups.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from towerlake.feeds import Feed
from towerlake.operators.skew import (
    repartition_by_group,
    preaggregate_hot_keys,
    is_hot_key,
)
from towerlake.operators.validation import violates_any, with_quality_status

LOAD_ORDER = ("processed_timestamp_utc", "run_id")

# The minimum avoids small files; the maximum keeps a task's sort from spilling.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 500_000
_SPARSE_DATE_ROWS = 5_000

# A layout partitions rows by key and adds ``slot``: a nearly unique number derived from the key,
# so that the sort rarely has to compare whole rows.
Layout = Callable[[DataFrame, Feed], DataFrame]


def by_key(rows: DataFrame, feed: Feed) -> DataFrame:
    """Hash the full key so that keys distribute evenly, even with a null sender or date."""
    return rows.withColumn("slot", F.xxhash64(*feed.key))


def _with_sender_slot(rows: DataFrame, feed: Feed) -> DataFrame:
    slot = F.expr(
        f"shiftleft(bigint(hash({', '.join(feed.sender)})), 32) ^ {feed.seconds}"
    )
    return rows.withColumn("slot", slot)


def by_sender(rows: DataFrame, feed: Feed) -> DataFrame:
    """Repartition by sender and date so that a rollup can aggregate without another shuffle."""
    return _with_sender_slot(rows, feed).repartition(*feed.sender, "event_date")


def compute_date_statistics(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per run and event date, in total and for the busiest sender.

    Every run also gets a marker entry with a null date and zero counts, to show it was counted.
    """
    return (
        feed.standardise(bronze)
        .groupBy("run_id", "event_date", F.xxhash64(*feed.sender))
        .count()
        .groupingSets([["run_id", "event_date"], ["run_id"]], "run_id", "event_date")
        .agg(
            F.expr("if(grouping_id() = 0, sum(count), 0) AS row_count"),
            F.expr("if(grouping_id() = 0, max(count), 0) AS busiest_sender_rows"),
        )
    )


@dataclass(frozen=True)
class DateDistribution:
    """Row counts per date, and whether all dates are free of sender skew. Affects only the plan."""

    rows_by_date: Mapping[date, int]
    is_even: bool

    @classmethod
    def of(cls, statistics: Iterable[Row]) -> DateDistribution:
        """Build a distribution by summing ``compute_date_statistics`` entries across runs."""
        row_counts = Counter()
        busiest_sender_counts = Counter()
        for entry in statistics:
            busiest_sender_counts[entry.event_date] += entry.busiest_sender_rows
            if entry.event_date:
                row_counts[entry.event_date] += entry.row_count
        return cls(
            row_counts,
            not is_hot_key(
                max(busiest_sender_counts.values(), default=0), row_counts.total()
            ),
        )

    @property
    def dates(self) -> list[date]:
        return sorted(self.rows_by_date)

    def by_date(self, rows: DataFrame, feed: Feed) -> DataFrame:
        """Allocate tasks to dates by row count, so that each task writes one well-sized file.

        Sparse dates, which incorrect clocks can produce by the thousand, share a few tasks.
        """
        counts = self.rows_by_date
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows_per_task = min(
            max(sum(counts.values()) / parallelism, _MIN_ROWS_PER_TASK),
            _MAX_ROWS_PER_TASK,
        )
        sparse_counts = {
            day: count for day, count in counts.items() if count < _SPARSE_DATE_ROWS
        }
        tasks = {
            (day,): math.ceil(counts[day] / rows_per_task)
            for day in sorted(counts - sparse_counts.keys())
        }
        shared_tasks = max(
            math.ceil(sum(sparse_counts.values()) / rows_per_task),
            min(len(sparse_counts), parallelism),
            1,
        )
        sender_hash = F.xxhash64(*feed.sender)
        return repartition_by_group(
            _with_sender_slot(rows, feed),
            ["event_date"],
            tasks,
            sender_hash,
            shared_tasks,
        )


def key_window(feed: Feed, layout_columns: Sequence[str] = ("slot",)) -> WindowSpec:
    """Return a window over each key's versions; a layout must have added ``layout_columns``."""
    return Window.partitionBy(*layout_columns, *feed.key, "event_date")


def standardise_versions(rows: DataFrame, feed: Feed) -> DataFrame:
    """Standardise rows and add ``copies`` (set to 1) and ``sound`` (no error rule is violated)."""
    return feed.standardise(rows).withColumns(
        {"copies": F.lit(1).cast("bigint"), "sound": ~violates_any(feed.errors)}
    )


def merge_run_duplicates(
    versions: DataFrame, feed: Feed, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge duplicates of a key within a run, keeping the run's latest processing time.

    The other columns matter only if the key has no duplicates, so any aggregate works for them.
    """
    group_keys = [*feed.key, "run_id", *extra_keys]
    value_columns = [
        name for name in versions.columns if name not in {*group_keys, "copies"}
    ]
    return versions.groupBy(*group_keys).agg(
        F.expr("sum(copies) AS copies"),
        *(F.expr(f"max({name}) AS {name}") for name in value_columns),
    )


def with_version_flags(
    versions: DataFrame,
    feed: Feed,
    layout: Layout = by_key,
    keep_apart: Sequence[str] = (),
    is_even: bool = False,
) -> DataFrame:
    """Flag each version relative to the other versions of its key.

    Adds ``is_repeated`` (duplicated within its run), ``is_valid`` (``sound`` and not duplicated),
    ``is_latest`` (from the key's latest run) and ``has_rivals`` (the key has other rows).

    A layout may put all rows for a sender and date into one task. If that pair is a hot key, its
    duplicates are merged, unless they differ in a ``keep_apart`` column. Set ``is_even`` to skip
    the hot key detection pass when the data is known not to be skewed.
    """
    sender_date_key = (*feed.sender, "event_date")
    if not is_even:
        versions = preaggregate_hot_keys(
            versions,
            sender_date_key,
            lambda rows: merge_run_duplicates(rows, feed, keep_apart),
        )
    partitioned = layout(versions, feed)
    run_window = key_window(feed, partitioned.columns[len(versions.columns) :]).orderBy(
        "run_id"
    )
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "previous_run": F.lag("run_id").over(run_window),
        "next_run": F.lead("run_id").over(run_window),
        "latest_load": F.max(F.struct(*LOAD_ORDER)).over(unbounded_window),
    }
    return (
        partitioned.withColumns(window_columns)
        .selectExpr(
            *versions.columns,
            "slot",
            "copies > 1 OR run_id <=> previous_run OR run_id <=> next_run AS is_repeated",
            "run_id = latest_load.run_id AS is_latest",
            "coalesce(previous_run, next_run) IS NOT NULL AS has_rivals",
        )
        .withColumn("is_valid", F.expr("sound AND NOT is_repeated"))
    )


def _get_latest_if_valid(
    versions: DataFrame, feed: Feed, layout: Layout, is_even: bool
) -> DataFrame:
    """Return each key's latest version if it is valid.

    The latest version is selected before filtering, so an invalid correction removes the key
    instead of restoring a stale value. Only rows with a null key column or date can be dropped
    beforehand.
    """
    has_key_and_date = " AND ".join(
        f"{name} IS NOT NULL" for name in (*feed.key, "event_date")
    )
    return (
        with_version_flags(
            versions.filter(has_key_and_date), feed, layout, is_even=is_even
        )
        .filter("is_latest AND is_valid")
        .select(*versions.columns)
        .drop("sound", "copies")
    )


def build_silver(
    bronze: DataFrame, feed: Feed, layout: Layout = by_sender, is_even: bool = False
) -> DataFrame:
    """Build Silver from Bronze history: the current valid reading per key, with its warnings."""
    current = _get_latest_if_valid(
        standardise_versions(bronze, feed), feed, layout, is_even
    )
    # Recomputing these columns is cheaper than carrying them through the shuffle and the sort.
    derived = feed.derive(feed.timezone).items()
    recomputed = {
        name: value for name, value in derived if name not in (*feed.key, "event_date")
    }
    return with_quality_status(current.withColumns(recomputed), (), feed.warnings).drop(
        "quality_errors"
    )


def get_latest_run_id(bronze: DataFrame) -> str | None:
    """Return the id of the most recently processed run, or None if there are no rows."""
    latest = (
        bronze.select(*LOAD_ORDER).distinct().orderBy(*map(F.desc, LOAD_ORDER)).first()
    )
    return latest["run_id"] if latest else None
