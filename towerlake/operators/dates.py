"""Collect affected event dates and build filters for partition pruning and predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.feeds import Feed
from towerlake.functions.times import DAY_SECONDS, HOUR_SECONDS

_MAX_ZONE_OFFSET_SECONDS = 18 * HOUR_SECONDS
_MAX_PUSHDOWN_RANGES = 64


def collect_distinct_dates(
    df: DataFrame, date_col: str | Column = "event_date"
) -> list[date]:
    """Collect distinct non-null dates in ascending order.

    The result size is bounded by the date range, not the row count.
    """
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def affected_dates(df: DataFrame, feed: Feed) -> list[date]:
    """Collect event dates from all rows, including invalid ones, which can withdraw a key."""
    return collect_distinct_dates(df, feed.event_date)


def event_date_in(dates: Collection[date]) -> Column:
    """Build an ``event_date IN (...)`` predicate that supports partition pruning."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"event_date IN ({literals})" if dates else "false")


def _build_day_ranges(dates: Collection[date]) -> list[tuple[int, int]]:
    """Return inclusive epoch-day ranges covering the dates, split at the largest gaps."""
    days = sorted({(day - date(1970, 1, 1)).days for day in dates})
    gaps = [(before, after) for before, after in pairwise(days) if after > before + 1]
    largest_gaps = nlargest(
        _MAX_PUSHDOWN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted(
        [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def filter_bronze_by_dates(
    bronze: DataFrame, dates: Collection[date], feed: Feed
) -> DataFrame:
    """Filter Bronze to the given event dates using Parquet predicate pushdown.

    The date is derived from the key, so all versions of a key are kept or dropped together. Range
    predicates on the raw timestamp enable page skipping; the date filter keeps the result exact.
    """
    margin = 0 if feed.timezone == "UTC" else _MAX_ZONE_OFFSET_SECONDS
    range_predicate = " OR ".join(
        f"({feed.seconds} >= {first * DAY_SECONDS - margin}"
        f" AND {feed.seconds} < {(last + 1) * DAY_SECONDS + margin})"
        for first, last in _build_day_ranges(dates)
    )
    candidates = bronze.filter(range_predicate or "false").withColumn(
        "event_date", feed.event_date
    )
    return candidates.filter(event_date_in(dates)).select(*bronze.columns)
