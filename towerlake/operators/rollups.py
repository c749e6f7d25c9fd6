"""Aggregations by group and period for the hourly and daily Gold tables and related reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.sums import stable_mean, stable_sum
from towerlake.functions.times import HOUR_SECONDS, event_times


@dataclass(frozen=True)
class Measures:
    """A rollup's sum, mean and distinct count measures, each as (source column, output column)."""

    total: tuple[str, str]
    mean: tuple[str, str]
    distinct: tuple[str, str]

    def aggregates(self) -> list[Column]:
        return [
            stable_sum(self.total[0]).alias(self.total[1]),
            stable_mean(self.mean[0]).alias(self.mean[1]),
            F.count("*").alias("record_count"),
            F.count_distinct(self.distinct[0]).alias(self.distinct[1]),
        ]


TOWER_MEASURES = Measures(
    total=("data_volume_mb", "total_data_volume_mb"),
    mean=("signal_strength", "average_signal_strength"),
    distinct=("tower_id", "distinct_tower_count"),
)
EVENT_MEASURES = Measures(
    total=("value", "total_value"),
    mean=("value", "average_value"),
    distinct=("user_id", "distinct_user_count"),
)

HOURLY_GRAIN = ("region", "event_hour_utc", "event_date")
DAILY_GRAIN = ("region", "event_date")


def rollup(
    df: DataFrame,
    grain: Sequence[str],
    measures: Measures = TOWER_MEASURES,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate to one row per group at the given grain.

    The exact distinct count makes Spark aggregate per group and tower first, which also
    distributes a skewed region across all tasks.
    """
    return df.groupBy(*grain).agg(*measures.aggregates(), *extra_aggs)


def roll_up_by_local_day(silver: DataFrame, timezone: str) -> DataFrame:
    """Aggregate by region and local date in ``timezone``, counting the UTC hours that have data.

    A day has fewer than 64 hours, so a bitmask counts them without a second distinct count.
    """
    local_date = event_times("epoch_seconds", timezone)["event_date"]
    hour_bit = F.expr(
        f"shiftleft(1L, int(pmod(floor(epoch_seconds / {HOUR_SECONDS}), 64)))"
    )
    hours_with_data = (
        F.bit_count(F.bit_or(hour_bit)).cast("bigint").alias("hours_with_data")
    )
    silver_with_date = silver.withColumn("local_date", local_date)
    return rollup(
        silver_with_date, ("region", "local_date"), TOWER_MEASURES, hours_with_data
    )


def pivot_daily_volume(daily: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Pivot daily volume to one row per region and one ``d_YYYYMMDD`` column per given date."""
    label = F.concat(
        F.lit("d_"), F.replace(F.col("event_date").cast("string"), F.lit("-"))
    )
    return (
        daily.withColumn("label", label)
        .groupBy("region")
        .pivot("label", [f"d_{day:%Y%m%d}" for day in dates])
        .max("total_data_volume_mb")
    )
