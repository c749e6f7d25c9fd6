"""Mergeable, bounded-size sketches for distinct tower counts, percentiles and medians."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.operators.skew import join_salted
from towerlake.runtime import materialise
from towerlake.settings import DetectorConfig

# Theta sketches are exact up to 2**14 towers and within about 0.8% beyond.
_SKETCH_SIZE_BITS = 14

# Twice the accuracy needed for a 1/10000 relative rank error, as headroom for merging sketches.
_RANK_ACCURACY = 20_000


def build_tower_sketches(readings: DataFrame) -> DataFrame:
    """Build a theta sketch of distinct towers per region and date, including invalid readings.

    A theta sketch depends only on the set of towers, so duplicates and row order don't affect it.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("region", "tower_id"), _SKETCH_SIZE_BITS)
    return (
        readings.filter("tower_id > 0 AND region <> '' AND event_date IS NOT NULL")
        .select("region", "event_date", "tower_id")
        .distinct()
        .groupBy("region", "event_date")
        .agg(sketch.alias("towers"))
    )


def estimate_active_towers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct towers per day and per trailing window, by region and overall."""

    def union_sketches(sketch: Column | str) -> Column:
        return F.theta_union_agg(sketch, _SKETCH_SIZE_BITS)

    overall = sketches.groupBy("event_date").agg(
        union_sketches("towers").alias("towers")
    )
    scoped = sketches.selectExpr(
        "'region' AS scope", "region", "event_date", "towers"
    ).union(overall.selectExpr("'all'", "''", "event_date", "towers"))
    daily_estimate = F.when(F.col("days_later") == 0, F.theta_sketch_estimate("towers"))
    return (
        scoped.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(
            "scope",
            "region",
            F.date_add("event_date", "days_later").alias("event_date"),
        )
        .agg(
            F.max(daily_estimate).alias("towers_day"),
            F.theta_sketch_estimate(union_sketches("towers")).alias(
                f"towers_{window_days}d"
            ),
        )
        .filter("towers_day IS NOT NULL")
    )


def approximate_percentiles(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return named percentile aggregates that share one sketch, with NaN sorting last.

    NaN would corrupt the sketch's ordering, so it is replaced with infinity and restored by rank.
    """
    percentiles = F.percentile_approx(
        F.nanvl(value, F.lit(math.inf)), list(quantiles.values()), _RANK_ACCURACY
    )
    non_nan_count = F.count_if(~F.isnan(value))
    has_infinity = F.bool_or(value == math.inf)
    results = []
    for index, (name, quantile) in enumerate(quantiles.items()):
        in_nan_range = ~has_infinity | (F.count(value) * quantile > non_nan_count)
        is_nan = (percentiles[index] == math.inf) & in_nan_range
        results.append(
            F.when(is_nan, math.nan).otherwise(percentiles[index]).alias(name)
        )
    return results


def estimate_reading_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate daily signal and volume percentiles per region."""
    signal_quantiles = {"signal_p05": 0.05, "signal_p50": 0.5, "signal_p95": 0.95}
    volume_quantiles = {"volume_p50": 0.5, "volume_p95": 0.95}
    return silver.groupBy("region", "event_date").agg(
        F.count("*").alias("record_count"),
        *approximate_percentiles(F.col("signal_strength"), signal_quantiles),
        *approximate_percentiles(F.col("data_volume_mb"), volume_quantiles),
    )


def estimate_reading_baselines(
    silver: DataFrame, detector: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Estimate the median and MAD of readings per region and hour of day over the lookback window.

    The groups are too large to sort, so one pass computes the medians and a second the deviations.
    The medians are materialised in between and joined back to the readings with a shuffle join.
    """
    group_keys = ["region", "hour_of_day_utc"]
    measures = {"volume": F.col("data_volume_mb"), "signal": F.col("signal_strength")}
    last_date = silver.agg(F.max("event_date")).scalar()
    readings = silver.filter(
        F.col("event_date") > F.date_sub(last_date, detector.lookback_days)
    ).withColumn("hour_of_day_utc", F.hour("event_hour_utc"))

    def approximate_median(value: Column, name: str) -> Column:
        return approximate_percentiles(value, {name: 0.5})[0]

    medians = readings.groupBy(*group_keys).agg(
        *(
            approximate_median(value, f"{name}_median")
            for name, value in measures.items()
        )
    )
    baseline_aggs = []
    for name, value in measures.items():
        baseline_aggs.append(F.max(f"{name}_median").alias(f"{name}_median"))
        baseline_aggs.append(
            approximate_median(F.abs(value - F.col(f"{name}_median")), f"{name}_mad")
        )
    return (
        join_salted(
            readings,
            materialise(medians, "medians"),
            group_keys,
            ["tower_id", "event_date"],
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("baseline_count"), *baseline_aggs)
    )
