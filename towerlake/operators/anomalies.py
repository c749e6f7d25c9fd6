"""Anomaly reporting: summaries, episodes, root causes, missing hours and alert thresholds."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.functions.labels import join_labels, first_label, label_text, severity
from towerlake.functions.robust import NORMAL_MAD, with_medians_and_mads
from towerlake.functions.sums import stable_mean, stable_sum
from towerlake.functions.times import hours_interval, unix_minutes
from towerlake.operators.baselines import (
    GOLD_METRICS,
    SIGNAL,
    TOWERS,
    VOLUME,
    Metric,
    filter_anomalies,
    score_hours,
    with_baselines,
    with_seasonal_keys,
)
from towerlake.operators.dates import event_date_in
from towerlake.operators.reconcile import TOLERANCE
from towerlake.settings import DetectorConfig


def score_counts() -> list[Column]:
    """Return aggregate expressions counting evaluated, baseline-eligible and anomalous rows."""
    return [
        F.expr("count(anomaly_status) AS evaluated_rows"),
        F.expr(
            "count_if(anomaly_status IN ('PASS', 'ANOMALY')) AS baseline_eligible_rows"
        ),
        F.expr("count_if(anomaly_status = 'ANOMALY') AS anomaly_rows"),
    ]


def overall_anomaly_status() -> Column:
    """Derive a status from ``score_counts``. Anomalies produce a warning but never fail a run."""
    conditions = {
        "INSUFFICIENT_HISTORY": F.col("baseline_eligible_rows") == 0,
        "WARN": F.col("anomaly_rows") > 0,
    }
    return first_label(conditions, "PASS")


def find_changed_baselines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare old and new scores and return the hours whose baseline changed."""
    join_keys = ["region", "event_hour_utc"]
    versions = {"old": old, "new": new}
    stat_cols = [
        f"{metric.name}_{stat}" for metric in GOLD_METRICS for stat in ("median", "mad")
    ]
    score = F.struct(
        "baseline_count", *stat_cols, join_labels("anomaly_reasons"), "anomaly_status"
    )
    before, after = (
        df.select(*join_keys, score.alias(version)) for version, df in versions.items()
    )
    is_unchanged = " AND ".join(
        f"(old.{name} <=> new.{name} OR abs(old.{name} - new.{name}) <= {TOLERANCE})"
        for name in ("baseline_count", *stat_cols)
    )
    output_cols = (
        "baseline_count",
        "volume_median",
        "signal_median",
        "anomaly_reasons",
        "anomaly_status",
    )
    return (
        before.join(after, join_keys)
        .filter(f"({is_unchanged}) IS NOT TRUE")
        .selectExpr(
            *join_keys,
            *(
                f"{version}.{name} AS {version}_{name}"
                for name in output_cols
                for version in versions
            ),
        )
    )


def _has_anomaly_reason(metric: Metric) -> Column:
    return F.array_contains("anomaly_reasons", metric.reason)


def summarise_daily_scores(scores: DataFrame) -> DataFrame:
    """Aggregate scores by date into total counts, counts per reason and an overall status."""
    is_anomaly = F.col("anomaly_status") == "ANOMALY"
    reason_counts = (
        F.count_if(is_anomaly & _has_anomaly_reason(m)).alias(f"{m.name}_rows")
        for m in GOLD_METRICS
    )
    region_count = F.count_distinct(F.when(is_anomaly, F.col("region"))).alias(
        "regions_affected"
    )
    return (
        scores.groupBy("event_date")
        .agg(*score_counts(), region_count, *reason_counts)
        .withColumns(
            {
                "status": overall_anomaly_status(),
                "severity": severity(overall_anomaly_status()),
            }
        )
    )


def group_anomaly_episodes(scores: DataFrame) -> DataFrame:
    """Group a region's consecutive anomalous hours into episodes, so each incident alerts once."""
    row_number = F.row_number().over(
        Window.partitionBy("region").orderBy("event_hour_utc")
    )
    reason_flags = {
        metric.reason: F.bool_or(_has_anomaly_reason(metric)) for metric in GOLD_METRICS
    }
    return (
        filter_anomalies(scores)
        .withColumn("streak", unix_minutes("event_hour_utc") - 60 * row_number)
        .groupBy("region", "streak")
        .agg(
            F.min("event_hour_utc").alias("first_hour"),
            F.max("event_hour_utc").alias("last_hour"),
            F.count("*").alias("hour_count"),
            label_text(reason_flags).alias("reasons"),
            stable_sum("total_data_volume_mb").alias("actual_volume_mb"),
            stable_sum("volume_median").alias("expected_volume_mb"),
        )
        .drop("streak")
    )


def rank_towers_by_volume_change(
    scores: DataFrame, silver: DataFrame, silver_dates: Collection[date], top_n: int = 3
) -> DataFrame:
    """Return the top towers by absolute day-over-day volume change for each anomalous hour.

    An hour is included only if Silver still contains both its date and the previous date.
    """
    available_days = {day.toordinal() for day in silver_dates}
    comparable_dates = [
        day for day in silver_dates if day.toordinal() - 1 in available_days
    ]
    hour = F.col("event_hour_utc")
    lookup_hours = (
        filter_anomalies(scores)
        .filter(event_date_in(comparable_dates))
        .select(
            "region",
            hour,
            F.explode(F.array(hour, hour - hours_interval(24))).alias("read_hour"),
        )
    )
    is_current = F.col("read_hour") == hour
    volume = F.col("data_volume_mb")
    change = F.round(F.abs(F.col("volume_mb") - F.col("previous_volume_mb")), 3)
    rank_window = Window.partitionBy("region", hour).orderBy(change.desc(), "tower_id")
    output_cols = ("tower_id", "volume_mb", "previous_volume_mb", "silent")
    return (
        silver.withColumnRenamed("event_hour_utc", "read_hour")
        .join(lookup_hours, ["region", "read_hour"])
        .groupBy("region", hour, "tower_id")
        .agg(
            stable_sum(F.when(is_current, volume).otherwise(0.0)).alias("volume_mb"),
            stable_sum(F.when(~is_current, volume).otherwise(0.0)).alias(
                "previous_volume_mb"
            ),
            (~F.bool_or(is_current)).alias("silent"),
        )
        .select(
            "region",
            hour,
            F.row_number().over(rank_window).alias("tower_rank"),
            *output_cols,
        )
        .filter(F.col("tower_rank") <= top_n)
    )


def score_towers(
    silver: DataFrame, detector: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Score hourly volume and signal per tower to detect anomalies that regional totals mask."""
    tower_hours = silver.groupBy(
        "region", "tower_id", "event_hour_utc", "event_date"
    ).agg(
        stable_sum("data_volume_mb").alias("volume_mb"),
        stable_mean("signal_strength").alias("signal_strength"),
    )
    metrics = (
        replace(VOLUME, column="volume_mb"),
        replace(SIGNAL, column="signal_strength"),
    )
    return score_hours(tower_hours, detector, ("tower_id", "region"), metrics)


def find_missing_hours(
    hourly: DataFrame, detector: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Return the missing hours of normally active regions, with their expected values.

    Rows are generated only for gaps, and only up to the lookback limit, which avoids a cross join
    of all regions and hours.
    """
    last_hour = hourly.agg(F.max("event_hour_utc")).scalar()
    series_window = Window.partitionBy("region", "hour_of_day_utc").orderBy("day")
    last_absent_day = F.coalesce(
        F.lead("day").over(series_window) - 1, F.unix_date(F.to_date(last_hour))
    )
    absent_days = F.least(last_absent_day - F.col("day"), F.lit(detector.lookback_days))
    day_offset = F.col("days_later")
    gap_filled = (
        with_seasonal_keys(hourly)
        .withColumn("absent_days", F.greatest(absent_days, F.lit(0)))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), "absent_days")))
        .withColumns(
            {
                "day": F.col("day") + day_offset,
                "event_hour_utc": F.col("event_hour_utc")
                + day_offset * hours_interval(24),
                **{
                    m.column: F.when(day_offset == 0, F.col(m.column))
                    for m in (VOLUME, TOWERS)
                },
            }
        )
    )
    return (
        with_baselines(gap_filled, ["region"], (VOLUME, TOWERS), detector)
        .filter((day_offset > 0) & (F.col("event_hour_utc") <= last_hour))
        .filter(F.col("baseline_count") >= detector.min_history)
        .selectExpr(
            "region",
            "event_hour_utc",
            "baseline_count",
            "volume_median AS expected_volume_mb",
            "towers_median AS expected_towers",
        )
    )


def compute_next_day_limits(
    hourly: DataFrame, detector: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Compute expected values and alert thresholds for the day after the latest published date."""
    baseline_date = hourly.agg(F.date_add(F.max("event_date"), 1)).scalar()
    histories = (
        with_seasonal_keys(hourly)
        .filter(
            F.col("event_date") >= F.date_sub(baseline_date, detector.lookback_days)
        )
        .repartition("region", "hour_of_day_utc")
        .groupBy("region", "hour_of_day_utc")
        .agg(
            F.count("*").alias("baseline_count"),
            (F.count("*") >= detector.min_history).alias("eligible"),
            *(
                F.sort_array(F.collect_list(metric.column)).alias(
                    f"{metric.name}_history"
                )
                for metric in GOLD_METRICS
            ),
        )
    )
    volume_margin = detector.threshold * F.col("volume_mad") / NORMAL_MAD
    signal_margin = detector.threshold * F.col("signal_mad") / NORMAL_MAD
    baselines = with_medians_and_mads(
        histories, [metric.name for metric in GOLD_METRICS]
    )
    return baselines.select(
        *baselines.columns[:2],
        baseline_date.alias("baseline_date"),
        *baselines.columns[2:],
        (F.col("volume_median") - volume_margin).alias("volume_low"),
        (F.col("volume_median") + volume_margin).alias("volume_high"),
        (F.col("signal_median") - signal_margin).alias("signal_low"),
    )
