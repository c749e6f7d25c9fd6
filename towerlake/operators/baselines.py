"""Seasonal anomaly detection: compare each hour with the same hour of day on previous days.

A *series* is one entity at one hour of day. It has at most one row per day, so its length is
independent of data skew and fleet size. Scoring any number of dates takes a single shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.functions.labels import first_label, label_list
from towerlake.functions.robust import robust_z, with_medians_and_mads
from towerlake.settings import DetectorConfig


@dataclass(frozen=True)
class Metric:
    """A monitored column and its anomaly reason. Only drops are flagged unless ``two_sided``."""

    name: str
    column: str
    reason: str
    two_sided: bool = False

    def strength(self, z: Column) -> Column:
        """Convert a z-score to the value compared against the anomaly threshold."""
        return F.abs(z) if self.two_sided else -F.nanvl(z, F.lit(0.0))


VOLUME = Metric(
    "volume", "total_data_volume_mb", "data_volume_deviation", two_sided=True
)
SIGNAL = Metric("signal", "average_signal_strength", "signal_strength_degradation")
RECORDS = Metric("records", "record_count", "record_count_drop")
TOWERS = Metric("towers", "distinct_tower_count", "active_tower_drop")
GOLD_METRICS = (VOLUME, SIGNAL, RECORDS, TOWERS)


def with_seasonal_keys(hourly: DataFrame) -> DataFrame:
    return hourly.withColumns(
        {"hour_of_day_utc": F.hour("event_hour_utc"), "day": F.unix_date("event_date")}
    )


def expand_dates_with_lookback(
    dates: Collection[date], detector: DetectorConfig
) -> set[date]:
    """Return the given dates plus the lookback dates needed to score them."""
    days = {
        day.toordinal() - lag
        for day in dates
        for lag in range(detector.lookback_days + 1)
    }
    return {date.fromordinal(day) for day in days if day > 0}


def with_baselines(
    seasonal: DataFrame,
    entity_keys: Sequence[str],
    metrics: Sequence[Metric],
    detector: DetectorConfig,
) -> DataFrame:
    """Add ``baseline_count`` and each metric's median and MAD; all are null without history.

    Rows with null metrics receive a baseline but do not contribute to any.
    """
    series_keys = (*entity_keys, "hour_of_day_utc")
    lookback_window = (
        Window.partitionBy(F.xxhash64(*series_keys), *series_keys)
        .orderBy("day")
        .rangeBetween(-detector.lookback_days, -1)
    )
    histories = {
        f"{metric.name}_history": F.sort_array(
            F.collect_list(metric.column).over(lookback_window)
        )
        for metric in metrics
    }
    baseline_count = F.nullif(F.size(next(iter(histories))), F.lit(0)).cast("bigint")
    history_df = seasonal.withColumns(histories).withColumn(
        "baseline_count", baseline_count
    )
    return with_medians_and_mads(history_df, [metric.name for metric in metrics])


def anomaly_reasons(scores: dict[Metric, Column], detector: DetectorConfig) -> Column:
    return label_list(
        {
            metric.reason: metric.strength(z) >= detector.threshold
            for metric, z in scores.items()
        }
    )


def anomaly_status(
    baseline_count: Column, reasons: Column, detector: DetectorConfig
) -> Column:
    lacks_history = F.coalesce(baseline_count, F.lit(0)) < detector.min_history
    return first_label(
        {"INSUFFICIENT_HISTORY": lacks_history, "ANOMALY": F.size(reasons) > 0}, "PASS"
    )


def score_hours(
    hourly: DataFrame,
    detector: DetectorConfig = DetectorConfig(),
    entity_keys: Sequence[str] = ("region",),
    metrics: Sequence[Metric] = GOLD_METRICS,
) -> DataFrame:
    """Add baselines, ``<name>_robust_z``, ``anomaly_reasons`` and ``anomaly_status`` to each hour.

    Reasons are populated regardless of status, so an hour with no history lists every reason.
    """
    z_cols = {metric: f"{metric.name}_robust_z" for metric in metrics}
    scores = {
        name: robust_z(m.column, f"{m.name}_median", f"{m.name}_mad")
        for m, name in z_cols.items()
    }
    reasons = anomaly_reasons(
        {metric: F.col(name) for metric, name in z_cols.items()}, detector
    )
    status = anomaly_status(F.col("baseline_count"), F.col("anomaly_reasons"), detector)
    return (
        with_baselines(with_seasonal_keys(hourly), entity_keys, metrics, detector)
        .withColumns(scores)
        .withColumn("anomaly_reasons", reasons)
        .withColumn("anomaly_status", status)
        .drop("day")
    )


def filter_anomalies(scores: DataFrame) -> DataFrame:
    return scores.filter("anomaly_status = 'ANOMALY'")
