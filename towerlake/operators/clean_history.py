"""Seasonal anomaly detection that excludes earlier anomalies from the baselines.

Each result depends on earlier results, which a window function cannot express. Instead, each series
(at most one row per day) is aggregated into an array, and tasks iterate over the days, vectorised
across many series.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.functions.labels import label_list
from towerlake.functions.robust import EXTREME_SCORE, ZERO_TOLERANCE, NORMAL_MAD
from towerlake.operators.baselines import (
    GOLD_METRICS,
    anomaly_status,
    with_seasonal_keys,
)
from towerlake.settings import DetectorConfig

_SERIES_SCORE_SCHEMA = "region string, event_hour_utc timestamp_ntz, used bigint, recent bigint, raised bigint"


def _robust_z(values: np.ndarray, history: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute each value's robust z-score against its ``history`` row, where ``mask`` is true."""
    median_idx = np.arange(len(values)), np.maximum(mask.sum(axis=1) - 1, 0) // 2
    history = np.where(mask, history, np.nan)
    median = np.sort(history)[median_idx]
    mad = np.sort(np.abs(history - median[:, None]))[median_idx]
    deviation = values - median
    direction = np.select(
        [np.abs(deviation) <= ZERO_TOLERANCE, deviation < 0], [0, -1], 1
    )
    scores = np.where(mad == 0, direction * EXTREME_SCORE, NORMAL_MAD * deviation / mad)
    return np.where(mask.any(axis=1), scores, -EXTREME_SCORE)


def _score_series_batch(
    batch: pa.RecordBatch,
    two_sided: dict[str, bool],
    lookback: int,
    min_history: int,
    threshold: float,
) -> pa.RecordBatch:
    """Score a batch of complete series. ``raised`` is a bitmask of the flagged metrics."""
    hours = batch["hours"].flatten()
    series_idx = batch["hours"].value_parent_indices().to_numpy()
    days = hours.field("day").to_numpy()
    metrics = {name: hours.field(name).to_numpy().astype(float) for name in two_sided}
    lengths = batch["hours"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    sort_keys = (series_idx.astype(np.int64) << 32) + days
    window_sizes = np.arange(len(hours)) - np.searchsorted(
        sort_keys, sort_keys - lookback
    )
    baseline_counts, lookback_counts, flags = np.zeros((3, len(hours)), dtype=np.int64)
    for position in range(lengths.max(initial=0)):
        row_idx = offsets[lengths > position] + position
        history_idx = row_idx[:, None] - np.arange(window_sizes[row_idx].max() + 1)
        lag_days = days[row_idx, None] - days[history_idx]
        in_lookback = (lag_days >= 1) & (lag_days <= lookback)
        in_baseline = in_lookback & (
            (flags[history_idx] == 0) | (baseline_counts[history_idx] < min_history)
        )
        baseline_counts[row_idx], lookback_counts[row_idx] = in_baseline.sum(
            axis=1
        ), in_lookback.sum(axis=1)
        for bit, (name, values) in enumerate(metrics.items()):
            with np.errstate(all="ignore"):
                z = _robust_z(values[row_idx], values[history_idx], in_baseline)
            is_outlier = (
                ~(np.abs(z) < threshold) if two_sided[name] else z <= -threshold
            )
            flags[row_idx] |= is_outlier << bit
    return pa.record_batch(
        {
            "region": batch["region"].take(series_idx),
            "event_hour_utc": hours.field("event_hour_utc"),
            "used": baseline_counts,
            "recent": lookback_counts,
            "raised": flags,
        }
    )


def score_on_clean_history(
    hourly: DataFrame, detector: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Return each region-hour's anomaly status, with counts of used and excluded history rows."""
    two_sided = {metric.column: metric.two_sided for metric in GOLD_METRICS}
    detector_params = detector.lookback_days, detector.min_history, detector.threshold

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _score_series_batch(batch, two_sided, *detector_params)

    hours = F.sort_array(F.collect_list(F.struct("day", "event_hour_utc", *two_sided)))
    reasons = label_list(
        {
            m.reason: F.bit_get("raised", F.lit(bit)) == 1
            for bit, m in enumerate(GOLD_METRICS)
        }
    )
    return (
        with_seasonal_keys(hourly)
        .withColumn("slot", F.xxhash64("region", "hour_of_day_utc"))
        .repartition("slot")
        .groupBy("slot", "region", "hour_of_day_utc")
        .agg(hours.alias("hours"))
        .mapInArrow(score_batches, _SERIES_SCORE_SCHEMA)
        .select(
            "region",
            "event_hour_utc",
            F.expr("nullif(used, 0) AS baseline_count"),
            F.expr("recent - used AS excluded_count"),
            reasons.alias("anomaly_reasons"),
            anomaly_status(F.col("used"), reasons, detector).alias("anomaly_status"),
        )
    )


# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
