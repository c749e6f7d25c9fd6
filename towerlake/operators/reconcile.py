"""Reconcile published totals with their source rows and report the reasons for each mismatch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.labels import first_label, label_text
from towerlake.functions.sums import stable_sum
from towerlake.operators.rollups import DAILY_GRAIN, rollup

TOLERANCE = 1e-6

_MEASURE_ALIASES = {
    "volume": "total_data_volume_mb",
    "signal": "average_signal_strength",
    "records": "record_count",
    "towers": "distinct_tower_count",
}


def _alias_measures(totals: DataFrame, grain: Sequence[str], side: str) -> DataFrame:
    alias_exprs = (
        f"{column} AS {side}_{name}" for name, column in _MEASURE_ALIASES.items()
    )
    return totals.selectExpr(*grain, f"true AS in_{side}", *alias_exprs)


def _exceeds_tolerance(left: str, right: str, tolerance: float) -> Column:
    """Check whether the absolute difference between two columns exceeds the tolerance or is NaN."""
    return F.abs(F.col(left) - F.col(right)) > tolerance


def _filter_mismatched_pairs(
    pairs: DataFrame, sides: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    missing_reason = first_label(
        {f"missing_in_{side}": F.isnull(f"in_{side}") for side in sides}
    )
    reasons = F.coalesce(missing_reason, label_text(checks))
    return pairs.withColumn("reasons", reasons).filter("reasons <> ''")


def find_mismatches(
    silver: DataFrame,
    gold: DataFrame,
    grain: Sequence[str],
    tolerance: float = TOLERANCE,
    non_finite: bool = False,
) -> DataFrame:
    """Return groups where Gold differs from a recomputed Silver rollup, with both sides' values.

    A group missing from either side is a mismatch even if its volume is zero. Tower counts are
    compared only if both tables have their tower column. Identical NaN or infinite volume totals
    match only if ``non_finite`` is set.
    """
    if "tower_id" not in silver.columns or "distinct_tower_count" not in gold.columns:
        silver = silver.withColumn("tower_id", F.lit(None).cast("bigint"))
        gold = gold.withColumn("distinct_tower_count", F.lit(0).cast("bigint"))
    return compare_totals(rollup(silver, grain), gold, grain, tolerance, non_finite)


def compare_totals(
    silver_totals: DataFrame,
    gold: DataFrame,
    grain: Sequence[str],
    tolerance: float = TOLERANCE,
    non_finite: bool = False,
) -> DataFrame:
    """Like ``find_mismatches``, but with Silver already aggregated to ``grain``."""
    pairs = _alias_measures(silver_totals, grain, "silver").join(
        _alias_measures(gold, grain, "gold"), list(grain), "full"
    )
    skip_volume_check = F.lit(non_finite) & F.expr("silver_volume <=> gold_volume")
    checks = {
        "volume": _exceeds_tolerance("silver_volume", "gold_volume", tolerance)
        & ~skip_volume_check,
        "signal": _exceeds_tolerance("silver_signal", "gold_signal", tolerance),
        "records": F.expr("silver_records IS DISTINCT FROM gold_records"),
        "towers": F.expr("silver_towers IS DISTINCT FROM gold_towers"),
    }
    measure_cols = (
        f"{side}_{name}" for name in _MEASURE_ALIASES for side in ("silver", "gold")
    )
    return _filter_mismatched_pairs(pairs, ("gold", "silver"), checks).select(
        *grain, "reasons", *measure_cols
    )


def find_grain_mismatches(
    hourly: DataFrame, daily: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each region and date where the hourly and daily Gold tables are inconsistent.

    Distinct tower counts are non-additive, so the daily count only has to lie between the maximum
    and the sum of the hourly counts.
    """
    weighted_signal = stable_sum(F.expr("average_signal_strength * record_count"))
    daily_from_hourly = hourly.groupBy(*DAILY_GRAIN).agg(
        F.lit(True).alias("in_hourly"),
        stable_sum("total_data_volume_mb").alias("hourly_volume"),
        F.try_divide(weighted_signal, F.sum("record_count")).alias("hourly_signal"),
        F.sum("record_count").alias("hourly_records"),
        F.max("distinct_tower_count").alias("fewest_towers"),
        F.sum("distinct_tower_count").alias("most_towers"),
    )
    pairs = daily_from_hourly.join(
        _alias_measures(daily, DAILY_GRAIN, "daily"), list(DAILY_GRAIN), "full"
    )
    checks = {
        "volume": _exceeds_tolerance("hourly_volume", "daily_volume", tolerance),
        "signal": _exceeds_tolerance("hourly_signal", "daily_signal", tolerance),
        "records": F.expr("hourly_records <> daily_records"),
        "towers": F.expr("daily_towers NOT BETWEEN fewest_towers AND most_towers"),
    }
    return _filter_mismatched_pairs(pairs, ("daily", "hourly"), checks).select(
        *DAILY_GRAIN,
        "reasons",
        "hourly_volume",
        "daily_volume",
        "hourly_records",
        "daily_records",
    )
