"""Median, median absolute deviation (MAD) and the robust z-score over short sorted arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The MAD of a standard normal distribution, the largest deviation treated as zero,
# and the score assigned to any larger deviation when the MAD is zero.
NORMAL_MAD = 0.6745
ZERO_TOLERANCE = 1e-9
EXTREME_SCORE = 1e12


def _lower_median(sorted_array: str, size: str) -> str:
    return f"get({sorted_array}, shiftright({size} - 1, 1))"


def with_medians_and_mads(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Replace each sorted array ``<metric>_history`` with ``<metric>_median`` and ``<metric>_mad``.

    Both use the lower median and are null for an empty history. They are emitted by a single-row
    generator to stop the optimizer from inlining the array expressions into downstream filters.
    """
    median_exprs, stat_exprs = [], []
    for metric in metrics:
        history = f"{metric}_history"
        median = f"{metric}_median"
        size = f"size({metric}_history)"
        # coalesce marks the deviations as non-nullable, so Spark can sort them without boxing.
        deviations = (
            f"sort_array(transform({history}, x -> coalesce(abs(x - {median}), 0)))"
        )
        median_exprs.append(f"{_lower_median(history, size)} AS {median}")
        stat_exprs += [median, f"{_lower_median(deviations, size)} AS {metric}_mad"]
    history_cols = {f"{metric}_history" for metric in metrics}
    other_cols = [column for column in df.columns if column not in history_cols]
    generator = f"inline(array(struct({', '.join(stat_exprs)})))"
    return df.selectExpr("*", *median_exprs).selectExpr(*other_cols, generator)


def robust_z(value: str, median: str, mad: str) -> Column:
    """Compute the robust z-score, using the MAD to estimate the standard deviation.

    If the MAD is zero, any deviation beyond ``ZERO_TOLERANCE`` scores +/- ``EXTREME_SCORE``.
    If there is no history, the score is ``-EXTREME_SCORE``.
    """
    deviation = f"({value} - {median})"
    return F.expr(
        f"CASE WHEN {mad} > 0 THEN {NORMAL_MAD}D * {deviation} / {mad}"
        f" WHEN abs({deviation}) <= {ZERO_TOLERANCE}D THEN 0D"
        f" WHEN {deviation} > 0 THEN {EXTREME_SCORE}D ELSE -{EXTREME_SCORE}D END"
    )
