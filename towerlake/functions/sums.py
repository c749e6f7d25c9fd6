"""Reproducible, order-independent summation of doubles.

A plain sum over billions of readings can vary by more than the reconciliation tolerance depending
on task completion order. Splitting each value at fixed bit positions gives parts that sum without
rounding error (pre-rounding, after Demmel and Nguyen), at the cost of three ordinary sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_SCALE = float(2**20)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def split_parts(value: Column) -> list[Column]:
    """Split a value into its nearest integer, a multiple of 2**-20 and a residual.

    NaN and infinities stay in the first part, so they propagate through a sum as usual.
    """
    integer_part = F.rint(value)
    fraction = F.nanvl(value - integer_part, F.lit(0.0))
    rounded_fraction = F.rint(fraction * _FRACTION_SCALE) / _FRACTION_SCALE
    return [integer_part, rounded_fraction, fraction - rounded_fraction]


def join_parts(parts: Sequence[Column]) -> Column:
    integer_part, rounded_fraction, residual = parts
    return integer_part + (rounded_fraction + residual)


def stable_sum(column: str | Column) -> Column:
    """Compute a sum whose result does not depend on partitioning."""
    value = F.col(column) if isinstance(column, str) else column
    return join_parts([F.sum(part) for part in split_parts(value)])


def stable_mean(column: str) -> Column:
    return F.try_divide(stable_sum(column), F.count(column))


def safe_divide(numerator: Column, denominator: Column, if_empty: float) -> Column:
    """Divide, returning ``if_empty`` if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(if_empty))
