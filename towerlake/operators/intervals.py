"""Point-in-interval joins that avoid a Cartesian product within each join key.

Both sides are binned into time grids of increasing cell width. This turns the range join into an
equi-join, and an interval of decades costs little more than one of minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.times import unix_microseconds, unix_minutes

_GRID_GROWTH_FACTOR = 4.0


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    moment: str,
    start: str,
    end: str,
    unequal: tuple[str, str] | None = None,
) -> DataFrame:
    """Join points to intervals on ``keys`` and ``start <= moment <= end``.

    Each interval is binned into the finest grid in which it overlaps at most five cells. Each
    point probes its own cell in every grid in use, so it is compared only with nearby intervals.

    Apart from the keys, the two sides must not share column names. ``unequal`` names a column
    of ``points`` and one of ``intervals`` that must differ. Pairs with equal values are never
    generated, so many overlapping intervals with the same value don't make the join quadratic.
    """
    start_minute = unix_minutes(start)
    end_minute = unix_minutes(end)
    level = F.floor(
        F.log(_GRID_GROWTH_FACTOR, F.greatest(end_minute - start_minute, F.lit(1)))
    )
    width = F.col("cell_minutes")
    intervals_with_width = intervals.filter(F.col(start) <= F.col(end)).withColumn(
        "cell_minutes", F.pow(F.lit(_GRID_GROWTH_FACTOR), level).cast("bigint")
    )
    binned_intervals = intervals_with_width.withColumn(
        "cell",
        F.explode(
            F.sequence(F.floor(start_minute / width), F.floor(end_minute / width))
        ),
    )
    cell_widths = intervals_with_width.agg(F.collect_set(width)).scalar()
    probes = (
        points.withColumns({"grids": cell_widths, "minute": unix_minutes(moment)})
        .withColumn("cell_minutes", F.explode("grids"))
        .withColumn("cell", F.floor(F.col("minute") / width))
    )
    join_keys = [*keys, "cell_minutes", "cell"]
    if unequal:
        point_col, interval_col = unequal
        values_per_cell = binned_intervals.select(*join_keys, interval_col).distinct()
        probes = probes.join(values_per_cell, join_keys).filter(
            F.col(point_col) != F.col(interval_col)
        )
        join_keys.append(interval_col)
    pairs = probes.join(binned_intervals, join_keys).filter(
        F.col(moment).between(F.col(start), F.col(end))
    )
    return pairs.drop("grids", "minute", "cell_minutes", "cell")


def range_min(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    moment: str,
    start: str,
    end: str,
    value: Column,
) -> DataFrame:
    """Return each distinct interval that contains points, with their minimum value as ``least``.

    Minima are pre-aggregated into cells 1, 2, 4, ... microseconds wide. An interval is exactly the
    union of its first and last fully contained cell of each width, so it needs only a few dozen
    lookups regardless of how many points it contains.
    """
    intervals_with_bounds = intervals.filter(F.col(start) <= F.col(end)).withColumns(
        {"lower": unix_microseconds(start), "upper": unix_microseconds(end) + 1}
    )
    max_level = F.expr("int(log2(upper - lower))")
    probes = (
        intervals_with_bounds.withColumn(
            "level", F.explode(F.sequence(F.lit(0), max_level))
        )
        .withColumn("first_cell", F.expr("-shiftright(-lower, level)"))
        .withColumn("last_cell", F.expr("shiftright(upper, level) - 1"))
        .filter("first_cell <= last_cell")
        .withColumn("cell", F.explode(F.array("first_cell", "last_cell")))
    )
    levels = F.sequence(F.lit(0), intervals_with_bounds.agg(F.max(max_level)).scalar())
    cell_minima = (
        points.withColumns({"levels": levels, "microsecond": unix_microseconds(moment)})
        .withColumn("level", F.explode("levels"))
        .groupBy(*keys, "level", F.expr("shiftright(microsecond, level) AS cell"))
        .agg(F.min(value).alias("least"))
    )
    # Use a sort-merge join: Spark's size estimate ignores the explode and would broadcast too much.
    joined = probes.hint("merge").join(cell_minima, [*keys, "level", "cell"])
    return joined.groupBy(*intervals.columns).agg(F.min("least").alias("least"))
