"""Order-dependent operators that handle skew by distributing hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.functions.times import unix_minutes
from towerlake.operators.skew import join_salted

# Values are ranked in log-scale blocks, each with a width of about 0.1% of the value.
_BLOCKS_PER_LOG_UNIT = 1_000


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with row numbers; each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate per key in two phases: within blocks, then across blocks.

    ``block`` must be non-decreasing along ``order_by``, and neither it nor the keys may be null.
    """
    df = df.withColumn("block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(*keys, "block")
        .agg(aggregate(value).alias("subtotal"))
        .select(
            *keys,
            "block",
            aggregate(F.col("subtotal")).over(preceding_window).alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn(output_col, aggregate(value).over(running_window))
        .join(prefix_aggregates, [*keys, "block"], "left")
        .withColumn(output_col, merge(F.col(output_col), F.col("carried")))
        .drop("block", "carried")
    )


def _add_block_offset(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def with_running_count(
    events: DataFrame,
    output_col: str,
    condition: Column,
    keys: Sequence[str],
    time_col: str,
    *tiebreakers: Column,
) -> DataFrame:
    """Add a running count of matching events per key in time order, including the current row."""
    indicator = condition.cast("bigint")
    return _with_running_aggregate(
        events,
        output_col,
        indicator,
        keys,
        unix_minutes(time_col),
        [time_col, *tiebreakers],
        F.sum,
        _add_block_offset,
    )


def with_running_max(
    events: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    time_col: str,
    *tiebreakers: Column,
) -> DataFrame:
    """Add the running maximum of ``value`` per key in time order, ignoring nulls."""
    return _with_running_aggregate(
        events,
        output_col,
        value,
        keys,
        unix_minutes(time_col),
        [time_col, *tiebreakers],
        F.max,
        F.greatest,
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, at ascending rank ``ceil(percent * n / 100)``.

    Spark's exact ``percentile`` holds a group's values in one task; this ranks them in blocks.
    """
    value = F.col(column)
    histogram = df.filter(value.isNotNull()).groupBy(*keys, column).count()
    block = F.floor(F.asinh(value) * _BLOCKS_PER_LOG_UNIT)
    ranked = _with_running_aggregate(
        histogram,
        "position",
        F.col("count"),
        keys,
        block,
        [column],
        F.sum,
        _add_block_offset,
    )
    group_sizes = df.groupBy(*keys).agg(F.count(value).alias("size"))
    percentile_exprs = [
        F.expr(
            f"min({column}) FILTER (WHERE position * 100 >= size * {percent}) AS {name}"
        )
        for name, percent in percentiles.items()
    ]
    return (
        join_salted(ranked, group_sizes, keys, [column])
        .groupBy(*keys)
        .agg(*percentile_exprs)
    )
