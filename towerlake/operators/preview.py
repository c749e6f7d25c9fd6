"""Preview the first rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.operators.ordered import rank_top_n

DEFAULT_ROWS = 20


def preview_rows(
    df: DataFrame, order_by: Sequence[str], limit: int = DEFAULT_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, with ``row_position`` and ``total_rows``."""
    total_rows = df.agg(F.count("*")).scalar()
    return rank_top_n(df, order_by, limit, "row_position").withColumn(
        "total_rows", total_rows
    )
