"""Column expressions for reason codes and the statuses derived from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_list(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order.

    Uses empty strings and ``array_remove`` because ``array_compact`` does not support codegen.
    """
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels).cast("array<string>"), "")


def label_text(conditions: Mapping[str, Column]) -> Column:
    """Return the matching labels as a comma-separated string, empty if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def first_label(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    candidates = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*candidates, F.lit(default))


def join_labels(col_name: str) -> Column:
    """Convert an array column to a comma-separated string, keeping the column name."""
    return F.array_join(col_name, ",").alias(col_name)


def severity(status: Column) -> Column:
    return first_label({"ERROR": status == "FAIL", "WARNING": status == "WARN"}, "INFO")
