"""Registry of queries by name, built from the public functions of this package's modules."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from towerlake.queries import (
    estimates,
    landing,
    loads,
    monitoring,
    operations,
    publishing,
    quality,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        loads,
        publishing,
        landing,
        quality,
        monitoring,
        operations,
        streams,
        estimates,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
