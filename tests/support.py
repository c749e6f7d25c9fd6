"""Helpers to run the reference SQL queries and compare results regardless of row order."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


def get_archive_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of Spark ``jobs`` and rows ``read`` and ``shuffled``."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    counts = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        counts["jobs"] += event["Event"] == "SparkListenerJobStart"
        if metrics := event.get("Task Metrics"):
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns or SQL expressions, sorted nulls first: scalars for one column, else tuples."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def run_duckdb_query(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def _sorted_columns(table: pa.Table) -> list[list]:
    """Return column values with rows sorted by non-float columns first, so rounding can't reorder them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return [column.to_pylist() for column in sorted_table.columns]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for row, expected_row in zip(
        zip(*_sorted_columns(actual)), zip(*_sorted_columns(expected))
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
