"""Partitioned Parquet tables under one root folder, directly readable by any engine.

A table consists only of ``<root>/<table>/<partition column>=<value>/part-*.parquet``. Replacing
works like Spark's dynamic partition overwrite, with two differences: it can also clear a partition,
and it never deletes data. Replaced partitions are archived under ``<root>/_superseded``.
A table supports one writer at a time; concurrent jobs must synchronise with ``TableStore.locked``.
"""

from __future__ import annotations

import random
import re
import time
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from towerlake.functions.times import HOUR_SECONDS, utc_now
from towerlake.runtime import to_ddl, create_local_dataframe, new_work_folder
from towerlake.sources.filesystem import FileSystem, escape_glob

# A lock left by a killed job expires after the maximum job duration.
LOCK_SECONDS = 2 * HOUR_SECONDS

# Fixed schema of Spark's binaryFile data source.
_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: schema, partition columns and display order.

    Each file is sorted by ``clustered_by``, so filters on those columns can skip Parquet pages.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()


class ReplaceResult(NamedTuple):
    """A store containing the replaced partitions, and aggregate metrics for the new rows."""

    before: TableStore
    totals: dict[str, Any]


def _parse_partition_values(partition_path: str) -> dict[str, str]:
    """Parse the values from a Hive-style partition path, reversing Spark's escaping."""
    pairs = (segment.split("=", 1) for segment in partition_path.split("/"))
    return {
        column: "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        for column, value in pairs
    }


def _build_partition_glob(column: str, values: set[str] | None) -> str:
    """Build a partition glob, enumerating dates and numbers to avoid listing other partitions."""
    if not values or not all(re.fullmatch("[0-9-]+", value) for value in values):
        return f"{column}=*"
    alternatives = ",".join(values)
    return (
        f"{column}={{{alternatives}}}"
        if len(values) > 1
        else f"{column}={alternatives}"
    )


def _arrange_for_write(table: Table, rows: DataFrame, rebalance: bool) -> DataFrame:
    """Cast to the table schema and optionally rebalance to avoid small files and skewed tasks."""
    rows = rows.selectExpr(
        *(f"{c}::{dtype} AS {c}" for c, dtype in table.columns.items())
    )
    return rows.hint("rebalance", *table.partition_by) if rebalance else rows


def _write_parquet(table: Table, rows: DataFrame, folder: str) -> None:
    if table.clustered_by:
        rows = rows.sortWithinPartitions(*table.partition_by, *table.clustered_by)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*table.partition_by).parquet(folder, mode="append")


class TableStore:
    """Read and write the tables under one root folder.

    Methods accept partition filters (the *scope*) as keyword arguments, such as
    ``event_date=dates`` or ``run_id=[run_id]``. None matches all values.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the session's shared work folder."""
        return cls(spark, new_work_folder(spark, "store"))

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.files.exists(self.location(table))

    def partitions(
        self, table: Table, column: str, **scope: Collection | None
    ) -> set[str]:
        """Return the distinct values of a partition column as strings."""
        return {
            _parse_partition_values(folder)[column]
            for folder in self._folders(table, scope)
        }

    def read(self, table: Table, **scope: Collection | None) -> DataFrame:
        """Read with the declared schema, so that a run id such as 001 stays a string."""
        return self._scan(table, self._folders(table, scope), "parquet", table.columns)

    def data_files(self, table: Table) -> DataFrame:
        """List a table's files with their partition values, without opening them."""
        columns = _FILE_COLUMNS | {
            name: table.columns[name] for name in table.partition_by
        }
        return self._scan(table, self._folders(table, {}), "binaryFile", columns).drop(
            "content"
        )

    def append(self, table: Table, rows: DataFrame, *, rebalance: bool = True) -> None:
        _write_parquet(
            table, _arrange_for_write(table, rows, rebalance), self.location(table)
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        rebalance: bool = True,
        totals: Sequence[Column] = (),
        whole: str | None = None,
        **scope: Collection | None,
    ) -> ReplaceResult:
        """Overwrite the partitions present in ``rows`` and clear any others in the scope.

        All rows are staged before the table changes, so ``rows`` may read from the same table. The
        aggregates in ``totals`` are observed during the write. If ``whole`` names a partition
        column, the scope for that column is set to its values in ``rows``.
        """
        rows = _arrange_for_write(table, rows, rebalance)
        observation = Observation()
        location = self.location(table)
        with self.files.temporary(f"{self.root}/_staging/") as staging:
            _write_parquet(
                table, rows.observe(observation, *totals) if totals else rows, staging
            )
            new_partitions = self.files.find(
                staging, "/".join(f"{c}=*" for c in table.partition_by)
            )
            if whole:
                scope[whole] = {
                    _parse_partition_values(name)[whole] for name in new_partitions
                }
            old_partitions = set(self._folders(table, scope) if scope else ())
            old_partitions.update(
                name
                for name in new_partitions
                if self.files.exists(f"{location}/{name}")
            )
            superseded_store = self._supersede(table, old_partitions)
            self.files.move(new_partitions, staging, location)
            self.files.create_folder(location)
        return ReplaceResult(superseded_store, observation.get if totals else {})

    def clear(self, table: Table, **scope: Collection | None) -> None:
        """Clear the partitions in the scope by moving them to ``_superseded``."""
        self._supersede(table, self._folders(table, scope))

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Block until the store's lock is acquired. Readers holding it never see a partial load."""
        lock_folder = f"{self.root}/_locks"
        while True:
            with self.files.temporary(
                f"{lock_folder}/{int(time.time()) + LOCK_SECONDS}-"
            ) as lock_file:
                self.files.create_text(lock_file, "")
                expiry_times = [
                    int(name.partition("-")[0])
                    for name in self.files.find(lock_folder, "[0-9]*")
                ]
                if sum(expires_at > time.time() for expires_at in expiry_times) == 1:
                    yield
                    return
            time.sleep(random.uniform(0.1, 1))

    def _folders(
        self, table: Table, scope: Mapping[str, Collection | None]
    ) -> list[str]:
        filters = {
            c: set(map(str, values))
            for c, values in scope.items()
            if values is not None
        }
        pattern = "/".join(
            _build_partition_glob(column, filters.get(column))
            for column in table.partition_by
        )
        return [
            folder
            for folder in self.files.find(self.location(table), pattern)
            if all(
                _parse_partition_values(folder)[column] in filters[column]
                for column in filters
            )
        ]

    def _supersede(self, table: Table, folders: Collection[str]) -> TableStore:
        archive_id = f"{utc_now():%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        superseded_store = TableStore(
            self.spark, f"{self.root}/_superseded/{archive_id}"
        )
        self.files.move(folders, self.location(table), superseded_store.location(table))
        return superseded_store

    def _scan(
        self,
        table: Table,
        folders: list[str],
        file_format: str,
        columns: Mapping[str, str],
    ) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], columns)
        base_path = self.location(table)
        paths = [escape_glob(f"{base_path}/{folder}") for folder in folders]
        df = self.spark.read.load(
            paths, file_format, to_ddl(columns), basePath=base_path
        )
        # Spark writes empty partition values as null. These columns are never null, so restore ''.
        string_partition_columns = [
            name for name in table.partition_by if columns[name] == "string"
        ]
        return df.selectExpr(
            *(
                f"coalesce({c}, '') AS {c}" if c in string_partition_columns else c
                for c in columns
            )
        )
