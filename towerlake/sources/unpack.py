"""Restore archived deliveries and landing folders to their original files for reprocessing."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.runtime import new_work_folder
from towerlake.sources.blobs import open_file_tree
from towerlake.sources.deliveries import Delivery, list_part_files
from towerlake.sources.filesystem import FileSystem

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,199}")


def unpack_deliveries(
    deliveries_df: DataFrame, lines_df: DataFrame, folder: str
) -> dict[int, Delivery]:
    """Write the deliveries under a new ``folder`` and return them keyed by id, in arrival order.

    Lines are sorted globally and written as ordered part files, so no task has to sort a whole
    file. Only the file metadata, one row per delivery, is collected to the driver.
    """
    delivery_rows = sorted(
        deliveries_df.collect(), key=lambda row: (row.arrived_at, row.delivery_id)
    )
    headers_df = deliveries_df.filter("header_line IS NOT NULL").selectExpr(
        "delivery_id", "CAST(NULL AS bigint) AS line_id", "header_line AS line_text"
    )
    (
        lines_df.filter(
            F.col("delivery_id").isin([row.delivery_id for row in delivery_rows])
        )
        .unionByName(headers_df)
        .orderBy("delivery_id", F.asc_nulls_first("line_id"))
        .drop("line_id")
        .write.partitionBy("delivery_id")
        .text(f"{folder}/parts")
    )
    fs = FileSystem(deliveries_df.sparkSession, folder)
    deliveries_by_id = {}
    for row in delivery_rows:
        name = (
            row.file_name if _SAFE_NAME_PATTERN.fullmatch(row.file_name) else "misnamed"
        )
        parts_folder = f"{folder}/parts/delivery_id={row.delivery_id}"
        path = f"{folder}/{row.delivery_id}/{name}"
        if row.header_line is None:
            fs.create_text(path, "")
        else:
            fs.rename(parts_folder, path)
        for part in list_part_files(fs, path):
            fs.set_time(part, row.arrived_at)
        deliveries_by_id[row.delivery_id] = Delivery(
            path, row.processing_date, row.run_id, row.arrived_at
        )
    return deliveries_by_id


def create_landing_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared work folder and return its fully qualified path."""
    folder = new_work_folder(spark, "landing")
    fs = FileSystem(spark, folder)
    fs.create_folder(folder)
    return fs.qualify(folder)


def unpack_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``file_text`` to its ``source_path`` under a qualified ``root``."""
    tree = open_file_tree(files_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(*batch.to_pydict().values()):
                if ".." in path.split("/"):
                    raise ValueError(f"The path {path!r} leaves the landing folder")
                tree.write_text(path, text)
            yield batch.select(["source_path"])

    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = files_df.select("source_path", "file_text").repartition(
        num_partitions, "source_path"
    )
    repartitioned_df.mapInArrow(write_files, "source_path string").write.format(
        "noop"
    ).mode("append").save()
