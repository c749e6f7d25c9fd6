"""List and read landing folders containing many small daily files from multiple feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.runtime import create_local_dataframe
from towerlake.sources.blobs import FileTree, open_file_tree
from towerlake.sources.csv_format import parse_lines

_LISTING_COLUMNS = {"source_path": "string", "size_bytes": "bigint"}


def _repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition to use all cores, as Spark would process a small file listing in one task."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "source_path"
    )


def _expand_folders(
    entries_df: DataFrame, tree: FileTree, recursive: bool
) -> DataFrame:
    """Replace each folder (an entry with a null size) with its contents."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_null()
            for folder in (
                batch["source_path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                if entries := list(tree.entries(folder, recursive)):
                    yield pa.record_batch(list(zip(*entries)), schema=batch.schema)

    return entries_df.mapInArrow(expand_batches, entries_df.schema)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative path and size of all files under a qualified ``root``, even empty ones.

    The first two levels are listed non-recursively to find folders, which are then walked in parallel.
    """
    tree = open_file_tree(spark, root)
    root_df = create_local_dataframe(spark, [{"source_path": ""}], _LISTING_COLUMNS)
    entries_df = _expand_folders(
        _expand_folders(root_df, tree, recursive=False), tree, recursive=False
    )
    return _expand_folders(
        _repartition_across_cores(entries_df), tree, recursive=True
    ).filter("size_bytes IS NOT NULL")


def _with_file_attribute(
    files_df: DataFrame, column: str, read_attribute: Callable[[str], str]
) -> DataFrame:
    def append_attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [read_attribute(path) for path in batch["source_path"].to_pylist()]
            yield batch.append_column(column, pa.array(values, pa.string()))

    schema = files_df.withColumn(column, F.lit(None).cast("string")).schema
    return _repartition_across_cores(files_df).mapInArrow(append_attribute, schema)


def with_header_lines(files_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's ``header_line``, reading only its first line."""
    return _with_file_attribute(
        files_df, "header_line", open_file_tree(files_df.sparkSession, root).first_line
    )


def with_hashes(files_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's ``source_sha256``."""
    return _with_file_attribute(
        files_df, "source_sha256", open_file_tree(files_df.sparkSession, root).sha256
    )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read and parse only the listed files, skipping their headers.

    Each row includes its file's listing columns and ``source_file``, which avoids a join.
    """
    tree = open_file_tree(files_df.sparkSession, root)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["source_path"].to_pylist()):
                for block in tree.later_lines(path):
                    yield batch.take([index]).append_column("block", pa.array([block]))

    blocks_df = _repartition_across_cores(files_df).mapInArrow(
        read_blocks, files_df.withColumn("block", F.lit("")).schema
    )
    lines_df = blocks_df.select(
        *files_df.columns, F.explode(F.split("block", "\n")).alias("line_text")
    )
    return parse_lines(lines_df).withColumn(
        "source_file", F.concat(F.lit(f"{root}/"), "source_path")
    )
