"""Validate the main feed's daily files and read them as Bronze rows.

A delivery is either a single file or a folder of the same name containing part files, which are
concatenated in name order. In both cases Spark parallelises the parsing across tasks.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions.times import timestamp_literal
from towerlake.layers import BRONZE
from towerlake.runtime import create_local_dataframe
from towerlake.settings import FeedPolicy
from towerlake.sources.csv_format import HEADER, file_name, parse_lines
from towerlake.sources.filesystem import FileSystem, escape_glob

_HEADER_PATTERN = re.compile(re.escape(HEADER.encode()) + rb"(\r?\n|\Z)")


@dataclass(frozen=True)
class Delivery:
    """A file submitted for a given processing date and run id."""

    path: str
    processing_date: date
    run_id: str
    processed_at: datetime


@dataclass(frozen=True)
class SourceFile(Delivery):
    """An inspected delivery. ``problem`` is MISSING, BAD_NAME, EMPTY, BAD_HEADER or None."""

    parts: tuple[str, ...]
    size_bytes: int
    modified_at: datetime | None
    sha256: str
    problem: str | None

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def list_part_files(fs: FileSystem, path: str) -> tuple[str, ...]:
    qualified_path = fs.qualify(path)
    if fs.is_file(path):
        return (qualified_path,)
    names = sorted(fs.find(path, "[^._]*"), key=lambda name: (len(name), name))
    return tuple(f"{qualified_path}/{name}" for name in names)


def inspect(
    spark: SparkSession, delivery: Delivery, policy: FeedPolicy = FeedPolicy()
) -> SourceFile:
    """Validate a delivery's existence, name, size and header, and compute its checksum."""
    fs = FileSystem(spark, delivery.path)
    parts = list_part_files(fs, delivery.path)
    file_stats = [fs.size_and_time(part) for part in parts]
    size_bytes = sum(size for size, _ in file_stats)
    expected_name = file_name(delivery.processing_date, policy.file_prefix)
    violations = {
        "MISSING": not fs.exists(delivery.path),
        "BAD_NAME": posixpath.basename(delivery.path) != expected_name,
        "EMPTY": size_bytes == 0,
        "BAD_HEADER": not _HEADER_PATTERN.match(fs.head(parts, len(f"{HEADER}\r\n"))),
    }
    return SourceFile(
        **vars(delivery),
        parts=parts,
        size_bytes=size_bytes,
        modified_at=max(
            (mtime.replace(microsecond=0) for _, mtime in file_stats), default=None
        ),
        sha256=fs.sha256(parts),
        problem=next(
            (name for name, is_violated in violations.items() if is_violated), None
        ),
    )


def with_lineage(
    parsed_df: DataFrame, processed_at: Column, policy: FeedPolicy
) -> DataFrame:
    """Add lineage columns to parsed rows that have ``source_file``, ``file_date`` and ``run_id``."""
    return parsed_df.withColumns(
        {
            "processed_timestamp_utc": processed_at,
            "ingestion_date": F.to_date(processed_at),
            "job_name": F.lit(policy.job_name),
            "stage_id": F.lit("bronze"),
            "file_name_valid": F.isnotnull("file_date"),
        }
    )


def _read_data_lines(spark: SparkSession, source: SourceFile) -> DataFrame:
    def read_parts(parts: Sequence[str]) -> DataFrame:
        return spark.read.text([escape_glob(part) for part in parts], lineSep="\n")

    # Only the first line of the first split is the header. The id's low 33 bits are the row index.
    is_header = f"_metadata.file_block_start = 0 AND monotonically_increasing_id() % {2**33} = 0"
    lines_df = read_parts(source.parts[:1]).filter(f"NOT ({is_header})")
    if len(source.parts) > 1:
        lines_df = lines_df.union(read_parts(source.parts[1:]))
    return lines_df.select(
        F.col("value").alias("line_text"),
        F.lit(source.path).alias("source_file"),
        F.lit(source.processing_date).alias("file_date"),
        F.lit(source.run_id).alias("run_id"),
        timestamp_literal(source.processed_at).alias("processed_timestamp_utc"),
    )


def read_bronze(
    spark: SparkSession,
    sources: Sequence[SourceFile],
    policy: FeedPolicy = FeedPolicy(),
) -> DataFrame:
    """Read validated files as Bronze rows, keeping malformed lines and adding lineage."""
    if not sources:
        return create_local_dataframe(spark, [], BRONZE.columns)
    lines_df = reduce(
        DataFrame.union, (_read_data_lines(spark, source) for source in sources)
    )
    return with_lineage(parse_lines(lines_df), F.col("processed_timestamp_utc"), policy)
