"""Validate files against the landing contract and report violations to source owners."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.labels import first_label, label_text
from towerlake.functions.times import hours_interval, whole_seconds_between
from towerlake.sources.csv_format import HEADER, HEADER_NAMES, parse_lines

# A day's file is due by 08:00 on the next day: the load starts at 02:00 and waits six hours.
DEADLINE_HOURS = 32


def parse_file_date(path_col: str, prefix: str = "readings") -> Column:
    """Parse the date from a file named exactly ``<prefix>_YYYYMMDD.csv``; otherwise return null."""
    pattern = rf"(?:\A|/){re.escape(prefix)}_(?!0000)([0-9]{{8}})\.csv\z"
    digits = F.regexp_extract(path_col, pattern, 1)
    return F.regexp_replace(digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add ``size_bytes``, ``header_line`` and ``source_sha256``, derived from ``file_text``."""
    line = F.substring_index("file_text", "\n", 1)
    ends_in_crlf = line.endswith("\r") & F.col("file_text").contains("\n")
    return files.withColumns(
        {
            "size_bytes": F.octet_length("file_text").cast("bigint"),
            "header_line": F.when(
                ends_in_crlf, F.left(line, F.length(line) - 1)
            ).otherwise(line),
            "source_sha256": F.sha2("file_text", 256),
        }
    )


def _with_contract_checks(files: DataFrame, has_duplicate_date: Column) -> DataFrame:
    is_empty = F.col("size_bytes") == 0
    problems = label_text(
        {
            "bad_name": F.isnull("file_date"),
            "several_files": has_duplicate_date,
            "empty_file": is_empty,
            "bad_header": ~is_empty & (F.col("header_line") != HEADER),
        }
    )
    return files.withColumns({"problems": problems, "accepted": problems == ""})


def check_files(files: DataFrame, prefix: str = "readings") -> DataFrame:
    """Validate each file's name, size and header, adding ``problems`` and ``accepted``."""
    files_with_date = files.withColumn(
        "file_date", parse_file_date("source_path", prefix)
    )
    return _with_contract_checks(files_with_date, F.lit(False))


def audit_files(files: DataFrame, prefix: str = "readings") -> DataFrame:
    """Like ``check_files``, but also reject all files that share a feed and file date."""
    files_with_date = files.withColumn(
        "file_date", parse_file_date("source_path", prefix)
    )
    duplicate_dates = (
        files_with_date.groupBy("feed_id", "file_date").count().filter("count > 1")
    )
    files_with_count = files_with_date.join(
        duplicate_dates, ["feed_id", "file_date"], "left"
    )
    return _with_contract_checks(files_with_count, F.isnotnull("count")).drop("count")


def header_drift(files: DataFrame) -> DataFrame:
    """Report missing, unexpected and reordered columns for each feed's invalid headers."""
    expected = F.lit(list(HEADER_NAMES))
    normalised = F.transform(
        F.split("header_line", ","), lambda name: F.lower(F.trim(name))
    )
    actual = F.array_remove(normalised, "")
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    return (
        files.filter((F.col("size_bytes") > 0) & (F.col("header_line") != HEADER))
        .groupBy("feed_id", "header_line")
        .agg(
            F.array_join(F.array_except(expected, actual), ",").alias(
                "missing_columns"
            ),
            F.array_join(F.array_except(actual, expected), ",").alias(
                "unexpected_columns"
            ),
            is_reordered.alias("reordered"),
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
        )
    )


def check_freshness(
    files: DataFrame,
    feeds: DataFrame,
    first_date: date,
    last_date: date,
    deadline_hours: int = DEADLINE_HOURS,
) -> DataFrame:
    """Classify each feed's daily file as ON_TIME, LATE or MISSING, and add its ``deadline``."""
    arrivals = files.groupBy(
        "feed_id", parse_file_date("source_path").alias("processing_date")
    ).agg(F.min("modified_at").alias("first_arrival"))
    dates = F.sequence(F.lit(first_date), F.lit(last_date))
    expected = (
        feeds.select("feed_id")
        .distinct()
        .withColumn("processing_date", F.explode(dates))
    )
    arrival = F.col("first_arrival")
    deadline = F.col("processing_date").cast("timestamp_ntz") + hours_interval(
        deadline_hours
    )
    seconds_late = F.when(arrival <= deadline, 0).otherwise(
        whole_seconds_between(deadline, arrival)
    )
    status = first_label(
        {"MISSING": arrival.isNull(), "LATE": arrival > deadline}, "ON_TIME"
    )
    return expected.join(arrivals, ["feed_id", "processing_date"], "left").withColumns(
        {"deadline": deadline, "status": status, "seconds_late": seconds_late}
    )


def filter_conforming_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with the exact header and a file name matching their processing date."""
    name_matches_date = parse_file_date("file_name") == F.col("processing_date")
    is_basename = ~F.col("file_name").contains("/")
    return deliveries.filter(
        name_matches_date & is_basename & (F.col("header_line") == HEADER)
    )


def count_corrupt_lines_by_cause(lines: DataFrame) -> DataFrame:
    """Count malformed lines per delivery and cause, with the first such line as an example.

    Valid lines are filtered out after aggregation, as predicate pushdown would repeat the parsing.
    """
    return (
        parse_lines(lines)
        .groupBy("delivery_id", "cause", "corrupt_record")
        .agg(
            F.count("corrupt_record").alias("copies"), F.min("line_id").alias("line_id")
        )
        .filter("copies > 0")
        .groupBy("delivery_id", "cause")
        .agg(
            F.sum("copies").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.min_by("corrupt_record", "line_id").alias("example"),
        )
    )
