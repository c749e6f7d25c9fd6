"""Data quality reports: gate status, rule violations, duplicates and towers with invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.feeds import DATE_MISMATCH_RULE, DUPLICATE_RULE, Feed
from towerlake.functions.labels import first_label, severity
from towerlake.functions.sums import safe_divide
from towerlake.operators.ordered import rank_top_n
from towerlake.operators.validation import count_statuses_by_key
from towerlake.settings import QualityGate


def _sum_columns(*names: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def apply_quality_gate(counts: DataFrame, gate: QualityGate) -> DataFrame:
    """Add ``invalid_rate`` (1 for empty input), ``status`` and ``severity`` to row counts."""
    rate = safe_divide(F.col("invalid_rows"), F.col("input_rows"), if_empty=1.0)
    should_warn = (rate >= gate.warning) | (F.col("warning_rows") > 0)
    status = first_label({"FAIL": rate >= gate.failure, "WARN": should_warn}, "PASS")
    result_cols = {"invalid_rate": rate, "status": status, "severity": severity(status)}
    return counts.withColumns(result_cols)


def summarise_runs(
    df: DataFrame, feed: Feed, gate: QualityGate = QualityGate()
) -> DataFrame:
    """Summarise each run's row counts and quality gate status."""
    has_file_dates = any(rule.name == DATE_MISMATCH_RULE for rule in feed.warnings)
    mismatch_count = F.sum(DATE_MISMATCH_RULE if has_file_dates else F.lit(0))
    totals = _sum_columns("input_rows", "invalid_rows", "warning_rows")
    runs = count_statuses_by_key(df, feed).groupBy("run_id")
    return apply_quality_gate(
        runs.agg(*totals, mismatch_count.alias("date_mismatch_rows")), gate
    )


def quality_count_aggregates() -> list[Column]:
    """Return aggregates that compute the ``summarise_runs`` counts from already validated rows."""
    has_date_mismatch = F.array_contains("quality_warnings", DATE_MISMATCH_RULE)
    return [
        F.expr("count(*) AS input_rows"),
        F.expr("count_if(quality_status = 'INVALID') AS invalid_rows"),
        F.expr("count_if(size(quality_warnings) > 0) AS warning_rows"),
        F.count_if(has_date_mismatch).alias("date_mismatch_rows"),
    ]


def rule_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Count violations per run and rule, and how often each is a row's only error."""
    levels = dict.fromkeys(feed.error_names, "error") | {
        r.name: "warning" for r in feed.warnings
    }
    sole_reason_exprs = {
        rule.name: f"if(error_count = 1, {rule.name}, 0)" for rule in feed.errors
    }
    sole_reason_exprs[DUPLICATE_RULE] = "if(input_rows > 1, sound_rows, 0)"
    rule_metrics = [
        F.expr(
            f"struct('{name}' AS rule_name, '{level}' AS level, sum({name}) AS failed_rows,"
            f" sum({name}) / sum(input_rows) AS failed_share,"
            f" sum({sole_reason_exprs.get(name, 0)}) AS sole_reason_rows)"
        )
        for name, level in levels.items()
    ]
    return (
        count_statuses_by_key(df, feed)
        .withColumn("error_count", F.expr(" + ".join(feed.error_names)))
        .groupBy("run_id")
        .agg(F.array(*rule_metrics).alias("rules"))
        .select("run_id", F.inline("rules"))
    )


def find_duplicate_keys(
    df: DataFrame, feed: Feed, measures: Sequence[str]
) -> DataFrame:
    """Find duplicate keys within each run and flag those with conflicting measure values."""
    return (
        feed.standardise(df)
        .groupBy("run_id", *feed.key, *measures)
        .count()
        .groupBy("run_id", *feed.key)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("distinct_values"))
        .filter("copies > 1")
        .withColumn("conflicting", F.col("distinct_values") > 1)
    )


def worst_towers(bronze: DataFrame, feed: Feed, limit: int = 100) -> DataFrame:
    """Return the top towers by invalid row count, each with its most frequent error."""
    tower_counts = (
        count_statuses_by_key(bronze, feed)
        .filter("region <> '' AND tower_id > 0")
        .groupBy("region", "tower_id")
        .agg(
            F.sum("input_rows").alias("total_rows"),
            *_sum_columns("invalid_rows", *feed.error_names),
        )
        .filter("invalid_rows > 0")
        .withColumn("most", F.greatest(*feed.error_names))
    )
    top_reason = first_label(
        {name: F.expr(f"{name} = most") for name in sorted(feed.error_names)}
    )
    tower_summary = tower_counts.select(
        "region",
        "tower_id",
        "total_rows",
        "invalid_rows",
        top_reason.alias("top_reason"),
    )
    order_by = [F.desc("invalid_rows"), "region", "tower_id"]
    return rank_top_n(tower_summary, order_by, limit, "tower_rank")


def find_region_variants(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Find region names that differ from a more frequent spelling only in case or whitespace.

    These variants pass validation, so their readings are missing from the intended region's totals.
    """
    normalised = F.lower(F.regexp_replace("region", r"[ \t\r\n]", ""))
    variant_counts = (
        feed.standardise(bronze)
        .groupBy("region")
        .agg(normalised.alias("folded"), F.count("*").alias("row_count"))
        .filter("folded <> ''")
    )
    canonical_regions = variant_counts.groupBy("folded").agg(
        F.expr("min(struct(-row_count, region)).region AS usual_region"),
        F.expr("max(row_count) AS usual_row_count"),
    )
    return (
        variant_counts.join(canonical_regions, "folded")
        .filter("region <> usual_region")
        .drop("folded")
    )


def find_clock_skew(silver: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """Find towers with published readings dated more than ``tolerance_days`` from the file date.

    These readings only raise a warning, but each outlier date creates a partition in every layer.
    """
    day_offset = F.datediff("event_date", "file_date")
    return (
        silver.filter(F.abs(day_offset) > tolerance_days)
        .groupBy("region", "tower_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("event_date").alias("stray_dates"),
            F.min(day_offset).alias("least_day_offset"),
            F.max(day_offset).alias("greatest_day_offset"),
            F.max("file_date").alias("last_file_date"),
        )
    )
