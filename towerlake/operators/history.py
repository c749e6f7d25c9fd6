"""Bronze history audits: row outcomes and the effect of corrections on results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.feeds import DUPLICATE_RULE, READING_MEASURES, Feed
from towerlake.functions.labels import first_label
from towerlake.functions.sums import stable_sum
from towerlake.operators.validation import broken_rules
from towerlake.operators.versions import (
    LOAD_ORDER,
    standardise_versions,
    key_window,
    with_version_flags,
)

_LOAD_TIME = ["processed_timestamp_utc"]


def summarise_rebuilt_dates(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per run and event date, along with the history rows read to rebuild that date.

    ``reopened`` marks dates that an earlier run already loaded.
    """
    date_window = Window.partitionBy("event_date")
    return (
        feed.standardise(bronze)
        .groupBy("run_id", "event_date")
        .agg(
            F.count("*").alias("run_rows"),
            F.max("processed_timestamp_utc").alias("loaded_at"),
        )
        .withColumn("loaded_at", F.max("loaded_at").over(Window.partitionBy("run_id")))
        .filter("event_date IS NOT NULL")
        .select(
            "run_id",
            "event_date",
            "run_rows",
            F.sum("run_rows").over(date_window).alias("history_rows"),
            (F.row_number().over(date_window.orderBy("loaded_at", "run_id")) > 1).alias(
                "reopened"
            ),
        )
    )


def count_row_outcomes(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count quarantined, published, superseded and withdrawn rows per run."""
    versions = with_version_flags(standardise_versions(bronze, feed), feed).withColumn(
        "key_is_published",
        F.bool_or(F.expr("is_valid AND is_latest")).over(key_window(feed)),
    )
    return versions.groupBy("run_id").agg(
        F.expr("sum(copies) AS bronze_rows"),
        F.expr("sum(if(is_valid, 0, copies)) AS quarantined_rows"),
        F.expr("count_if(is_valid AND is_latest) AS published_rows"),
        F.expr(
            "count_if(is_valid AND NOT is_latest AND key_is_published) AS superseded_rows"
        ),
        F.expr("count_if(is_valid AND NOT key_is_published) AS withdrawn_rows"),
    )


def profile_arrival_delays(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Compute the per-region distribution of days from event date to first valid load."""
    region_window = Window.partitionBy("region")
    running_total = F.sum("readings").over(region_window.orderBy("delay_days"))
    delay = F.datediff(F.to_date("processed_timestamp_utc"), "event_date")
    return (
        with_version_flags(standardise_versions(bronze, feed), feed)
        .filter("is_valid")
        .withColumn("first_load", F.min(F.struct(*LOAD_ORDER)).over(key_window(feed)))
        .filter("run_id = first_load.run_id")
        .groupBy("region", delay.alias("delay_days"))
        .agg(F.count("*").alias("readings"))
        .withColumn(
            "cumulative_share", running_total / F.sum("readings").over(region_window)
        )
    )


def build_version_history(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Build an SCD Type 2 history for readings that have multiple versions."""
    keyed_versions = standardise_versions(bronze, feed).filter(
        "region <> '' AND tower_id IS NOT NULL AND epoch_seconds IS NOT NULL"
    )
    valid_measures = (
        F.when(F.col("is_valid"), F.col(name)).alias(name) for name in READING_MEASURES
    )
    oldest_first = key_window(feed).orderBy(*LOAD_ORDER)
    return (
        with_version_flags(keyed_versions, feed, keep_apart=_LOAD_TIME)
        .filter("has_rivals")
        .select(
            "slot", *feed.key, "event_date", *LOAD_ORDER, "is_valid", *valid_measures
        )
        .distinct()
        .select(
            *feed.key,
            F.row_number().over(oldest_first).alias("version_number"),
            "run_id",
            F.col("processed_timestamp_utc").alias("valid_from"),
            F.lead("processed_timestamp_utc").over(oldest_first).alias("valid_to"),
            "is_valid",
            *READING_MEASURES,
        )
        .filter("version_number > 1 OR valid_to IS NOT NULL")
    )


def find_withdrawn_readings(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return readings whose latest version is invalid, with their last valid values."""
    row_errors = F.array_join(broken_rules(feed.errors), ",")
    versions = standardise_versions(bronze, feed).withColumn("own_errors", row_errors)
    all_errors = F.concat_ws(
        ",",
        F.nullif("own_errors", F.lit("")),
        F.when(F.col("is_repeated"), DUPLICATE_RULE),
    )
    newest_first = key_window(feed).orderBy(*map(F.desc, LOAD_ORDER), "quality_errors")
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_values = F.when(F.col("is_valid"), F.struct("run_id", *READING_MEASURES))
    return (
        with_version_flags(versions, feed, keep_apart=[*_LOAD_TIME, "own_errors"])
        .filter("has_rivals")
        .withColumn("quality_errors", all_errors)
        .withColumns(
            {
                "is_newest": F.lag("run_id").over(newest_first).isNull(),
                "last_good": F.first(valid_values, ignorenulls=True).over(full_window),
            }
        )
        .filter("is_newest AND NOT is_valid AND last_good IS NOT NULL")
        .selectExpr(
            *feed.key,
            "run_id AS withdrawn_by",
            "quality_errors",
            "last_good.run_id AS last_valid_run_id",
            *(f"last_good.{name}" for name in READING_MEASURES),
        )
    )


def compute_restatements(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Compute each region's daily record count and volume as of each load.

    Versions are aggregated by the load that inserted them and the load that superseded them, so
    the history is scanned once. Each revision sums the subtotals in effect at that load. Volumes
    are never subtracted, since removing a very large value would lose the smaller ones to
    floating-point cancellation.
    """
    group_keys = ["region", "event_date"]
    load = F.struct(*LOAD_ORDER)
    versions = standardise_versions(bronze, feed).filter(
        "region <> '' AND event_date IS NOT NULL"
    )
    load_window = Window.partitionBy(*group_keys).orderBy(*LOAD_ORDER)
    previous_count = F.lag("record_count", 1, 0).over(load_window)
    active_totals = F.filter(
        F.flatten("so_far"), lambda t: t["until"].isNull() | (t["until"] > load)
    )

    def sum_active(name: str, dtype: str) -> Column:
        return F.aggregate(
            F.sort_array(f"ruling.{name}"), F.lit(0).cast(dtype), lambda acc, x: acc + x
        )

    return (
        with_version_flags(versions, feed, keep_apart=_LOAD_TIME)
        .withColumn("until", F.lead(load).over(key_window(feed).orderBy(*LOAD_ORDER)))
        .groupBy(*group_keys, *LOAD_ORDER, "until")
        .agg(
            F.count_if("is_valid").alias("records"),
            stable_sum(F.expr("if(is_valid, data_volume_mb, 0)")).alias("volume"),
        )
        .groupBy(*group_keys, *LOAD_ORDER)
        .agg(F.collect_list(F.struct("until", "records", "volume")).alias("totals"))
        .withColumn("so_far", F.collect_list("totals").over(load_window))
        .withColumn("ruling", active_totals)
        .withColumn("record_count", sum_active("records", "bigint"))
        .select(
            *group_keys,
            F.row_number().over(load_window).alias("revision"),
            "run_id",
            "processed_timestamp_utc",
            "record_count",
            sum_active("volume", "double").alias("total_data_volume_mb"),
            (F.col("record_count") - previous_count).alias("record_change"),
        )
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Diff two table snapshots by key, returning ``old_``/``new_`` columns and a ``change_type``.

    Keys present in both with equal ``columns`` are omitted; NaN compares equal to NaN.
    """

    def prepare_snapshot(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.xxhash64(*key).alias("slot"), *key, F.struct(*columns).alias(alias)
        )

    change_type = first_label(
        {"INSERT": F.col("old").isNull(), "DELETE": F.col("new").isNull()}, "UPDATE"
    )
    return (
        prepare_snapshot(before, "old")
        .join(prepare_snapshot(after, "new"), ["slot", *key], "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            *key,
            change_type.alias("change_type"),
            *(
                F.expr(f"{version}.{c} AS {version}_{c}")
                for c in columns
                for version in ("old", "new")
            ),
        )
    )
