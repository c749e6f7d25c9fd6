"""Data quality and audit queries over archived readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.feeds import READING_KEY, READING_MEASURES, TOWER_FEED, tower_feed
from towerlake.functions.labels import join_labels
from towerlake.layers import READING_COLUMNS
from towerlake.operators import history, quality, tower_ids
from towerlake.operators.validation import validate
from towerlake.operators.versions import build_silver
from towerlake.plans.journal import log_checks
from towerlake.plans.publish import build_gate_checks
from towerlake.runtime import materialise
from towerlake.settings import FeedPolicy
from towerlake.sources.archive import read_table, size_tasks_for
from towerlake.sources.store import TableStore


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_readings")


def row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Bronze row, valid or not, with typed columns and its rule violations."""
    return validate(_read_bronze(spark, data_dir), TOWER_FEED).select(
        "run_id",
        *READING_COLUMNS,
        "event_timestamp_utc",
        "event_date",
        join_labels("quality_errors"),
        join_labels("quality_warnings"),
        "quality_status",
    )


@size_tasks_for("bronze_readings")
def run_quality_gate(
    spark: SparkSession, data_dir: str, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Evaluate the quality gate for each run, log the results and return the run summaries."""
    summary_plan = quality.summarise_runs(
        _read_bronze(spark, data_dir), tower_feed(policy), policy.gate
    )
    summary_df = materialise(summary_plan, "summaries")
    log_checks(
        TableStore.scratch(spark),
        build_gate_checks(summary_df, policy.gate),
        policy.feed_id,
    )
    return summary_df


@size_tasks_for("bronze_readings")
def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per run and rule, including rules with no violations."""
    return quality.rule_counts(_read_bronze(spark, data_dir), TOWER_FEED)


@size_tasks_for("bronze_readings")
def in_run_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each run and flag those with conflicting values."""
    duplicates_df = quality.find_duplicate_keys(
        _read_bronze(spark, data_dir), TOWER_FEED, READING_MEASURES
    )
    return duplicates_df.select(
        "run_id", *READING_KEY, "copies", "distinct_values", "conflicting"
    )


@size_tasks_for("bronze_readings")
def worst_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 towers ranked by invalid row count."""
    return quality.worst_towers(_read_bronze(spark, data_dir), TOWER_FEED)


def affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event dates affected by each run and the number of rows read to rebuild them."""
    return history.summarise_rebuilt_dates(_read_bronze(spark, data_dir), TOWER_FEED)


def date_warning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Silver readings whose event date differs from the file date, with the offset in days."""
    return (
        build_silver(_read_bronze(spark, data_dir), TOWER_FEED)
        .filter("quality_status = 'VALID_WITH_WARNING'")
        .select(*READING_KEY, "run_id", "file_date", "event_date")
        .withColumn("day_offset", F.datediff("event_date", "file_date"))
    )


def wrong_clock_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers with clock skew: Silver event dates more than a week from the file date."""
    return quality.find_clock_skew(
        build_silver(_read_bronze(spark, data_dir), TOWER_FEED)
    )


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region name variants that split aggregates and map each to the most common spelling."""
    return quality.find_region_variants(_read_bronze(spark, data_dir), TOWER_FEED)


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by outcome to show that none are silently dropped."""
    return history.count_row_outcomes(_read_bronze(spark, data_dir), TOWER_FEED)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile first-arrival delays to show how long an event date keeps receiving late data."""
    return history.profile_arrival_delays(_read_bronze(spark, data_dir), TOWER_FEED)


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every reading delivered more than once."""
    return history.build_version_history(_read_bronze(spark, data_dir), TOWER_FEED)


def withdrawn_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings removed from Silver by an invalid correction."""
    return history.find_withdrawn_readings(_read_bronze(spark, data_dir), TOWER_FEED)


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions to each region's daily totals caused by late data and corrections."""
    return history.compute_restatements(_read_bronze(spark, data_dir), TOWER_FEED)


def tower_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tower IDs shared across regions and count readings whose keys differ only by region."""
    return tower_ids.find_id_collisions(read_table(spark, data_dir, "silver_archive"))


def region_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions connected by shared tower IDs, whose collisions must be resolved together."""
    return tower_ids.group_regions_by_shared_ids(
        read_table(spark, data_dir, "silver_archive")
    )
