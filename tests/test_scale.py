"""Scalability tests for skew handling, scan pruning and shuffle counts."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, timestamp_at, day, write_landing_file, epoch, csv_line
from tests.support import get_archive_path, assert_same_rows, measured, run_duckdb_query
from towerlake.feeds import TOWER_FEED
from towerlake.operators import skew
from towerlake.operators.dates import filter_bronze_by_dates
from towerlake.operators.validation import validate
from towerlake.operators.versions import (
    DateDistribution,
    standardise_versions,
    by_key,
    by_sender,
    compute_date_statistics,
    with_version_flags,
)
from towerlake.plans.load import DailyLoad
from towerlake.plans.publish import bootstrap_from_history, publish_silver
from towerlake.queries import monitoring, publishing_sql, quality_sql
from towerlake.queries.catalogue import QUERIES
from towerlake.runtime import configured
from towerlake.sources.archive import read_table, table_path
from towerlake.sources.deliveries import Delivery

PER_KEY_QUERIES = {
    "row_rules": quality_sql.ROW_RULES,
    "row_accounting": quality_sql.ROW_ACCOUNTING,
    "late_arrival_profile": quality_sql.LATE_ARRIVAL_PROFILE,
    "reading_versions": quality_sql.READING_VERSIONS,
    "withdrawn_readings": quality_sql.WITHDRAWN_READINGS,
    "gold_restatements": quality_sql.GOLD_RESTATEMENTS,
    "silver_rebuild": publishing_sql.SILVER_REBUILD,
}


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture(scope="module", params=[1, 50], ids=["one reading", "one tower"])
def lopsided_bronze(request, spark, tmp_path_factory):
    """Return a skewed copy of archived Bronze, stored in eight files.

    A third of the rows are reassigned to a single tower, at one or many timestamps.
    """
    archive_path = str(tmp_path_factory.mktemp("lopsided"))
    key_hash = "hash(region, tower_id, epoch_seconds)"
    hot_key_values = {
        "region": "'North'",
        "tower_id": 1,
        "epoch_seconds": f"{epoch()} + pmod({key_hash}, {request.param})",
        "run_id": "'001'",
    }
    skewed_columns = {
        name: F.expr(f"if({key_hash} % 3 = 0, {value}, {name})")
        for name, value in hot_key_values.items()
    }
    skewed_df = read_table(
        spark, get_archive_path("sf0.01"), "bronze_readings"
    ).withColumns(skewed_columns)
    skewed_df.repartition(8).write.parquet(table_path(archive_path, "bronze_readings"))
    return read_table(spark, archive_path, "bronze_readings")


def collect_date_statistics(df):
    return DateDistribution.of(compute_date_statistics(df, TOWER_FEED).collect())


def max_partition_rows(df):
    with configured(df.sparkSession, "spark.sql.adaptive.enabled", False):
        return df.rdd.glom().map(len).max()


def test_validation_spreads_hot_tower_across_partitions(lopsided_bronze):
    assert (
        max_partition_rows(validate(lopsided_bronze, TOWER_FEED))
        < lopsided_bronze.count() / 5
    )


def test_versioning_spreads_hot_tower_across_partitions(lopsided_bronze):
    versions_df = standardise_versions(lopsided_bronze, TOWER_FEED)
    distribution = collect_date_statistics(lopsided_bronze)
    for partitioner in (by_key, by_sender, distribution.by_date):
        flagged_df = with_version_flags(
            versions_df, TOWER_FEED, partitioner, is_even=distribution.is_even
        )
        assert max_partition_rows(flagged_df) < lopsided_bronze.count() / 5


def test_rebuild_splits_large_date_into_single_date_partitions(spark):
    df = spark.range(120_000).selectExpr(
        "'North' AS region",
        "id AS tower_id",
        "if(id % 3 = 0, 0, id % 9) * 86400 AS epoch_seconds",
    )
    distribution = collect_date_statistics(df.withColumn("run_id", F.lit("001")))
    partitioned_df = distribution.by_date(TOWER_FEED.standardise(df), TOWER_FEED)
    partition_stats_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_distinct("event_date")
    )
    _, row_counts, date_counts = zip(*partition_stats_df.collect(), strict=True)
    assert (sum(row_counts), set(date_counts)) == (120_000, {1})
    assert max(row_counts) <= max(
        120_000 / spark.sparkContext.defaultParallelism, 21_000
    )


@pytest.mark.parametrize("date_rows", [3_000_000, 18_000_000])
def test_rebuild_partition_size_stays_bounded_as_daily_volume_grows(spark, date_rows):
    df = spark.sql("SELECT 'North' AS region, 1L AS tower_id, 0L AS epoch_seconds")
    distribution = DateDistribution(
        {day(offset): date_rows for offset in range(20)}, is_even=True
    )
    num_partitions = distribution.by_date(
        TOWER_FEED.standardise(df), TOWER_FEED
    ).rdd.getNumPartitions()
    assert 20 * date_rows / num_partitions <= 500_000


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(8_000).selectExpr("0 AS key", "id")
    lookup_df = spark.sql("SELECT 0 AS key")
    joined_df = skew.join_salted(skewed_df.hint("merge"), lookup_df, ["key"], ["id"])
    assert max_partition_rows(joined_df) < 8_000 / 2
    assert joined_df.count() == 8_000


@pytest.mark.parametrize("named_keys", [5, 1])
@pytest.mark.parametrize("name", PER_KEY_QUERIES)
def test_results_do_not_depend_on_hot_key_detection(
    spark, awkward_archive, monkeypatch, name, named_keys
):
    """A limit of five hot keys pre-aggregates only those; a limit of one pre-aggregates all."""
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 2)
    monkeypatch.setattr(skew, "MOST_NAMED_KEYS", named_keys)
    monkeypatch.setattr(skew, "OVERCROWDED_ROWS", 2 if named_keys == 1 else 1_000)
    expected = run_duckdb_query(awkward_archive, PER_KEY_QUERIES[name])
    assert_same_rows(QUERIES[name](spark, awkward_archive), expected)


def test_single_date_filter_is_pushed_down_to_parquet(spark):
    bronze_df = read_table(spark, get_archive_path("sf0.001"), "bronze_readings")
    pushed_filters = re.search(
        r"PushedFilters: .*",
        get_query_plan(filter_bronze_by_dates(bronze_df, [DAY], TOWER_FEED)),
    )[0]
    assert f"GreaterThanOrEqual(epoch_seconds,{epoch()})" in pushed_filters


def test_scan_is_pruned_with_many_non_contiguous_dates(spark, tmp_path):
    bronze_df = read_table(spark, get_archive_path("sf0.001"), "bronze_readings")
    filter_bronze_by_dates(bronze_df, [day(-9)], TOWER_FEED).write.parquet(
        str(tmp_path / "run")
    )
    stored_df = spark.read.parquet(str(tmp_path / "run"))
    outlier_dates = [day(-4_000 - 2 * step) for step in range(200)]
    with measured(spark, tmp_path) as metrics:
        filter_bronze_by_dates(stored_df, [DAY, *outlier_dates], TOWER_FEED).count()
    assert metrics["read"] == 0 < stored_df.count()


def test_rebuild_scans_bronze_once_and_daily_load_prunes_other_dates(
    spark, store, tmp_path_factory
):
    bronze_df = read_table(spark, get_archive_path("sf0.01"), "bronze_readings")
    bootstrap_from_history(store, bronze_df)
    with measured(spark, tmp_path_factory.mktemp("rebuild")) as metrics:
        publish_silver(store)
    assert metrics["read"] < 1.01 * bronze_df.count()

    load_dir = tmp_path_factory.mktemp("load")
    path = write_landing_file(
        load_dir,
        [csv_line(tower_id, timestamp_at(30)) for tower_id in range(1, 2_001)],
        day(30),
    )
    with measured(spark, load_dir) as metrics:
        DailyLoad(store, Delivery(str(path), day(30), "new", timestamp_at(31))).run()
    assert metrics["read"] < 8 * 2_000
    assert metrics["jobs"] <= 33


def test_bronze_to_anomalies_uses_skew_probe_one_scan_and_three_shuffles(
    spark, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        scores_df = monitoring.bronze_to_anomalies(spark, get_archive_path("sf0.001"))
        scores_df.count()
    assert (
        metrics["read"]
        <= 2 * read_table(spark, get_archive_path("sf0.001"), "bronze_readings").count()
    )
    operators = get_plan_operators(scores_df)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 3)
    assert "source_file" not in get_query_plan(scores_df)


@pytest.mark.parametrize(
    "name", ["anomaly_ticket_match", "incident_context", "overlapping_runs"]
)
def test_range_joins_avoid_cartesian_and_nested_loop_joins(spark, name):
    operators = get_plan_operators(QUERIES[name](spark, get_archive_path("sf0.001")))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
