"""Test sketches against exact values, and models on held-out days."""

from __future__ import annotations

from math import ceil

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_table_df, gold_row
from tests.support import get_archive_path, values
from towerlake.models import classifier, clusters
from towerlake.operators import sketches

REGION_HOUR_KEY = ["region", "event_hour_utc"]


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_archive):
    return (
        awkward_archive
        if request.param == "awkward"
        else get_archive_path(request.param)
    )


def assert_near_rank(estimate, numbers, quantile):
    """Assert that the estimate occurs in ``numbers`` within n/10000 + 1 of the target rank."""
    sorted_numbers = np.sort(numbers)
    min_rank = sorted_numbers.searchsorted(estimate) + 1
    max_rank = sorted_numbers.searchsorted(estimate, "right")
    target_rank = ceil(quantile * len(sorted_numbers))
    tolerance = len(sorted_numbers) / 10_000 + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_active_tower_estimates_are_accurate_at_high_cardinality(spark):
    readings_df = spark.range(400_000).selectExpr(
        "'North' AS region",
        "date_from_unix_date(int(id % 2)) AS event_date",
        "1 + id DIV 2 + id % 2 * 50000 AS tower_id",
    )
    estimates_df = sketches.estimate_active_towers(
        sketches.build_tower_sketches(readings_df)
    )
    expected = [(200_000, 200_000), (200_000, 250_000)] * 2
    sorted_df = estimates_df.orderBy("scope", "event_date").select(
        "towers_day", "towers_7d"
    )
    np.testing.assert_allclose(sorted_df.collect(), expected, rtol=0.03)


def test_approximate_percentiles_with_nan_merge_across_partitions(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, double('nan'), hash(id)) AS x"
    )
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.95}
    estimates = df.agg(*sketches.approximate_percentiles(F.col("x"), quantiles)).first()
    numbers = df.toArrow()["x"].to_numpy()
    for name, quantile in quantiles.items():
        assert_near_rank(estimates[name], numbers, quantile)


def test_classifier_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    features = dict.fromkeys(classifier.FEATURES, F.col("id"))
    training_df = spark.range(100).withColumns(
        features | {"is_incident": F.col("id") >= 50}
    )
    predictions_df = classifier.with_probability(
        training_df, classifier.train(training_df)
    )
    assert values(predictions_df.filter("id IN (0, 99)"), "id", "probability") == [
        (0, 0.0),
        (99, 1.0),
    ]


def test_classifier_predicts_one_half_without_positive_labels(spark):
    training_df = spark.range(3).withColumn("is_incident", F.lit(False))
    predictions_df = classifier.with_probability(
        training_df, classifier.train(training_df)
    )
    assert values(predictions_df, "probability") == [0.5] * 3


@pytest.mark.parametrize("regions", [0, 1, 3])
def test_fewer_profiles_than_clusters_yields_one_cluster_per_profile(spark, regions):
    active_rows = [
        gold_row(timestamp_at(hours=hour), region=f"Peak at {hour}")
        for hour in range(regions)
    ]
    hourly_df = make_table_df(
        spark, "hourly_archive", [*active_rows, gold_row(volume=0.0, region="Idle")]
    )
    clusters_df = clusters.cluster_profiles(clusters.build_load_profiles(hourly_df))
    assert values(clusters_df, "cluster_id", "distance") == [
        (cluster_id, 0.0) for cluster_id in range(regions)
    ]
