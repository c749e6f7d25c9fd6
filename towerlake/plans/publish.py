"""Write steps for each layer of a store, shared by loads, corrections and repairs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from towerlake.feeds import TOWER_FEED, Feed, tower_feed
from towerlake.functions.times import timestamp_literal, utc_now
from towerlake.layers import (
    ANOMALIES,
    BRONZE,
    GOLD_DAILY,
    GOLD_HOURLY,
    QUARANTINE,
    SILVER,
)
from towerlake.operators.anomalies import score_counts
from towerlake.operators.baselines import expand_dates_with_lookback, score_hours
from towerlake.operators.dates import event_date_in
from towerlake.operators.health import ROW_QUALITY_CHECK
from towerlake.operators.quality import apply_quality_gate, quality_count_aggregates
from towerlake.operators.rollups import DAILY_GRAIN, HOURLY_GRAIN, rollup
from towerlake.operators.validation import (
    filter_invalid_rows,
    prefilter_invalid_rows,
    validate,
)
from towerlake.operators.versions import DateDistribution, build_silver
from towerlake.plans.bronze import index_runs, read_history
from towerlake.plans.journal import format_counts, log_checks
from towerlake.runtime import cached, create_local_dataframe, run_concurrently
from towerlake.settings import DetectorConfig, QualityGate, FeedPolicy
from towerlake.sources.store import ReplaceResult, TableStore, Table

GOLD_GRAINS = {GOLD_HOURLY: HOURLY_GRAIN, GOLD_DAILY: DAILY_GRAIN}
SUMMARY_COUNTS = (
    "input_rows",
    "invalid_rows",
    "warning_rows",
    "date_mismatch_rows",
    "invalid_rate",
)

Dates = Collection[date] | None


def with_update_time(df: DataFrame) -> DataFrame:
    return df.withColumn("updated_timestamp_utc", timestamp_literal(utc_now()))


def overwrite_date_partitions(
    store: TableStore, table: Table, df: DataFrame, dates: Dates, **options: Any
) -> ReplaceResult:
    """Overwrite the given date partitions (all if None) and count the rows written.

    Target partitions with no new rows are cleared. Each task writes one file per date; a shuffle
    to reduce the file count is only worthwhile for a full overwrite.
    """
    options = {
        "totals": [F.count("*").alias("rows")],
        "rebalance": dates is None,
    } | options
    return store.replace(table, with_update_time(df), event_date=dates, **options)


def build_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with a quarantine timestamp."""
    return filter_invalid_rows(validated_df).withColumn(
        "quarantined_timestamp_utc", timestamp_literal(utc_now())
    )


def publish_quarantine(
    store: TableStore,
    df: DataFrame,
    feed: Feed = TOWER_FEED,
    run_ids: Collection[str] | None = None,
) -> ReplaceResult:
    """Quarantine invalid rows with their reasons, overwriting the given runs (all if None)."""
    with cached(prefilter_invalid_rows(df, feed)) as candidates_df:
        return store.replace(
            QUARANTINE,
            build_quarantine_rows(validate(candidates_df, feed)),
            run_id=run_ids,
        )


def build_gate_checks(summary_df: DataFrame, gate: QualityGate) -> DataFrame:
    """Build quality log rows from per-run quality summaries."""
    return summary_df.withColumns(
        {
            "stage": F.lit("silver"),
            "check_name": F.lit(ROW_QUALITY_CHECK),
            "observed_value": format_counts(*SUMMARY_COUNTS),
            "expected_value": F.lit(f"invalid_rate < {gate.failure}"),
            "handling": F.lit(
                "invalid rows go to quarantine; a failing run isn't published"
            ),
        }
    )


def validate_and_quarantine_run(
    store: TableStore, run_id: str, distribution: DateDistribution, policy: FeedPolicy
) -> Row:
    """Quarantine a run's invalid rows, then log and return the summary observed in that pass."""
    bronze_df = store.read(BRONZE, run_id=[run_id])
    observation = Observation()
    validated_df = validate(bronze_df, tower_feed(policy), is_even=distribution.is_even)
    invalid_df = build_quarantine_rows(
        validated_df.observe(observation, *quality_count_aggregates())
    )
    # Avoid another shuffle so the metrics stay in the result stage, where Spark counts each task once.
    store.replace(QUARANTINE, invalid_df, rebalance=False, run_id=[run_id])
    schema = {"run_id": "string"} | dict.fromkeys(observation.get, "bigint")
    counts_df = create_local_dataframe(
        store.spark, [{"run_id": run_id} | observation.get], schema
    )
    summary_df = apply_quality_gate(counts_df, policy.gate)
    log_checks(store, build_gate_checks(summary_df, policy.gate), policy.feed_id)
    return summary_df.first()


def write_silver(
    store: TableStore,
    history_df: DataFrame,
    distribution: DateDistribution,
    feed: Feed = TOWER_FEED,
    dates: Dates = None,
) -> ReplaceResult:
    """Build and write Silver from Bronze rows. No rebalance is needed after version resolution."""
    silver_df = build_silver(
        history_df, feed, distribution.by_date, distribution.is_even
    )
    return overwrite_date_partitions(store, SILVER, silver_df, dates, rebalance=False)


def publish_silver(
    store: TableStore, feed: Feed = TOWER_FEED, dates: Dates = None
) -> ReplaceResult:
    """Rebuild Silver for the given dates (all if None) in one pass over their Bronze rows."""
    return write_silver(store, *read_history(store, feed, dates), feed, dates)


def publish_gold(
    store: TableStore, table: Table, silver: DataFrame, dates: Dates = None
) -> ReplaceResult:
    """Recompute one Gold table for the given dates (all if None) from their Silver rows."""
    return overwrite_date_partitions(
        store, table, rollup(silver, GOLD_GRAINS[table]), dates
    )


def publish_gold_tables(store: TableStore, silver: DataFrame) -> None:
    run_concurrently(
        store.spark,
        lambda: publish_gold(store, GOLD_HOURLY, silver),
        lambda: publish_gold(store, GOLD_DAILY, silver),
    )


def publish_scores(
    store: TableStore,
    hourly_df: DataFrame,
    detector: DetectorConfig = DetectorConfig(),
    dates: Dates = None,
) -> ReplaceResult:
    """Write hourly anomaly scores for the given dates (all if None), reading only required history."""
    if dates is None:
        scores_df = score_hours(hourly_df, detector)
    else:
        history_df = hourly_df.filter(
            event_date_in(expand_dates_with_lookback(dates, detector))
        )
        scores_df = score_hours(history_df, detector).filter(event_date_in(dates))
    return overwrite_date_partitions(
        store, ANOMALIES, scores_df, dates, totals=score_counts()
    )


def bootstrap_from_history(
    store: TableStore, history_df: DataFrame, feed: Feed = TOWER_FEED
) -> None:
    """Initialise a store by copying existing Bronze rows and deriving Silver and Gold from them."""

    def derive_layers() -> None:
        write_silver(store, history_df, index_runs(store, history_df, feed), feed)
        publish_gold_tables(store, store.read(SILVER))

    run_concurrently(
        store.spark,
        derive_layers,
        lambda: store.replace(BRONZE, history_df, rebalance=False),
    )
