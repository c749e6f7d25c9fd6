"""Monitoring: reconcile both Gold tables with Silver, score anomalies and log the three checks."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions.labels import severity
from towerlake.layers import GOLD_DAILY, GOLD_HOURLY, SILVER
from towerlake.operators.anomalies import overall_anomaly_status
from towerlake.operators.baselines import expand_dates_with_lookback
from towerlake.operators.dates import event_date_in
from towerlake.operators.reconcile import find_mismatches
from towerlake.operators.rollups import DAILY_GRAIN
from towerlake.plans.errors import ReconciliationFailed
from towerlake.plans.journal import Record, format_counts, log_checks
from towerlake.plans.publish import publish_scores
from towerlake.runtime import create_local_dataframe, run_concurrently
from towerlake.settings import DetectorConfig, FeedPolicy
from towerlake.sources.store import TableStore, Table

RECONCILIATION_CHECKS = {
    GOLD_HOURLY: "silver_gold_hourly_reconciliation",
    GOLD_DAILY: "silver_gold_daily_reconciliation",
}
ANOMALY_CHECK = "historical_anomaly_detection"
SCORE_COUNTS = ("evaluated_rows", "baseline_eligible_rows", "anomaly_rows")

_PERIOD_TYPE = "struct<hourly: boolean, start: timestamp_ntz>"


def count_mismatches(
    silver: DataFrame,
    gold_by_table: Mapping[Table, DataFrame],
    dates: Collection[date],
    policy: FeedPolicy,
) -> dict[Table, int]:
    """Count each Gold table's groups that differ from Silver on the given dates, in one pass.

    Each Silver reading is exploded into one *period* (an hour or a whole day) per Gold table.
    """

    def build_period(table: Table) -> Column:
        period_start = (
            F.col("event_hour_utc") if table is GOLD_HOURLY else F.col("event_date")
        )
        return F.struct(
            F.lit(table is GOLD_HOURLY).alias("hourly"), period_start.alias("start")
        )

    def explode_periods(df: DataFrame, *tables: Table) -> DataFrame:
        periods = F.array(*(build_period(table).cast(_PERIOD_TYPE) for table in tables))
        return (
            df.filter(event_date_in(dates))
            .select("*", F.inline(periods))
            .drop("event_hour_utc")
        )

    gold_df = reduce(
        DataFrame.unionByName,
        (explode_periods(gold_by_table[table], table) for table in gold_by_table),
    )
    mismatches_df = find_mismatches(
        explode_periods(silver, *gold_by_table),
        gold_df,
        (*DAILY_GRAIN, "hourly", "start"),
        non_finite=policy.reconcile_non_finite,
    )
    counts = dict(mismatches_df.groupBy("hourly").count().collect())
    return {table: counts.get(table is GOLD_HOURLY, 0) for table in gold_by_table}


def build_reconciliation_checks(counts_df: DataFrame) -> DataFrame:
    """Build a quality log row for each ``check_name`` and its ``mismatched_groups`` count."""
    status = F.expr("if(mismatched_groups = 0, 'PASS', 'FAIL')")
    return counts_df.withColumns(
        {
            "stage": F.lit("gold"),
            "status": status,
            "severity": severity(status),
            "observed_value": F.col("mismatched_groups").cast("string"),
            "expected_value": F.lit("no group differs"),
            "handling": F.lit("the run fails; repair the dates that differ"),
        }
    )


def build_run_checks(
    spark: SparkSession, run_id: str, mismatch_counts: Mapping[Table, int]
) -> DataFrame:
    records = (
        {
            "run_id": run_id,
            "check_name": RECONCILIATION_CHECKS[table],
            "mismatched_groups": count,
        }
        for table, count in mismatch_counts.items()
    )
    schema = {"run_id": "string", "check_name": "string", "mismatched_groups": "bigint"}
    return build_reconciliation_checks(create_local_dataframe(spark, records, schema))


def _build_anomaly_check(
    counts_df: DataFrame, run_id: str, detector: DetectorConfig
) -> DataFrame:
    return counts_df.withColumns(
        {
            "run_id": F.lit(run_id),
            "stage": F.lit("gold"),
            "check_name": F.lit(ANOMALY_CHECK),
            "status": overall_anomaly_status(),
            "severity": severity(overall_anomaly_status()),
            "observed_value": format_counts(*SCORE_COUNTS),
            "expected_value": F.lit(f"scores below {detector.threshold}"),
            "handling": F.lit("operations is warned; the data stays published"),
        }
    )


def monitor_run(
    store: TableStore,
    silver: DataFrame,
    hourly_df: DataFrame,
    daily_df: DataFrame,
    run_id: str,
    dates: Collection[date],
    policy: FeedPolicy = FeedPolicy(),
) -> DataFrame:
    """Write anomaly scores and check results for a run's dates, and return the three checks.

    A mismatch doesn't raise here, so that the results are persisted before the run fails.
    """
    mismatch_counts, score_result = run_concurrently(
        store.spark,
        lambda: count_mismatches(
            silver, {GOLD_HOURLY: hourly_df, GOLD_DAILY: daily_df}, dates, policy
        ),
        lambda: publish_scores(store, hourly_df, policy.detector, dates),
    )
    counts_df = create_local_dataframe(
        store.spark, [score_result.totals], dict.fromkeys(SCORE_COUNTS, "bigint")
    )
    checks_df = build_run_checks(store.spark, run_id, mismatch_counts).unionByName(
        _build_anomaly_check(counts_df, run_id, policy.detector),
        allowMissingColumns=True,
    )
    log_checks(store, checks_df, policy.feed_id)
    return checks_df.select(
        "check_name", "status", "severity", "mismatched_groups", *SCORE_COUNTS
    )


def monitor_store(
    store: TableStore, run_id: str, dates: Collection[date], policy: FeedPolicy
) -> DataFrame:
    """Run the monitoring checks on the store's tables, reading only the required partitions."""
    return monitor_run(
        store,
        store.read(SILVER, event_date=dates),
        store.read(
            GOLD_HOURLY, event_date=expand_dates_with_lookback(dates, policy.detector)
        ),
        store.read(GOLD_DAILY, event_date=dates),
        run_id,
        dates,
        policy,
    )


def require_reconciled(checks_df: DataFrame) -> Record:
    """Raise if any of a run's checks failed; otherwise return its anomaly summary."""
    checks_by_name = {check.check_name: check for check in checks_df.collect()}
    if failed_checks := [
        check for check in checks_by_name.values() if check.status == "FAIL"
    ]:
        details = (
            f"{check.check_name}: {check.mismatched_groups}" for check in failed_checks
        )
        raise ReconciliationFailed(
            f"Groups that differ from Silver: {', '.join(details)}"
        )
    anomaly_check = checks_by_name[ANOMALY_CHECK]
    return {
        "rows": anomaly_check.evaluated_rows,
        "baseline_eligible_rows": anomaly_check.baseline_eligible_rows,
        "anomaly_rows": anomaly_check.anomaly_rows,
        "anomaly_status": anomaly_check.status,
    }
