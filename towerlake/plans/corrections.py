"""Change what is published without a new file: merge, roll back, replay quarantine, repair Gold."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import astuple, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.feeds import READING_KEY, READING_MEASURES, tower_feed
from towerlake.layers import (
    ANOMALIES,
    BRONZE,
    GOLD_DAILY,
    GOLD_HOURLY,
    QUARANTINE,
    SILVER,
)
from towerlake.operators.baselines import expand_dates_with_lookback
from towerlake.operators.dates import (
    affected_dates,
    collect_distinct_dates,
    event_date_in,
)
from towerlake.operators.history import diff_snapshots
from towerlake.operators.quality import summarise_runs
from towerlake.operators.reconcile import compare_totals
from towerlake.operators.rollups import rollup
from towerlake.operators.validation import accepted, validate
from towerlake.operators.versions import build_silver
from towerlake.plans.bronze import read_history, roll_back_runs, get_run_distribution
from towerlake.plans.journal import log_checks
from towerlake.plans.monitor import build_run_checks, count_mismatches
from towerlake.plans.publish import (
    GOLD_GRAINS,
    publish_gold_tables,
    publish_gold,
    publish_quarantine,
    publish_scores,
    publish_silver,
    overwrite_date_partitions,
)
from towerlake.runtime import materialise_summary, materialise, run_concurrently
from towerlake.settings import FeedPolicy, SignalRange
from towerlake.sources.store import TableStore, Table


def _rescore(store: TableStore, dates: Collection[date], policy: FeedPolicy) -> None:
    history = store.read(
        GOLD_HOURLY, event_date=expand_dates_with_lookback(dates, policy.detector)
    )
    publish_scores(store, history, policy.detector, dates)


def rescore_dependent_dates(
    store: TableStore, rebuilt: Collection[date], policy: FeedPolicy = FeedPolicy()
) -> list[date]:
    """Score the dates again whose baselines reach back to a rebuilt date, and list them."""
    stored = map(
        date.fromisoformat, sorted(store.partitions(GOLD_HOURLY, "event_date"))
    )
    lookback = policy.detector.lookback_days
    stale = [
        day
        for day in stored
        if any(0 < (day - past).days <= lookback for past in rebuilt)
    ]
    _rescore(store, stale, policy)
    return stale


def _refresh_downstream_layers(
    store: TableStore, dates: Collection[date], policy: FeedPolicy
) -> None:
    """Bring some dates of the later layers, where the store has them, in line with Silver."""
    for table in filter(store.has, GOLD_GRAINS):
        publish_gold(store, table, store.read(SILVER, event_date=dates), dates)
    if store.has(ANOMALIES):
        _rescore(store, dates, policy)


def rebuild_layers(store: TableStore, policy: FeedPolicy = FeedPolicy()) -> None:
    """Rebuild the quarantine, Silver, Gold and the scores from all of Bronze under a policy."""
    feed = tower_feed(policy)
    publish_quarantine(store, store.read(BRONZE), feed)
    publish_silver(store, feed)
    publish_gold_tables(store, store.read(SILVER))
    publish_scores(store, store.read(GOLD_HOURLY), policy.detector)


def merge_run(
    store: TableStore, run_id: str, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Merge a run into Silver, without the gate, and return the changes to published measures."""
    feed = tower_feed(policy)
    dates = get_run_distribution(store, run_id, feed).dates
    before = publish_silver(store, feed, dates).before.read(SILVER)
    _refresh_downstream_layers(store, dates, policy)
    return diff_snapshots(
        before, store.read(SILVER, event_date=dates), READING_KEY, READING_MEASURES
    )


def roll_back_failed_runs(
    store: TableStore, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Take the runs that fail the gate out of Silver, and return the keys whose version changes.

    Their rows stay in Bronze, but later rebuilds leave them out as well. They are marked last, so
    that a job which dies halfway finds them again.
    """
    feed = tower_feed(policy)
    summaries = summarise_runs(read_history(store, feed)[0], feed, policy.gate)
    failed = [
        run.run_id
        for run in summaries.filter("status = 'FAIL'").select("run_id").collect()
    ]
    touched = affected_dates(store.read(BRONZE, run_id=failed), feed)
    history, census = read_history(store, feed, touched)
    admitted = history.filter(~F.col("run_id").isin(failed))
    after = materialise(
        build_silver(admitted, feed, census.by_date, census.is_even), "silver"
    )

    before = store.read(SILVER, event_date=touched)
    key = (*READING_KEY, "event_date")
    changes = materialise(
        diff_snapshots(before, after, key, ["run_id", "data_volume_mb"]), "rollback"
    )
    changed = collect_distinct_dates(changes)
    overwrite_date_partitions(
        store, SILVER, after.filter(event_date_in(changed)), changed
    )
    _refresh_downstream_layers(store, touched, policy)
    roll_back_runs(store, failed)

    effect = F.expr(
        "decode(change_type, 'DELETE', 'REMOVED', 'INSERT', 'RESTORED', 'REVERTED')"
    )
    values = changes.drop(*key, "change_type").columns
    return changes.select(*READING_KEY, effect.alias("effect"), *values)


def widen_signal_range(
    store: TableStore, wider: SignalRange, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Release the rows that a wider signal range accepts, and tell which of them got published.

    A wider range can't invalidate a row, and the quarantine holds every copy of a repeated key.
    So only the quarantine has to be judged again, not all of Bronze.
    """
    if not wider.covers(policy.signal_range):
        raise ValueError(
            f"{wider} doesn't cover {policy.signal_range}; that takes a full rebuild"
        )
    feed = tower_feed(replace(policy, signal_range=wider))

    def released_from(tables: TableStore) -> DataFrame:
        return accepted(validate(tables.read(QUARANTINE).select(*BRONZE.columns), feed))

    run_ids, dates = (
        released_from(store).agg(*map(F.collect_set, ("run_id", "event_date"))).first()
    )
    publish_silver(store, feed, dates)
    _refresh_downstream_layers(store, dates, policy)
    held = store.read(QUARANTINE, run_id=run_ids).select(*BRONZE.columns)
    released = released_from(publish_quarantine(store, held, feed, run_ids).before)

    version = [*READING_KEY, "run_id"]
    was_rejected = ~F.col("signal_strength").between(*astuple(policy.signal_range))
    winners = store.read(SILVER, event_date=dates).filter(was_rejected)
    published = winners.select(*version, F.lit(True).alias("published"))
    return released.join(published, version, "left").fillna({"published": False})


def _repair_table(
    store: TableStore,
    table: Table,
    silver: DataFrame,
    dates: Collection[date],
    policy: FeedPolicy,
) -> tuple[DataFrame, int]:
    """Repair one Gold table; gives the report per date and the groups that still differ."""
    fresh = materialise(rollup(silver, GOLD_GRAINS[table]), "totals")
    stored = store.read(table, event_date=dates)
    non_finite = policy.reconcile_non_finite
    found = compare_totals(fresh, stored, GOLD_GRAINS[table], non_finite=non_finite)
    plan = found.groupBy("event_date").agg(
        F.expr("count_if(reasons = 'missing_in_gold') AS groups_added"),
        F.expr("count_if(reasons = 'missing_in_silver') AS groups_removed"),
        F.expr("count_if(reasons NOT LIKE 'missing%') AS groups_corrected"),
    )
    report = materialise_summary(plan)
    damaged = [row.event_date for row in report.collect()]
    before = overwrite_date_partitions(
        store, table, fresh.filter(event_date_in(damaged)), damaged
    ).before.read(table)
    after = store.read(table, event_date=damaged)
    for name, rows in (("rows_before", before), ("rows_after", after)):
        sizes = rows.groupBy("event_date").agg(F.count("*").alias(name))
        report = report.join(sizes, "event_date", "left").fillna(0)
    grain = F.lit(table.name.removeprefix("gold-")).alias("grain")
    remaining = count_mismatches(silver, {table: after}, damaged, policy)
    return report.select(grain, "*"), remaining[table]


def repair_gold(
    store: TableStore, silver: DataFrame, run_id: str, policy: FeedPolicy = FeedPolicy()
) -> DataFrame:
    """Republish the Gold dates that disagree with Silver, check them again and log the result.

    Dates that Silver no longer holds are left alone. Returns what changed per grain and date.
    """
    dates = collect_distinct_dates(silver)
    (hourly, hourly_left), (daily, daily_left) = run_concurrently(
        store.spark,
        lambda: _repair_table(store, GOLD_HOURLY, silver, dates, policy),
        lambda: _repair_table(store, GOLD_DAILY, silver, dates, policy),
    )
    if store.has(ANOMALIES):
        _rescore(store, collect_distinct_dates(hourly), policy)
    checks = build_run_checks(
        store.spark, run_id, {GOLD_HOURLY: hourly_left, GOLD_DAILY: daily_left}
    )
    log_checks(store, checks, policy.feed_id)
    return hourly.union(daily)
