"""Load secondary feeds: folders of many small daily files, and feeds with a different schema.

A *sweep* batch-loads the pending files of all feeds with a fixed number of Spark jobs. Each file
is a separate run and the feed is part of every key, so no file or feed can block another.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake import layers
from towerlake.feeds import TOWER_KEY, Feed, tower_feed
from towerlake.functions.labels import first_label
from towerlake.functions.times import timestamp_literal, utc_now
from towerlake.layers import MANIFEST, QUARANTINE_AUDIT_COLUMNS
from towerlake.operators.dates import collect_distinct_dates, filter_bronze_by_dates
from towerlake.operators.landing import audit_files
from towerlake.operators.manifest import CONTENT_KEY, RUN_KEY, decide_load_actions
from towerlake.operators.quality import apply_quality_gate, quality_count_aggregates
from towerlake.operators.reconcile import find_mismatches
from towerlake.operators.rollups import rollup
from towerlake.operators.validation import accepted, validate
from towerlake.operators.versions import LOAD_ORDER, build_silver
from towerlake.plans.journal import append_checks, with_log_date
from towerlake.plans.monitor import RECONCILIATION_CHECKS, build_reconciliation_checks
from towerlake.plans.publish import (
    GOLD_GRAINS,
    SUMMARY_COUNTS,
    build_quarantine_rows,
    build_gate_checks,
    with_update_time,
)
from towerlake.runtime import materialise, run_concurrently
from towerlake.settings import FeedPolicy
from towerlake.sources.deliveries import with_lineage
from towerlake.sources.folders import (
    list_files,
    read_files,
    with_hashes,
    with_header_lines,
)
from towerlake.sources.store import TableStore, Table

_FEED_COLUMNS = {"feed_id": "bigint"}
_FEED_DATE_KEY = ["feed_id", "event_date"]


def _partition_by_sweep(table: Table) -> Table:
    """Partition by sweep, since partitioning by run would create a directory per small file."""
    columns = (
        table.columns | _FEED_COLUMNS | {"source_path": "string", "sweep_id": "string"}
    )
    return Table(
        f"folder-{table.name}",
        columns,
        ("sweep_id",),
        tuple(RUN_KEY),
        table.clustered_by,
    )


def _make_multi_feed_table(table: Table, **extra_columns: str) -> Table:
    return replace(
        table,
        name=f"folder-{table.name}",
        columns=_FEED_COLUMNS | table.columns | extra_columns,
    )


FOLDER_BRONZE = _partition_by_sweep(layers.BRONZE)
FOLDER_QUARANTINE = _partition_by_sweep(layers.QUARANTINE)
FOLDER_SILVER = _make_multi_feed_table(layers.SILVER)
FOLDER_GOLD = {
    table: _make_multi_feed_table(table, last_file_id="bigint") for table in GOLD_GRAINS
}


class LandingSweep:
    """Batch-load the landing folders under a fully qualified ``root``.

    Rerunning a sweep overwrites its rows. ``registry_df`` maps each ``source_path`` to its
    ``file_id``, ``feed_id`` and ``modified_at``.
    """

    def __init__(
        self,
        store: TableStore,
        root: str,
        registry_df: DataFrame,
        sweep_id: str,
        policy: FeedPolicy = FeedPolicy(),
    ):
        self.store = store
        self.root = root
        self.registry = registry_df.select(
            "source_path", "file_id", "feed_id", "modified_at"
        )
        self.sweep_id = sweep_id
        self.policy = policy
        self.feed = replace(tower_feed(policy), sender=("feed_id", *TOWER_KEY))

    def ingest(self) -> DataFrame:
        """Write Bronze and quarantine for all conforming files; return their quality gate results."""
        return self._screen(self._conforming(), self.sweep_id)

    def load(self) -> None:
        """Load content with no SUCCESS entry in the manifest through to Gold, and reconcile it.

        Files are applied in arrival order. A duplicate file within the same sweep is loaded only
        if the original fails the quality gate.
        """
        hashed_df = with_hashes(self._conforming(), self.root)
        copy_number = F.row_number().over(
            Window.partitionBy(*CONTENT_KEY).orderBy(*LOAD_ORDER)
        )
        pending_df = decide_load_actions(hashed_df, self.store.read(MANIFEST)).filter(
            "decision <> 'SKIP'"
        )
        pending_df = materialise(
            pending_df.withColumn("copy", copy_number), "waiting-files"
        )
        gate_results_df = self._start(pending_df.filter("copy = 1"), self.sweep_id)
        failed_df = gate_results_df.filter("status = 'FAIL'")
        retry_df = pending_df.filter("copy > 1").join(failed_df, CONTENT_KEY, "semi")
        if not retry_df.isEmpty():
            gate_results_df = gate_results_df.unionByName(
                self._start(retry_df, self._own_sweeps[1])
            )
        self._finish(
            gate_results_df, self._publish(gate_results_df.filter("status <> 'FAIL'"))
        )

    @property
    def _own_sweeps(self) -> list[str]:
        return [self.sweep_id, f"{self.sweep_id}-copies"]

    def _conforming(self) -> DataFrame:
        listing_df = with_header_lines(
            list_files(self.store.spark, self.root), self.root
        )
        files_df = materialise(listing_df, "landed-files").join(
            self.registry, "source_path"
        )
        # Run ids are compared as strings, so encode the file id to preserve its numeric order.
        sortable_id_sql = (
            f"if(file_id < 0, '-', '') || lpad(file_id & {2**63 - 1}, 19, '0')"
        )
        return (
            audit_files(files_df, self.policy.file_prefix)
            .filter("accepted")
            .selectExpr(
                *("source_path", "file_id", "feed_id", "file_date"),
                "modified_at AS processed_timestamp_utc",
                f"'file-' || {sortable_id_sql} AS run_id",
            )
        )

    def _screen(self, files_df: DataFrame, sweep_id: str) -> DataFrame:
        store = self.store
        partition_filter = {"sweep_id": [sweep_id]}
        raw_df = read_files(files_df, self.root).withColumn("sweep_id", F.lit(sweep_id))
        enriched_df = with_lineage(
            raw_df, F.col("processed_timestamp_utc"), self.policy
        )
        store.replace(FOLDER_BRONZE, enriched_df, rebalance=False, **partition_filter)
        bronze_df = store.read(FOLDER_BRONZE, **partition_filter)
        store.replace(
            FOLDER_QUARANTINE,
            build_quarantine_rows(validate(bronze_df, self.feed)),
            **partition_filter,
        )
        input_counts_df = (
            validate(bronze_df, self.feed, check_duplicates=False)
            .groupBy("run_id")
            .agg(
                *quality_count_aggregates(),
                F.count("corrupt_record").alias("corrupt_rows"),
            )
            .drop("invalid_rows")
        )
        quarantine_df = store.read(FOLDER_QUARANTINE, **partition_filter)
        invalid_counts_df = quarantine_df.groupBy("run_id").agg(
            F.count("*").alias("invalid_rows")
        )
        counts_df = (
            files_df.join(input_counts_df, "run_id", "left")
            .join(invalid_counts_df, "run_id", "left")
            .fillna(0)
        )
        return apply_quality_gate(counts_df, self.policy.gate)

    def _start(self, files_df: DataFrame, sweep_id: str) -> DataFrame:
        filename = F.substring_index("source_path", "/", -1).alias("filename")
        self._record(files_df, F.lit("RUNNING"), F.struct(filename))
        return materialise(self._screen(files_df, sweep_id), "verdicts")

    def _publish(self, passed_df: DataFrame) -> DataFrame:
        """Rebuild and reconcile each affected feed and date as of its latest passing file.

        A mismatch is attributed to the run that rebuilt its date.
        """
        store = self.store
        load_order = F.struct(*LOAD_ORDER)
        sweep_df = self.feed.standardise(
            store.read(FOLDER_BRONZE, sweep_id=[self.sweep_id])
        )
        affected_df = materialise(
            passed_df.join(
                sweep_df.select("run_id", "event_date").dropna().distinct(), "run_id"
            )
            .groupBy(*_FEED_DATE_KEY)
            .agg(
                F.max(load_order).alias("last"),
                F.max_by("file_id", load_order).alias("last_file_id"),
            ),
            "rebuilds",
        )
        dates = collect_distinct_dates(affected_df)

        def replace_affected_rows(table: Table, df: DataFrame) -> DataFrame:
            unchanged_df = store.read(table, event_date=dates).join(
                affected_df, _FEED_DATE_KEY, "anti"
            )
            updated_df = with_update_time(df).select(*table.columns)
            store.replace(table, updated_df.unionByName(unchanged_df), event_date=dates)
            return store.read(table, event_date=dates)

        def publish_and_reconcile_gold(table: Table) -> DataFrame:
            group_keys = ("feed_id", *GOLD_GRAINS[table])
            aggregated_df = rollup(silver_df, group_keys).join(
                affected_df, _FEED_DATE_KEY
            )
            gold_df = replace_affected_rows(FOLDER_GOLD[table], aggregated_df)
            mismatches_df = find_mismatches(
                silver_df,
                gold_df,
                group_keys,
                non_finite=self.policy.reconcile_non_finite,
            )
            return (
                affected_df.join(
                    mismatches_df.groupBy(*_FEED_DATE_KEY).count(),
                    _FEED_DATE_KEY,
                    "left",
                )
                .groupBy("feed_id", "last.run_id")
                .agg(F.expr("coalesce(sum(count), 0) AS mismatched_groups"))
                .withColumn("check_name", F.lit(RECONCILIATION_CHECKS[table]))
            )

        history_df = self.feed.standardise(
            filter_bronze_by_dates(store.read(FOLDER_BRONZE), dates, self.feed)
        )
        is_after_cutoff = F.col("sweep_id").isin(self._own_sweeps) & (
            load_order > F.col("last")
        )
        snapshot_df = (
            history_df.join(affected_df, _FEED_DATE_KEY)
            .filter(~is_after_cutoff)
            .select(*history_df.columns)
        )
        silver_df = replace_affected_rows(
            FOLDER_SILVER, build_silver(snapshot_df, self.feed)
        )
        count_dfs = run_concurrently(
            store.spark,
            *(partial(publish_and_reconcile_gold, table) for table in GOLD_GRAINS),
        )
        return materialise(
            build_reconciliation_checks(reduce(DataFrame.union, count_dfs)), "checks"
        )

    def _finish(self, gate_results_df: DataFrame, reconciliation_df: DataFrame) -> None:
        gate_checks_df = build_gate_checks(gate_results_df, self.policy.gate)
        append_checks(
            self.store,
            gate_checks_df.unionByName(reconciliation_df, allowMissingColumns=True),
        )
        mismatch_flags_df = reconciliation_df.groupBy(*RUN_KEY).agg(
            F.expr("bool_or(status = 'FAIL') AS differs")
        )
        error_type = first_label(
            {
                "GateFailed": F.col("status") == "FAIL",
                "ReconciliationFailed": F.col("differs"),
            }
        )
        self._record(
            gate_results_df.join(mismatch_flags_df, RUN_KEY, "left"),
            first_label({"SUCCESS": error_type.isNull()}, "FAILED"),
            F.struct(error_type.alias("error_type"), *SUMMARY_COUNTS),
        )

    def _record(self, files_df: DataFrame, status: Column, details: Column) -> None:
        event_columns = {
            "processing_date": F.col("file_date"),
            "status": status,
            "event_timestamp_utc": timestamp_literal(utc_now()),
            "details_json": F.to_json(details),
        }
        self.store.append(
            MANIFEST, with_log_date(files_df.withColumns(event_columns), MANIFEST)
        )


def validate_and_quarantine_feed(
    store: TableStore, feed_name: str, df: DataFrame, feed: Feed, run_id: str
) -> DataFrame:
    """Validate one run of any feed, quarantine its invalid rows and return the valid rows."""
    validated_df = validate(df.withColumn("run_id", F.lit(run_id)), feed)
    quarantine_table = Table(
        f"{feed_name}-quarantine",
        dict(validated_df.dtypes) | QUARANTINE_AUDIT_COLUMNS,
        ("run_id",),
    )
    store.replace(
        quarantine_table, build_quarantine_rows(validated_df), run_id=[run_id]
    )
    return accepted(validated_df)
