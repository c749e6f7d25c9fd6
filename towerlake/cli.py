"""Load daily files into a table store; preview, correct and compact its tables; run reports."""

from __future__ import annotations

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from towerlake.feeds import tower_feed
from towerlake.functions.times import utc_now
from towerlake.layers import (
    BRONZE,
    BRONZE_INDEX,
    DATASETS,
    LOG_TIMESTAMP_COLUMNS,
    QUARANTINE,
    SILVER,
)
from towerlake.operators.health import STAGES
from towerlake.operators.preview import DEFAULT_ROWS, preview_rows
from towerlake.plans import corrections
from towerlake.plans.backlog import load_backlog
from towerlake.plans.compaction import compact, compact_log
from towerlake.plans.errors import LoadError
from towerlake.plans.load import DailyLoad, locate_delivery, new_run_id
from towerlake.plans.outbox import read_notices_since, write_payloads
from towerlake.plans.publish import bootstrap_from_history
from towerlake.plans.stages import Run
from towerlake.queries.catalogue import QUERIES
from towerlake.runtime import SESSION_SETTINGS, TASK_SIZE_SETTINGS, to_ddl
from towerlake.settings import LoadSettings, SignalRange
from towerlake.sources.filesystem import FileSystem
from towerlake.sources.store import TableStore
from towerlake.streaming.landing import (
    LANDED_BRONZE,
    LANDED_FILES,
    ingest_available_files,
)

logger = logging.getLogger("towerlake")

EXIT_FAILED = 1
EXIT_BAD_SETTINGS = 2

_DATASETS = DATASETS | {table.name: table for table in (LANDED_BRONZE, LANDED_FILES)}

Command = Callable[[TableStore, LoadSettings, argparse.Namespace], None]


def _load(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Load the file for the processing date, or run one stage of that load."""
    daily_load = DailyLoad.from_settings(store.spark, settings, arguments.run_id)
    results = (
        daily_load.run()
        if arguments.stage == "all"
        else daily_load.run_stage(arguments.stage)
    )
    logger.info(
        "Run %s finished: %s",
        daily_load.delivery.run_id,
        json.dumps(results, default=str),
    )


def _backfill(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Backfill daily files from --since through the processing date, in date order."""
    day_offsets = range((settings.processing_date - arguments.since).days + 1)
    now = utc_now()
    deliveries = [
        locate_delivery(
            settings,
            new_run_id(),
            now + timedelta(microseconds=offset),
            arguments.since + timedelta(days=offset),
        )
        for offset in day_offsets
    ]
    results = load_backlog(store, deliveries, settings.policy)
    for result in results:
        logger.info("%s: %s", result.load.source.name, result.outcome)
    if failed_files := [result.load.source.name for result in results if result.error]:
        raise LoadError(f"Not loaded: {', '.join(failed_files)}")


def _watch(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Append new files under the input path to landed-bronze, once or at a polling interval."""
    landing_root = FileSystem(store.spark, settings.input_path).qualify(
        settings.input_path
    )
    ingest_available_files(landing_root, store, settings.policy)
    while arguments.every:
        time.sleep(arguments.every)
        ingest_available_files(landing_root, store, settings.policy)


def _adopt(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Bootstrap the store with a copy of existing Bronze history."""
    history_df = store.spark.read.schema(to_ddl(BRONZE.columns)).parquet(
        arguments.history
    )
    bootstrap_from_history(store, history_df, tower_feed(settings.policy))


def _preview(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Show a dataset's schema, row count and first rows."""
    table = _DATASETS[arguments.dataset]
    if not store.has(table):
        print(f"{store.root} has no {table.name} dataset yet")
        return
    df = store.read(table)
    df.printSchema()
    preview_rows(df, table.order_by, arguments.rows).show(
        arguments.rows, truncate=False
    )


def _alerts(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Write failures, warnings and recoveries since a given date to an alert relay's outbox."""
    write_payloads(
        read_notices_since(store, arguments.since, arguments.runbook_url),
        arguments.outbox,
    )


def _rebuild(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Rebuild the quarantine, Silver, Gold and the anomaly scores from all of Bronze."""
    corrections.rebuild_layers(store, settings.policy)


def _merge(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Publish a run's valid rows even though it failed the quality gate."""
    changes_df = corrections.merge_run(store, arguments.run_id, settings.policy)
    changes_df.groupBy("change_type").count().show()


def _rescore(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Recompute anomaly scores for later dates whose baselines a run's corrections changed."""
    rebuilt_dates = Run(store, arguments.run_id, settings.policy).dates()
    rescored_dates = corrections.rescore_dependent_dates(
        store, rebuilt_dates, settings.policy
    )
    logger.info("Rescored %s dates", len(rescored_dates))


def _repair_gold(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Republish the Gold date partitions that do not reconcile with Silver."""
    run_id = arguments.run_id or new_run_id()
    corrections.repair_gold(store, store.read(SILVER), run_id, settings.policy).show(
        truncate=False
    )


def _roll_back(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Roll back Silver and Gold changes from runs that failed the quality gate."""
    corrections.roll_back_failed_runs(store, settings.policy).groupBy(
        "effect"
    ).count().show()


def _widen_signal_range(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Replay quarantined rows that pass a wider signal range. Also set that range in your config."""
    signal_range = SignalRange(arguments.low, arguments.high)
    released_df = corrections.widen_signal_range(store, signal_range, settings.policy)
    released_df.groupBy("published").count().show()


def _compact(
    store: TableStore, settings: LoadSettings, arguments: argparse.Namespace
) -> None:
    """Compact small files in the Bronze, quarantine and log tables."""
    for table in filter(store.has, (BRONZE, BRONZE_INDEX, QUARANTINE, LANDED_BRONZE)):
        compact(store, table)
    for log_table in filter(store.has, LOG_TIMESTAMP_COLUMNS):
        compact_log(store, log_table, store.read(log_table))


def _get_spark_session() -> SparkSession:
    spark_conf = SESSION_SETTINGS | TASK_SIZE_SETTINGS
    return (
        SparkSession.builder.appName("towerlake").config(map=spark_conf).getOrCreate()
    )


def _run_store_command(command: Command, arguments: argparse.Namespace) -> int:
    """Run a command on the configured store. Settings are validated before Spark starts."""
    try:
        settings = LoadSettings.from_file(
            arguments.config,
            input_path=arguments.input_path,
            output_root=arguments.output_root,
            processing_date=arguments.processing_date,
        )
    except (OSError, TypeError, ValueError) as error:
        logger.error("Unusable settings: %s", error)
        return EXIT_BAD_SETTINGS
    store = TableStore(_get_spark_session(), settings.output_root)
    with store.locked() if arguments.lock else nullcontext():
        command(store, settings, arguments)
    return 0


def _query(arguments: argparse.Namespace) -> int:
    """Run a job or report against a directory of archived tables."""
    result_df = QUERIES[arguments.name](_get_spark_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)
    return 0


def _list_queries(arguments: argparse.Namespace) -> int:
    """List the jobs and reports available to the query command."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="towerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_store_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = add_command(
            name, command.__doc__, partial(_run_store_command, command)
        )
        subparser.add_argument(
            "--config", required=True, help="path or URI of the JSON settings"
        )
        for setting in ("input-path", "output-root", "processing-date"):
            subparser.add_argument(f"--{setting}", help="overrides the setting")
        subparser.add_argument(
            "--lock", action="store_true", help="take turns with other jobs"
        )
        return subparser

    load_parser = add_store_command("load", _load)
    load_parser.add_argument(
        "--run-id", help="the same for all stages and retries of one run"
    )
    load_parser.add_argument("--stage", choices=["all", *STAGES], default="all")
    add_store_command("backfill", _backfill).add_argument(
        "--since", type=date.fromisoformat, required=True
    )
    add_store_command("watch", _watch).add_argument(
        "--every", type=float, metavar="SECONDS"
    )
    add_store_command("adopt", _adopt).add_argument(
        "history", help="absolute path or URI of Bronze rows"
    )
    preview_parser = add_store_command("preview", _preview)
    preview_parser.add_argument("dataset", choices=list(_DATASETS))
    preview_parser.add_argument("--rows", type=int, default=DEFAULT_ROWS)
    alerts_parser = add_store_command("alerts", _alerts)
    alerts_parser.add_argument("--since", type=date.fromisoformat, required=True)
    alerts_parser.add_argument("--outbox", required=True, help="a folder of JSON lines")
    alerts_parser.add_argument("--runbook-url")
    add_store_command("rebuild", _rebuild)
    add_store_command("merge", _merge).add_argument("--run-id", required=True)
    add_store_command("rescore", _rescore).add_argument("--run-id", required=True)
    add_store_command("repair-gold", _repair_gold).add_argument(
        "--run-id", help="the run that failed"
    )
    add_store_command("roll-back", _roll_back)
    widen_parser = add_store_command("widen-signal-range", _widen_signal_range)
    widen_parser.add_argument("--low", type=float, required=True)
    widen_parser.add_argument("--high", type=float, required=True)
    add_store_command("compact", _compact)

    query_parser = add_command("query", _query.__doc__, _query)
    query_parser.add_argument("name", choices=list(QUERIES), metavar="name")
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder of <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    add_command("queries", _list_queries.__doc__, _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.run(arguments)
    except LoadError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return EXIT_FAILED
