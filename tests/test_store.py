from __future__ import annotations

import time
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import bronze, day, make_table_df, reading, stage_row
from tests.support import assert_same_rows, values
from towerlake.layers import BRONZE, RUN_LOG
from towerlake.plans.compaction import compact, compact_log, get_partition_file_stats
from towerlake.plans.journal import with_log_date
from towerlake.runtime import create_local_dataframe, run_concurrently
from towerlake.sources.blobs import extract_path
from towerlake.sources.store import TableStore, Table

TOTALS = Table("totals", {"event_date": "date", "total": "int"}, ("event_date",))


def write_totals(store, totals, **options):
    rows = (
        {"event_date": day(offset), "total": total} for offset, total in totals.items()
    )
    return store.replace(
        TOTALS, create_local_dataframe(store.spark, rows, TOTALS.columns), **options
    )


def read_totals(store):
    return {
        (row.event_date - day(0)).days: row.total
        for row in store.read(TOTALS).collect()
    }


def test_missing_table_reads_as_empty(store):
    assert not store.has(TOTALS)
    assert read_totals(store) == {}


def test_replace_overwrites_only_selected_partitions_and_writes_plain_parquet(store):
    write_totals(store, {0: 1, 1: 1, 2: 1})
    result = write_totals(store, {0: 2}, event_date=[day(0), day(1)])
    assert (read_totals(store), read_totals(result.before)) == (
        {0: 2, 2: 1},
        {0: 1, 1: 1},
    )
    parquet_df = store.spark.read.parquet(store.location(TOTALS))
    duckdb_result = duckdb.sql(
        f"FROM '{extract_path(store.location(TOTALS))}/**/*.parquet' ORDER BY 1"
    )
    expected = [(1, date(2024, 11, 6)), (2, date(2024, 11, 4))]
    assert (
        values(parquet_df, "total", "event_date")
        == duckdb_result.fetchall()
        == expected
    )
    write_totals(store, {5: 1}, event_date=None)
    assert read_totals(store) == {5: 1}


def test_replace_supports_self_overwrite_and_preserves_data_on_failure(store):
    write_totals(store, {0: 1, 1: 2})
    doubled_df = store.read(TOTALS).withColumn("total", F.expr("total * 2"))
    assert store.replace(
        TOTALS, doubled_df, totals=[F.sum("total").alias("sum")]
    ).totals == {"sum": 6}
    failing_df = store.read(TOTALS).withColumn(
        "total", F.expr("if(total = 4, raise_error('lost'), 0)")
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(TOTALS, failing_df, event_date=None)
    assert read_totals(store) == {0: 2, 1: 4}


def test_locking_prevents_lost_updates_and_ignores_expired_locks(store):
    store.files.create_text(f"{store.root}/_locks/{int(time.time()) - 1}-killed", "")

    def increment_total():
        writer_store = TableStore(store.spark, store.root)
        with writer_store.locked():
            write_totals(writer_store, {0: read_totals(writer_store).get(0, 0) + 1})

    run_concurrently(store.spark, *[increment_total] * 4)
    assert read_totals(store) == {0: 4}


def test_run_ids_round_trip_as_partition_values(spark, store):
    run_ids = ["", "001", "1", "a/b=c %20,[x]*", "東"]
    bronze_df = bronze(spark, *(reading(run_id=run_id) for run_id in run_ids))
    store.append(BRONZE, bronze_df)
    assert values(store.read(BRONZE), "run_id") == run_ids
    for run_id in run_ids:
        assert values(store.read(BRONZE, run_id=[run_id]), "run_id") == [run_id]


def test_compaction_preserves_rows_and_respects_target_file_size(spark, store):
    bronze_df = bronze(
        spark, *(reading(tower_id=n % 50) for n in range(200)), reading(2)
    )
    store.append(BRONZE, bronze_df.repartition(6), rebalance=False)
    already_compact_files = store.read(BRONZE, run_id=["run-2"]).inputFiles()
    max_partition_bytes = max(values(get_partition_file_stats(store, BRONZE), "bytes"))
    for max_file_bytes, expected_files in (
        (max_partition_bytes // 2 + 1, 2),
        (max_partition_bytes, 1),
    ):
        compact(store, table=BRONZE, largest_file_bytes=max_file_bytes)
        file_counts = values(get_partition_file_stats(store, BRONZE), "run_id", "files")
        assert file_counts == [("run-1", expected_files), ("run-2", 1)]
        assert_same_rows(
            spark.read.parquet(store.location(BRONZE)).select(*bronze_df.columns),
            bronze_df,
        )
    assert store.read(BRONZE, run_id=["run-2"]).inputFiles() == already_compact_files


def test_log_compaction_drops_only_exact_duplicates(spark, store):
    log_df = make_table_df(
        spark, "run_log", [*[stage_row("FAILED", 1)] * 2, stage_row("SUCCESS", 1)]
    )
    store.append(RUN_LOG, with_log_date(log_df, RUN_LOG))
    for expected_counts in ((3, 2), (2, 2)):
        report_df = compact_log(store, RUN_LOG, store.read(RUN_LOG))
        assert values(report_df, "rows_before", "rows_after") == [expected_counts]
