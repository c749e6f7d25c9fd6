"""Monitor landing folders and append each new valid file to Bronze exactly once.

Spark's file source ignores files with an old modification time and folders whose names start with
a dot or an underscore. New files are therefore recorded in a manifest table, which is streamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.functions.times import timestamp_literal, utc_now
from towerlake.layers import BRONZE, BY_INGESTION_DATE
from towerlake.operators.landing import check_files
from towerlake.runtime import to_ddl
from towerlake.settings import FeedPolicy
from towerlake.sources.deliveries import with_lineage
from towerlake.sources.filesystem import escape_glob
from towerlake.sources.folders import list_files, read_files, with_header_lines
from towerlake.sources.store import TableStore, Table
from towerlake.streaming.runner import MicroBatch, define_batch_table, start

LANDED_BRONZE = define_batch_table(
    "landed-bronze", BRONZE.columns | {"source_path": "string"}, *BY_INGESTION_DATE
)
LANDED_FILES = Table(
    "landed-files",
    {
        "source_path": "string",
        "file_date": "date",
        "size_bytes": "bigint",
        "problems": "string",
        "accepted": "boolean",
        "ingestion_date": "date",
    },
    BY_INGESTION_DATE,
    ("source_path",),
)


def record_new_files(
    store: TableStore, root: str, policy: FeedPolicy = FeedPolicy()
) -> None:
    """Record validation results for new files and for rejected files whose size has changed."""
    manifest_df = store.read(LANDED_FILES).selectExpr(
        "source_path path", "size_bytes size", "accepted"
    )
    is_recorded = F.expr("source_path = path AND (accepted OR size_bytes = size)")
    new_files_df = list_files(store.spark, root).join(manifest_df, is_recorded, "anti")
    validation_df = check_files(
        with_header_lines(new_files_df, root), policy.file_prefix
    )
    store.append(
        LANDED_FILES,
        validation_df.withColumn("ingestion_date", F.lit(utc_now().date())),
    )


def _read_accepted_files(store: TableStore) -> DataFrame:
    reader = store.spark.readStream.schema(to_ddl(LANDED_FILES.columns))
    manifest_df = reader.option("maxFileAge", "36500d").parquet(
        escape_glob(store.location(LANDED_FILES))
    )
    return manifest_df.filter("accepted").selectExpr(
        "source_path", "file_date", "source_path AS run_id"
    )


def ingest_available_files(
    root: str, store: TableStore, policy: FeedPolicy = FeedPolicy()
) -> None:
    """Ingest the available files under a qualified ``root``, each as a separate run, then stop.

    A file must be complete by the time it has its final name, e.g. by being renamed into place.
    """

    def process_batch(batch: MicroBatch) -> None:
        bronze_df = with_lineage(
            read_files(batch.rows, root), timestamp_literal(utc_now()), policy
        )
        batch.write(LANDED_BRONZE, bronze_df, rebalance=False)

    record_new_files(store, root, policy)
    if store.partitions(LANDED_FILES, "ingestion_date"):
        start(
            _read_accepted_files(store), store, "landing", process_batch
        ).awaitTermination()
