"""Session helpers: the shared work folder, reuse of results and concurrent jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from towerlake.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_JOBS = 8
_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

# A load is dozens of short jobs. They compile more classes than Spark keeps by default, and
# recording the Python line behind every column takes longer than building the column.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": 2_000,
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.ui.enabled": False,
}

# Spark sizes tasks by compressed bytes. A reading takes about 7 of them in Parquet and 45 in a
# shuffle, but some 300 in a sort, so the usual sizes would put gigabytes into one task.
SPLIT_BYTES = 8 * 2**20
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * SPLIT_BYTES,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that every executor can reach.

    Only a session in local mode may go without one; it is given a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="towerlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Name a folder under the shared one that nothing has used before."""
    return f"{_SCRATCH_FOLDER.get() or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Keep the block's work folders below a new one, which is removed when the block ends."""
    shared = get_shared_folder(spark)
    with FileSystem(spark, shared).temporary(f"{shared}/scratch-") as folder:
        outer = _SCRATCH_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCRATCH_FOLDER.reset(outer)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Cut lineage with a table in the shared folder, which outlives any executor."""
    return _write_and_read_back(rows, new_work_folder(rows.sparkSession, purpose))


def materialised(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame store its result and remove the tables made on the way."""

    @wraps(step)
    def store_result(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        folder = new_work_folder(rows.sparkSession, step.__name__.strip("_"))
        with scratch_space(rows.sparkSession):
            return _write_and_read_back(step(rows, *args, **kwargs), folder)

    return store_result


def materialise_summary(summary: DataFrame) -> DataFrame:
    """Compute a summary, with a row per run or date, once for several uses."""
    return summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows for the jobs inside the block; lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, name: str, value: Any) -> Iterator[None]:
    """Change a setting for the jobs inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, Any]
) -> SparkSession:
    """Copy a session, adding settings that it leaves unset. The original stays as it is."""
    session = spark.newSession()
    context = spark.sparkContext
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        # A running session refuses settings of the whole application, such as the shared folder.
        with suppress(AnalysisException):
            session.conf.set(name, value)
        if name == SHARED_FOLDER_SETTING and not context.getCheckpointDir():
            context.setCheckpointDir(value)
    return session


def get_session_for_input_size(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Give a session in which more Parquet input means more tasks rather than larger ones."""
    if stored_bytes <= SPLIT_BYTES:
        return spark
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(usual, math.ceil(2 * stored_bytes / SPLIT_BYTES))
    shuffles = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions}
    return clone_session_with_defaults(spark, TASK_SIZE_SETTINGS | shuffles)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs at once, so that the tail of one leaves no cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in running]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Spell a mapping of column names to types as a schema string."""
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def create_local_dataframe(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Turn a few bookkeeping records into a DataFrame; absent fields are null."""
    records = list(records)
    values = {name: [record.get(name) for record in records] for name in columns}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
