"""Spark session setup, shared scratch storage and lineage truncation that survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ludomart.sources.locations import Location, ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")

_scratch_tables: WeakKeyDictionary[DataFrame, ManagedDirectory] = WeakKeyDictionary()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run on any other session."""
    builder = (
        SparkSession.Builder()
        .appName("ludomart")
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ludomart-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> Location:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    scratch_dir = Location(spark, get_checkpoint_dir(spark)).new_folder(
        f"ludomart-{label}"
    )
    scratch_dir.discard_at_exit()
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Prefer this to `checkpoint` for the lookup side of a join with hot keys. Spark then has accurate
    size statistics and broadcasts the table only if it is small. Otherwise both sides get a new
    shuffle, which adaptive query execution (AQE) needs to split a skewed partition; AQE cannot
    split one that is joined to an aggregate in the same stage.

    `compression` defaults to the session's Parquet codec. The table is deleted when the enclosing
    `temporary_tables` block exits, or at application exit if there is no such block.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, "table")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(scratch_dir.discard)
    rows.write.mode("append").parquet(str(scratch_dir), compression=compression)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(str(scratch_dir))
    _scratch_tables[materialized] = scratch_dir
    return materialized


def release_materialized(rows: DataFrame) -> None:
    """Delete the scratch table backing a DataFrame returned by `materialize`.

    Call this only once no query plan depends on it. It is a no-op for any other DataFrame.
    """
    if scratch_dir := _scratch_tables.pop(rows, None):
        scratch_dir.discard()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete all tables materialized in a block or decorated function when it exits or raises.

    DataFrames that read those tables must not be used afterwards.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with temporary_tables():
        return outer_context.run(materialize, build_df())


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small ones do not leave the cluster idle.

    Results are returned in submission order. Errors are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
