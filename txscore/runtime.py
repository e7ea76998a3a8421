"""Spark session setup, the shared scratch directory and the size thresholds used to select query plans."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Session config keys and their defaults. They affect plan selection only, never results.
HOT_KEY_ROWS_CONF = "spark.txscore.hotKeyRows"
MAX_HOT_KEYS_CONF = "spark.txscore.maxHotKeys"
BROADCAST_ROWS_CONF = "spark.txscore.broadcastRows"
RANGE_ROWS_CONF = "spark.txscore.rangeRows"
DEFAULT_LIMITS = {
    HOT_KEY_ROWS_CONF: 100_000,
    MAX_HOT_KEYS_CONF: 10_000,
    BROADCAST_ROWS_CONF: 1_000_000,
    RANGE_ROWS_CONF: 1_000_000,
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A scoring run generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 100
# Environment variable that sets the scratch directory for local sessions without `spark.checkpoint.dir`.
LOCAL_SCRATCH = "TXSCORE_LOCAL_SCRATCH"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the spark-submit value. The library also works in any other session."""
    builder = SparkSession.builder.appName("txscore").config(
        map=SESSION_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for a key in `DEFAULT_LIMITS`, or its default if unset."""
    return int(spark.conf.get(key, str(DEFAULT_LIMITS[key])))


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Concurrent jobs also see the overrides, so they must not affect results."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in previous.items() if value != str(settings[key])
    }
    for key in to_restore:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which partitioned writes keep one file open per partition instead of sorting rows first.

    A task that exceeds `MAX_OPEN_FILES` partitions sorts its remaining rows. An existing session limit takes precedence.
    """
    return with_settings(
        spark, {OPEN_FILES: spark.conf.get(OPEN_FILES, None) or MAX_OPEN_FILES}
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions fall back to `LOCAL_SCRATCH` or the warehouse."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = (
            os.environ.get(LOCAL_SCRATCH)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/txscore-scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return `output` if provided, otherwise a unique path for the job under the shared directory."""
    return (
        output or f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_wide(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. With hundreds of columns, a checkpoint is slow to plan and allows no column pruning."""
    path = resolve_output_dir(df.sparkSession, None, "wide-table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast row limit. Assumes a materialized table with a few narrow columns."""
    return df.count() <= get_size_limit(df.sparkSession, BROADCAST_ROWS_CONF)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` passes `fits_broadcast`, to avoid shuffling the other side of a join."""
    return broadcast(df) if fits_broadcast(df) else df


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job(item)` for each item in a thread pool, so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
