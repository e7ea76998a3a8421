"""Shared helpers for running streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Process the available files and stop, or keep polling at `trigger_interval` (e.g. '1 minute') if it is set.

    The checkpoint is stored in `output_dir` alongside the stream's tables, so the next call resumes from it.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        query = triggered_writer.option(
            "checkpointLocation", f"{output_dir}/progress"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the session already configures a provider.

    Rows have no event time and can arrive arbitrarily late, so state never expires and must be kept off-heap.
    A query copies the session config when it starts, so the setting is only needed until then.
    """
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
