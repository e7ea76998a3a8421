"""Intermediate tables in the storage directory shared by all executors."""

from collections.abc import Callable, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txscore.runtime import resolve_output_dir
from txscore.sources.versions import VersionedFolder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for values of 1 MB or more: check the size after every row to keep row groups small.
LARGE_CELL_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` to the new directory `path`, clean up the upstream shuffle files, and read the table back."""
    spark = rows.sparkSession
    with _temporary_conf(spark, SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table that survives executor loss."""
    return write_table(
        rows, resolve_output_dir(rows.sparkSession, None, "corpus-table")
    )


class Scratch:
    """A temporary directory for one operator's intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_dir(spark, None, "corpus-scratch")
        self._tables = 0

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Like `materialize`, but the table is only readable inside the `with` block."""
        self._tables += 1
        return write_table(rows, f"{self._folder}/{self._tables}", **options)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        _delete_folder(self._spark, self._folder)


def run_stages(
    rows: DataFrame, stages: Mapping[str, Callable[[DataFrame], DataFrame]], folder: str
) -> DataFrame:
    """Run the named stages in order, checkpointing each result as Parquet in `folder` and reading it back.

    A checkpoint written by this call is deleted once the next one is published. If a stage fails, the previous
    checkpoint remains and a rerun with the same `folder` resumes from it, so use a new folder for different input.
    """
    spark = rows.sparkSession
    stage_names = list(stages)
    checkpoints = VersionedFolder(spark, folder)
    completed = []
    previous_path = None
    if latest := checkpoints.latest():
        completed = latest.details["stages"]
        rows = spark.read.parquet(latest.path)
        if completed != stage_names[: len(completed)]:
            raise ValueError(
                f"{folder} holds the result of other stages: {', '.join(completed)}"
            )
    for stage_number, name in list(enumerate(stage_names, 1))[len(completed) :]:
        with checkpoints.publishing(name, stages=stage_names[:stage_number]) as path:
            rows = write_table(stages[name](rows), path)
        if previous_path:
            _delete_folder(spark, previous_path)
        previous_path = path
    return rows


def _delete_folder(spark: SparkSession, owned_folder: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(owned_folder)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
