"""Helpers for Parquet tables stored at `<folder>/<table>.parquet`, as a single file or a folder of part files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txscore.sources.schemas import SCHEMAS, validate_schema


def get_table_path(folder: str, table: str) -> str:
    """Return the path of `table` in `folder`."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, validating first so Spark does not fill missing columns with nulls."""
    validate_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return read_parquet(spark, get_table_path(folder, table), SCHEMAS[table])


def stream_table(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read one of the tables in `SCHEMAS` as a streaming file source."""
    path = get_table_path(folder, table)
    validate_schema(spark.read.parquet(path).schema, SCHEMAS[table], path)
    # The streaming file source requires a directory or a glob; a glob also works when the path is a single file.
    parent, name = path.rsplit("/", 1)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted parameters. Uses Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
