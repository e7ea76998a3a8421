"""Readers for the Parquet parts of an export folder.

Narrower types are upcast. A part missing a required column raises an error naming it; `load_export` quarantines it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StructType

from txscore.runtime import broadcast_if_small
from txscore.sources import files
from txscore.sources.census import ExportInventory
from txscore.sources.schemas import SCHEMAS, SchemaError
from txscore.sources.tables import create_constant_table


def read_part_range(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    count: int = 2,
    columns: Sequence[str] | None = None,
    schema: StructType = SCHEMAS["card_transactions"],
) -> DataFrame:
    """Read `count` of the folder's `part*` entries in lexicographic order, beginning at offset `start`.

    An entry is a Parquet file or a folder of Parquet files. Only the selected entries are opened. A negative
    `start` is treated as 0. Adds an `entry_name` column with the source entry's name, without the extension.
    """
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")
    read_schema = StructType([schema[name] for name in columns or schema.names])
    df = _read_entries(
        spark,
        folder,
        _list_part_names(spark, folder)[max(start, 0) :][:count],
        read_schema,
    )
    return df.withColumn(
        "entry_name", regexp_replace("entry_name", r"(\.[A-Za-z][A-Za-z0-9]*)+\z", "")
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `part*` entries in a folder as a transaction log. `file_no` is the entry's lexicographic index."""
    names = _list_part_names(spark, folder)
    read_schema = StructType(
        [column for column in SCHEMAS["card_transactions"] if column.name != "file_no"]
    )
    file_no_df = broadcast_if_small(
        create_constant_table(spark, enumerate(names), "file_no int, entry_name string")
    )
    return (
        _read_entries(spark, folder, names, read_schema)
        .join(file_no_df, "entry_name")
        .drop("entry_name")
    )


def _list_part_names(spark: SparkSession, folder: str) -> list[str]:
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    return [
        name
        for name in files.list_entry_names(spark, folder)
        if name.startswith("part")
    ]


def _read_entries(
    spark: SparkSession, folder: str, names: Sequence[str], schema: StructType
) -> DataFrame:
    if not names:
        return create_constant_table(spark, [], schema).select(
            lit(None).cast("string").alias("entry_name"), "*"
        )
    inventory = ExportInventory(spark, folder, schema, only=names)
    if rejected_entries := [
        f"{entry.entry_name} ({entry.reason})"
        for entry in inventory.entries
        if entry.reason
    ]:
        raise SchemaError(
            f"{folder} has parts that cannot be read: {', '.join(rejected_entries)}"
        )
    return inventory.sound_rows().select("entry_name", *schema.names)
