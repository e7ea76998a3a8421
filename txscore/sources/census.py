"""File discovery and schema validation for export folders whose Parquet parts may have different schemas.

Spark's schema inference either samples one file or merges all schemas, which hides which files lack a column. Here,
tasks read every file's footer and only the distinct schemas of each entry are collected to the driver.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from txscore.functions.text import unescaped_path
from txscore.operators.reshape import union_by_name
from txscore.runtime import (
    broadcast_if_small,
    run_concurrently,
    fits_broadcast,
    materialize,
)
from txscore.sources import files
from txscore.sources.tables import create_constant_table

PARQUET = "parquet"
CSV = "csv"
UNKNOWN = "unknown"
# Maps each declared type to the narrower types that Spark's Parquet reader can losslessly widen to it.
NARROWER = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}
FILE_URI = "_metadata.file_path"
QUARANTINE_SCHEMA = "entry_name string, reason string, record string"


class ExportEntry(NamedTuple):
    """An export entry, with the declared columns missing from any of its files and its rejection reason, if any."""

    entry_name: str
    kind: str
    missing_columns: list[str]
    reason: str | None


class ExportInventory:
    """Inventory of an export folder's entries, with Parquet parts validated against the `declared` schema.

    A CSV entry is a `*.csv` file or a folder of `part-*.csv` files, at any depth, and is named by its path. A Parquet
    entry is any other top-level file or folder matching `part*`. Everything else is unknown. As in Spark's readers,
    empty files and names that start with a dot or an underscore are skipped. Use `only` to restrict the scan to
    specific top-level files and folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        declared: StructType,
        only: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.declared = declared
        roots = [f"{self.folder}/{name}" for name in only] or [self.folder]
        listing = spark.read.load(
            list(map(_escape_glob, roots)), "binaryFile", recursiveFileLookup=True
        )
        path, uri = col("path"), col(FILE_URI).alias("uri")
        classified_files = listing.select(
            path, self._kind_of(path).alias("kind"), self.entry_of(path), uri
        )
        schema = (
            "path string, kind string, entry_name string, uri string, layout string"
        )
        self._footers = materialize(classified_files.mapInArrow(_read_footers, schema))
        self._few_files = fits_broadcast(self._footers)

        fallback_path = when((col("kind") == PARQUET) & isnull("layout"), col("path"))
        schema_rows = (
            self._footers.select("entry_name", "kind", "layout", fallback_path)
            .distinct()
            .collect()
        )
        fallback_paths = [path for *_, path in schema_rows if path]
        self._inferred = dict(
            zip(
                fallback_paths,
                run_concurrently(spark, self._infer_layout, fallback_paths),
            )
        )
        schemas_by_entry = defaultdict(list)
        for name, kind, schema_json, path in schema_rows:
            schemas_by_entry[name, kind].append(schema_json or self._inferred.get(path))
        self.entries = [
            self._judge(*entry, file_schemas)
            for entry, file_schemas in sorted(schemas_by_entry.items())
        ]

    def entry_of(self, path: Column) -> Column:
        """Derive a file's `entry_name` from its full path."""
        kind = self._kind_of(path)
        relative_path = self._relative(path)
        name = when(kind == PARQUET, substring_index(relative_path, "/", 1))
        return name.otherwise(
            regexp_replace(relative_path, r"/part-[^/]*\.csv\z", "")
        ).alias("entry_name")

    def sound_rows(self) -> DataFrame:
        """Read all valid Parquet entries with the declared schema, adding an `entry_name` column."""
        valid_entries = (
            entry
            for entry in self.entries
            if entry.kind == PARQUET and not entry.reason
        )
        return self._read(
            (f"{self.folder}/{entry.entry_name}" for entry in valid_entries),
            self.declared,
            col("*"),
        )

    def refused_rows(self) -> DataFrame:
        """Return each row of the rejected entries as a JSON `record`, with its `entry_name` and `reason`.

        An unknown or unreadable file produces a single row with a null record.
        """
        rejected_entries = [
            (entry.entry_name, entry.kind, entry.reason)
            for entry in self.entries
            if entry.reason
        ]
        schema = "entry_name string, kind string, reason string"
        reasons = broadcast_if_small(
            create_constant_table(self.spark, rejected_entries, schema)
        )
        paths_by_schema = defaultdict(list)
        unreadable_rows = []
        for file in self._footers.join(
            reasons, ["entry_name", "kind"]
        ).toLocalIterator():
            if schema_json := file.layout or self._inferred.get(file.path):
                paths_by_schema[schema_json].append(file.path)
            else:
                unreadable_rows.append((file.entry_name, file.reason, None))

        record = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
        parts = [
            self._read(paths, StructType.fromJson(json.loads(schema_json)), record)
            for schema_json, paths in paths_by_schema.items()
        ]
        parts_with_reason = [
            part.join(reasons.where(col("kind") == PARQUET).drop("kind"), "entry_name")
            for part in parts
        ]
        return union_by_name(
            [
                create_constant_table(self.spark, unreadable_rows, QUARANTINE_SCHEMA),
                *parts_with_reason,
            ]
        )

    def _read(
        self, paths: Iterable[str], schema: StructType, projection: Column
    ) -> DataFrame:
        """Read Parquet files and add `entry_name`, preferring a URI lookup as decoding a path costs more than reading a row."""
        df = self.spark.read.schema(schema).parquet(
            *map(_escape_glob, paths), recursiveFileLookup=True
        )
        df = df.select(projection, col(FILE_URI).alias("_uri"))
        entry_name = self.entry_of(unescaped_path(col("_uri")))
        if self._few_files:
            entry_lookup = broadcast(
                self._footers.selectExpr("uri AS _uri", "entry_name AS _listed")
            )
            df = df.join(entry_lookup, "_uri", "left")
            entry_name = coalesce("_listed", entry_name)
        return df.select("*", entry_name.alias("entry_name")).drop("_uri", "_listed")

    def _relative(self, path: Column) -> Column:
        return substr(path, lit(len(self.folder) + 2))

    def _kind_of(self, path: Column) -> Column:
        is_part = self._relative(path).startswith("part")
        return (
            when(path.endswith(".csv"), CSV).when(is_part, PARQUET).otherwise(UNKNOWN)
        )

    def _infer_layout(self, path: str) -> str | None:
        """Infer the schema with Spark when Arrow cannot open a file, e.g. on a file system that only Spark supports."""
        try:
            return self.spark.read.parquet(_escape_glob(path)).schema.json()
        except (AnalysisException, Py4JJavaError):
            return None

    def _judge(
        self, name: str, kind: str, file_schemas: Sequence[str | None]
    ) -> ExportEntry:
        if kind != PARQUET:
            return ExportEntry(name, kind, [], None if kind == CSV else "unknown_kind")
        if None in file_schemas:
            return ExportEntry(name, kind, [], "unreadable")
        missing, mistyped = [], []
        for column in self.declared:
            expected_type = column.dataType.simpleString()
            actual_types = {
                _parse_column_types(schema_json).get(column.name)
                for schema_json in file_schemas
            }
            missing += [column.name] * (None in actual_types)
            mistyped += [column.name] * bool(
                actual_types - {None, expected_type, *NARROWER.get(expected_type, ())}
            )
        errors = {"missing_columns": missing, "mistyped_columns": mistyped}
        reason = "; ".join(
            f"{error}: {', '.join(columns)}"
            for error, columns in errors.items()
            if columns
        )
        return ExportEntry(name, kind, missing, reason or None)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_schema_json(path: str) -> str | None:
        try:
            return from_arrow_schema(pq.read_schema(path.removeprefix("file:"))).json()
        except (OSError, pa.ArrowException, PySparkTypeError):
            return None

    for batch in batches:
        file_schemas = [
            read_schema_json(file["path"]) if file["kind"] == PARQUET else None
            for file in batch.to_pylist()
        ]
        yield batch.append_column("layout", pa.array(file_schemas, pa.string()))


@cache
def _parse_column_types(layout: str) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(json.loads(layout))
    }


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
