"""Versioned outputs with atomic commits on a plain file system.

Each write goes to a new numbered subfolder and is committed by creating a marker file. Readers
use the latest committed version. A failed job therefore leaves the previous version current,
a rerun replaces it without duplicating rows, and nothing is ever overwritten or deleted.
Concurrent writers to the same output are not supported.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from txscore.functions.packing import ByteCodePacker
from txscore.functions.sql import quoted
from txscore.layout import CODE_COLUMNS
from txscore.runtime import (
    BROADCAST_ROWS_CONF,
    RANGE_ROWS_CONF,
    materialize,
    get_size_limit,
)
from txscore.sources import files
from txscore.sources.key_ranges import KeySpan, compute_key_spans, build_range_filter
from txscore.sources.key_screen import can_use_bloom_filter, split_by_bloom_filter

PUBLISH_MARKER = "_PUBLISHED"
VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d{8})(-(?P<change>[\w.-]+))?")
BUCKET, LAYER = "key_bucket", "_layer"
INITIAL_BUCKETS = 8
MAX_BUCKET_BYTES = 2**30
# Number of similarly sized layers that are compacted into one.
COMPACTION_FAN_IN = 4
# Maximum rows per Parquet page, the smallest unit a lookup reads for a key.
PAGE_ROWS = 4096
# Maximum scans per large layer in a lookup. Each scan reads a group of buckets, filtered by that group's keys.
MAX_LOOKUP_SCANS = 16
# Approximate number of rows a task holds in memory when aggregating by key.
MERGE_ROWS_PER_TASK = 500_000


class Version(NamedTuple):
    """A published version's subfolder and the metadata stored in its marker file."""

    name: str
    path: str
    details: dict


class VersionedFolder:
    """A folder of numbered versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _attempts(self) -> list[re.Match]:
        names = reversed(files.list_entry_names(self.spark, self.path))
        return [match for match in map(VERSION_NAME_PATTERN.fullmatch, names) if match]

    def published(self, change_label: str | None = None) -> Iterator[Version]:
        """Yield the published versions, newest first, optionally filtered by `change_label`."""
        for attempt in self._attempts():
            path = f"{self.path}/{attempt[0]}"
            if change_label in (None, attempt["change"]) and files.exists(
                self.spark, f"{path}/{PUBLISH_MARKER}"
            ):
                yield Version(
                    attempt[0],
                    path,
                    json.loads(files.read_text(self.spark, f"{path}/{PUBLISH_MARKER}")),
                )

    def latest(self, change_label: str | None = None) -> Version | None:
        """Return the latest published version, optionally filtered by `change_label`, or None if there is none."""
        return next(self.published(change_label), None)

    def current(self, change_label: str | None = None) -> Version:
        """Return the same version as `latest`, but raise FileNotFoundError if there is none."""
        version = self.latest(change_label)
        if version is None:
            raise FileNotFoundError(
                f"{self.path} has no published version"
                + (f" labelled {change_label}" if change_label else "")
            )
        return version

    def has(self, change_label: str) -> bool:
        """Return whether a version was published with `change_label`, so that a rerun can skip that write."""
        return self.latest(change_label) is not None

    def notes(self) -> dict:
        """Return the notes stored in the latest version's metadata, or an empty dict."""
        version = self.latest()
        return version.details.get("notes", {}) if version else {}

    @contextmanager
    def publishing(self, change_label: str | None = None, **metadata) -> Iterator[str]:
        """Yield the path of a new version, and publish it if the block exits without an exception."""
        version_number = (
            max((int(attempt["number"]) for attempt in self._attempts()), default=0) + 1
        )
        name = (
            f"{version_number:08d}-{change_label}"
            if change_label
            else f"{version_number:08d}"
        )
        if not VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a change label takes letters, digits, '_', '.' and '-', got {change_label!r}"
            )
        yield f"{self.path}/{name}"
        files.create_text_atomically(
            self.spark, f"{self.path}/{name}/{PUBLISH_MARKER}", json.dumps(metadata)
        )


class Layer(NamedTuple):
    """The data written by one version. Keyed tables record its row count, bytes, bucket count and non-empty buckets."""

    name: str
    rows: int = 0
    size: int = 0
    buckets: int = 1
    filled: Sequence[int] = ()


class Table(VersionedFolder):
    """A versioned Parquet table that supports full replacement and, given `key` columns, lookups and upserts.

    Upserts are merge-on-read: each writes only its own rows as a new layer, and readers take each key from the latest
    layer that contains it. Layers of similar size are compacted, so both the layer count and write amplification grow
    logarithmically with table size. Large layers are hash-bucketed on `bucket_by`, which defaults to the full key.
    A lookup reads only the buckets of the requested keys and, since buckets are sorted, only the matching key range.
    If the first `bucket_by` column is integral, it also skips Parquet pages between requested keys in large layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        if not set(bucket_by) <= set(key):
            raise ValueError(f"{self.path} can be bucketed only by key columns")
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.bucket_by = list(bucket_by or key)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        metadata = self.current().details
        return self._rows(metadata, _get_layers(metadata))

    def read_previous(self) -> DataFrame:
        """Return the snapshot before the last upsert, or an empty DataFrame if the table has been replaced since."""
        metadata = self.current().details
        return self._rows(metadata, _get_layers(metadata, "previous"))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match `keys` on `bucket_by`. `keys` must be stored or checkpointed."""
        metadata = self.current().details
        return self._rows(
            metadata, _get_layers(metadata), keys.select(*metadata["bucket_by"])
        )

    def has(self, change_label: str) -> bool:
        """Return whether the latest version was published with `change_label`."""
        version = self.latest()
        return (
            version is not None
            and VERSION_NAME_PATTERN.fullmatch(version.name)["change"] == change_label
        )

    def replace(
        self,
        rows: DataFrame,
        change_label: str | None = None,
        agg_exprs: Sequence[Column] = (),
        **notes,
    ) -> "Table":
        """Replace the table's contents with `rows`.

        If given, `agg_exprs` must have an aggregate for every non-key column. They produce one row per key, reusing
        the shuffle that the write already needs. This counts `rows` first, so the input should be materialized.
        """
        if agg_exprs and not self.key:
            raise ValueError(f"{self.path} needs key columns to combine rows")
        layout = {
            "schema": rows.schema.jsonValue(),
            "key": self.key,
            "bucket_by": self.bucket_by,
        }
        self._publish(
            rows,
            INITIAL_BUCKETS,
            change_label,
            layout | {"layers": [], "previous": [], "notes": notes},
            agg_exprs,
        )
        return self._fold_if_due()

    def upsert(
        self,
        rows: DataFrame,
        change_label: str | None = None,
        agg_exprs: Sequence[Column] = (),
        **notes,
    ) -> "Table":
        """Upsert `rows`, replacing all stored rows with the same keys, even if a key moves to another partition."""
        if not self.key:
            raise ValueError(f"{self.path} needs key columns to be upserted")
        version = self.latest()
        if version is None:
            return self.replace(rows, change_label, agg_exprs, **notes)
        metadata = version.details
        schema = StructType.fromJson(version.details["schema"])
        if metadata["key"] != self.key or set(rows.columns) != set(schema.names):
            raise ValueError(
                f"{self.path} has the columns {schema.names} and the key {metadata['key']}"
            )
        metadata_updates = {"previous": metadata["layers"], "notes": notes}
        self._publish(
            rows.to(schema.toNullable()),
            1,
            change_label,
            metadata | metadata_updates,
            agg_exprs,
        )
        return self._fold_if_due()

    def fold(self, start: int = 0) -> "Table":
        """Compact the layers from index `start` onward into one, preserving the rows, change label and notes.

        Full compaction is worthwhile before repeated full scans of a table with too many changed keys to broadcast.
        """
        version = self.current()
        metadata = version.details
        layers = _get_layers(version.details)
        required_buckets = (
            4 * sum(layer.size for layer in layers[start:]) / MAX_BUCKET_BYTES
        )
        num_buckets = 2 ** math.ceil(
            math.log2(max(required_buckets, 1 if start else INITIAL_BUCKETS))
        )
        change_label = VERSION_NAME_PATTERN.fullmatch(version.name)["change"]
        self._publish(
            self._rows(metadata, layers[start:]),
            num_buckets,
            change_label,
            metadata | {"layers": layers[:start]},
        )
        return self

    def unused_versions(self) -> list[str]:
        """Return the older subfolders that neither `read` nor `read_previous` needs, for a retention job to expire."""
        current = self.current()
        referenced = {
            layer.name
            for field in ("layers", "previous")
            for layer in _get_layers(current.details, field)
        }
        return sorted(
            {attempt[0] for attempt in self._attempts() if attempt[0] < current.name}
            - referenced
        )

    def _fold_if_due(self) -> "Table":
        """Compact from the oldest layer that is small relative to the newer layers or has oversized buckets.

        The base layer has a lower compaction threshold, so a read never scans more than twice the table's rows.
        """
        layers = _get_layers(self.current().details) if self.key else []
        for index, layer in enumerate(layers):
            threshold_reached = sum(
                candidate.rows for candidate in layers[index:]
            ) >= layer.rows * (COMPACTION_FAN_IN if index else 2)
            if threshold_reached or layer.size > layer.buckets * MAX_BUCKET_BYTES:
                return self.fold(index)
        return self

    def _publish(
        self,
        rows: DataFrame,
        num_buckets: int,
        change_label: str | None,
        metadata: dict,
        agg_exprs: Sequence[Column] = (),
    ) -> None:
        """Publish `rows` as a new layer on top of the layers listed in `metadata`."""
        # The marker is written when the block exits, so it includes the layer appended to this list.
        layers = list(metadata["layers"])
        with self.publishing(change_label, **metadata | {"layers": layers}) as path:
            name = path.rpartition("/")[2]
            if not metadata["key"]:
                rows.write.partitionBy(*self.partition_by).parquet(path)
                layers.append(Layer(name))
                return
            partition_cols = [BUCKET, *self.partition_by]
            bucketed_df = rows.withColumn(BUCKET, _bucket_id(metadata, num_buckets))
            bucketed_df = (
                _merge_by_key(bucketed_df, self.key, num_buckets, agg_exprs)
                if agg_exprs
                else bucketed_df.hint("rebalance", *partition_cols)
            )
            writer = bucketed_df.sortWithinPartitions(
                *partition_cols, *metadata["bucket_by"]
            ).write
            writer.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
                *partition_cols
            ).parquet(path)
            parsed_entries = (
                entry.partition("=")
                for entry in files.list_entry_names(self.spark, path)
            )
            if non_empty_buckets := [
                int(value) for column, _, value in parsed_entries if column == BUCKET
            ]:
                row_count = self.spark.read.schema(rows.schema).parquet(path).count()
                layers.append(
                    Layer(
                        name,
                        row_count,
                        files.size_in_bytes(self.spark, path),
                        num_buckets,
                        non_empty_buckets,
                    )
                )

    def _rows(
        self, metadata: dict, layers: Sequence[Layer], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest layer that contains it, optionally filtered to `keys`."""
        rows = (
            self._scan(metadata, layers)
            if keys is None
            else self._matching(metadata, layers, keys)
        )
        if len(layers) < 2:
            return rows.drop(LAYER)
        updates_df = rows.filter(col(LAYER) > 0)
        update_count = sum(layer.rows for layer in layers[1:])
        unchanged_df = None
        key_aliases = {name: f"_key_{i}" for i, name in enumerate(metadata["key"])}
        changed_keys = (
            updates_df.groupBy(*key_aliases)
            .agg(F.max(LAYER).alias("_newest"))
            .withColumnsRenamed(key_aliases)
        )
        if update_count <= get_size_limit(self.spark, BROADCAST_ROWS_CONF):
            changed_keys = broadcast(changed_keys)
        elif COMPACTION_FAN_IN * update_count <= layers[
            0
        ].rows and can_use_bloom_filter(self.spark, update_count):
            unchanged_df, rows = split_by_bloom_filter(
                rows, updates_df, metadata["key"], update_count
            )
        key_conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        rows = rows.join(
            changed_keys, [*key_conditions, col(LAYER) < col("_newest")], "left_anti"
        )
        return (rows if unchanged_df is None else unchanged_df.union(rows)).drop(LAYER)

    def _scan(
        self,
        metadata: dict,
        layers: Sequence[Layer],
        bucket_ids: set[int] | None = None,
        spans: Sequence[KeySpan] = (),
    ) -> DataFrame:
        """Read `layers`, optionally pruned to `bucket_ids`, with each row's layer index in the `LAYER` column.

        If the `spans` of the requested keys are given, range filters skip most non-matching rows in large layers.
        """
        schema = StructType.fromJson(metadata["schema"])

        def read_folders(layer_index: int, folders: Sequence[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).option(
                "ignoreInvalidPartitionPaths", True
            )
            df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
            return df.selectExpr(
                *map(quoted, schema.names), f"{layer_index} AS {LAYER}"
            )

        def scan_layer(layer_index: int, layer: Layer) -> Iterator[DataFrame]:
            if not (spans and self._is_large(layer)):
                yield read_folders(layer_index, _get_bucket_paths(layer, bucket_ids))
                return
            num_groups = min(layer.buckets, MAX_LOOKUP_SCANS)
            for group in sorted({span.group % num_groups for span in spans}):
                rows = read_folders(
                    layer_index,
                    _get_bucket_paths(
                        layer,
                        {
                            bucket
                            for bucket in bucket_ids
                            if bucket % num_groups == group
                        },
                    ),
                )
                yield rows.filter(
                    build_range_filter(
                        metadata["bucket_by"][0],
                        (span for span in spans if span.group % num_groups == group),
                    )
                )

        scans = [
            scan
            for layer_index, layer in enumerate(layers)
            for scan in scan_layer(layer_index, layer)
        ]
        return reduce(DataFrame.union, scans or [read_folders(0, [])])

    def _is_large(self, layer: Layer) -> bool:
        return layer.rows > get_size_limit(self.spark, RANGE_ROWS_CONF)

    def _matching(
        self, metadata: dict, layers: Sequence[Layer], keys: DataFrame
    ) -> DataFrame:
        """Return the rows from `_scan` that match `keys`."""
        # Bucket counts are powers of two, so a key's bucket at the highest count determines its bucket in every layer.
        bucket_expr = _bucket_id(
            metadata, max((layer.buckets for layer in layers), default=1)
        )
        leading_col = keys.columns[0]
        key_count, bucket_ids, *bounds = keys.agg(
            count("*"), collect_set(bucket_expr), F.min(leading_col), F.max(leading_col)
        ).first()
        spans = ()
        if (
            isinstance(keys.schema[0].dataType, IntegralType)
            and None not in bounds
            and any(map(self._is_large, layers))
        ):
            spans = compute_key_spans(
                keys, leading_col, *bounds, bucket_expr % MAX_LOOKUP_SCANS
            )
        rows = self._scan(metadata, layers, set(bucket_ids), spans).filter(
            col(leading_col).between(*bounds)
        )
        join_cols = keys.columns
        broadcast_limit = get_size_limit(self.spark, BROADCAST_ROWS_CONF)
        if key_count > broadcast_limit:
            keys = materialize(
                keys.select(
                    *(keys[name].cast(rows.schema[name].dataType) for name in join_cols)
                ).distinct()
            )
            key_count = keys.count()
        # Spark would push a semi join down to every scan, copying the keys for each. An inner join is not pushed down.
        if key_count > broadcast_limit:
            if COMPACTION_FAN_IN * key_count <= sum(
                layer.rows for layer in layers
            ) and can_use_bloom_filter(self.spark, key_count):
                _, rows = split_by_bloom_filter(rows, keys, join_cols, key_count)
            matched_df = rows.join(keys.hint("merge"), join_cols)
        elif spans:
            matched_df = rows.join(broadcast(keys.distinct()), join_cols)
        else:
            matched_df = rows.join(broadcast(keys), join_cols, "left_semi")
        return matched_df.select(*map(quoted, rows.columns))


def _merge_by_key(
    rows: DataFrame, key: Sequence[str], num_buckets: int, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate by key, splitting each `BUCKET` into tasks of bounded size. Code columns are packed for the shuffle."""
    tasks_per_bucket = max(
        math.ceil(rows.count() / num_buckets / MERGE_ROWS_PER_TASK), 1
    )
    task_id = col(BUCKET) * tasks_per_bucket + pmod(F.hash(*key), lit(tasks_per_bucket))
    packer = ByteCodePacker(rows, CODE_COLUMNS)
    assigned_df = rows.withColumn("_task", task_id.cast("int")).drop(BUCKET)
    repartitioned_df = packer.unpack(
        packer.pack(assigned_df).repartitionById(
            num_buckets * tasks_per_bucket, "_task"
        )
    )
    aggregated_df = (
        repartitioned_df.groupBy("_task", *key)
        .agg(*agg_exprs)
        .withColumn(BUCKET, expr(f"_task DIV {tasks_per_bucket}"))
    )
    return aggregated_df.select(*map(quoted, rows.columns))


def _get_layers(metadata: dict, field: str = "layers") -> list[Layer]:
    return [Layer(*values) for values in metadata[field]]


def _get_bucket_paths(layer: Layer, bucket_ids: set[int] | None) -> list[str]:
    if bucket_ids is None:
        return [layer.name]
    layer_bucket_ids = {bucket % layer.buckets for bucket in bucket_ids}
    return [
        f"{layer.name}/{BUCKET}={bucket}"
        for bucket in layer.filled
        if bucket in layer_bucket_ids
    ]


def _bucket_id(metadata: dict, num_buckets: int) -> Column:
    schema = StructType.fromJson(metadata["schema"])
    bucket_cols = (
        col(name).cast(schema[name].dataType) for name in metadata["bucket_by"]
    )
    return pmod(xxhash64(*bucket_cols), lit(num_buckets))
