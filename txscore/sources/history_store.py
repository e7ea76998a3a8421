"""The transaction log, bucketed by application once so that downstream jobs avoid a shuffle.

The store is a bucketed Parquet table with one `part_no=N` partition per bucket. Aggregations, windows and joins
on `app_id` run within each bucket, without an exchange. Oversized histories (hot keys) go to a subpartition without
being repartitioned, so they stay spread across files and are read in parallel like any other table.

Files that arrive later are added as segments: separate tables with the same bucketing. Spark unions the segments
bucket by bucket, still without a shuffle.
"""

import hashlib
import math
import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from txscore.functions.sql import literal
from txscore.layout import KEY, ORDER
from txscore.operators.reshape import union_by_name
from txscore.operators.skew import HistoryJob, HotKeys, find_hot_keys
from txscore.runtime import RANGE_ROWS_CONF, get_size_limit
from txscore.sources import files
from txscore.sources.deliveries import file_numbers, ledger_after, ledger_of, unmerged
from txscore.sources.versions import VersionedFolder

PART, OVERSIZED = "part_no", "oversized"
DEFAULT_PARTS = 50
# Approximate number of rows each write task sorts, as a multiple of the configured range size.
RANGES_PER_WRITER = 4
# Compaction keeps each segment more than this many times larger than the next, by row count.
SEGMENT_RATIO = 2
# Buckets above SLICE_ROWS are sliced by application. Each slice duplicates the query plan, so their number is capped.
SLICE_ROWS, MAX_SLICES = 1_250_000, 8


class Segment(NamedTuple):
    """Metadata for the bucketed table written by one version, including the hot keys found in that table."""

    name: str
    id: str
    schema: str
    parts: int
    rows: int
    hot: list
    unlisted_tasks: int


class HistoryStore(VersionedFolder):
    """A versioned, bucketed transaction log. Any session can open it and registers the tables in its own catalog."""

    def __init__(self, spark: SparkSession, path: str):
        # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
        super().__init__(spark, files.qualify_path(spark, str(path)))
        self._registered = set()
        self._registering = threading.Lock()

    def replace(
        self, transactions: DataFrame, parts: int | None = None
    ) -> "HistoryStore":
        """Overwrite the store with the rows as is. One task reads each bucket, so the default `parts` scales with size."""
        if parts is not None and parts < 1:
            raise ValueError(f"a store needs at least one part, got {parts}")
        return self._publish(
            transactions,
            transactions.count(),
            [],
            parts,
            ledger_of(file_numbers(transactions)),
        )

    def refresh(
        self, transactions: DataFrame, parts: int | None = None
    ) -> "HistoryStore":
        """Incrementally ingest whole files of `transactions` not yet in the store. `parts` applies only to a new store.

        Only the new rows are written, compacted with the latest segments if those are of similar size. The segment
        count and write amplification therefore grow logarithmically with the store. A refresh is idempotent, even
        after an interrupted run.
        """
        version = self.latest()
        if version is None:
            return self.replace(transactions, parts)
        delivery = unmerged(transactions, self)
        if not delivery.files:
            return self
        segments = self.segments()
        df = delivery.rows.to(self._files(segments[0]).drop(PART, OVERSIZED).schema)
        row_count = delivery.rows.count()
        if set(df.columns) != set(transactions.columns):
            raise ValueError(f"{self.path} has the columns {df.columns}")
        while segments and segments[-1].rows <= SEGMENT_RATIO * row_count:
            last_segment = segments.pop()
            df = df.union(self._files(last_segment).drop(PART, OVERSIZED))
            row_count = row_count + last_segment.rows
        return self._publish(
            df,
            row_count,
            segments,
            version.details["fixed_parts"],
            ledger_after(self, delivery),
        )

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest and largest first. Superseded subfolders are no longer read."""
        return [Segment(*fields) for fields in self.current().details["segments"]]

    def read(self, part_no: int | None = None) -> DataFrame:
        """Read all partitions, or only the given one, including the `part_no` column."""
        df = union_by_name(
            [self._files(segment).drop(OVERSIZED) for segment in self.segments()]
        )
        return df if part_no is None else df.filter(col(PART) == part_no)

    def per_history(self, job: HistoryJob) -> DataFrame:
        """Run `job` separately on the regular, already bucketed histories and the oversized ones, and union the results.

        `job` receives a DataFrame and its hot key metadata, which the history operators accept as `hot`.
        A history is oversized if it is oversized in any segment. Large buckets are processed in slices of complete
        histories, because a job's memory use grows with the rows per task.
        """
        segments = self.segments()
        listed_keys = list(
            dict.fromkeys(key for segment in segments for key in segment.hot)
        )
        task_counts = [segment.unlisted_tasks for segment in segments]
        hot = HotKeys(
            listed_keys, sum(task_counts) if max(task_counts) > 1 else 1, only_hot=True
        )
        regular_dfs, oversized_dfs = [], []
        for segment in segments:
            df = self._bucketed(segment).filter(~col(OVERSIZED)).drop(OVERSIZED)
            is_hot_elsewhere = _is_hot_key(
                hot._replace(listed=sorted(set(listed_keys) - set(segment.hot)))
            )
            # A union preserves bucketing only if its key is a new column, not one qualified by each table's name.
            regular_dfs.append(
                df.filter(~is_hot_elsewhere).withMetadata(KEY, {"parts": segment.parts})
            )
            oversized_dfs += [
                self._files(segment).filter(OVERSIZED).drop(OVERSIZED),
                df.filter(is_hot_elsewhere),
            ]
        results = _apply_in_slices(job, union_by_name(regular_dfs), segments)
        if hot.listed or hot.unlisted_tasks > 1:
            results.append(job(union_by_name(oversized_dfs), hot))
        return union_by_name(results)

    def _publish(
        self,
        transactions: DataFrame,
        count: int,
        retained: Sequence[Segment],
        fixed_parts: int | None,
        notes: dict,
    ) -> "HistoryStore":
        """Publish the `retained` segments plus a new one of `count` rows. The first segment sets the bucket count."""
        num_tasks = math.ceil(
            count / RANGES_PER_WRITER / get_size_limit(self.spark, RANGE_ROWS_CONF)
        )
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        # Each slice scans its entire bucket, so make buckets small enough to avoid slicing.
        target_buckets = max(num_tasks, math.ceil(count / SLICE_ROWS), DEFAULT_PARTS)
        num_buckets = (
            retained[0].parts
            if retained
            else fixed_parts or min(target_buckets, max_buckets)
        )
        hot = find_hot_keys(transactions, KEY)
        df = transactions.withColumns(
            {PART: _partition_id(num_buckets), OVERSIZED: _is_hot_key(hot)}
        )
        # Shuffling and bucketing use the same hash, so with a multiple of `num_buckets` tasks each writes one bucket.
        num_writers = num_buckets * max(math.ceil(num_tasks / num_buckets), 1)
        output_df = (
            df.filter(~col(OVERSIZED))
            .repartition(num_writers, KEY)
            .union(df.filter(OVERSIZED))
        )

        # The commit marker is written when the `with` block exits, so it includes the segment appended inside it.
        segments = list(retained)
        schema = df.schema.toNullable().toDDL()
        with self.publishing(
            segments=segments, fixed_parts=fixed_parts, notes=notes
        ) as path:
            segments.append(
                Segment(
                    path.rpartition("/")[2],
                    uuid.uuid4().hex,
                    schema,
                    num_buckets,
                    count,
                    *hot[:2],
                )
            )
            writer = (
                output_df.write.partitionBy(PART, OVERSIZED)
                .bucketBy(num_buckets, KEY)
                .sortBy(KEY, *ORDER)
            )
            writer.saveAsTable(
                self._table_name(segments[-1]), format="parquet", path=path
            )
        self._registered.add(self._table_name(segments[-1]))
        return self

    def _files(self, segment: Segment) -> DataFrame:
        return self.spark.read.schema(StructType.fromDDL(segment.schema)).parquet(
            f"{self.path}/{segment.name}"
        )

    def _bucketed(self, segment: Segment) -> DataFrame:
        name = self._table_name(segment)
        with self._registering:
            if name not in self._registered:
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({segment.schema}) USING parquet"
                    f" PARTITIONED BY ({PART}, {OVERSIZED}) CLUSTERED BY ({KEY}) SORTED BY ({KEY}, {', '.join(ORDER)})"
                    f" INTO {segment.parts} BUCKETS LOCATION {literal(f'{self.path}/{segment.name}')}"
                )
                self.spark.catalog.recoverPartitions(name)
                self._registered.add(name)
        return self.spark.table(name)

    def _table_name(self, segment: Segment) -> str:
        return f"txscore_histories_{hashlib.sha256((self.path + segment.id).encode()).hexdigest()[:24]}"


def _apply_in_slices(
    job: HistoryJob, rows: DataFrame, segments: Sequence[Segment]
) -> list[DataFrame]:
    """Apply `job` to the segments' non-oversized `rows`, returning one DataFrame per hash slice of the buckets."""
    num_buckets = segments[0].parts
    hot = HotKeys([], 1, grouped=True)
    num_slices = min(
        math.ceil(sum(segment.rows for segment in segments) / num_buckets / SLICE_ROWS),
        MAX_SLICES,
    )
    if num_slices <= 1:
        return [job(rows, hot)]
    # `coalesce` hides that the slices are co-partitioned; otherwise a union would merge them into one task per bucket.
    return [
        job(rows.filter(pmod(xxhash64(KEY), num_slices) == i), hot).coalesce(
            num_buckets
        )
        for i in range(num_slices)
    ]


def _partition_id(parts: int) -> Column:
    return pmod(F.hash(KEY), lit(parts))


def _is_hot_key(hot: HotKeys) -> Column:
    return lit(hot.unlisted_tasks > 1) | (isnotnull(KEY) & col(KEY).isin(hot.listed))
