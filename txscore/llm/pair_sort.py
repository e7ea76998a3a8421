"""Distributed sort of rank pairs: each block emits its pairs and receives one result per pair.

There are about as many pairs as bytes of text, too many to store one per row. Each block therefore sorts and
deduplicates its pairs locally, which also means that a hot key is shuffled only once per block. It splits them at
sampled splitters and emits each slice as one row, called a cell. Spark shuffles the cells by range, one task merges
each range, and the results are regrouped by block in the original pair order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txscore.functions.arrays import lookup
from txscore.llm.batches import lengths_to_offsets, run_start_mask
from txscore.llm.cells import encode_cells, join
from txscore.llm.scratch import LARGE_CELL_PARQUET_OPTIONS, Scratch

UNIQUE = 0
RANGE_PAIRS = 2**20
# Maximum number of splitters (16 bytes each) to collect and broadcast. Larger sorts use larger ranges instead.
MAX_RANGES = 2**21
PROBES_PER_RANGE = 32
TASK_PROBES = 2**20
# Sample one in this many blocks to choose the splitters, which only affect load balancing.
PROBED_BLOCKS = 16
CELL = {"range": "int32", "block": "int64", "count": "int64"}
CELL_SCHEMA = pa.schema(CELL | {"left": "binary", "right": "binary", "notes": "binary"})
ANSWER_SCHEMA = pa.schema(CELL | {"round": "int64", "values": "binary"})
PROBE_SCHEMA = pa.schema({"key": "binary", "pairs": "double"})


@dataclass(frozen=True)
class RankPairs:
    """A block's sorted, distinct pairs of unsigned 64-bit ranks, with an optional integer payload (`notes`) each."""

    left: np.ndarray
    right: np.ndarray
    notes: np.ndarray | None = None

    def keys(self) -> np.ndarray:
        """Encode the pairs as order-preserving 16-byte sort keys."""
        return (
            np.column_stack([self.left, self.right]).astype(">u8").view("S16").ravel()
        )


PairBuilder = Callable[[dict, list[np.ndarray]], RankPairs]
BlockProcessor = Callable[[dict, list[np.ndarray]], pa.Table]


class PairSort:
    """Runs sort rounds over the materialized table `blocks`, which has a unique long `block` and a `size`.

    Per-block callbacks receive the block's row and the results for its pairs from each previous round.
    """

    def __init__(self, blocks: DataFrame, scratch: Scratch):
        self._blocks = blocks
        self._scratch = scratch
        self._rounds = 0
        self._answers = blocks.sparkSession.createDataFrame(ANSWER_SCHEMA.empty_table())
        self._count, size, self._first = blocks.agg(
            F.count("*"), F.sum("size"), F.min("block")
        ).first()
        self.size = size or 0

    def rank(self, build_pairs: PairBuilder) -> None:
        """Assign each pair a rank in the global sort order, or `UNIQUE`.

        A pair is unique if only one block emitted it, and that block did not flag it as a local duplicate by
        setting its `notes` value to 1.
        """
        self._sort(build_pairs, ranked=True)

    def least_note(self, build_pairs: PairBuilder) -> None:
        """Assign each pair its minimum `notes` value across all blocks."""
        self._sort(build_pairs, ranked=False)

    def apply(
        self, work: BlockProcessor, schema: pa.Schema, condition: Column | None = None
    ) -> DataFrame:
        """Apply `work` to each block, or only to those matching `condition`, and return the output rows."""
        num_rounds = self._rounds

        def process_block(block: pa.Table, cells: pa.Table) -> pa.Table:
            by_round = (
                cells.filter(pc.equal(cells["round"], round_index)).sort_by("range")
                for round_index in range(num_rounds)
            )
            return work(
                block.to_pylist()[0],
                [join(results["values"], results["count"]) for results in by_round],
            )

        blocks, results = (
            df if condition is None else df.where(condition)
            for df in (self._blocks, self._answers)
        )
        return (
            blocks.groupBy("block")
            .cogroup(results.groupBy("block"))
            .applyInArrow(process_block, from_arrow_schema(schema))
        )

    def _sort(self, build_pairs: PairBuilder, ranked: bool) -> None:
        splitters = self._blocks.sparkSession.sparkContext.broadcast(
            self._splitters(build_pairs)
        )
        round_index = self._rounds

        def emit_cells(block: dict, results: list[np.ndarray]) -> pa.Table:
            return _cells(block["block"], build_pairs(block, results), splitters.value)

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if cells := list(batches):
                yield from _merge_range(
                    pa.Table.from_batches(cells), round_index, ranked
                ).to_batches()

        partitioned = self.apply(emit_cells, CELL_SCHEMA).repartitionById(
            len(splitters.value) + 1, "range"
        )
        results = self._scratch.store(
            partitioned.mapInArrow(merge_partition, from_arrow_schema(ANSWER_SCHEMA)),
            **LARGE_CELL_PARQUET_OPTIONS,
        )
        splitters.destroy()
        self._answers = self._answers.union(results)
        self._rounds += 1

    def _splitters(self, build_pairs: PairBuilder) -> np.ndarray:
        """Choose splitters for ranges of about `RANGE_PAIRS` pairs, at least one per core and at most `MAX_RANGES`.

        Spark range-partitions the sampled keys, and each task selects the splitters within its own partition.
        """
        min_ranges = min(
            self._blocks.sparkSession.sparkContext.defaultParallelism, MAX_RANGES
        )
        num_samples = (
            min(max(self.size / RANGE_PAIRS, min_ranges), MAX_RANGES) * PROBES_PER_RANGE
        )
        samples_per_block = math.ceil(num_samples / max(self._count / PROBED_BLOCKS, 1))

        def sample_keys(block: dict, results: list[np.ndarray]) -> pa.Table:
            keys = build_pairs(block, results).keys()
            offset = np.random.default_rng(block["block"]).random()
            positions = (
                (np.arange(samples_per_block if len(keys) else 0) + offset)
                * len(keys)
                / samples_per_block
            )
            sampled_keys = keys[positions.astype(np.int64)].view("V16").tolist()
            return pa.table(
                [
                    sampled_keys,
                    np.full(len(sampled_keys), len(keys) / samples_per_block),
                ],
                schema=PROBE_SCHEMA,
            )

        is_sampled = (pmod(xxhash64("block"), lit(PROBED_BLOCKS)) == 0) | (
            col("block") == self._first
        )
        samples = self._scratch.store(self.apply(sample_keys, PROBE_SCHEMA, is_sampled))
        partitioned = samples.repartitionByRange(
            math.ceil(num_samples / TASK_PROBES), "key"
        )
        partitioned = self._scratch.store(
            partitioned.withColumn("part", spark_partition_id())
        )
        sizes = dict(partitioned.groupBy("part").sum("pairs").collect())
        if not sizes:
            return np.empty(0, "S16")
        *offsets, total_weight = accumulate(
            (sizes.get(part, 0.0) for part in range(max(sizes) + 1)), initial=0.0
        )
        estimated_pairs = (
            total_weight * self._count / self._blocks.where(is_sampled).count()
        )
        stride = total_weight / min(
            max(math.ceil(estimated_pairs / RANGE_PAIRS), min_ranges), MAX_RANGES
        )

        window = (
            Window.partitionBy("part")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative = partitioned.withColumn(
            "through",
            lookup(offsets, "double", col("part")) + F.sum("pairs").over(window),
        )
        splitters = cumulative.where(
            floor(col("through") / stride) > floor(expr("through - pairs") / stride)
        )
        return np.sort(
            np.frombuffer(
                b"".join(splitters.select("key").toArrow()["key"].to_pylist()), "S16"
            )
        )


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct unsigned 64-bit `values` and the zero-based dense rank of each input value."""
    # Pack each value's index into its spare bits, so a plain sort can replace a slower argsort.
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = (values >> dropped_bits if dropped_bits else values) << index_bits
    packed |= np.arange(len(values), dtype=np.uint32)
    packed.sort()
    order = (packed & 2**index_bits - 1).view(np.int64)
    if dropped_bits:
        # The values are sorted except for the dropped low bits, and merge sort is fast on nearly sorted input.
        sorted_values = values[order]
        refined_order = np.argsort(sorted_values, kind="stable")
        order = order[refined_order]
        sorted_values = sorted_values[refined_order]
    else:
        sorted_values = np.right_shift(packed, index_bits, out=packed)
    is_first = run_start_mask(sorted_values)
    increments = is_first.astype(np.int32)
    ranks = np.empty(len(values), np.int32)
    increments[:1] = 0
    ranks[order] = np.cumsum(increments, out=increments)
    return sorted_values.compress(is_first), ranks


def min_by_group(values: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum of the signed `values` in each of `count` groups, with `places` as the group indices."""
    minimums = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(minimums, places, values)
    return minimums


def _cells(block: int, pairs: RankPairs, splitters: np.ndarray) -> pa.Table:
    # Binary-search the longer array for the elements of the shorter one.
    if len(splitters) < len(pairs.left):
        ends = np.searchsorted(pairs.keys(), splitters, side="right")
        range_ids = np.repeat(
            np.arange(len(ends) + 1), np.diff(ends, prepend=0, append=len(pairs.left))
        )
    else:
        range_ids = np.searchsorted(splitters, pairs.keys(), side="left")
    offsets = np.append(np.flatnonzero(run_start_mask(range_ids)), len(range_ids))
    data_columns = (
        encode_cells(values, offsets)
        for values in (pairs.left, pairs.right, pairs.notes)
    )
    metadata_columns = (
        range_ids[offsets[:-1]],
        np.full(len(offsets) - 1, block),
        np.diff(offsets),
    )
    return pa.table([*metadata_columns, *data_columns], schema=CELL_SCHEMA)


def _merge_range(cells: pa.Table, round_index: int, ranked: bool) -> pa.Table:
    """Merge the cells of one range and return one result row per cell, with one value per pair."""
    (_, left), (distinct_right, right) = (
        dense_ranks(join(cells[side], cells["count"])) for side in ("left", "right")
    )
    distinct_pairs, pair_ranks = dense_ranks(
        (left.astype(np.int64) * len(distinct_right) + right).view(np.uint64)
    )
    payloads = join(cells["notes"], cells["count"]).view(np.int64)
    if ranked:
        is_duplicate = np.bincount(pair_ranks) > 1
        is_duplicate[pair_ranks[np.flatnonzero(payloads)]] = True
        # A rank has the range id in its high bits and the position among that range's duplicate pairs in its low bits.
        values = np.where(
            is_duplicate,
            np.cumsum(is_duplicate) + (cells["range"][0].as_py() << 32),
            UNIQUE,
        )
    else:
        values = min_by_group(payloads, pair_ranks, len(distinct_pairs))
    results = encode_cells(
        values[pair_ranks], lengths_to_offsets(cells["count"].to_numpy())
    )
    return pa.table(
        [*cells.select(list(CELL)).columns, np.full(len(cells), round_index), results],
        schema=ANSWER_SCHEMA,
    )
