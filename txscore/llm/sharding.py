"""Size-balanced sharding using the largest differencing method (Karmarkar and Karp, 1982).

The algorithm is sequential, so it is applied hierarchically. Groups are hash-partitioned into blocks of bounded
size, each block is split into bundles of near-equal weight, and the bundles become the items of the next level.
One block per level is reserved for the final pass. That pass therefore sees the few very heavy items along with
progressively smaller ones, down to single groups, which it uses to correct the remaining imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from txscore.llm.corpus import (
    salted_left_join,
    row_hash,
    text_or_empty,
    explode_repeats,
)
from txscore.llm.scratch import Scratch, materialize
from txscore.runtime import RANGE_ROWS_CONF, get_size_limit

RECORD_OVERHEAD = 16
BLOCK_ITEMS = 8192
MIN_ITEMS_PER_BUNDLE = 8


def plan_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Assign each document to a shard, returning `doc_id`, `group` (a hash), `size`, `text_crc32`, `shard` and `slot`.

    A document's size is the UTF-8 byte length of its text plus `RECORD_OVERHEAD`. Rows with the same `group` (the
    text by default) go to the same shard, even if they exceed the target shard size. With fewer groups than shards,
    some shards are empty. `slot` is the 0-based row position within a shard, in a hash order that also scatters
    duplicate rows. `block_items` is the approximate maximum number of groups per task. The plan does not depend on
    the order or partitioning of `docs`.
    """
    return _assign_shards(_select_shard_keys(docs, group), shards, block_items)


def shard_documents(
    docs: DataFrame, shards: int, group: Column | None = None
) -> DataFrame:
    """Add `shard` and `slot` to `docs` by the rules of `plan_shards`, replacing existing columns of those names.

    Identical rows are deduplicated for the shuffle and expanded back into their slots by the final join.
    """
    keyed_docs = _select_shard_keys(
        docs, group, row_hash(docs).alias("digest"), struct("*").alias("row")
    )
    keys = keyed_docs.drop("row")
    # Cast the join key to exactly the same type on both sides so the join reuses the deduplication shuffle.
    key_fields = ", ".join(f"{name}: long" for name in keys.columns)
    join_key = struct(*keys.columns).cast(f"struct<{key_fields}>").alias("identity")
    assignments = _assign_shards(keys, shards, BLOCK_ITEMS).select(
        join_key, "shard", "slot"
    )
    distinct_docs = keyed_docs.select(join_key, "row").dropDuplicates(["identity"])
    doc_cols = [
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return salted_left_join(
        assignments, distinct_docs, ["identity"], spread_by="slot"
    ).select(*doc_cols, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `shard_documents` output to the new directory `path`, partitioned by `shard` and sorted by `slot`."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def difference(weights: Sequence[int], num_parts: int) -> list[int]:
    """Return the 0-based part of each weight using multiway largest differencing. Ties are broken by position.

    Each item starts as its own partial partition. The two with the largest spread are merged, pairing the
    heaviest subset of one with the lightest of the other, until one remains. A partial partition is stored as a
    heap of its non-empty subsets, each a tuple of its sum and a representative item.
    """
    queue = [
        (-weight, item, weight, [(weight, item)]) for item, weight in enumerate(weights)
    ]
    heapq.heapify(queue)
    merges = []
    while len(queue) > 1:
        pair = heapq.heappop(queue), heapq.heappop(queue)
        (*_, other_subsets), (_, partition_id, max_sum, subsets) = sorted(
            pair, key=lambda partition: len(partition[-1])
        )
        num_empty = num_parts - len(subsets)
        lightest = [
            None if i < num_empty else heapq.heappop(subsets)
            for i in range(len(other_subsets))
        ]
        for (total, item), paired_subset in zip(
            sorted(other_subsets, reverse=True), lightest
        ):
            if paired_subset:
                total += paired_subset[0]
                merges.append((paired_subset[1], item))
            heapq.heappush(subsets, (total, item))
            max_sum = max(max_sum, total)
        spread = max_sum - (subsets[0][0] if len(subsets) == num_parts else 0)
        heapq.heappush(queue, (-spread, partition_id, max_sum, subsets))

    assignments = [0] * len(weights)
    for part, (_, item) in enumerate(
        sorted(queue[0][-1], reverse=True) if queue else []
    ):
        assignments[item] = part
    for merged_item, item in reversed(merges):
        assignments[merged_item] = assignments[item]
    return assignments


def _select_shard_keys(
    docs: DataFrame, group: Column | None, *extra_cols: Column
) -> DataFrame:
    text = text_or_empty()
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text if group is None else group).alias("group"),
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        *extra_cols,
    )


def _assign_shards(keys: DataFrame, shards: int, block_items: int) -> DataFrame:
    """Add `shard` and `slot` to a narrow DataFrame of document keys."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    with Scratch(keys.sparkSession) as scratch:
        key_counts = scratch.store(
            keys.groupBy(*keys.columns).agg(count("*").alias("repeats"))
        )
        group_weights = key_counts.groupBy(col("group").alias("item")).agg(
            expr("sum(size * repeats) AS weight")
        )
        group_shards = _balance_partitions(
            scratch.store(group_weights),
            shards,
            max(block_items, MIN_ITEMS_PER_BUNDLE * shards),
            scratch,
        )
        salted = key_counts.withColumn("spread", xxhash64(*keys.columns))
        sharded_keys = salted_left_join(
            salted, group_shards.toDF("group", "shard"), ["group"], spread_by="spread"
        ).drop("spread")
        return materialize(_assign_slots(scratch.store(sharded_keys), keys.columns))


def _balance_partitions(
    items: DataFrame, num_parts: int, block_items: int, scratch: Scratch
) -> DataFrame:
    """Assign each `item` to a `part`, given a materialized table of distinct `item`s and their `weight`s."""
    bundle_levels, final_inputs = [], []
    while (num_blocks := math.ceil(items.count() / block_items)) > 1:
        bucketed = items.withColumns(
            {
                "level": lit(len(bundle_levels)),
                "block": pmod(xxhash64("item"), lit(num_blocks)),
            }
        )
        final_inputs.append(bucketed.filter("block = 0"))
        partitioned = _karmarkar_karp_blocks(bucketed.filter("block > 0"), num_parts)
        bundle_levels.append(
            scratch.store(
                partitioned.withColumn("bundle", col("block") * num_parts + col("part"))
            )
        )
        items = scratch.store(
            bundle_levels[-1]
            .groupBy("bundle")
            .agg(F.sum("weight"))
            .toDF("item", "weight")
        )
    final_inputs.append(
        items.withColumns(
            {"level": lit(len(bundle_levels)), "block": lit(0).cast("long")}
        )
    )
    final_assignments = scratch.store(
        _karmarkar_karp_blocks(reduce(DataFrame.unionByName, final_inputs), num_parts)
    )

    def get_level_assignments(level: int) -> DataFrame:
        return final_assignments.filter(col("level") == level).select("item", "part")

    assignments = get_level_assignments(len(bundle_levels))
    for level, members in reversed(list(enumerate(bundle_levels))):
        member_assignments = members.select("item", "bundle").join(
            assignments.toDF("bundle", "part"), "bundle"
        )
        assignments = member_assignments.select("item", "part").union(
            get_level_assignments(level)
        )
    return assignments


def _karmarkar_karp_blocks(items: DataFrame, num_parts: int) -> DataFrame:
    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("level", "ascending"), ("item", "ascending")])
        return block.append_column(
            "part",
            pa.array(difference(block["weight"].to_pylist(), num_parts), pa.int32()),
        )

    return items.groupBy("block").applyInArrow(
        partition_block, "item long, weight long, level int, block long, part int"
    )


def _assign_slots(sharded_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each shard's rows in hash order, bucketed by hash range (`lane`) so no task numbers a whole shard."""
    spark = sharded_keys.sparkSession
    total_rows = sharded_keys.agg(F.sum("repeats")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_rows / get_size_limit(spark, RANGE_ROWS_CONF)),
        4 * spark.sparkContext.defaultParallelism,
    )
    rows = explode_repeats(sharded_keys, keys).withColumn(
        "draw", xxhash64(*keys, "repeat_no")
    )
    rows = rows.withColumn("lane", shiftright("draw", 64 - num_buckets.bit_length()))

    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets = (
        rows.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("earlier"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw", *keys)
    )
    slot = col("earlier") + bucket_row_number - 1
    return rows.join(offsets, ["shard", "lane"]).select(
        *keys, "shard", slot.alias("slot")
    )
