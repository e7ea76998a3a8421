"""Near-duplicate detection using SimHash (Charikar, 2002) and anchor points (Afrati et al., 2012).

The anchors are the codewords of the Hamming code on the low 63 bits of a fingerprint. The code is perfect:
its covering radius is 1, and every fingerprint is within that radius of exactly one anchor, its home anchor.
If two fingerprints differ in at most d bits, each is within 1 + d bits of the other's home anchor. Each
fingerprint therefore probes the anchors within 1 + d bits and is compared with the fingerprints assigned to them.

No pair is missed, and no anchor can become a hot key: for any input, at most 128 distinct fingerprints share a
home anchor. The cost is about 326 narrow rows per distinct fingerprint at d = 2, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, expr, min_by, nvl, struct

from txscore.llm.batches import split_batches
from txscore.llm.components import component_roots
from txscore.llm.corpus import salted_left_join, select_texts, exclude_docs
from txscore.llm.scratch import Scratch, materialize
from txscore.runtime import broadcast_if_small
from txscore.sources.tables import create_constant_table

HASH_SEED = 42
CHECK_BITS = 6
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
# At this distance the broadcast table of bit flips has 637,393 rows.
MAX_DISTANCE = 3
PROBES_PER_TASK = 8_000_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` (long) and `component_id` for each document.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is the smallest
    `doc_id` in the connected component. Fingerprints are deduplicated before the search, so a group can be any
    size. Null, empty and blank texts have fingerprint 0 and are matched like any other text.
    """
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.store(compute_fingerprints(docs, shingle_words))
        nodes = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots = component_roots(
            find_near_duplicate_pairs(nodes.select("fingerprint"), max_distance),
            scratch,
        )
        node_roots = nodes.join(roots, col("fingerprint") == col("node"), "left")
        node_roots = scratch.store(
            node_roots.select(
                "fingerprint", "first_id", nvl("root", "fingerprint").alias("root")
            )
        )
        component_ids = node_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        node_components = salted_left_join(
            node_roots, component_ids, ["root"], spread_by="fingerprint"
        ).select("fingerprint", "component_id")
        return materialize(
            salted_left_join(
                fingerprints, node_components, ["fingerprint"], spread_by="doc_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, breaking ties on that id by the smallest text."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = F.max(col("doc_id") == col("component_id")).alias("leads")
    id_stats = groups.groupBy("doc_id").agg(is_canonical, F.count("*").alias("rows"))
    duplicate_ids = materialize(id_stats.filter(~col("leads") | (col("rows") > 1)))
    deduplicated = exclude_docs(docs, duplicate_ids)
    tied_ids = duplicate_ids.filter("leads").select("doc_id")
    if tied_ids.count() == 0:
        return deduplicated
    rows = docs.select(
        "doc_id", struct("text").alias("order"), struct("*").alias("row")
    )
    tied_rows = rows.join(broadcast_if_small(tied_ids), "doc_id", "left_semi")
    return deduplicated.union(
        tied_rows.groupBy("doc_id")
        .agg(min_by("row", "order").alias("row"))
        .select("row.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of each text.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. A text shorter than one shingle is used as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words), "doc_id long, fingerprint long"
    )


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair (`visitor`, `resident`) within `max_distance` bits once. Expects distinct, materialized input."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    word = col("fingerprint").bitwiseAND(2**CODE_BITS - 1)
    with_syndrome = fingerprints.select(
        "fingerprint", word.alias("word"), _syndrome(word).alias("syndrome")
    )
    with_anchor = with_syndrome.withColumn(
        "home", expr("word ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome - 1))")
    )
    build_side = with_anchor.select(
        col("home").alias("anchor"), col("fingerprint").alias("resident")
    )

    # The join fans out a small table, so choose the partition count from the output size.
    spark = fingerprints.sparkSession
    radius = COVERING_RADIUS + max_distance
    probes_per_row = (
        sum(math.comb(CODE_BITS, bits) for bits in range(radius + 1))
        / 2**CHECK_BITS
        / 2
    )
    num_partitions = max(
        math.ceil(fingerprints.count() * probes_per_row / PROBES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    replicas = with_anchor.repartition(num_partitions, "fingerprint").join(
        broadcast(_enumerate_bit_flips(spark, radius)), "syndrome"
    )
    # A close pair would match at both home anchors, so only probe the higher one.
    anchor = col("word").bitwiseXOR(col("flip"))
    probe_side = replicas.filter(anchor >= col("home")).select(
        anchor.alias("anchor"), expr("fingerprint AS visitor")
    )

    candidates = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    anchors_differ = expr(
        f"bit_count(visitor & {2**CODE_BITS - 1} ^ anchor) > {COVERING_RADIUS}"
    )
    within_distance = expr("bit_count(visitor ^ resident)") <= max_distance
    return candidates.filter(
        within_distance & (anchors_differ | (col("visitor") < col("resident")))
    ).select("visitor", "resident")


def _syndrome(word: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is zero for codewords."""
    masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(CHECK_BITS)
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**check_bit
        for check_bit, mask in enumerate(masks)
    )


def _enumerate_bit_flips(spark: SparkSession, radius: int) -> DataFrame:
    """Return every `flip` mask of at most `radius` bits, with the `syndrome` of the words it maps to anchors."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(1, CODE_BITS + 1), count)
    )
    rows = (
        (reduce(xor, bits, 0), sum(1 << (bit - 1) for bit in bits))
        for bits in bit_combinations
    )
    return create_constant_table(spark, rows, "syndrome int, flip long")


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
        )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
