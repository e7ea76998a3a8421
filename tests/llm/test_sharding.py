import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, isnull, lit

from tests.llm.made_up import (
    documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm import queries
from txscore.llm.corpus import read_corpus_table
from txscore.llm.sharding import difference, plan_shards, shard_documents, write_shards


def partition_loads(weights, num_partitions: int) -> list[int]:
    assignments = list(zip(weights, difference(weights, num_partitions)))
    return sorted(
        sum(
            weight
            for weight, assigned_partition in assignments
            if assigned_partition == partition
        )
        for partition in range(num_partitions)
    )


def validate_shard_sizes(plan_df, rows) -> list[int]:
    """Validate row sizes, checksums, slots and duplicate co-location, then return sorted shard sizes in bytes."""
    actual = plan_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in normalize_rows(rows)
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in actual) == sorted(
        expected
    )
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.size, row.text_crc32].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(shard_sizes.values())


def test_differencing_matches_known_examples():
    assert partition_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert partition_loads([], 3) == [0, 0, 0] and partition_loads([5, 0], 1) == [5]


@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 6))
def test_differencing_matches_reference_karmarkar_karp(
    seed, num_weights, num_partitions
):
    weights = random.Random(seed).sample(range(10**12), num_weights)
    partial_loads = [[0] * (num_partitions - 1) + [weight] for weight in weights]
    while len(partial_loads) > 1:
        partial_loads.sort(key=lambda loads: loads[-1] - loads[0])
        partial_loads.append(
            sorted(map(sum, zip(partial_loads.pop(), reversed(partial_loads.pop()))))
        )
    assert partition_loads(weights, num_partitions) == partial_loads[0]


def test_shard_plan_balances_forty_shards(spark, medium):
    plan_df = queries.shard_plan(spark, medium)
    sizes = validate_shard_sizes(
        plan_df, read_corpus_table(spark, medium, "documents").collect()
    )
    assert len(sizes) == 40 and sizes[-1] - sizes[0] < 0.01 * sizes[0]
    assert set(collect_sorted_tuples(plan_df.select("law", isnull("grown_shard")))) == {
        ("bytes", True)
    }


def test_multilevel_plan_balances_group_that_nearly_fills_a_shard(spark, as_if_large):
    rng = random.Random(0)
    rows = [(n, f"{n}" + "x" * rng.randint(0, 300)) for n in range(3000)]
    rows += [(n, "y" * 100) for n in range(3000, 4400)]
    docs_df = documents(spark, rows)
    plan_df = plan_shards(docs_df, 4, block_items=64)
    sizes = validate_shard_sizes(plan_df, rows)
    assert sizes[-1] - sizes[0] <= 40
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        plan_shards(docs_df.repartition(7), 4, block_items=64)
    )


def test_handles_edge_cases_and_more_shards_than_groups(spark, as_if_large):
    rows = edge_case_rows() + [(7, "again")] * 50 + [(7, "same id, other text")]
    assert (
        len(validate_shard_sizes(plan_shards(documents(spark, rows), 40), rows)) == 10
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    rows = [(n % 40, generate_text(n % 40, 20), f"site{n % 10}") for n in range(100)]
    docs_df = documents(spark, rows, "doc_id long, text string, source string")
    sharded_df = shard_documents(docs_df, 3, col("source"))
    assert collect_sorted_tuples(sharded_df, "doc_id", "text", "source") == sorted(rows)
    assert sharded_df.select("source", "shard").distinct().count() == 10
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_preserves_other_columns_for_duplicate_id_and_text(spark, as_if_large):
    rows = [
        (n % 4, generate_text(n % 4, 20), *pair)
        for n in range(120)
        for pair in ((n // 8, None), (None, n // 8))
    ]
    docs_df = documents(
        spark, rows, "doc_id long, text string, copy_no int, `odd.name` int"
    )
    sharded_df = shard_documents(
        docs_df.withColumn("tags", create_map(lit("copy"), "copy_no")), 3
    )
    assert Counter(row[:4] for row in sharded_df.collect()) == Counter(rows)
    assert sharded_df.select("shard", "slot").distinct().count() == len(rows)
    assert sharded_df.select("text", "shard").distinct().count() == 4


def test_slot_assignment_shuffles_text_once(spark, as_if_large, capsys):
    shard_documents(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"), 3
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_handles_empty_input(spark):
    assert shard_documents(documents(spark, []), 4).collect() == []
