import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    replace_words,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm import queries
from txscore.llm.components import component_roots
from txscore.llm.corpus import read_corpus_table
from txscore.llm.scratch import Scratch
from txscore.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
)
from txscore.sources.tables import create_constant_table


def expected_groups(rows) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    group_ids = brute_force.connected_components(
        list(fingerprints),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2,
    )
    return sorted(
        (doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id, _ in rows
    )


def test_simhash_groups_match_all_pairs_comparison(spark, medium):
    rows = normalize_rows(read_corpus_table(spark, medium, "documents").collect())
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, medium)) == expected


def test_handles_edge_cases_and_skewed_group(spark, as_if_large):
    text = generate_text(1, 3000)
    rows = (
        edge_case_rows()
        + [(n, text) for n in range(100)]
        + [(100 + n, replace_words(text, 900 + n)) for n in range(20)]
    )
    actual = collect_sorted_tuples(near_duplicate_groups(documents(spark, rows)))
    assert [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ] == expected_groups(normalize_rows(rows))
    assert len({group_id for *_, group_id in actual}) < len(
        {fingerprint for _, fingerprint, _ in actual}
    )


@pytest.mark.parametrize("words", [1, 5])
def test_supports_custom_shingle_lengths(spark, words):
    rows = [(n, generate_text(n, n).upper()) for n in range(9)]
    actual = collect_sorted_tuples(compute_fingerprints(documents(spark, rows), words))
    assert [fingerprint % 2**64 for _, fingerprint in actual] == [
        brute_force.simhash(text, words) for _, text in rows
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng = random.Random(distance)
    base_fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]
    fingerprints = set()
    for base in base_fingerprints:
        bits = [0, 62, 63, *rng.sample(range(1, 62), 4)]
        fingerprints |= {
            base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(20)
        }
    fingerprints_df = create_constant_table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    actual = sorted(
        tuple(sorted(value % 2**64 for value in pair))
        for pair in find_near_duplicate_pairs(fingerprints_df, distance).collect()
    )
    assert actual == [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]


def test_connected_components_of_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(0)
    path_nodes = rng.sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((250, n) for n in range(200, 300)),
        (7, 7),
        (400, 401),
        (401, 400),
    ]
    edges += [tuple(rng.sample(range(-60, 0), 2)) for _ in range(35)]
    undirected_edges = {*edges, *(edge[::-1] for edge in edges)}
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge},
        lambda *edge: edge in undirected_edges,
    )
    with Scratch(spark) as scratch:
        actual = collect_sorted_tuples(
            component_roots(
                create_constant_table(spark, edges, "a long, b long"), scratch
            )
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(2, 4000)
    rows = [
        (3, text),
        (3, text),
        (4, text + " end"),
        (5, text),
        (6, None),
        (7, " "),
        (8, "other"),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 3, 6, 8]


def test_duplicate_id_keeps_lexicographically_smallest_text(spark):
    texts = [generate_text(3, 50), generate_text(4, 50)]
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(spark, [(1, text) for text in texts])), "text"
    ) == [(min(texts),)]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
