import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm import norm_buckets, queries, queries_sql
from txscore.llm.lexical_search import Bm25, search
from txscore.llm.norm_buckets import Bucket, Queries, top_k_inner_products

ITEMS_SCHEMA = "item_id long, text string"


def test_benchmark_search_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.benchmark_search(spark, medium),
        run_sql(medium, queries_sql.BENCHMARK_SEARCH),
    )


def test_handles_edge_cases_ties_and_multiple_blocks(spark):
    docs = edge_case_rows() + [
        (n, generate_text(n % 40, 5 + n % 40)) for n in range(600)
    ]
    items = [(n, generate_text(n, 8).upper().replace(" ", ", ")) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "one"),
        (22, "İstanbul 東京タワー"),
        (23, "unheard"),
        (None, "ba"),
    ]
    items += [
        (24, generate_text(901, 40_000)),
        (25, "Y" * 70_000),
        (26, generate_text(902, 25)),
        (26, generate_text(902, 25)),
    ]
    result_df = search(
        documents(spark, docs),
        documents(spark, items, ITEMS_SCHEMA),
        block_bytes=120_000,
    )
    assert collect_sorted_tuples(result_df) == brute_force.bm25_ranking(
        normalize_rows(docs), normalize_rows(items)
    )


def test_custom_top_k_and_bm25_parameters(spark):
    docs = [(n, generate_text(n, 3 + n)) for n in range(90)]
    items = [(n, generate_text(n, 6)) for n in range(9)]
    result_df = search(
        documents(spark, docs),
        documents(spark, items, ITEMS_SCHEMA),
        top=3,
        ranking=Bm25(12, 75),
    )
    assert collect_sorted_tuples(result_df) == brute_force.bm25_ranking(
        docs, items, top=3, k1=12, b=75
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "ba")]), ([(1, "ba")], []), ([(1, None), (2, "...")], [(1, "ba")])],
)
def test_empty_or_termless_input_returns_no_rows(spark, docs, items):
    result_df = search(documents(spark, docs), documents(spark, items, ITEMS_SCHEMA))
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.collect() == []
    )


def test_pruning_skips_most_buckets_and_pairs_and_preserves_top_k(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = (rng.random((20_000, 60)) < 0.2) * rng.integers(1, 50, (20_000, 60))
    vectors = (vectors + np.eye(60, dtype=int)[0]) * np.ceil(
        rng.lognormal(2, 1, (20_000, 1))
    ).astype(int)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    weights = (rng.random((30, 60)) < 0.15) * rng.integers(1, 900, (30, 60)) + np.eye(
        60, dtype=int
    )[1]
    columns = {"id": np.arange(len(vectors)), "norm": np.linalg.norm(vectors, axis=1)}
    columns |= {
        "coordinates": list(map(np.flatnonzero, vectors)),
        "values": [row[row > 0] for row in vectors],
    }
    indexed_counts, rescored_counts = [], []

    class SpyBucket(Bucket):
        def __init__(self, rows):
            indexed_counts.append(len(rows))
            super().__init__(rows)

        def products(self, queries, query_indices, rows):
            rescored_counts.append(len(rows))
            return super().products(queries, query_indices, rows)

    monkeypatch.setattr(norm_buckets, "Bucket", SpyBucket)
    monkeypatch.setattr(norm_buckets, "PAIRS_AT_ONCE", 4096)
    top_k = top_k_inner_products(
        [pa.record_batch(columns)],
        Queries(*np.nonzero(weights), weights[weights > 0]),
        top=5,
    )
    scores = weights @ vectors.T
    assert top_k.ids.tolist() == np.argsort(-scores, kind="stable")[:, :5].tolist()
    assert top_k.scores.tolist() == (-np.sort(-scores))[:, :5].tolist()
    assert (
        sum(indexed_counts) < len(vectors) / 4
        and sum(rescored_counts) < scores.size / 100
    )
