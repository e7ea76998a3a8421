import math
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, max_by, min_by, xxhash64

from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm.weighted_fingerprints import (
    DEFAULT_NUM_SAMPLES,
    fingerprint_documents,
    estimate_jaccard_similarity,
    compute_weighted_minhash,
)
from txscore.sources.tables import create_constant_table


def estimate_pair_similarities(
    spark, pairs: list[tuple[dict, dict]], samples: int = DEFAULT_NUM_SAMPLES
) -> np.ndarray:
    rows = [
        (n, side, *entry)
        for n, pair in enumerate(pairs)
        for side in (0, 1)
        for entry in pair[side].items()
    ]
    terms_df = create_constant_table(
        spark, rows, "pair int, side int, term string, weight double"
    )
    fingerprints_by_pair = compute_weighted_minhash(
        terms_df, ["pair", "side"], samples
    ).groupBy("pair")
    similarities_df = fingerprints_by_pair.agg(
        estimate_jaccard_similarity(
            min_by("fingerprint", "side"), max_by("fingerprint", "side")
        )
    )
    return np.array(
        [similarity for _, similarity in collect_sorted_tuples(similarities_df)]
    )


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    weight_pairs = [
        ([1], [2]),
        ([0.01], [0.04]),
        ([300, 1], [200, 1]),
        ([1, 1, 0], [0, 1, 1]),
        ([0.3, 7, 2], [1.5, 2, 2]),
    ]
    pairs = [
        tuple(
            {
                f"{weight_pair}-{n}-{index}": weight
                for index, weight in enumerate(weights)
            }
            for weights in weight_pair
        )
        for weight_pair in weight_pairs
        for n in range(400)
    ]
    actual = estimate_pair_similarities(spark, pairs).reshape(len(weight_pairs), -1)
    expected = np.array(
        [brute_force.generalised_jaccard(*pair) for pair in pairs[::400]]
    )
    assert actual.mean(axis=1) == pytest.approx(expected, abs=0.012)
    assert actual.var(axis=1) == pytest.approx(
        expected * (1 - expected) / DEFAULT_NUM_SAMPLES, rel=0.25
    )


def test_sample_matches_reference_consistent_weighted_sampling(spark):
    rng = random.Random(1)
    vocabulary = [f"t{n}" for n in range(400)]
    hashes_df = create_constant_table(
        spark, [(term,) for term in vocabulary], "term string"
    ).selectExpr("term", "xxhash64(xxhash64(term))", "xxhash64(xxhash64(term) ^ 1)")
    uniforms = {
        term: (np.array(struct.unpack_from(">IHHI", struct.pack(">qq", *hashes))) + 0.5)
        / [2**32, 2**16, 2**16, 2**32]
        for term, *hashes in hashes_df.collect()
    }

    def reference_sample(weights: dict) -> tuple[str, int]:
        candidates = []
        for term, weight in weights.items():
            u1, u3, u4, u2 = uniforms[term]
            r, c = -math.log(u1 * u2), -math.log(u3 * u4)
            b = -math.log(u2) / r
            t = math.floor(math.log(weight) / r + b)
            candidates.append((c / math.exp(r * (t - b + 1)), term, t))
        return min(candidates)[1:]

    sampled_terms = [rng.sample(vocabulary, 4) for _ in range(300)]
    pairs = [
        tuple({term: rng.lognormvariate(0, 1) for term in terms} for _ in (0, 1))
        for terms in sampled_terms
    ]
    assert estimate_pair_similarities(spark, pairs, samples=1).tolist() == [
        reference_sample(left) == reference_sample(right) for left, right in pairs
    ]


def test_weights_words_by_term_frequency_including_edge_cases(spark):
    rows = edge_case_rows() + [
        (1, "a b a\tc\na"),
        (2, "c a a a b"),
        (3, "a b c"),
        (3, generate_text(5, 300)),
    ]
    distinct_rows = sorted(set(normalize_rows(rows)))
    term_counts = [
        (n, doc_id, *entry)
        for n, (doc_id, text) in enumerate(distinct_rows)
        for entry in Counter(brute_force.WORD_PATTERN.findall(text)).items()
        or [("", 0)]
    ]
    terms_df = create_constant_table(
        spark, term_counts, "n int, doc_id long, term string, weight int"
    )
    expected_df = compute_weighted_minhash(
        terms_df.withColumn("term", xxhash64("term")), ["n", "doc_id"]
    )
    result_df = fingerprint_documents(
        documents(spark, rows).withColumn("weight", lit(7)), keep=["weight"]
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint"
    ) == collect_sorted_tuples(expected_df, "doc_id", "fingerprint")

    fingerprints = {
        row.doc_id: row.fingerprint for row in result_df.where("weight = 7").collect()
    }
    assert (
        fingerprints[1] == fingerprints[2] != fingerprints[3]
        and fingerprints[-5] == fingerprints[-4] == fingerprints[-3] != fingerprints[-2]
    )
    assert all(
        re.fullmatch(f"[0-9a-f]{{{8 * DEFAULT_NUM_SAMPLES}}}", fingerprint)
        for fingerprint in fingerprints.values()
    )


def test_ignores_terms_with_invalid_weights(spark):
    invalid_weights = {"b": 0.0, "c": -1.0, "d": None, "e": math.nan, "f": math.inf}
    pairs = [
        ({"a": 2.0}, {"a": 2.0} | invalid_weights),
        (invalid_weights, {"g": None}),
        (invalid_weights, {"a": 1.0}),
    ]
    assert estimate_pair_similarities(spark, pairs).tolist() == [1, 1, 0]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = fingerprint_documents(documents(spark, []))
    assert result_df.columns == ["doc_id", "fingerprint"] and result_df.collect() == []
    plan = (
        fingerprint_documents(documents(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)
