import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.made_up import documents, edge_case_rows
from tests.settings import LARGE_DATA_CONF, changed_settings
from txscore.llm import queries
from txscore.llm.mixing import mix_sources, repetition_rates

SCHEMA = "doc_id long, text string, source string"


def poisson_quantile(probability: float, rate: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_copy_counts_follow_inverse_poisson_cdf_and_match_source_weights(
    spark, as_if_large
):
    sources = ["web"] * 6000 + [None] * 300 + ["tiny"] * 2 + ["unlisted"] * 50
    docs = documents(
        spark, [(n, "text", source) for n, source in enumerate(sources)], SCHEMA
    )
    weights = {"web": 2, None: 1, "tiny": 1, "absent": 4}
    mixed = mix_sources(docs, weights, epochs=1.5, seed=3).collect()

    rates = {
        source: weights[source] / 4 * 1.5 * len(sources) / sources.count(source)
        for source in list(weights)[:3]
    }
    hashed_rows = docs.select(
        "doc_id", "source", xxhash64(lit(3), "doc_id", "source", "text")
    ).collect()
    uniform_samples = [
        (doc_id, source, (row_hash % 2**64 >> 11) / 2**53)
        for doc_id, source, row_hash in hashed_rows
        if source in rates
    ]
    copy_counts = {
        doc_id: poisson_quantile(probability, rates[source])
        for doc_id, source, probability in uniform_samples
    }
    expected = [
        (doc_id, copy_no)
        for doc_id, num_copies in copy_counts.items()
        for copy_no in range(num_copies)
    ]
    assert sorted((row.doc_id, row.copy_no) for row in mixed) == sorted(expected)
    shares = {
        source: num_rows / len(mixed)
        for source, num_rows in Counter(row.source for row in mixed).items()
    }
    assert shares == pytest.approx({"web": 0.5, None: 0.25, "tiny": 0.25}, abs=0.02)
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.05
    )


def test_repetition_rates_depend_on_source_size_and_temperature(spark):
    docs = documents(
        spark,
        [(1, "x" * 899, "large"), (2, "é" * 49, "small"), (3, None, "small")],
        SCHEMA,
    )
    actual = {
        row.source: (row.size, row.share, row.rate)
        for row in repetition_rates(docs).collect()
    }
    assert actual == {
        "large": pytest.approx((900, 0.75, 750 / 900)),
        "small": pytest.approx((100, 0.25, 2.5)),
    }
    assert {
        row.rate
        for row in repetition_rates(
            docs, temperature=1, epochs=2, size=lit(1)
        ).collect()
    } == {2}
    with pytest.raises(ValueError):
        repetition_rates(docs, {"large": -1})


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [(*row, None if n % 2 else "a") for n, row in enumerate(edge_case_rows())],
        SCHEMA,
    )
    baseline, repartitioned, reseeded = (
        mix_sources(
            docs.repartition(num_partitions), epochs=30, size=lit(1), seed=seed
        ).collect()
        for num_partitions, seed in ((1, 0), (5, 0), (1, 1))
    )
    assert baseline == repartitioned != reseeded
    assert {(row.doc_id, row.text, row.draw) for row in baseline} == {
        (*row, "extra") for row in edge_case_rows()
    }


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_CONF])
def test_duplicate_rows_get_independent_copy_counts_and_shuffle_keys(spark, limits):
    rows = [(7, "again", "hot", 0)] * 2000 + [
        (None, "again", "hot", n) for n in range(1000)
    ]
    rows += [(n // 2, "twice", "pairs", 0) for n in range(3000)] + [
        (n, "alone", "rest", 0) for n in range(3000)
    ]
    docs = documents(spark, rows, f"{SCHEMA}, extra int")
    with changed_settings(spark, limits):
        mixed, repartitioned = (
            mix_sources(docs.repartition(num_partitions)).collect()
            for num_partitions in (2, 5)
        )
    assert mixed == repartitioned and len({row.shuffle_key for row in mixed}) == len(
        mixed
    )
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 3000, "pairs": 3000, "rest": 3000}, rel=0.06
    )
    sampled_extras = {row.extra for row in mixed if row.doc_id is None}
    assert len(sampled_extras) == pytest.approx(1000 * (1 - math.exp(-1)), rel=0.08)


def test_source_mix_returns_one_shuffled_epoch(spark, medium):
    keys = [row.shuffle_key for row in queries.source_mix(spark, medium).collect()]
    assert keys == sorted(keys) and 850 < len(keys) < 1150


def test_empty_input_or_unmatched_weights_return_no_rows(spark):
    assert mix_sources(documents(spark, [], SCHEMA)).collect() == []
    assert (
        mix_sources(documents(spark, [(1, "text", "a")], SCHEMA), {"b": 1}).collect()
        == []
    )
