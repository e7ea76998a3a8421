import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm import queries
from txscore.llm.corpus import read_corpus_table
from txscore.llm.quality import evaluate_quality
from txscore.llm.risk_control import Rule, binomial_cdf, calibrate_cutoffs
from txscore.sources.tables import create_constant_table

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
HOLDOUT_SCHEMA = "stratum string, good boolean, value double"


def expected_counts(rows) -> list[tuple]:
    counts = [
        (doc_id, *brute_force.quality_counts(text))
        for doc_id, text in normalize_rows(rows)
    ]
    return sorted((*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts)


def labels(spark, rows=()):
    return documents(spark, rows, "doc_id long, quality int")


def test_quality_verdicts_match_brute_force_counts(spark, medium):
    result_df = queries.quality_verdicts(spark, medium)
    rows = read_corpus_table(spark, medium, "documents").collect()
    assert collect_sorted_tuples(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == expected_counts(rows)
    assert result_df.filter("base_failed AND kept").count() == 0


def test_applies_only_base_checks_to_unlabeled_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "\n", " \n", "\r\n", "#é\t", "\x0b"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(400)
    ]
    result_df = evaluate_quality(documents(spark, rows), labels(spark))
    assert collect_sorted_tuples(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == expected_counts(rows)
    assert result_df.filter("kept = base_failed").count() == 0


def test_cutoffs_are_per_stratum_and_require_enough_labels(spark, as_if_large):
    def generate_text_with_symbols(seed: int, symbols: str) -> str:
        return generate_text(seed, 30).replace(" ", f"{symbols} ")

    case_counts = {
        (None, 1, ""): 300,
        (None, 0, "#"): 20,
        ("code", 1, "#"): 300,
        ("code", 0, "########"): 20,
        ("scarce", 1, ""): 30,
        ("scarce", 0, "#"): 20,
    }
    cases = [case for case, count in case_counts.items() for _ in range(count)]
    rows = [
        (n, generate_text_with_symbols(n, symbols), lang)
        for n, (lang, _, symbols) in enumerate(cases)
    ]
    # Duplicate texts count as one example, so they cannot compensate for too few labels.
    rows += [(n, generate_text(0, 30), "scarce") for n in range(1000, 1300)]
    label_rows = (
        [(n, good) for n, (_, good, _) in enumerate(cases)]
        + [(n, 1) for n in range(1000, 1300)]
        + [(1, None)]
    )
    docs_df = documents(spark, rows, "doc_id long, text string, lang string")
    actual = (
        evaluate_quality(docs_df, labels(spark, label_rows), col("lang"))
        .orderBy("doc_id")
        .collect()
    )
    expected = [bool(good) or lang == "scarce" for lang, good, _ in cases] + [
        True
    ] * 300
    assert [row.kept for row in actual] == expected
    assert {tuple(row.failed_rules) for row in actual} == {(), ("symbols",)}


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 10), (3, 10), (10, 10), (20, 900), (700, 30_000)]
    cases_df = create_constant_table(spark, cases, "k long, n long")
    actual = cases_df.select(binomial_cdf(col("k"), col("n"), 1 / 32)).collect()
    expected = [
        Fraction(sum(math.comb(n, j) * 31 ** (n - j) for j in range(k + 1)), 32**n)
        for k, n in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(
        list(map(float, expected)), rel=1e-9, abs=0
    )


def test_population_false_rejection_rate_is_bounded_in_every_stratum(spark):
    rng = np.random.default_rng(0)
    rows = [
        (str(stratum), True, value)
        for stratum in range(60)
        for value in rng.random(400)
    ]
    rows += [
        (str(stratum), False, value)
        for stratum in range(60)
        for value in rng.uniform(0.7, 1, 400)
    ]
    rule = Rule("uniform", "value", tuple(np.linspace(0.7, 1, 61)))
    cutoffs = calibrate_cutoffs(
        create_constant_table(spark, rows, HOLDOUT_SCHEMA), [rule], 0.1, 0.95
    ).collect()
    assert len(cutoffs) == 60
    assert all(
        0.01 < 1 - row.cutoff <= 0.1 and row.p_value <= 0.05 / 60 for row in cutoffs
    )


def test_calibrated_cutoffs_match_fixed_sequence_testing(spark):
    rng = np.random.default_rng(1)
    stratum_sizes = {"large": 900, "middling": 300, None: 200, "scarce": 20}
    rows = [
        (
            stratum,
            bool(good),
            (
                None
                if rng.random() < 0.05
                else round(rng.beta(*((2, 9) if good else (5, 4))), 2)
            ),
        )
        for stratum, size in stratum_sizes.items()
        for good in rng.random(size) < 0.8
    ]
    grid = tuple(step / 20 for step in range(21))
    rules = {
        Rule("high", "value", grid): lambda value: value,
        Rule("low", "1 - value", grid): lambda value: 1 - value,
    }

    expected = set()
    for stratum, (rule, signal) in itertools.product(stratum_sizes, rules.items()):
        examples = [
            (good, value) for row_stratum, good, value in rows if row_stratum == stratum
        ]
        n_good, valid_candidates = sum(good for good, _ in examples), []
        for cutoff in reversed(grid):
            confusion_matrix = Counter(
                (good, value is not None and signal(value) > cutoff)
                for good, value in examples
            )
            false_rejects, false_accepts = (
                confusion_matrix[True, True],
                confusion_matrix[False, False],
            )
            p_value = Fraction(
                sum(
                    math.comb(n_good, k) * 19 ** (n_good - k)
                    for k in range(false_rejects + 1)
                ),
                20**n_good,
            )
            if p_value > Fraction(1, 20 * len(stratum_sizes) * len(rules)):
                break
            valid_candidates.append(
                (stratum, rule.name, cutoff, n_good, false_rejects, false_accepts)
            )
        expected |= set(
            sorted(valid_candidates, key=lambda candidate: sum(candidate[-2:]))[:1]
        )
    cutoffs_df = calibrate_cutoffs(
        create_constant_table(spark, rows, HOLDOUT_SCHEMA), list(rules), 0.1, 0.95
    )
    assert (
        set(map(tuple, cutoffs_df.drop("p_value").collect())) == expected
        and len(expected) == 6
    )


def test_bonferroni_correction_tightens_with_more_strata(spark):
    def count_cutoffs(num_strata: int) -> int:
        rows = [
            (str(stratum), True, 0.0)
            for stratum in range(num_strata)
            for _ in range(30)
        ]
        return calibrate_cutoffs(
            create_constant_table(spark, rows, HOLDOUT_SCHEMA),
            [Rule("any", "value")],
            0.1,
            0.95,
        ).count()

    assert 0.05 / 2 < 0.9**30 < 0.05
    assert (count_cutoffs(1), count_cutoffs(2)) == (1, 0)


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, []), labels(spark)).collect() == []
