import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm.periodic_runs import find_runs, summarize_runs, find_sequence_runs


def assert_runs_match_brute_force(sequence) -> None:
    _, token_ids = np.unique(np.array(list(sequence), object), return_inverse=True)
    actual = [
        (start, end - start, period)
        for start, end, period in zip(*find_sequence_runs(token_ids))
    ]
    assert sorted(actual) == sorted(
        brute_force.periodic_runs(list(sequence), min_words=0)
    )


def expand_rules(rules: dict[str, str], min_length: int) -> str:
    sequence = "a"
    while len(sequence) < min_length:
        sequence = "".join(map(rules.get, sequence))
    return sequence


NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda children: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:600],
        st.lists(children),
        st.integers(1, 14),
    ),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None)
@given(NESTED_REPEATS)
def test_nested_repetitions_match_brute_force(sequence):
    assert_runs_match_brute_force(sequence)


@pytest.mark.parametrize(
    "rules", [{"a": "ab", "b": "a"}, {"a": "ab", "b": "ba"}, {"a": "aaab", "b": "aab"}]
)
def test_run_dense_sequences_match_brute_force(rules):
    assert_runs_match_brute_force(expand_rules(rules, 1500))


def test_runs_spanning_highly_periodic_regions_match_brute_force():
    rng = random.Random(0)
    for unit in ["a", "ab", "abc", "aab", "abaab", "abcabd"] * 12:
        regions = [
            (unit * 200)[rng.randrange(6) :][: rng.randint(5, 200)]
            for _ in range(rng.randint(1, 3))
        ]
        assert_runs_match_brute_force(
            "".join(rng.choices(regions, k=rng.randint(2, 5)))
        )


def test_scales_subquadratically_to_a_million_repetitive_words():
    half = np.tile([0, 1], 250_000)
    runs = find_sequence_runs(np.concatenate([half, [0], half]))
    assert len(runs.starts) == 250_002 and runs.periods.max() == 499_999


def test_handles_edge_case_rows_and_injected_repetitions(spark):
    repeated_phrase = generate_text(3, 37)
    rows = [row for row in edge_case_rows() if row[0] != 10_001] + [
        (
            1,
            f"{generate_text(1, 50)} {repeated_phrase}\n{repeated_phrase}\t {repeated_phrase} {generate_text(2, 9)}",
        ),
        (2, " ".join(["la"] * 11)),
        (3, " ".join(["la"] * 12)),
        (4, "東京 😀 " * 9 + "x y " * 20),
    ]
    expected = []
    for doc_id, text in normalize_rows(rows):
        words = brute_force.WORD_PATTERN.findall(text)
        runs = brute_force.periodic_runs(words)
        expected.append((doc_id, len(words), runs, brute_force.collapsed(words, runs)))
    actual = collect_sorted_tuples(find_runs(documents(spark, rows).coalesce(1)))
    assert actual == sorted(expected)
    assert [doc_id for doc_id, _, runs, _ in actual if runs] == [1, 3, 4]


def test_finds_run_with_very_long_period(spark):
    half = " ".join(f"w{n}" for n in range(150_000))
    assert collect_sorted_tuples(
        find_runs(documents(spark, [(1, f"x {half} {half} w0 y")]))
    ) == [(1, 300_003, [(1, 300_001, 150_000)], f"x {half} y")]


def test_summary_reports_earliest_longest_run(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(1, "a " * 12 + "b c d " * 4 + "b x " + "e " * 13), (2, None)]
    assert collect_sorted_tuples(summarize_runs(find_runs(documents(spark, rows)))) == [
        (
            1,
            3,
            12,
            13,
            3,
            4333,
            sha256_hex("0,12,1\n12,13,3\n26,13,1\n"),
            sha256_hex("a b c d x e"),
        ),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]


def test_handles_empty_table(spark):
    runs_df = find_runs(documents(spark, []))
    assert (
        runs_df.columns == ["doc_id", "n_words", "runs", "collapsed"]
        and summarize_runs(runs_df).collect() == []
    )
