import hashlib
import random

import numpy as np
import pyarrow as pa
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
from txscore.llm import cells, pair_sort, queries
from txscore.llm.corpus import read_corpus_table
from txscore.llm.pair_sort import UNIQUE, RankPairs, PairSort
from txscore.llm.scratch import Scratch
from txscore.llm.suffix_dedup import doubling_offsets, remove_duplicate_substrings
from txscore.sources.tables import create_constant_table


def assert_matches_brute_force(spark, rows, window: int, **options):
    actual = collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), window, **options),
        "doc_id",
        "spans",
        "kept",
    )
    assert actual == brute_force.remove_repeated_spans(normalize_rows(rows), window)


def test_repeated_passages_match_brute_force(spark, small):
    rows = normalize_rows(read_corpus_table(spark, small, "documents").collect())
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in brute_force.remove_repeated_spans(rows, 50)
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, small)) == expected


def test_handles_edge_cases_frequent_passages_and_multi_block_texts(spark):
    passage = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    long_text = generate_text(1, 4000)
    rows = edge_case_rows() + [
        (1, f"<{passage}>"),
        (2, f"[{passage[:49]}]"),
        (3, passage),
        (4, passage[:25]),
    ]
    rows += [
        (5, passage[25:]),
        (6, long_text + long_text),
        (7, replace_words(long_text, 1500)),
        (8, "y" * 60),
        (9, "short"),
        (10, "short"),
    ]
    rows += [
        (11, f"{generate_text(2, 30)}é"),
        (12, f"{generate_text(2, 30)}è"),
        (13, f"a {generate_text(3, 30)}"),
        (13, f"b {generate_text(3, 30)}"),
    ]
    rows += [
        (n, f"{generate_text(n, 9)} {generate_text(4, 20)} {generate_text(-n, 3)}")
        for n in range(100, 400)
    ]
    assert_matches_brute_force(spark, rows, 50, block_bytes=4096)


@pytest.mark.parametrize("window", [1, 8, 13, 17])
def test_supports_custom_window_sizes_on_low_entropy_text(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randint(-99, 99), "".join(rng.choices("\0a", k=rng.randint(0, 90))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, rows, window, block_bytes=64)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "short")],
        [(1, generate_text(1, 50)), (2, generate_text(2, 50))],
    ],
)
def test_handles_input_without_duplicates(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_range_boundaries_collected_to_driver_are_capped(spark, monkeypatch):
    def to_arrow_spy(df):
        collected_row_counts.append((table := original_to_arrow(df)).num_rows)
        return table

    collected_row_counts = []
    original_to_arrow = type(spark.range(0)).toArrow
    monkeypatch.setattr(type(spark.range(0)), "toArrow", to_arrow_spy)
    for name, value in {
        "RANGE_PAIRS": 100,
        "MAX_RANGES": 6,
        "TASK_PROBES": 100,
    }.items():
        monkeypatch.setattr(pair_sort, name, value)
    assert_matches_brute_force(
        spark,
        [(n, f"{n} {generate_text(n // 2, 60)}") for n in range(200)],
        17,
        block_bytes=4096,
    )
    assert 3 <= max(collected_row_counts) <= 6


def test_offsets_double_up_to_the_threshold():
    assert [doubling_offsets(length) for length in (5, 9, 50, 64)] == [
        [0],
        [1],
        [8, 16, 18],
        [8, 16, 32],
    ]


@pytest.mark.parametrize("size", [1, 1000])
def test_cell_encoding_round_trips(size):
    random_values = np.random.default_rng(0).integers(
        0, 2**64, 4 * size, np.uint64, endpoint=False
    )
    sorted_values = np.sort(random_values % 500) + np.uint64(2**63)
    for values in (
        random_values,
        random_values * 0,
        sorted_values,
        sorted_values * (random_values % 3 == 0),
        np.sort(random_values | np.uint64(2**64 - 4)),
    ):
        encoded_cells = cells.encode_cells(values, np.arange(5) * size)
        assert np.array_equal(
            cells.join(
                pa.chunked_array([encoded_cells]), pa.chunked_array([[size] * 4])
            ),
            values,
        )
        assert (len(encoded_cells[0].as_py()) < 2 * size) == (
            size > 1 and values is not random_values
        )


def test_ranks_preserve_pair_order_across_blocks(spark):
    rng = random.Random(0)
    block_values = [
        sorted(rng.sample(range(400), count)) for count in (90, 90, 90, 90, *[1] * 200)
    ]
    rows = [(block, len(values), values) for block, values in enumerate(block_values)]

    def build_rank_pairs(block, rank_results):
        values = np.array(block["values"], np.uint64)
        return RankPairs(values // 100 << np.uint64(62), values % 100, values % 7 == 0)

    def build_rank_table(block, rank_results):
        return pa.table(
            {"value": block["values"], "rank": rank_results[0].astype(np.int64)}
        )

    with Scratch(spark) as scratch:
        sorter = PairSort(
            create_constant_table(
                spark, rows, "block long, size long, values array<long>"
            ),
            scratch,
        )
        sorter.rank(build_rank_pairs)
        actual = sorted(
            set(
                collect_sorted_tuples(
                    sorter.apply(
                        build_rank_table, pa.schema({"value": "int64", "rank": "int64"})
                    )
                )
            )
        )
    repeated_values = [
        value
        for value in range(400)
        if sum(value in values for values in block_values) > (value % 7 > 0)
    ]
    assert [value for value, rank in actual if rank != UNIQUE] == repeated_values
    ranks = [rank for _, rank in actual if rank != UNIQUE]
    assert ranks == sorted(set(ranks))
