import math
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm import elias_fano, queries
from txscore.llm.corpus import read_corpus_table
from txscore.llm.elias_fano import EliasFano
from txscore.llm.token_store import TokenStore


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(
    rows, tokenizer_file: str, eos_token_id: int
) -> list[tuple[int, int, list[int]]]:
    tokenizer, rows = Tokenizer.from_file(tokenizer_file), sorted(normalize_rows(rows))
    token_sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, eos_token_id]
        for _, text in rows
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, token_sequences), initial=0),
            token_sequences,
        )
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=60))
def test_elias_fano_round_trips_sorted_values(values):
    sequence = EliasFano.open(elias_fano.encode(np.array(sorted(values), np.uint64)))
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_size_is_near_optimal_and_select_handles_large_gaps():
    gaps = np.random.default_rng(0).geometric(1 / 1000, 20_000)
    gaps[777] = 5_000_000
    values = np.cumsum(gaps)
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.3
    assert (
        EliasFano.open(encoded).select(np.arange(len(values))).tolist()
        == values.tolist()
    )
    with pytest.raises(IndexError):
        EliasFano.open(encoded).select([len(values)])
    with pytest.raises(ValueError):
        elias_fano.encode(values[::-1])


def test_token_files_match_whole_document_encoding(spark, small):
    expected = reference_encode(
        read_corpus_table(spark, small, "documents").collect(), tokenizer_path(), 2
    )
    digests = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert collect_sorted_tuples(queries.token_files(spark, small)) == digests


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_texts_match_reference_tokenizer(spark, tmp_path, name, end_id):
    rng = random.Random(1)
    fragments = [*"  \n\n\t\rabé1.,'!<|東😀\u00a0\u0085", "'s", "'re", "the", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [
        f"{prefix}<|endoftext|>{suffix}"
        for prefix, suffix in zip(texts[:200], texts[200:])
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, rows), tokenizer_path(name), end_id, 5000
    )
    actual = collect_sorted_tuples(
        store.with_starts(store.read()), "doc_id", "start", "ids"
    )
    assert actual == reference_encode(rows, tokenizer_path(name), end_id)


def test_stores_tokens_in_doc_id_order_and_supports_range_reads(spark, tmp_path):
    rows = [(10 * n, generate_text(n, 50)) for n in range(60)]
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, rows), tokenizer_path(), 2, 2000
    )
    expected = reference_encode(rows, tokenizer_path(), 2)
    segments = pq.read_table(tmp_path / "segments").sort_by("segment")
    assert len(segments) > 5
    assert np.frombuffer(b"".join(segments["ids"].to_pylist()), "<u2").tolist() == sum(
        (row[2] for row in expected), []
    )
    assert collect_sorted_tuples(store.read((95, 230)), "doc_id", "ids") == [
        (row[0], row[2]) for row in expected[10:24]
    ]
    assert store.read((11, 19)).collect() == []


def test_stores_texts_with_duplicate_id_in_deterministic_order(spark, tmp_path):
    def write_and_read(name: str, rows) -> list[tuple]:
        store = TokenStore(spark, f"{tmp_path}/{name}").write(
            documents(spark, rows), tokenizer_path(), 2
        )
        return collect_sorted_tuples(store.with_starts(store.read()), "start", "ids")

    rows = [(1, generate_text(1, 20)), (1, generate_text(2, 30))]
    actual = write_and_read("forward", rows)
    assert actual == write_and_read("backward", rows[::-1])
    assert sorted(ids for _, ids in actual) == sorted(
        ids for *_, ids in reference_encode(rows, tokenizer_path(), 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, tmp_path, rows):
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, rows), tokenizer_path(), 2
    )
    assert collect_sorted_tuples(
        store.with_starts(store.read()), "doc_id", "start", "ids"
    ) == reference_encode(rows, tokenizer_path(), 2)
