"""Batch BM25 ranking over all documents, using integer arithmetic so that results are identical on any cluster.

A score is the inner product of a query's term weights and a document's term impacts. A single scan counts the query
terms in every text. Spark derives corpus statistics from those counts, converts them to impact vectors and sorts each
partition by vector norm, then `norm_buckets` finds each partition's top-k documents. Only those are shuffled, so
neither a common term nor a large group of duplicates causes skew.

Queries are broadcast in size-bounded blocks, with one scan per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)

from txscore.llm.batches import group_into_lists, split_batches, split_words
from txscore.llm.corpus import let, text_or_empty, select_texts
from txscore.llm.norm_buckets import Queries, top_k_inner_products
from txscore.llm.scratch import Scratch, materialize

BLOCK_BYTES = 8 * 2**20
# Normalizes UTF-8 bytes: lowercases A-Z and replaces non-alphanumeric ASCII with a space.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with k1 in tenths and b in hundredths.

    For N documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). Its impact on a document of n terms where it has term frequency tf is
    10^9 tf div (1000 tf + k1 m), with m = 100 - b + (b n N div L). Documents with no terms are not counted.
    """

    k1_tenths: int = 8
    b_hundredths: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 1")

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Compute each term's IDF weight from its document frequency."""
        return np.floor(
            1000 * np.log((2.0 * num_docs + 2) / (2.0 * doc_freqs + 1))
        ).astype(np.int64)

    def impacts(self, num_docs: int, total_terms: int) -> Column:
        """Compute the impact of each term frequency in the `counts` array for a document of `n_terms` terms."""
        b = self.b_hundredths
        length_norm = expr(
            f"{100 - b} + CAST(n_terms AS DECIMAL(19)) * {b * num_docs}BD div {max(total_terms, 1)}"
        )
        return let(
            length_norm * self.k1_tenths,
            lambda saturation: transform(
                "counts",
                lambda tf: call_function(
                    "div", tf.cast("long") * 10**9, tf.cast("long") * 1000 + saturation
                ),
            ),
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    ranking: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `top` documents per query (`item_id`, `text`) as `item_id`, 1-based `rank`, `doc_id` and `score`.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased; repeated query terms
    count once. Only positive scores are returned, with ties broken by ascending `doc_id`, so a null or empty query or
    document never matches. Texts are never truncated. Rows of `queries` with the same id are merged into one query
    with all their terms, and rows with a null id are dropped. Duplicate rows in `docs` count as separate documents.
    """
    if top < 1:
        raise ValueError(f"top must be at least 1, got {top}")
    queries_df = queries.select(
        col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        queries_df = scratch.store(queries_df.filter(isnotnull("item_id")).distinct())
        num_blocks = math.ceil(
            (queries_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1)
            / block_bytes
        )
        block_id = pmod(xxhash64("item_id"), lit(num_blocks))
        candidate_dfs = [
            _search_block(
                select_texts(docs),
                queries_df.filter(block_id == block).toArrow(),
                top,
                ranking,
                scratch,
            )
            for block in range(num_blocks)
        ]
        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        )
        ranked_df = reduce(DataFrame.union, candidate_dfs).select(
            "item_id", rank.alias("rank"), "doc_id", "score"
        )
        return materialize(ranked_df.filter(col("rank") <= top))


def _search_block(
    texts_df: DataFrame,
    query_block: pa.Table,
    top: int,
    ranking: Bm25,
    result_scratch: Scratch,
) -> DataFrame:
    """Return each partition's top-k documents for one block of queries."""
    sc = texts_df.sparkSession.sparkContext
    terms, row_idx = _tokenize(query_block["text"].combine_chunks())
    encoded_terms = terms.dictionary_encode()
    item_ids, query_idx = np.unique(
        query_block["item_id"].to_numpy(), return_inverse=True
    )
    query_idx, term_ids, _ = _count_term_frequencies(
        query_idx[row_idx], encoded_terms.indices.to_numpy()
    )

    with Scratch(texts_df.sparkSession) as scratch:
        vocabulary = sc.broadcast(encoded_terms.dictionary)
        schema = "id long, n_terms long, coordinates array<int>, counts array<int>"
        term_counts_df = scratch.store(
            texts_df.mapInArrow(partial(_count_terms, vocabulary), schema)
        )
        num_docs, total_terms = term_counts_df.agg(
            count("*"), coalesce(F.sum("n_terms"), lit(0))
        ).first()
        doc_freq_table = (
            term_counts_df.select(explode("coordinates").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.bincount(
            doc_freq_table["term"].to_numpy(),
            doc_freq_table["count"].to_numpy(),
            len(encoded_terms.dictionary),
        )

        weights = ranking.weights(doc_freqs, num_docs)[term_ids] * (
            doc_freqs[term_ids] > 0
        )
        queries = sc.broadcast(
            (item_ids, *Queries(query_idx, term_ids, weights).take(weights > 0))
        )
        vectors_df = term_counts_df.filter(size("coordinates") > 0).withColumn(
            "values", ranking.impacts(num_docs, total_terms)
        )
        norm = expr(
            "sqrt(aggregate(values, 0D, (total, impact) -> total + impact * impact)) AS norm"
        )
        sorted_df = vectors_df.select(
            "id", "coordinates", "values", norm
        ).sortWithinPartitions(desc("norm"))
        top_k_df = result_scratch.store(
            sorted_df.mapInArrow(
                partial(_top_k_batches, queries, top),
                "item_id long, doc_id long, score long",
            )
        )
    vocabulary.destroy()
    queries.destroy()
    return top_k_df


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    # A slice shares the buffers of its whole batch, so copy it to get only its own bytes.
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(TERM_TRANSLATION_TABLE))
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
    )


def _count_term_frequencies(
    row_idx: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, term id) pairs and their counts."""
    pair_keys, counts = np.unique((row_idx << 32) + term_ids, return_counts=True)
    return pair_keys >> 32, pair_keys & (2**32 - 1), counts


def _count_terms(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each lookup rebuilds the vocabulary's hash table, so batches should be at least as large as the vocabulary.
    for batch in split_batches(batches, max(2**20, 2 * vocabulary.value.nbytes)):
        terms, row_idx = _tokenize(batch["text"])
        term_ids = pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy()
        rows, coordinates, counts = _count_term_frequencies(
            row_idx[term_ids >= 0], term_ids[term_ids >= 0]
        )
        doc_lengths = np.bincount(row_idx, minlength=len(batch))
        list_columns = (
            group_into_lists(column.astype(np.int32), rows, len(batch))
            for column in (coordinates, counts)
        )
        yield pa.record_batch(
            [batch["doc_id"], doc_lengths, *list_columns],
            ["id", "n_terms", "coordinates", "counts"],
        ).filter(doc_lengths > 0)


def _top_k_batches(
    queries: Broadcast, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, *query_arrays = queries.value
    top_k = top_k_inner_products(batches, Queries(*query_arrays), top)
    query_idx, rank_idx = np.nonzero(top_k.scores)
    hits = {
        "doc_id": top_k.ids[query_idx, rank_idx],
        "score": top_k.scores[query_idx, rank_idx],
    }
    yield pa.record_batch({"item_id": item_ids[query_idx]} | hits)
