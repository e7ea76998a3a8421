"""Detect benchmark contamination in training text with rare n-gram seeds and local alignment (Smith and Waterman, 1981).

The first scan counts the benchmark's words across the corpus. An n-gram is rare if it occurs in few items, which
excludes benchmark boilerplate, and if its word frequencies make it unlikely to occur by chance. The n-gram's own corpus
count would be the wrong measure: an item that leaked into a third of the corpus would lose all of its seeds. The second
scan joins passages to items on those seeds and aligns each candidate pair.

Both scans run map-side against a size-bounded broadcast block of the benchmark, so no text is shuffled.
Larger benchmarks are split into more blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txscore.llm.batches import (
    lengths_to_offsets,
    index_ranges,
    merge_intervals,
    mix64,
    split_batches,
)
from txscore.llm.corpus import text_or_empty, select_texts, exclude_docs
from txscore.llm.scratch import materialize
from txscore.llm.words import WordTokenizer, TokenizedTexts

MATCH, MISMATCH, GAP = 2, -1, -1
# Bytes of benchmark text per block. The block's broadcast index is about five times as large.
BLOCK_BYTES = 16 * 2**20
FILTER_BITS = 22
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "score": "int64",
        "similarity": "double",
        "start": "int64",
        "end": "int64",
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a passage to a benchmark item. Case and punctuation are ignored.

    A passage is aligned with an item if they share a seed: an n-gram of `seed_words` words that occurs in at most
    `max_seed_items` items and whose word frequencies multiply to at most `max_seed_rate`. To give every item seeds,
    the first limit is relaxed to admit its least shared n-gram, and the second to the median of those passing the first.

    The passage matches if it reaches `min_similarity` of the item's maximum score, or the score of `enough_words`
    matching words. A score below that of `min_words` words could be due to chance, so shorter items must match
    exactly. Items shorter than a seed cannot be distinguished from chance at all; `find_uncheckable_items` lists them.
    """

    seed_words: int = 3
    max_seed_rate: float = 1e-6
    min_similarity: float = 0.5
    min_words: int = 6
    enough_words: int = 25
    max_seed_items: int = 8

    def __post_init__(self):
        if not (
            1 <= self.seed_words <= self.min_words <= self.enough_words
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "1 <= seed_words <= min_words <= enough_words and 0 < min_similarity <= 1 must hold"
            )

    def required_score(self, num_words: int) -> float:
        """Return the minimum alignment score needed to match an item of `num_words` words."""
        return MATCH * min(
            max(self.min_similarity * num_words, self.min_words),
            self.enough_words,
            num_words,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the best match for each pair of a document and a `benchmark` item (`item_id`, `text`) that it contains.

    Returns `doc_id`, `item_id`, `score`, `similarity` (1 for an exact match of the whole item) and the code point
    span [`start`, `end`). Ties go to the earliest match. Items without text match nothing, items without an id
    are reported with a null `item_id`, and duplicate items are counted once.
    """
    texts_df = select_texts(docs)
    items_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    )
    items_df = materialize(items_df.distinct())
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    match_dfs = (
        _search_block(texts_df, items_df.where(block_id == block).toArrow(), rule)
        for block in range(num_blocks)
    )
    return reduce(DataFrame.union, match_dfs)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated`, `n_items` and its best match from `find_contamination`.

    The match's `item_id`, `similarity`, `start` and `end` are null for a clean document. Ties go to the smallest
    `item_id`. Rows with the same `doc_id` get the same result. `n_unchecked` is the number of items returned by
    `find_uncheckable_items`, which the report does not cover.
    """
    match = struct(
        (-col("similarity")).alias("order"), "item_id", "similarity", "start", "end"
    )
    item_count = count_distinct(struct("item_id"))
    matches_df = (
        find_contamination(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(F.min(match).alias("best"), item_count.alias("items"))
    )
    return (
        select_texts(docs)
        .select("doc_id")
        .join(matches_df, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("items", lit(0)).alias("n_items"),
            *(f"best.{name}" for name in ("item_id", "similarity", "start", "end")),
            lit(find_uncheckable_items(benchmark, rule).count()).alias("n_unchecked"),
        )
    )


def find_uncheckable_items(
    benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the distinct `item_id` and `text` of items that have at least one word but too few to form a seed."""

    def filter_short_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer()
        for batch in split_batches(batches):
            lengths = np.diff(tokenizer.read(batch["text"].to_pylist()).bounds)
            yield batch.filter((lengths > 0) & (lengths < rule.seed_words))

    items_df = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    return items_df.mapInArrow(filter_short_items, items_df.schema)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` has a match with any benchmark item."""
    return exclude_docs(docs, find_contamination(docs, benchmark, rule))


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best Smith-Waterman score of two word sequences and the earliest end offset in `passage` reaching it.

    The score matrix is filled row by row. With a linear gap penalty, gaps along a row reduce to a running maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _search_block(
    texts_df: DataFrame, items: pa.Table, rule: ContaminationRule
) -> DataFrame:
    """Find the contamination matches for one block of the benchmark."""
    tokenizer = WordTokenizer()
    lengths = []
    hash_chunks = [np.zeros(0, np.uint64)]
    for batch in split_batches(items.to_batches()):
        words = tokenizer.read(batch["text"].to_pylist())
        lengths += np.diff(words.bounds).tolist()
        hash_chunks.append(words.hashes())
    bounds = lengths_to_offsets(lengths)
    hashes = np.concatenate(hash_chunks)
    vocabulary, word_ids = np.unique(hashes, return_inverse=True)
    log_freqs = np.log(_word_frequencies(texts_df, vocabulary))[word_ids]

    item_idx, positions, ngrams = _hash_ngrams(bounds, hashes, rule.seed_words)
    rare_mask = _rare_ngram_mask(item_idx, ngrams, rule.max_seed_items)
    item_idx, positions, ngrams = (
        item_idx[rare_mask],
        positions[rare_mask],
        ngrams[rare_mask],
    )
    log_probs = sum(log_freqs[positions + offset] for offset in range(rule.seed_words))
    median_idx = (
        np.searchsorted(item_idx, item_idx)
        + np.searchsorted(item_idx, item_idx, side="right")
    ) // 2
    medians = log_probs[np.lexsort((log_probs, item_idx))][median_idx]
    seed_idx = np.flatnonzero(
        (np.exp(log_probs) <= rule.max_seed_rate) | (log_probs <= medians)
    )
    seed_idx = seed_idx[np.argsort(ngrams[seed_idx])]

    index = {
        "seeds": ngrams[seed_idx],
        "places": positions[seed_idx],
        "owners": item_idx[seed_idx],
    }
    index |= {
        "item_ids": items["item_id"].to_pylist(),
        "words": hashes,
        "bounds": bounds,
    }
    index_broadcast = texts_df.sparkSession.sparkContext.broadcast(index)
    matches_df = materialize(
        texts_df.mapInArrow(
            partial(_align_batches, index_broadcast, rule),
            from_arrow_schema(MATCH_SCHEMA),
        )
    )
    index_broadcast.destroy()
    return matches_df


def _rare_ngram_mask(
    owners: np.ndarray, ngrams: np.ndarray, max_items: int
) -> np.ndarray:
    """Flag the n-grams that occur in at most `max_items` items, or are among the least shared of their own item."""
    _, ngram_ids = np.unique(ngrams, return_inverse=True)
    item_counts = np.bincount(np.unique((owners << 32) + ngram_ids) & (2**32 - 1))[
        ngram_ids
    ]
    min_counts = np.full(owners.max(initial=0) + 1, len(owners))
    np.minimum.at(min_counts, owners, item_counts)
    return item_counts <= np.maximum(min_counts[owners], max_items)


def _word_frequencies(texts_df: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each word hash in the sorted `vocabulary`, smoothed to avoid zeros."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer()
        vocab_index = _SortedHashIndex(vocabulary)
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in split_batches(batches):
            words = tokenizer.read(batch["text"].to_pylist())
            unique_hashes, batch_counts = np.unique(words.hashes(), return_counts=True)
            probe_idx, vocab_idx = vocab_index.join(unique_hashes)
            counts[vocab_idx] += batch_counts[probe_idx]
            counts[-1] += len(words)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts_df.select("text")
        .mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .sum("count")
        .toArrow()
    )
    counts = np.full(len(vocabulary) + 1, 0.5)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts[:-1] / counts[-1]


def _hash_ngrams(
    bounds: np.ndarray, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and hash of every n-gram that does not cross a text boundary."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    positions = index_ranges(bounds[:-1], counts)
    ngrams = np.zeros(len(positions), np.uint64)
    for offset in range(length):
        ngrams = mix64(ngrams + hashes[positions + offset])
    return np.repeat(np.arange(len(counts)), counts), positions, ngrams


class _SortedHashIndex:
    """The build side of a map-side join on 64-bit hashes. A prefilter on their top bits rejects most probes."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._present = np.zeros(2**FILTER_BITS, bool)
        self._present[keys >> np.uint64(64 - FILTER_BITS)] = True

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and key indices of all matching pairs."""
        candidates = np.flatnonzero(
            self._present[(probes >> np.uint64(64 - FILTER_BITS)).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self._keys, probes[candidates], side)
            for side in ("left", "right")
        )
        return np.repeat(candidates, ends - starts), index_ranges(starts, ends - starts)


def _align_batches(
    shared: Broadcast, rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    tokenizer = WordTokenizer()
    seeds = _SortedHashIndex(index["seeds"])
    for batch in split_batches(batches):
        words = tokenizer.read(batch["text"].to_pylist())
        hashes, best_matches = words.hashes(), {}
        for text_idx, item_idx, start, end in _seeded_passages(
            index, seeds, words, hashes, rule.seed_words
        ):
            item_words = index["words"][
                index["bounds"][item_idx] : index["bounds"][item_idx + 1]
            ]
            passage = hashes[start:end]
            min_score = (
                best_matches[text_idx, item_idx]["score"] + 1
                if (text_idx, item_idx) in best_matches
                else rule.required_score(len(item_words))
            )
            # Prune by upper bound: an alignment can only match item words that occur in the passage.
            if (
                MATCH
                * sum(map(set(passage.tolist()).__contains__, item_words.tolist()))
                < min_score
            ):
                continue
            score, match_end = local_alignment(item_words, passage)
            if score >= min_score:
                _, match_length = local_alignment(
                    item_words[::-1], passage[:match_end][::-1]
                )
                span = words.offsets(
                    start + match_end - match_length, start + match_end - 1
                )
                match_fields = (
                    batch["doc_id"][text_idx].as_py(),
                    index["item_ids"][item_idx],
                    score,
                    score / (MATCH * len(item_words)),
                )
                best_matches[text_idx, item_idx] = dict(
                    zip(MATCH_SCHEMA.names, (*match_fields, *span))
                )
        yield pa.RecordBatch.from_pylist(list(best_matches.values()), MATCH_SCHEMA)


def _seeded_passages(
    index: dict,
    seeds: _SortedHashIndex,
    words: TokenizedTexts,
    hashes: np.ndarray,
    length: int,
) -> Iterator[tuple]:
    """Return (text index, item index, start, end) for the word ranges that cover every alignment through a seed hit."""
    ngram_text_idx, positions, ngrams = _hash_ngrams(words.bounds, hashes, length)
    hit_idx, seed_idx = seeds.join(ngrams)
    text_idx = ngram_text_idx[hit_idx]
    item_idx = index["owners"][seed_idx]
    item_lengths = index["bounds"][item_idx + 1] - index["bounds"][item_idx]
    aligned_starts = positions[hit_idx] - (
        index["places"][seed_idx] - index["bounds"][item_idx]
    )
    padding = item_lengths * MATCH // -GAP
    starts = np.maximum(aligned_starts - padding, words.bounds[text_idx])
    ends = np.minimum(
        aligned_starts + item_lengths + padding, words.bounds[text_idx + 1]
    )

    pair_keys = text_idx * len(index["bounds"]) + item_idx
    order = np.lexsort((aligned_starts, pair_keys))
    pair_keys, starts, ends = merge_intervals(
        pair_keys[order], starts[order], ends[order]
    )
    return zip(
        *(
            column.tolist()
            for column in (*np.divmod(pair_keys, len(index["bounds"])), starts, ends)
        )
    )
