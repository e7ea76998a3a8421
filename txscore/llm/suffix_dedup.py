"""Exact substring deduplication using distributed prefix doubling (Manber and Myers, 1993; Lee et al., 2022).

The initial rank of each suffix is its first 8 bytes. Each round sorts the pairs (rank at a position, rank at a
later offset) across the corpus and re-ranks them, which doubles the prefix length a rank represents: 16, 32,
then 50 using overlapping halves. After the last round, equal ranks mean equal substrings, and the smallest
`doc_id` among them keeps the substring. A suffix with a unique rank is dropped, and one whose matches are all
in its own block is ranked locally from then on, without being shuffled again.

Three optimizations keep the sort small, and none can miss a match. Identical texts are deduplicated first. Equal
windows have the same minimizer (Roberts et al., 2004), so a prefilter drops windows whose minimizer appears in
no other document. The remaining segments are clustered by minimizer, so most equal pairs are combined before
the shuffle. A hash collision only adds work, because window equality is decided by ranks alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txscore.llm.batches import (
    GOLDEN_RATIO_64,
    bounded_slices,
    lengths_to_offsets,
    index_ranges,
    merge_intervals,
    mix64,
    run_start_mask,
)
from txscore.llm.corpus import let, select_texts
from txscore.llm.pair_sort import UNIQUE, RankPairs, PairSort, dense_ranks, min_by_group
from txscore.llm.scratch import LARGE_CELL_PARQUET_OPTIONS, Scratch, materialize

BLOCK_BYTES = 2**20
# The prefilter holds a few values per minimizer rather than per byte, so its blocks are larger by this factor.
PREFILTER_FACTOR = 4
HASH_CHUNK_BYTES = 2**16
# Minimizer keys are truncated to the bit length of the corpus size in bytes plus this many bits.
SPARE_KEY_BITS = 5
LONG_LIST_TYPE = pa.list_(pa.int64())
BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": LONG_LIST_TYPE,
        "variants": LONG_LIST_TYPE,
        "offsets": LONG_LIST_TYPE,
        "lengths": LONG_LIST_TYPE,
        "size": "int64",
        "data": "binary",
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "variant": "int64",
        "offset": "int64",
        "text": "binary",
        "low": "int64",
        "high": "int64",
    }
)
SPAN_SCHEMA = pa.schema(
    {"doc_id": "int64", "variant": "int64", "start": "int64", "end": "int64"}
)
SPANS_TYPE = "array<struct<start: long, end: long>>"
# Texts are keyed by id and text hash, because two rows may share an id.
TEXT_KEY = ["doc_id", "variant"]


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (UTF-8 byte ranges [`start`, `end`)) and `kept`, the
    remaining bytes. `kept` is binary because a span may end inside a character. Substrings are matched against the
    original input and never cross documents. Repeats within a document and texts shorter than `min_bytes` are
    preserved, and rows with the same id are not deduplicated against each other. `block_bytes` is the amount of
    text a task sorts at a time; longer texts are split into overlapping chunks.
    """
    if not 1 <= min_bytes <= block_bytes // 2:
        raise ValueError("min_bytes must be from 1 to half of block_bytes")
    texts = select_texts(docs).select(
        "doc_id", col("text").cast("binary"), xxhash64("text").alias("variant")
    )
    with Scratch(docs.sparkSession) as scratch:
        duplicate_spans = materialize(
            _find_duplicate_spans(texts, min_bytes, block_bytes, scratch)
        )

    # An unmatched text of at least `min_bytes` is an exact duplicate of an earlier one, so all of it is removed.
    size = octet_length("text").cast("long")
    full_span = array_repeat(
        struct(lit(0), size), (size >= min_bytes).cast("int")
    ).cast(SPANS_TYPE)
    with_spans = texts.join(
        duplicate_spans.hint("shuffle_hash"), TEXT_KEY, "left"
    ).withColumn("spans", coalesce("spans", full_span))
    return with_spans.select(
        "doc_id",
        size.alias("n_bytes"),
        "spans",
        _remove_spans(col("text"), col("spans")).alias("kept"),
    )


def doubling_offsets(min_bytes: int) -> list[int]:
    """Return the offset of the second rank in each round, given initial ranks that cover up to 8 bytes."""
    offsets, length = [], min(8, min_bytes)
    while length < min_bytes:
        offsets.append(min(length, min_bytes - length))
        length += offsets[-1]
    return offsets or [0]


def _find_duplicate_spans(
    texts: DataFrame, window: int, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the key and duplicate `spans` (often empty) for the first occurrence of each distinct text."""
    with Scratch(texts.sparkSession) as prefilter_scratch:
        distinct_texts = texts.groupBy("variant", "text").agg(
            F.min("doc_id").alias("doc_id"), expr("0L AS offset")
        )
        corpus_blocks = _store_blocks(
            distinct_texts,
            window,
            block_bytes,
            PREFILTER_FACTOR * block_bytes,
            prefilter_scratch,
        )
        text_keys = scratch.store(
            corpus_blocks.select(inline(arrays_zip("doc_ids", "variants"))).toDF(
                *TEXT_KEY
            )
        )
        prefilter = PairSort(corpus_blocks, prefilter_scratch)
        key_bits = min(prefilter.size.bit_length() + SPARE_KEY_BITS, 63)
        prefilter.rank(partial(_minimizer_pairs, window, key_bits))
        segments = prefilter_scratch.store(
            prefilter.apply(
                partial(_candidate_segments, window, key_bits), SEGMENT_SCHEMA
            )
        )
        # Range partitioning on this order also splits up a passage shared by very many documents. The hash avoids
        # skew: the longest segments have the lowest keys and would otherwise all land in the first partition.
        clustered = segments.orderBy(xxhash64("low"), "high", "doc_id")
        blocks = _store_blocks(clustered, window, block_bytes, block_bytes, scratch)

    suffix_sort = PairSort(blocks, scratch)
    for _ in doubling_offsets(window)[:-1]:
        suffix_sort.rank(partial(_rank_pairs, window))
    suffix_sort.least_note(partial(_pairs_with_first_doc, window))
    block_spans = suffix_sort.apply(
        partial(_duplicate_spans_in_block, window), SPAN_SCHEMA
    )

    spans = block_spans.select(*TEXT_KEY, struct("start", "end").alias("span"))
    grouped = spans.unionByName(text_keys, allowMissingColumns=True).groupBy(*TEXT_KEY)
    sorted_spans = grouped.agg(sort_array(collect_list("span")).alias("spans"))
    return sorted_spans.withColumn("spans", _merge_adjacent_spans(col("spans")))


def _store_blocks(
    texts: DataFrame, window: int, longest: int, limit: int, scratch: Scratch
) -> DataFrame:
    packed = texts.mapInArrow(
        partial(_pack_texts, window, longest, limit), from_arrow_schema(BLOCK_SCHEMA)
    )
    return scratch.store(
        packed.withColumn("block", monotonically_increasing_id()),
        **LARGE_CELL_PARQUET_OPTIONS
    )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge spans that touch or overlap at chunk boundaries. Starts and ends must both be ascending."""
    run_starts = F.filter(
        spans, lambda span, i: nvl(get(spans, i - 1)["end"] < span["start"], lit(True))
    )
    run_ends = F.filter(
        spans, lambda span, i: nvl(get(spans, i + 1)["start"] > span["end"], lit(True))
    )
    return arrays_zip(run_starts["start"], run_ends["end"]).cast(SPANS_TYPE)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. Spark can only join strings in one step, and its casts preserve the bytes."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))

    def extract_gaps(text: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substr(text, start + 1, end - start).cast("string"),
        )

    return concat_ws("", let(data, extract_gaps)).cast("binary")


@dataclass(frozen=True)
class _Pieces:
    """Text chunks, with their text keys, their `offsets` in the source texts and their `starts` in `data`."""

    doc_ids: np.ndarray
    variants: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    data: bytes

    @classmethod
    def of(cls, block: dict) -> "_Pieces":
        """Load the chunks from a stored block."""
        columns = [
            np.array(block[name], np.int64)
            for name in ("doc_ids", "variants", "offsets", "lengths")
        ]
        return cls(*columns, lengths_to_offsets(columns[-1])[:-1], block["data"])

    def narrowed(
        self, chunk_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "_Pieces":
        """Return the given ranges of `data` as new chunks. Each must lie within its chunk in `chunk_indices`."""
        offsets = self.offsets[chunk_indices] + starts - self.starts[chunk_indices]
        return _Pieces(
            self.doc_ids[chunk_indices],
            self.variants[chunk_indices],
            offsets,
            ends - starts,
            starts,
            self.data,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the chunk containing each position. `positions` must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.starts), append=len(positions))
        return np.repeat(np.arange(len(counts)), counts)

    def texts(self, selection: slice = slice(None)) -> list[bytes]:
        """Return the bytes of the selected chunks (all by default)."""
        ranges = zip(self.starts[selection].tolist(), self.lengths[selection].tolist())
        return [self.data[start : start + length] for start, length in ranges]

    def blocks(self, limit: int) -> Iterator[pa.RecordBatch]:
        """Pack the chunks into block rows of at most `limit` bytes."""
        for selection in bounded_slices(self.lengths, limit):
            data = b"".join(self.texts(selection))
            columns = (
                self.doc_ids[selection],
                self.variants[selection],
                self.offsets[selection],
                self.lengths[selection],
                len(data),
                data,
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(BLOCK_SCHEMA.names, columns))], BLOCK_SCHEMA
            )


def _pack_texts(
    window: int, longest: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack texts into blocks as overlapping chunks of up to `longest` bytes, with each window in exactly one chunk."""
    stride = longest - window + 1
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        keys = (batch[name].to_numpy() for name in (*TEXT_KEY, "offset"))
        lengths = np.diff(bounds)
        full_texts = _Pieces(
            *keys, lengths, bounds[:-1], memoryview(texts.buffers()[2])
        )
        chunk_counts = np.maximum((lengths - window) // stride + 1, 0)
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = (
            bounds[text_indices]
            + index_ranges(np.zeros_like(chunk_counts), chunk_counts) * stride
        )
        ends = np.minimum(starts + longest, bounds[text_indices + 1])
        yield from full_texts.narrowed(text_indices, starts, ends).blocks(limit)


def _leading_bytes(data: bytes, num_bytes: int) -> np.ndarray:
    """Read the next `num_bytes` (at most 8) at each position as a big-endian integer, zero-padded past the end."""
    prefixes = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,)).astype(
        np.uint64
    )
    return prefixes >> np.uint64(64 - 8 * num_bytes) if num_bytes < 8 else prefixes


def _minimizers(data: bytes, window: int) -> np.ndarray:
    """Return the minimizer of each window of `data`: the smallest hash of its n-grams of about half its length."""
    num_words = max(window // 16, 1)
    ngram_bytes = min(8 * num_words, window)
    prefixes = _leading_bytes(data, min(8, ngram_bytes))
    num_ngrams = len(data) - ngram_bytes + 1
    word_hashes = mix64(prefixes)
    hashes = word_hashes[:num_ngrams].copy()
    for word in range(1, num_words):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[8 * word : 8 * word + num_ngrams]
    covered = 1
    ngrams_per_window = window - ngram_bytes + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _minimizer_runs(
    chunks: _Pieces, window: int, key_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, range in `data` and minimizer key of each run of windows that share a minimizer."""
    is_chunk_start = np.zeros(len(chunks.data), bool)
    is_chunk_start[chunks.starts] = True
    starts, keys = [], []
    for base in range(0, len(chunks.data) - window + 1, HASH_CHUNK_BYTES):
        minimizers = _minimizers(
            chunks.data[base : base + HASH_CHUNK_BYTES + window - 1], window
        )
        run_starts = np.flatnonzero(
            run_start_mask(minimizers) | is_chunk_start[base : base + len(minimizers)]
        )
        starts.append(base + run_starts)
        keys.append(mix64(minimizers[run_starts]) >> np.uint64(64 - key_bits))
    starts = np.concatenate(starts)
    keys = np.concatenate(keys)
    chunk_indices = chunks.owners(starts)
    ends = np.minimum(
        np.append(starts[1:], len(chunks.data)) + window - 1,
        (chunks.starts + chunks.lengths)[chunk_indices],
    )
    fits_window = ends - starts >= window
    return (
        chunk_indices[fits_window],
        starts[fits_window],
        ends[fits_window],
        keys[fits_window],
    )


def _minimizer_pairs(
    window: int, key_bits: int, block: dict, _: list[np.ndarray]
) -> RankPairs:
    chunks = _Pieces.of(block)
    chunk_indices, _, _, keys = _minimizer_runs(chunks, window, key_bits)
    distinct_keys, key_indices = dense_ranks(keys)
    doc_ids = chunks.doc_ids[chunk_indices]
    in_multiple_docs = np.zeros(len(distinct_keys), bool)
    in_multiple_docs[
        key_indices[
            doc_ids
            != min_by_group(doc_ids, key_indices, len(distinct_keys))[key_indices]
        ]
    ] = True
    return RankPairs(distinct_keys, np.zeros_like(distinct_keys), in_multiple_docs)


def _candidate_segments(
    window: int, key_bits: int, block: dict, answers: list[np.ndarray]
) -> pa.Table:
    """Return a block's segments covered by windows with a shared minimizer, with min (`low`) and max (`high`) keys."""
    chunks = _Pieces.of(block)
    chunk_indices, starts, ends, keys = _minimizer_runs(chunks, window, key_bits)
    is_shared = (answers[0] != UNIQUE)[dense_ranks(keys)[1]]
    segments = chunks.narrowed(
        *merge_intervals(chunk_indices[is_shared], starts[is_shared], ends[is_shared])
    )
    first_run_indices = np.searchsorted(starts[is_shared], segments.starts)
    key_bounds = (
        ufunc.reduceat(keys[is_shared].view(np.int64), first_run_indices)
        for ufunc in (np.minimum, np.maximum)
    )
    return pa.table(
        [
            segments.doc_ids,
            segments.variants,
            segments.offsets,
            segments.texts(),
            *key_bounds,
        ],
        schema=SEGMENT_SCHEMA,
    )


@dataclass(frozen=True)
class _Suffixes:
    """A block's active suffix `positions`, and the index (`places`) of each one's pair among `count` distinct pairs.

    `asked` indexes the pairs that may also occur in other blocks; `left` and `right` hold their ranks.
    """

    positions: np.ndarray
    places: np.ndarray
    count: int
    asked: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def after(
        cls,
        answers: list[np.ndarray],
        chunks: _Pieces,
        window: int,
        settled: bool = False,
    ) -> "_Suffixes":
        """Replay the rounds in `answers` to get the next round's suffixes. `settled` includes block-local repeats.

        A block's pairs are indexed in sorted order, so only the global ranks in `answers` are persisted per round.
        Recomputing the indices is cheaper than storing and shuffling one for every position.
        """
        size, length = len(chunks.data), min(8, window)
        remaining_bytes = np.repeat(
            (chunks.starts + chunks.lengths).astype(np.int32), chunks.lengths
        )
        remaining_bytes -= np.arange(size, dtype=np.int32)
        ranks, local_ranks = dense_ranks(_leading_bytes(chunks.data, length))
        is_shared = np.ones(len(ranks), bool)
        for offset, global_ranks in zip(doubling_offsets(window), [*answers, None]):
            length += offset
            first = local_ranks[: size - offset]
            second = local_ranks[offset:]
            is_active = ((first | second) >= 0) & (
                remaining_bytes[: size - offset] >= length
            )
            rank_bits = len(ranks).bit_length()
            keys = np.left_shift(first[is_active], rank_bits, dtype=np.int64)
            keys |= second[is_active]
            pairs, pair_indices = dense_ranks(keys.view(np.uint64))
            left = pairs.view(np.int64) >> rank_bits
            right = pairs.view(np.int64) & 2**rank_bits - 1
            candidates = np.flatnonzero(is_shared[left] & is_shared[right])
            if global_ranks is not None:
                ranks = np.full(len(pairs), UNIQUE, np.uint64)
                ranks[candidates] = global_ranks
                is_shared = ranks != UNIQUE
                keep_mask = (
                    is_shared | (np.bincount(pair_indices, minlength=len(pairs)) > 1)
                    if settled
                    else is_shared
                )
                local_ranks = np.full(size, -1, np.int32)
                local_ranks[: len(is_active)][is_active] = np.where(
                    keep_mask, np.arange(len(pairs), dtype=np.int32), -1
                ).take(pair_indices)
        return cls(
            np.flatnonzero(is_active),
            pair_indices,
            len(pairs),
            candidates,
            ranks[left[candidates]],
            ranks[right[candidates]],
        )


def _rank_pairs(window: int, block: dict, answers: list[np.ndarray]) -> RankPairs:
    """Return a block's rank pairs for the next round."""
    suffixes = _Suffixes.after(answers, _Pieces.of(block), window)
    return RankPairs(suffixes.left, suffixes.right)


def _pairs_with_first_doc(
    window: int, block: dict, answers: list[np.ndarray]
) -> RankPairs:
    """Return a block's rank pairs for the last round, each with the smallest `doc_id` that has it in the block."""
    chunks = _Pieces.of(block)
    suffixes = _Suffixes.after(answers, chunks, window)
    min_doc_ids = min_by_group(
        chunks.doc_ids[chunks.owners(suffixes.positions)],
        suffixes.places,
        suffixes.count,
    )
    return RankPairs(suffixes.left, suffixes.right, min_doc_ids[suffixes.asked])


def _duplicate_spans_in_block(
    window: int, block: dict, answers: list[np.ndarray]
) -> pa.Table:
    """Return a block's spans covered by windows that also occur in a document with a smaller `doc_id`."""
    chunks = _Pieces.of(block)
    suffixes = _Suffixes.after(answers[:-1], chunks, window, settled=True)
    chunk_indices = chunks.owners(suffixes.positions)
    min_doc_ids = min_by_group(
        chunks.doc_ids[chunk_indices], suffixes.places, suffixes.count
    )
    min_doc_ids[suffixes.asked] = answers[-1].view(np.int64)
    is_duplicate = min_doc_ids[suffixes.places] < chunks.doc_ids[chunk_indices]
    starts = suffixes.positions[is_duplicate]
    spans = chunks.narrowed(
        *merge_intervals(chunk_indices[is_duplicate], starts, starts + window)
    )
    return pa.table(
        [spans.doc_ids, spans.variants, spans.offsets, spans.offsets + spans.lengths],
        schema=SPAN_SCHEMA,
    )
