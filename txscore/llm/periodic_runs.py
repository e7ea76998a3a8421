"""Detect periodic runs (tandem repeats) in text, such as the repetition loops of a degenerate generator.

The search works at scales of 2, 4, 8 ... words. At each scale, a hash selects a string synchronising set (Kempa and
Kociumaka, 2019): about one anchor per `scale` words, determined only by its context of the next `2 * scale` words.
Both repeats of a run therefore have the same anchors, and the distance between two anchors with equal context is a
candidate period. The set excludes highly periodic regions. The shortest periods are found by direct comparison
instead, and two adjacent highly periodic regions yield candidates for the periods that span them.

Windows are compared by exact ids and candidates are verified word by word, so the hash affects only performance,
never the result. The job is a single scan with no shuffle and takes O(n log n) time for a text of n words.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txscore.llm.batches import (
    lengths_to_offsets,
    index_ranges,
    group_into_lists,
    mix64,
    split_batches,
    split_words,
)
from txscore.llm.corpus import select_texts

MIN_WORDS = 12
INITIAL_SCALE = 2
# Maximum number of words compared per step when extending candidates.
COMPARISON_BATCH_SIZE = 2**21
SENTINEL_HASH = np.iinfo(np.uint64).max
RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class _Stretches(NamedTuple):
    """Half-open word ranges [`starts`, `ends`) in which words that are `periods` apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Stretches":
        return _Stretches(*(column[indices] for column in self))


class _Windows(NamedTuple):
    """Fixed-width windows that repeat within their text, sorted by start. Equal windows share an id in `names`."""

    starts: np.ndarray
    names: np.ndarray


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, its `runs`, and the `collapsed` text with repeats removed.

    Words are split on ASCII whitespace and indexed from 0. A run (`start`, `length`, `period`) is a maximal range with
    that smallest period, at least two full repeats and at least `min_words` words. Runs may overlap or nest, and are
    sorted by start, then period. `collapsed` drops every word past the first period of any run and joins the rest with
    single spaces. A null, empty or blank text has no runs and collapses to the empty string. Texts are never
    truncated, and duplicate input rows produce duplicate output rows.
    """
    return select_texts(docs).mapInArrow(
        partial(_find_runs_in_batches, min_words), RUNS_SCHEMA
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize the output of `find_runs`, with digests for comparing two versions of a corpus.

    The result has `n_runs`; the `start`, `length`, `period` and `exponent_milli` of the longest run, or nulls; and the
    SHA-256 of all runs (one per line) and of the collapsed text. Ties for the longest run go to the first one listed.
    """
    longest_run_expr = "array_min(transform(runs, run -> struct(-run.length AS lack, run))).run AS longest"
    run_lines_expr = "array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10)), '')"
    return runs_df.selectExpr("*", longest_run_expr).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2({run_lines_expr}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def find_sequence_runs(words: np.ndarray) -> _Stretches:
    """Return all runs of two or more repeats in a sequence of word ids, with no minimum length."""
    runs = _concat_ranges(
        [
            _runs_with_period(words, period)
            for period in range(1, _periods_for_scale(INITIAL_SCALE).start)
        ]
    )
    window_ids = pa.array(words).dictionary_encode().indices.to_numpy()
    windows = _double_windows(
        _filter_repeated_windows(np.arange(len(words)), window_ids), 1
    )
    scale = INITIAL_SCALE
    while len(windows.starts):
        contexts = _double_windows(windows, scale)
        regions = runs.take(
            (3 * runs.periods <= scale) & (runs.ends - runs.starts >= scale)
        )
        anchors = _synchronising_set(windows, contexts, regions, scale)
        candidates = _concat_ranges(
            [
                *_candidates_from_contexts(anchors, scale),
                _candidates_from_regions(regions, windows, scale),
            ]
        )
        runs = _deduplicate_runs(
            _concat_ranges([runs, _extend_candidates(words, candidates)])
        )
        windows, scale = contexts, 2 * scale
    return _deduplicate_runs(runs)


def _find_runs_in_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, doc_indices = split_words(batch["text"])
        # Word ids are disjoint across documents, so no run crosses a document boundary.
        runs = find_sequence_runs(
            doc_indices * len(words) + words.dictionary_encode().indices.to_numpy()
        )
        runs = runs.take(runs.ends - runs.starts >= min_words)
        starts, ends, periods = runs.take(np.lexsort((runs.periods, runs.starts)))

        word_counts = np.bincount(doc_indices, minlength=len(batch))
        keep_mask = ~_coverage_mask(len(words), starts + periods, ends)
        fields = [
            starts - lengths_to_offsets(word_counts)[doc_indices[starts]],
            ends - starts,
            periods,
        ]
        run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "runs": group_into_lists(run_structs, doc_indices[starts], len(batch)),
                "collapsed": pc.binary_join(
                    group_into_lists(
                        words.filter(keep_mask), doc_indices[keep_mask], len(batch)
                    ),
                    " ",
                ),
            }
        )


def _periods_for_scale(scale: int) -> range:
    """Return the periods searched at `scale`. Each spans an anchor and its context, unless it is highly periodic."""
    return range(3 * scale - 1, 6 * scale - 1)


def _runs_with_period(words: np.ndarray, period: int) -> _Stretches:
    matches = words[period:] == words[:-period]
    starts, stops = (
        np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(-1, 2).T
    )
    return _Stretches(starts, stops + period, np.full(len(starts), period)).take(
        stops - starts >= period
    )


def _filter_repeated_windows(starts: np.ndarray, window_ids: np.ndarray) -> _Windows:
    """Keep the windows whose id, a small integer, occurs more than once, and renumber the ids consecutively."""
    is_repeated_id = np.bincount(window_ids) > 1
    keep_mask = is_repeated_id[window_ids]
    return _Windows(
        starts[keep_mask], (np.cumsum(is_repeated_id) - 1)[window_ids[keep_mask]]
    )


def _double_windows(windows: _Windows, width: int) -> _Windows:
    """Return the repeated windows of twice the width. Their subwindows must repeat too, so most text is pruned early.

    In a repetition loop, a given first half is almost always followed by the same second half. Such windows reuse the
    id of their first half, so only the remaining ones need sorting.
    """
    starts, window_ids = windows
    contiguous = np.flatnonzero(starts[width:] == starts[:-width] + width)
    left_ids = window_ids[contiguous]
    right_ids = window_ids[contiguous + width]
    num_ids = window_ids.max(initial=0) + 1
    expected_right_ids = np.zeros(num_ids, np.int64)
    expected_right_ids[left_ids[::-1]] = right_ids[::-1]
    mismatches = np.flatnonzero(expected_right_ids[left_ids] != right_ids)
    left_ids[mismatches] = (
        num_ids
        + np.unique(
            left_ids[mismatches] * num_ids + right_ids[mismatches], return_inverse=True
        )[1]
    )
    return _filter_repeated_windows(starts[contiguous], left_ids)


def _synchronising_set(
    windows: _Windows, contexts: _Windows, regions: _Stretches, scale: int
) -> _Windows:
    """Select contexts whose first or last window has the minimum hash, ignoring windows inside periodic regions."""
    # A context that lies entirely within one region is never selected, so skip the interior of long loops.
    long_regions = regions.take(regions.ends - regions.starts >= 2 * scale)
    is_interior = _coverage_mask(
        len(contexts.starts),
        *np.searchsorted(
            contexts.starts, [long_regions.starts, long_regions.ends - 2 * scale + 1]
        ),
    )
    starts = contexts.starts[~is_interior]
    context_ids = contexts.names[~is_interior]
    if not len(starts):
        return _Windows(starts, context_ids)

    hashes = mix64(mix64(windows.names.astype(np.uint64) + np.uint64(1))) >> np.uint64(
        1
    )
    region_bounds = np.searchsorted(
        windows.starts, [regions.starts, regions.ends - scale + 1]
    )
    hashes[_coverage_mask(len(hashes), *region_bounds)] = SENTINEL_HASH
    sliding_min = hashes
    for shift in (1 << level for level in range(scale.bit_length() - 1)):
        sliding_min = np.minimum(sliding_min[:-shift], sliding_min[shift:])
    first_window = np.searchsorted(windows.starts, starts)
    boundary_min = np.minimum(hashes[first_window], hashes[first_window + scale])
    is_anchor = (boundary_min <= sliding_min[first_window]) & (
        boundary_min != SENTINEL_HASH
    )
    return _Windows(starts[is_anchor], context_ids[is_anchor])


def _candidates_from_contexts(anchors: _Windows, scale: int) -> Iterator[_Stretches]:
    """Yield candidates from equal anchors. These are over `scale / 3` words apart, so each has at most 18 matches."""
    order = np.argsort(anchors.names, kind="stable")
    period_range = _periods_for_scale(scale)
    starts = anchors.starts[order]
    context_ids = anchors.names[order]
    for lag in count(1):
        pairs = _Stretches(
            starts[:-lag], starts[lag:] + 2 * scale, starts[lag:] - starts[:-lag]
        )
        is_nearby_match = (context_ids[lag:] == context_ids[:-lag]) & (
            pairs.periods < period_range.stop
        )
        if not is_nearby_match.any():
            return
        yield pairs.take(is_nearby_match & (pairs.periods >= period_range.start))


def _candidates_from_regions(
    regions: _Stretches, windows: _Windows, scale: int
) -> _Stretches:
    """Return candidates for runs with no anchor, whose two repeats lie in adjacent highly periodic regions."""
    period_range = _periods_for_scale(scale)
    regions = regions.take(regions.ends - regions.starts >= period_range.start)
    regions = regions.take(np.argsort(regions.starts))
    adjacent = np.flatnonzero(regions.starts[1:] <= regions.ends[:-1])
    period_counts = (
        np.minimum((regions.ends - regions.starts)[adjacent] + 1, period_range.stop)
        - period_range.start
    )
    left, right = (
        regions.take(np.repeat(adjacent + side, period_counts)) for side in (0, 1)
    )
    periods = index_ranges(
        np.full(len(period_counts), period_range.start), period_counts
    )

    # If one window from each region matches at this offset, the regions match across their whole aligned overlap.
    probe_starts = np.stack([left.ends - periods, left.ends])
    indices = np.minimum(
        np.searchsorted(windows.starts, probe_starts), len(windows.starts) - 1
    )
    in_phase = (windows.starts[indices] == probe_starts).all(axis=0) & np.equal(
        *windows.names[indices]
    )
    starts = np.maximum(left.starts, right.starts - periods)
    ends = np.minimum(left.ends + periods, right.ends)
    return _Stretches(starts, ends, periods).take(in_phase)


def _extend_candidates(words: np.ndarray, candidates: _Stretches) -> _Stretches:
    """Extend candidates into runs. A candidate that reaches the next one of the same period stops and merges with it."""
    starts, ends, periods = candidates.take(
        np.lexsort((candidates.starts, candidates.periods))
    )
    has_next = np.diff(periods, append=0) == 0
    limits = np.where(has_next, np.roll(starts, -1) + periods, len(words))
    ends = ends + _longest_common_extension(
        words, ends - periods, periods, limits - ends, 1
    )
    is_run_end = ~has_next | (ends < limits)
    starts = starts[np.roll(is_run_end, 1)]
    ends = ends[is_run_end]
    periods = periods[is_run_end]
    starts = starts - _longest_common_extension(words, starts - 1, periods, starts, -1)
    return _Stretches(starts, ends, periods).take(ends - starts >= 2 * periods)


def _longest_common_extension(
    words: np.ndarray,
    positions: np.ndarray,
    periods: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive words equal to the word one period later, from each position in the direction of `step`.

    Counts are capped at `max_lengths`.
    """
    lengths = np.zeros(len(positions), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    width = 1
    while len(active):
        width = max(min(4 * width, COMPARISON_BATCH_SIZE // len(active)), 1)
        sizes = np.minimum(max_lengths[active] - lengths[active], width)
        offsets = index_ranges(lengths[active], sizes)
        chunk_ends = lengths[active] + sizes
        indices = np.repeat(positions[active], sizes) + step * offsets
        stops = np.where(
            words[indices] == words[indices + np.repeat(periods[active], sizes)],
            np.repeat(chunk_ends, sizes),
            offsets,
        )
        lengths[active] = np.minimum.reduceat(stops, lengths_to_offsets(sizes)[:-1])
        active = active[
            (lengths[active] == chunk_ends) & (chunk_ends < max_lengths[active])
        ]
    return lengths


def _deduplicate_runs(runs: _Stretches) -> _Stretches:
    """Keep the smallest period for each range, since multiples of a run's period yield the same range."""
    runs = runs.take(np.lexsort((runs.periods, runs.ends, runs.starts)))
    return runs.take(
        (np.diff(runs.starts, prepend=-1) != 0) | (np.diff(runs.ends, prepend=-1) != 0)
    )


def _concat_ranges(parts: Sequence[_Stretches]) -> _Stretches:
    return _Stretches(*map(np.concatenate, zip(*parts)))


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
