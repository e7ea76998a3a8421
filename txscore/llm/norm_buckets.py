"""Top-k inner product search over sparse vectors, using norm buckets as in LEMP (Teflioudi et al., 2015).

A task reads its vectors in descending norm order, one bucket at a time. A query skips a bucket if the product of the
norms is below its top-k score threshold. Within a bucket, only the query's highest-impact coordinates are scanned,
and the rest are covered by an upper bound. The remaining candidates are scored exactly, in integer arithmetic.
All coordinates are non-negative integers.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txscore.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    index_ranges,
    run_start_mask,
)

# Buckets start small, while there is no score threshold to prune with, and double up to the maximum size.
FIRST_BUCKET, LARGEST_BUCKET = 32, 2048
# Maximum number of (query coordinate, vector) pairs held in memory at once.
PAIRS_AT_ONCE = 2**21
# Bounds are computed as doubles and scaled by this factor, so rounding error never prunes a top-k result.
SLACK = 1 + 1e-9


class Queries(NamedTuple):
    """Sparse query vectors in coordinate (COO) format, sorted by query index (`numbers`)."""

    numbers: np.ndarray
    coordinates: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Queries":
        return Queries(*(column[indices] for column in self))


class TopKAccumulator:
    """The running `top` results for each query, ordered by descending score, then ascending id. Scores are positive."""

    def __init__(self, num_queries: int, top: int):
        self.scores, self.ids = np.zeros((2, num_queries, top), np.int64)

    def to_beat(self) -> np.ndarray:
        """Return the minimum score a vector needs to enter each query's top k."""
        return np.maximum(self.scores[:, -1], 1)

    def offer(self, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top-k results of the given queries."""
        updated_queries = np.unique(query_ids)
        top = self.scores.shape[1]
        query_ids = np.concatenate([np.repeat(updated_queries, top), query_ids])
        ids = np.append(self.ids[updated_queries], ids)
        scores = np.append(self.scores[updated_queries], scores)
        order = np.lexsort((ids, -scores, query_ids))
        top_indices = order[
            np.searchsorted(query_ids[order], updated_queries)[:, None] + np.arange(top)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )


class Bucket:
    """An inverted index, keyed by coordinate, over rows of `id`, `coordinates`, `values` and `norm`."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["id"].to_numpy()
        self._norms = rows["norm"].to_numpy()
        self._size = len(rows)
        coordinates = rows["coordinates"].flatten().to_numpy().astype(np.int64)
        keys = (
            coordinates * self._size
            + pc.list_parent_indices(rows["coordinates"]).to_numpy()
        )
        order = np.argsort(keys)
        self._cells = keys[order]
        self._values = rows["values"].flatten().to_numpy()[order].astype(np.int64)
        self._firsts = np.flatnonzero(run_start_mask(coordinates[order]))
        self._held, self._counts = coordinates[order][self._firsts], np.diff(
            self._firsts, append=len(keys)
        )
        self._largest = np.maximum.reduceat(self._values, self._firsts)

    def holds(self, coordinates: np.ndarray) -> np.ndarray:
        """Return a mask of the coordinates present in the bucket. The other methods accept only those coordinates."""
        return np.isin(coordinates, self._held)

    def survivors(
        self, queries: Queries, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the pairs whose upper bound reaches the query's score threshold."""
        query_ids, local_ids = np.unique(queries.numbers, return_inverse=True)
        columns = np.searchsorted(self._held, queries.coordinates)
        upper_bounds = queries.weights * self._largest[columns]
        order = np.lexsort((upper_bounds, local_ids))
        columns = columns[order]
        upper_bounds = upper_bounds[order]
        weights = queries.weights[order]

        # Skip the lowest-impact coordinates, whose upper bounds sum to less than half of the threshold.
        prefix_sums = lengths_to_offsets(upper_bounds)
        scan_mask = (
            2 * (prefix_sums[1:] - prefix_sums[np.searchsorted(local_ids, local_ids)])
            >= thresholds[query_ids][local_ids]
        )
        skipped_bound = np.bincount(local_ids, upper_bounds * ~scan_mask)
        skipped_norm = np.sqrt(
            np.bincount(local_ids, np.square(weights * ~scan_mask, dtype=float))
        )

        counts = self._counts[columns[scan_mask]]
        postings = index_ranges(self._firsts[columns[scan_mask]], counts)
        pair_keys = (
            np.repeat(local_ids[scan_mask], counts) * self._size
            + self._cells[postings] % self._size
        )
        values = self._values
        partial_scores = np.bincount(
            pair_keys, np.repeat(weights[scan_mask], counts) * values[postings]
        )
        scanned_sq_norms = np.bincount(
            pair_keys, np.square(values[postings], dtype=float)
        )
        matched = np.flatnonzero(partial_scores)
        query, row = np.divmod(matched, self._size)
        residual_bound = np.minimum(
            skipped_bound[query],
            skipped_norm[query]
            * np.sqrt(SLACK * self._norms[row] ** 2 - scanned_sq_norms[matched]),
        )
        is_candidate = (
            SLACK * (partial_scores[matched] + residual_bound)
            >= thresholds[query_ids][query]
        )
        return query_ids[query[is_candidate]], row[is_candidate]

    def products(
        self, queries: Queries, query_ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the exact inner product of each (query, row) pair."""
        starts, ends = (
            np.searchsorted(queries.numbers, query_ids, side)
            for side in ("left", "right")
        )
        scores = np.zeros(len(rows), np.int64)
        for chunk in bounded_slices(ends - starts, PAIRS_AT_ONCE):
            sizes = ends[chunk] - starts[chunk]
            entries = queries.take(index_ranges(starts[chunk], sizes))
            keys = entries.coordinates * self._size + np.repeat(rows[chunk], sizes)
            positions = np.minimum(
                np.searchsorted(self._cells, keys), len(self._cells) - 1
            )
            terms = (
                entries.weights
                * self._values[positions]
                * (self._cells[positions] == keys)
            )
            scores[chunk] = np.add.reduceat(terms, lengths_to_offsets(sizes)[:-1])
        return scores


def top_k_inner_products(
    batches: Iterable[pa.RecordBatch], queries: Queries, top: int
) -> TopKAccumulator:
    """Find the `top` vectors for each query. Vectors must be non-empty and sorted by descending `norm`."""
    query_sizes = np.bincount(queries.numbers)
    query_norms = np.sqrt(
        np.bincount(queries.numbers, np.square(queries.weights, dtype=float))
    )
    top_k = TopKAccumulator(len(query_sizes), top)
    for rows in _split_into_buckets(batches):
        thresholds = top_k.to_beat()
        is_active = SLACK * query_norms * rows["norm"][0].as_py() >= thresholds
        if not is_active.any():
            continue
        bucket = Bucket(rows)
        active_queries = queries.take(
            is_active[queries.numbers] & bucket.holds(queries.coordinates)
        )
        offsets = np.append(
            np.flatnonzero(run_start_mask(active_queries.numbers)),
            len(active_queries.numbers),
        )
        for chunk in bounded_slices(np.diff(offsets), PAIRS_AT_ONCE // len(rows)):
            query_chunk = active_queries.take(
                slice(offsets[chunk.start], offsets[chunk.stop])
            )
            query_ids, row_indices = bucket.survivors(query_chunk, thresholds)
            top_k.offer(
                query_ids,
                bucket.ids[row_indices],
                bucket.products(query_chunk, query_ids, row_indices),
            )
    return top_k


def _split_into_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = FIRST_BUCKET
    for rows in batches:
        while len(rows):
            yield rows[:size]
            rows = rows[size:]
            size = min(2 * size, LARGEST_BUCKET)
