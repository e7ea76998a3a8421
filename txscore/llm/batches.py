"""Array helpers for the code that runs on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values, whose high bits depend on all of the input."""
    return (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them. The first one does."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Join the intervals of a group that overlap or touch. Within a group, starts and ends must ascend."""
    opens = run_start_mask(groups)
    opens[1:] |= starts[1:] > ends[:-1]
    return groups[opens], starts[opens], ends[np.roll(opens, -1)]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list into slices whose `sizes` add up to `limit` at most. A larger element stands alone."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that work arrays follow `text_bytes` or the longest text, and not the batch."""
    for batch in batches:
        for rows in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy() + 1, text_bytes
        ):
            yield batch[rows]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, which end at ASCII white space, and the number of the text that each is from."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(filled), pc.list_parent_indices(pieces).filter(filled).to_numpy()


def group_into_lists(
    values: pa.Array | np.ndarray, owners: np.ndarray, rows: int
) -> pa.ListArray:
    """One list for each of so many rows, from values whose `owners` ascend."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), values
    )
