"""Serialization of 64-bit integer arrays into binary cells, one per Spark row.

Large cells are compressed individually. Small cells stay uncompressed and are sliced by offsets alone, so even
single-value cells cost no more than ordinary rows. A cell is recognized as compressed when it has fewer than 8
bytes per value.
"""

import math
import struct

import numpy as np
import pyarrow as pa

MIN_PACKED_VALUES = 256
# The delta-encoding base (zero if the values are not delta-encoded), followed by the byte width of each value.
HEADER_FORMAT = "<QB"


def encode_cells(values: np.ndarray | None, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of `values` between consecutive `offsets` as a cell. Cells are null if `values` is None."""
    if values is None:
        return pa.nulls(len(offsets) - 1, pa.binary())
    values = values.astype("<u8", copy=False)
    if len(values) >= MIN_PACKED_VALUES * len(offsets):
        return pa.array(map(_pack, np.split(values, offsets[1:-1])), pa.binary())
    buffers = None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(values)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def join(cells: pa.ChunkedArray, counts: pa.ChunkedArray) -> np.ndarray:
    """Decode and concatenate cells into a uint64 array, given each cell's value count. Null cells are skipped."""
    cells_with_counts = zip(cells.to_numpy(), counts.to_numpy().tolist())
    decoded = (
        _unpack(cell, count) if len(cell) < 8 * count else cell
        for cell, count in cells_with_counts
        if cell
    )
    return np.frombuffer(b"".join(decoded), "<u8")


def _pack(values: np.ndarray) -> bytes:
    """Split values into byte planes and compress them. Delta-encode first if the non-zero values are non-decreasing."""
    encoded, base, running_max, nonzero = (
        values,
        0,
        np.maximum.accumulate(values),
        values > 0,
    )
    if np.array_equal(values, running_max * nonzero):
        base = values[nonzero.argmax()]
        encoded = (
            np.diff(np.maximum(running_max, base), prepend=base) + np.uint64(1)
        ) * nonzero
    width = max(1, math.ceil(int(encoded.max()).bit_length() / 8))
    planes = np.concatenate([encoded.view(np.uint8)[byte::8] for byte in range(width)])
    packed = struct.pack(HEADER_FORMAT, base, width) + pa.compress(
        planes, "zstd", asbytes=True
    )
    return packed if len(packed) < values.nbytes else values.tobytes()


def _unpack(packed: bytes, count: int) -> np.ndarray:
    base, width = struct.unpack_from(HEADER_FORMAT, packed)
    planes = np.frombuffer(
        pa.decompress(packed[struct.calcsize(HEADER_FORMAT) :], count * width, "zstd"),
        np.uint8,
    )
    encoded = np.zeros(count, "<u8")
    for byte, plane in enumerate(planes.reshape(width, count)):
        encoded.view(np.uint8)[byte::8] = plane
    return (
        (np.cumsum(encoded - (encoded > 0)) + np.uint64(base)) * (encoded > 0)
        if base
        else encoded
    )
