"""Elias-Fano encoding of sorted integers (Elias, 1974; Vigna, 2013), using about 2 + log2(mean gap) bits per value."""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low-bit width and number of high-bit blocks.
HEADER_FORMAT = "<IBI"
BLOCK_BITS = 512


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned 64-bit `values` as a header, a select directory, high bits and low bits.

    The low bits of each value are stored verbatim. Its high part h sets bit h + index in a bit vector.
    The directory stores the number of set bits before each block of that vector.
    """
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("values must not fall")
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low_bits = (
        values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)
    ).astype(bool)
    high_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    num_blocks = int(high_positions[-1]) // BLOCK_BITS + 1 if count else 0
    high_bits = np.zeros(num_blocks * BLOCK_BITS, bool)
    high_bits[high_positions] = True
    directory = np.searchsorted(
        high_positions, np.arange(num_blocks) * BLOCK_BITS
    ).astype("<u4")
    return b"".join(
        [
            struct.pack(HEADER_FORMAT, count, width, num_blocks),
            directory,
            np.packbits(high_bits),
            np.packbits(low_bits),
        ]
    )


@dataclass(frozen=True)
class EliasFano:
    """Random access to an encoded sequence without decoding it in full."""

    count: int
    width: int
    directory: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def open(cls, encoded: bytes) -> "EliasFano":
        """Create a zero-copy view of the bytes returned by `encode`."""
        count, width, num_blocks = struct.unpack_from(HEADER_FORMAT, encoded)
        body = np.frombuffer(encoded, np.uint8)[struct.calcsize(HEADER_FORMAT) :]
        directory, high, low = np.split(
            body, [4 * num_blocks, (4 + BLOCK_BITS // 8) * num_blocks]
        )
        return cls(
            count,
            width,
            directory.view("<u4"),
            high.reshape(num_blocks, BLOCK_BITS // 8),
            low,
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`. Each lookup searches the directory once and scans one block of high bits."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the code holds {self.count} values")
        block_idx = np.searchsorted(self.directory, indices, side="right") - 1
        bit_ranks = np.unpackbits(self.high[block_idx], axis=1).cumsum(
            axis=1, dtype=np.uint16
        )
        high_positions = block_idx * BLOCK_BITS + (
            bit_ranks <= (indices - self.directory[block_idx])[:, None]
        ).sum(axis=1)

        low_positions = indices[:, None] * self.width + np.arange(self.width)
        low_bits = (self.low[low_positions >> 3] >> (7 - low_positions % 8) & 1).astype(
            np.uint64
        )
        low_values = (low_bits << np.arange(self.width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (high_positions - indices).astype(np.uint64) << np.uint64(
            self.width
        ) | low_values
