"""Vectorised word tokenization and hashing for batches of texts, without allocating a Python object per word."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from txscore.llm.batches import GOLDEN_RATIO_64, lengths_to_offsets, mix64

# Kana and CJK ideographs. They are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))
JOINS, STANDS_ALONE = 1, 2


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. Text i has words `bounds[i]:bounds[i + 1]`, and `owners` maps each word to its text index."""

    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    sums: np.ndarray
    scales: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, or of its first `prefix_length` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return mix64((self.sums[ends] - self.sums[self.starts]) * self.scales)

    def offsets(
        self, first_word: np.ndarray | int, last_word: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of `first_word` and the end of `last_word` as code point offsets within their text."""
        text_start = self.origins[self.owners[first_word]]
        return self.starts[first_word] - text_start, self.ends[last_word] - text_start


class WordTokenizer:
    """Splits text into runs of Unicode letters and digits. Reuse one per task, as its lookup tables are slow to build."""

    def __init__(self):
        self._lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self._lower.view("U1")
        self._kinds = np.strings.isalnum(characters).astype(np.uint8) * JOINS
        for start, end in UNSPACED_SCRIPT_RANGES:
            self._kinds[start:end] *= STANDS_ALONE
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        self._lower[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        self._powers = self._inverses = np.empty(0, np.uint64)

    def read(self, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenize `texts` and compute polynomial rolling hash prefix sums, so any substring of a word can be hashed."""
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        char_types = self._kinds[code_points]
        boundaries = np.flatnonzero(
            (char_types[1:] != char_types[:-1]) | (char_types[1:] == STANDS_ALONE)
        )
        starts = boundaries[char_types[boundaries + 1] > 0] + 1
        ends = boundaries[char_types[boundaries] > 0] + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(starts, text_starts)

        if len(self._powers) < len(code_points):
            self._powers = np.cumprod(np.full(len(code_points), GOLDEN_RATIO_64))
            self._inverses = np.cumprod(
                np.full(
                    len(code_points), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64
                )
            )
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            self._lower[code_points] * self._powers[: len(code_points)],
            out=prefix_sums[1:],
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return TokenizedTexts(
            bounds,
            text_indices,
            starts,
            ends,
            text_starts,
            prefix_sums,
            self._inverses[starts],
        )
