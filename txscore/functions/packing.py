"""Bit-packing of small integers into fewer columns.

Spark uses eight bytes per row field, so a row of codes is mostly zero padding that every shuffle and sort has to move.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from txscore.functions.sql import quoted

# Packing fewer code columns than this saves no space.
MIN_PACKED_CODES = 4


class BitFieldPacker:
    """Packs non-null columns with known bit `widths` into words of up to `word_bits` bits.

    Earlier columns occupy the higher bits, so words that do not use the sign bit preserve the columns' sort order.
    """

    def __init__(self, widths: Mapping[str, int], word_bits: int = 63):
        self._widths = dict(widths)
        self._shifts = {}
        self.word_of = {}
        self.words: dict[str, list[str]] = {}
        word_fields = []
        for name, width in widths.items():
            if not word_fields or sum(map(widths.get, word_fields)) + width > word_bits:
                word_fields = self.words[f"_word_{len(self.words)}"] = []
            for prev_field in word_fields:
                self._shifts[prev_field] += width
            word_fields.append(name)
            self._shifts[name], self.word_of[name] = 0, next(reversed(self.words))

    def packed(self) -> list[str]:
        """Return an aliased SQL expression for each packed word."""
        word_exprs = self.joined({name: quoted(name) for name in self._shifts})
        return [f"{sql} AS {word}" for sql, word in zip(word_exprs, self.words)]

    def joined(self, column_exprs: Mapping[str, str]) -> list[str]:
        """Build the SQL expression for each packed word from the SQL expressions of its columns."""
        terms = {
            name: f"shiftleft(bigint({column_exprs[name]}), {shift})"
            for name, shift in self._shifts.items()
        }
        return [
            " | ".join(map(terms.get, word_fields))
            for word_fields in self.words.values()
        ]

    def unpacked(self, name: str, word: str | None = None) -> str:
        """Return the SQL that extracts a column from its packed word, or from the expression `word` if given."""
        return f"int(shiftright({word or self.word_of[name]}, {self._shifts[name]}) & {2 ** self._widths[name] - 1}L)"

    def split(self, words: np.ndarray) -> np.ndarray:
        """Unpack an array with words along axis 1 into an array with the original columns along axis 1."""
        arrays = dict(zip(self.words, words.swapaxes(0, 1), strict=True))
        fields = (
            arrays[self.word_of[name]] >> self._shifts[name] & 2**bits - 1
            for name, bits in self._widths.items()
        )
        return np.stack(list(fields), axis=1, dtype=np.int32)


class ByteCodePacker:
    """Packs the int columns in `codes` into a byte each. Rows with a null or out-of-range code use an array instead."""

    def __init__(self, rows: DataFrame, codes: Sequence[str]):
        names = [
            name
            for name, data_type in rows.dtypes
            if name in codes and data_type == "int"
        ]
        self.names = names if len(names) >= MIN_PACKED_CODES else []
        self._fields = BitFieldPacker(dict.fromkeys(self.names, 8), word_bits=64)
        self.columns = [*self._fields.words, "_unpacked"] if self.names else []

    def pack(self, rows: DataFrame) -> DataFrame:
        """Replace the code columns with the packed `columns`."""
        if not self.names:
            return rows
        codes = list(map(quoted, self.names))
        fallback_expr = f"IF(shiftright({' | '.join(codes)}, 8) = 0, NULL, array({', '.join(codes)})) AS _unpacked"
        return rows.selectExpr("*", *self._fields.packed(), fallback_expr).drop(
            *self.names
        )

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Reverse `pack`. The restored code columns are appended after the other columns."""
        code_exprs = (
            f"IF(_unpacked IS NULL, {self._fields.unpacked(name)}, _unpacked[{index}]) AS {quoted(name)}"
            for index, name in enumerate(self.names)
        )
        return (
            rows.selectExpr("*", *code_exprs).drop(*self.columns)
            if self.names
            else rows
        )
