"""Column expressions for arrays of per-entity events."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    concat,
    expr,
    floor,
    format_string,
    get,
    lit,
    raise_error,
    transform,
    when,
)

from txscore.functions.numeric import interpolate
from txscore.functions.sql import array_literal, quoted


def lookup(values: Iterable[int | float], element_type: str, index: Column) -> Column:
    """Return the element of a literal array at the zero-based `index`, or null if out of bounds."""
    return get(expr(array_literal(values, element_type)), index)


def sorted_array_median(column: str) -> Column:
    """Return the median of a sorted numeric array (averaging the middle two if needed), or null if it is empty."""
    arr = quoted(column)
    return expr(
        f"get({arr}, int((size({arr}) - 1) / 2)) / 2 + get({arr}, int(size({arr}) / 2)) / 2"
    )


def sorted_array_quantile(column: str, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted numeric array, or null if it is empty."""
    index = (F.size(column) - 1) * float(probability)
    return interpolate(
        *(get(column, round_fn(index).cast("int")) for round_fn in (floor, ceil)), index
    )


def transpose(column: str, fields: Sequence[str]) -> Column:
    """Transpose an array of event structs into a nested array with one inner array per field."""
    return expr(
        f"array({', '.join(f'{quoted(column)}.{quoted(field)}' for field in fields)})"
    )


def pad_right(column: str, length: Column) -> Column:
    """Right-pad each inner array with zeros to `length` elements. Longer arrays are not truncated."""
    return transform(
        column, lambda arr: concat(arr, array_repeat(lit(0), length - F.size(arr)))
    )


def lookup_padded_length(length: Column, length_map: Mapping[int, int]) -> Column:
    """Look up the padded length of a sequence. The job fails if `length_map` has no valid entry for it."""
    lookup_table = [
        length_map.get(size, 0) for size in range(max(length_map, default=0) + 1)
    ]
    padded_length = lookup(lookup_table, "int", length.cast("int"))
    error_message = format_string(
        "the length map has no usable entry for sequence length %s", length
    )
    return when(padded_length >= length, padded_length).otherwise(
        raise_error(error_message)
    )
