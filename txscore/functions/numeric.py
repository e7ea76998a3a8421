"""Column expressions for amounts, categorical codes and scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from txscore.functions.sql import literal, array_literal, quoted
from txscore.layout import AMOUNT_SCALE, FILES_PER_CHUNK


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    name = quoted(column)
    return expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")


def decode_amount(amount: Column, scale: float = AMOUNT_SCALE) -> Column:
    """Convert a scaled, log-transformed amount back to its monetary value."""
    return exp(amount * scale) - 1


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of `edges` at or below the value. Null and NaN map to the last bin."""
    if not edges:
        return lit(0)
    cases = (
        f"WHEN {quoted(column)} < {literal(edge)} THEN {index}"
        for index, edge in enumerate(sorted(edges))
    )
    return expr(f"CASE {' '.join(cases)} ELSE {len(edges)} END")


def valid_code_or_zero(column: str, cardinality: int) -> Column:
    """Return the code, or 0 if it is null or out of range for the embedding table."""
    name = quoted(column)
    return expr(f"IF({name} >= 0 AND {name} <= {cardinality}, {name}, 0)")


def chunk_index(file_no: Column, files_per_chunk: int = FILES_PER_CHUNK) -> Column:
    """Return the index of a file's chunk. A chunk is a group of consecutive export files."""
    return floor(file_no / files_per_chunk).cast("int")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null.

    Values are summed in the given order because the means are ranked, and a rounding difference would break a tie.
    """
    names = [quoted(column) for column in columns]
    total = " + ".join(["0D", *(f"coalesce({name}, 0D)" for name in names)])
    non_null_count = " + ".join(["0", *(f"int({name} IS NOT NULL)" for name in names)])
    return expr(f"try_divide({total}, {non_null_count})")


def interpolate(low: Column, high: Column, index: Column) -> Column:
    """Linearly interpolate at a fractional `index` of a sorted array, given the values at its floor and ceiling."""
    low = low.cast("double")
    high = high.cast("double")
    fraction = index - floor(index)
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)


def cross_entropy(logit: str, label: str) -> Column:
    """Compute binary cross-entropy from a logit, using the numerically stable form to avoid overflow."""
    z = col(logit)
    return greatest(z, lit(0.0)) - z * col(label) + log1p(exp(-F.abs(z)))


def correlation(col1: str, col2: str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    has_variance = (F.min(col1) < F.max(col1)) & (F.min(col2) < F.max(col2))
    corr = try_divide(covar_pop(col1, col2), stddev_pop(col1) * stddev_pop(col2))
    return when(has_variance, when(F.abs(corr) > 1, signum(corr)).otherwise(corr))


def equal_frequency_quantiles(column: str, count: int) -> Column:
    """Aggregate function: return `count` approximate quantiles, each representing an equal fraction of the rows.

    Their empirical CDF differs from that of the rows by at most 0.6 / `count`.
    """
    probabilities = array_literal(((i + 0.5) / count for i in range(count)), "double")
    return expr(
        f"percentile_approx({quoted(column)} + 0D, {probabilities}, {10 * count})"
    )
