import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from txscore.functions.arrays import pad_right, lookup_padded_length
from txscore.functions.numeric import (
    bin_index,
    chunk_index,
    cross_entropy,
    decode_amount,
    finite_or_null,
    row_mean,
    valid_code_or_zero,
)
from txscore.functions.sql import literal, quoted
from txscore.functions.text import parse_double, parse_unsigned_int
from txscore.sources.tables import create_constant_table


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression over the given values of column `x`."""

    def evaluate(expression, data_type, values):
        df = create_constant_table(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_non_finite_values_become_null(apply):
    values = [1e308, -2.0, math.nan, math.inf, -math.inf, None]
    assert apply(finite_or_null("x"), "double", values) == [1e308, -2.0, *[None] * 4]


def test_decode_amount_inverts_log_scaling(apply):
    assert apply(
        decode_amount(col("x")), "double", [0.0, math.log(501) / 17.8209]
    ) == pytest.approx([0, 500])


def test_bin_index_assigns_edges_to_upper_bin_and_missing_values_to_last_bin(apply):
    values = [-math.inf, -0.1, -0.0, 0.4, 0.5, math.inf, math.nan, None]
    assert apply(bin_index("x", [0.0, 0.5]), "double", values) == [
        0,
        0,
        1,
        1,
        2,
        2,
        2,
        2,
    ]
    assert apply(bin_index("x", []), "double", [1.0, None]) == [0, 0]


def test_invalid_codes_become_zero(apply):
    assert apply(valid_code_or_zero("x", 3), "int", [None, -1, 0, 3, 4]) == [
        0,
        0,
        0,
        3,
        0,
    ]


def test_chunk_index_floors_negative_values(apply):
    assert apply(chunk_index(col("x")), "int", [-6, -1, 0, 4, 5]) == [-2, -1, 0, 0, 1]


def test_row_mean_skips_nulls(spark):
    df = create_constant_table(
        spark, [(1.0, 2.0), (None, 2.0), (None, None)], "a double, b double"
    )
    assert [row[0] for row in df.select(row_mean(["a", "b"])).collect()] == [
        1.5,
        2.0,
        None,
    ]


def test_cross_entropy_is_numerically_stable_for_extreme_logits(spark):
    df = create_constant_table(
        spark,
        [(-800.0, 1), (800.0, 1), (800.0, 0), (0.0, 0), (50.0, 1)],
        "z double, y int",
    )
    losses = [row[0] for row in df.select(cross_entropy("z", "y")).collect()]
    assert losses == pytest.approx([800, 0, 800, math.log(2), math.exp(-50)], abs=0)


def test_pad_right_does_not_truncate(apply):
    padded = apply(
        pad_right("x", lit(2)), "array<array<int>>", [[[7], [8]], [[1, 2, 3]]]
    )
    assert padded == [[[7, 0], [8, 0]], [[1, 2, 3]]]


@pytest.mark.parametrize("length", [2, 4, 9])
def test_lookup_padded_length_raises_on_missing_or_invalid_entry(apply, length):
    padded_length = lookup_padded_length(col("x"), {1: 2, 3: 4, 4: 3})
    assert apply(padded_length, "int", [1, 3]) == [2, 4]
    with pytest.raises(SparkRuntimeException, match=f"sequence length {length}"):
        apply(padded_length, "int", [length])


def test_parse_unsigned_int_accepts_only_ascii_digits(apply):
    values = ["007", "1234", "+1", "1.0", "１", "1\n", "", None]
    assert apply(parse_unsigned_int(col("x"), 3, "int"), "string", values) == [
        7,
        *[None] * 7,
    ]


def test_parse_double_rejects_java_specific_formats(apply):
    values = ["-1.5e2", ".5", "5.", "1d", "0x1p3", "NaN", "Infinity", ".", "e5"]
    assert apply(parse_double(col("x")), "string", values) == [
        -150,
        0.5,
        5,
        *[None] * 6,
    ]


def test_identifiers_and_literals_round_trip_through_sql(spark):
    values = ["it's \\ ${x} é", "", 0.1 + 0.2, -math.inf, -3]
    select_exprs = (
        f"{literal(value)} AS {quoted(f'a.`{n}')}" for n, value in enumerate(values)
    )
    row = spark.range(1).selectExpr(*select_exprs).first()
    assert row.asDict() == {f"a.`{n}": value for n, value in enumerate(values)}
