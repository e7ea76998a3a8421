import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.settings import changed_settings
from txscore.operators.ordering import (
    RANGE,
    SALT,
    with_running_totals,
    assign_ranges,
    with_row_number,
)
from txscore.operators.ranking import average_rank, softmax
from txscore.operators.skew import HotKeys, find_hot_keys, skew_aware_join
from txscore.runtime import HOT_KEY_ROWS_CONF, MAX_HOT_KEYS_CONF, RANGE_ROWS_CONF
from txscore.sources.tables import create_constant_table

VALUES = st.sampled_from(
    [None, 0.0, -0.0, 1.0, math.inf, -math.inf, 5e-324, 1.7976931348623157e308]
) | st.floats(-9, 9)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), VALUES), min_size=60, max_size=150
    )
)
def test_average_rank_matches_pandas(spark, rows):
    df = create_constant_table(
        spark, [(n, *row) for n, row in enumerate(rows)], "id int, g string, x double"
    )
    actual = dict(average_rank(df, "id", ["g"], "x").select("id", "rank").collect())
    expected = (
        pd.DataFrame(rows, columns=["g", "x"])
        .astype({"x": float})
        .groupby("g", dropna=False)
        .x.rank()
    )
    assert actual == {
        n: None if pd.isna(rank) else rank for n, rank in expected.items()
    }


def test_running_totals_include_all_tied_rows(spark):
    df = create_constant_table(
        spark,
        [(1, 1.0, 2), (2, 2.0, 3), (3, 2.0, 4), (4, 3.0, 5)],
        "id int, x double, w int",
    )
    totals_df = with_running_totals(df, [], "x", ["w"], spread_ties_by="id").select(
        "id", "w_through", "w_tied", "w_total"
    )
    assert sorted(totals_df.collect()) == [
        (1, 2, 2, 14),
        (2, 9, 7, 14),
        (3, 9, 7, 14),
        (4, 14, 5, 14),
    ]


def test_ranking_distinguishes_ids_beyond_double_precision(spark):
    ids_df = spark.range(2**62, 2**62 + 3000)
    assert (
        with_row_number(ids_df, [], "id")
        .where(col("position") != col("id") - 2**62 + 1)
        .isEmpty()
    )
    assert (
        average_rank(ids_df, "id", [], "id")
        .where(col("rank") != col("id") - 2**62 + 1)
        .isEmpty()
    )


def test_assign_ranges_salts_skewed_value(spark):
    df = spark.range(90_000).selectExpr("id", "double(IF(id % 3 = 0, 500, id)) AS x")
    with changed_settings(spark, {RANGE_ROWS_CONF: 1000}):
        sizes_df = assign_ranges(df, "x", "id").groupBy(RANGE, SALT).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 3000


def test_softmax_is_numerically_stable_for_extreme_scores(spark):
    rows = [
        ("a", 1e308),
        ("a", -1e308),
        ("a", None),
        ("b", -2000.0),
        ("b", -2000.0),
        ("c", None),
    ]
    weights_df = softmax(
        create_constant_table(spark, rows, "g string, x double"), "g", "x"
    )
    assert [row.weight for row in weights_df.orderBy("g", desc("x")).collect()] == [
        1,
        0,
        None,
        0.5,
        0.5,
        None,
    ]


def test_find_hot_keys_sorts_by_count_descending_and_reports_truncation(spark):
    df = create_constant_table(
        spark, [(key,) for key in [1, *[2] * 3, *[3] * 5, *[None] * 9]], "k int"
    )
    with changed_settings(spark, {HOT_KEY_ROWS_CONF: 2}):
        assert find_hot_keys(df, "k") == HotKeys([3, 2], unlisted_tasks=1)
    with changed_settings(spark, {HOT_KEY_ROWS_CONF: 2, MAX_HOT_KEYS_CONF: 1}):
        assert find_hot_keys(df, "k") == HotKeys([3], unlisted_tasks=2)


@pytest.mark.parametrize("max_hot_keys", [0, 1, 100])
def test_skew_aware_join_matches_regular_join(spark, as_if_large, max_hot_keys):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 400 THEN id % 3 WHEN id < 590 THEN id END AS k"
    )
    lookup_df = spark.range(1, 500).selectExpr("id AS k", "id * 2 AS twice")
    with changed_settings(spark, {MAX_HOT_KEYS_CONF: max_hot_keys}):
        assert sorted(skew_aware_join(df, lookup_df, "k").collect()) == sorted(
            df.join(lookup_df, "k").collect()
        )
