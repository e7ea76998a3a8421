import statistics
from itertools import combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median, rand

from tests.compare import assert_same_rows
from tests.settings import changed_settings
from tests.shuffles import get_shuffle_schemas
from txscore.operators import categories
from txscore.operators.categories import build_pivot_cells
from txscore.operators.features import (
    build_application_features,
    build_feature_catalogue,
    select_features,
    with_amounts,
    with_legacy_labels,
)
from txscore.operators.measures import NumericFeature
from txscore.operators.pivots import pivot, pivot_per_part
from txscore.operators.profiles import describe, build_profile
from txscore.operators.reshape import join_on_keys
from txscore.runtime import HOT_KEY_ROWS_CONF, MAX_HOT_KEYS_CONF
from txscore.sources.tables import create_constant_table, read_table

HOT_KEY_CONFS = {
    "no hot key": {},
    "one hot key": {HOT_KEY_ROWS_CONF: 3},
    "too many hot keys to list": {HOT_KEY_ROWS_CONF: 0, MAX_HOT_KEYS_CONF: 1},
}


@pytest.fixture
def log(spark):
    rows = [
        (1, 0.5, 2),
        (1, 0.0, 9),
        (1, 0.75, 2),
        (1, 0.25, 9),
        (2, 0.5, 5),
        (3, 0.0, 5),
        (3, 0.0, 5),
        (3, 0.75, 2),
    ]
    return create_constant_table(
        spark,
        [*rows, (4, None, None), (None, 1.0, 1)],
        "app_id bigint, amnt double, mcc int",
    )


@pytest.fixture(params=HOT_KEY_CONFS)
def any_plan(request, spark):
    with changed_settings(spark, HOT_KEY_CONFS[request.param]):
        yield


def collect_by_id(df):
    return {row[0]: list(row[1:]) for row in df.collect()}


def test_describe_returns_expected_statistics(log, any_plan):
    actual = collect_by_id(
        describe(log, "app_id", measures=["amnt"], categories=["mcc"])
    )
    assert actual == {
        1: pytest.approx(
            [4, 0.375, 0.75, 0, 1.5, 0.375, 0.3227486, 1, 0.25, 2, 2, 0.5]
        ),
        2: [1, 0.5, 0.5, 0.5, 0.5, 0.5, None, 0, 0, 1, 5, 1],
        3: pytest.approx([3, 0.25, 0.75, 0, 0.75, 0, 0.4330127, 2, 2 / 3, 2, 5, 2 / 3]),
        4: [0, None, None, None, 0, None, None, 0, None, 0, None, None],
    }


def test_pivot_returns_expected_values(log, any_plan):
    expected = {
        1: [2, 0, 0.625, 0],
        2: [0, 1, 0, 0.5],
        3: [1, 2, 0.75, 0],
        4: [0, 0, 0, 0],
    }
    assert (
        collect_by_id(
            build_profile(log, ["app_id"], build_pivot_cells({"mcc": [2, 5]}, "amnt"))
        )
        == expected
    )
    assert (
        collect_by_id(
            pivot(log, ["app_id"], "mcc", [2, 5], "amnt", ["count", "median"])
        )
        == expected
    )


def test_with_legacy_labels_returns_expected_values(log):
    legacy_df = with_legacy_labels(
        describe(with_amounts(log), "app_id", ["amnt", "amnt_rub"])
    )
    actual = collect_by_id(
        legacy_df.select(
            "app_id", "amnt_zero_count", "amnt_median", "amnt_std", "amnt_zero_share"
        )
    )
    assert actual[1] == pytest.approx([0.375, 0.3227486, 1, 0.09375])
    assert actual[2] == [0.5, None, None, 0.5]


def test_pivot_defaults_to_mean_and_count(log):
    assert pivot(log, ["app_id"], "mcc", [2], "amnt").columns == [
        "app_id",
        "mean_mcc_2",
        "count_mcc_2",
    ]


def test_pivot_accepts_custom_aggregate(log):
    def spread(values):
        return F.max(values) - F.min(values)

    wide_df = pivot(log, ["app_id"], "mcc", [2], "amnt", [spread, "sum"])
    assert wide_df.columns == ["app_id", "spread_mcc_2", "sum_mcc_2"]
    assert collect_by_id(wide_df) == {
        1: [0.25, 1.25],
        2: [0, 0],
        3: [0, 0.75],
        4: [0, 0],
    }


def test_pivot_supports_builtin_median_on_hot_key(spark, log):
    assert collect_by_id(pivot(log, ["app_id"], "mcc", [2], "amnt", [median]))[1] == [
        0.625
    ]
    with changed_settings(spark, HOT_KEY_CONFS["one hot key"]):
        assert collect_by_id(pivot(log, ["app_id"], "mcc", [2], "amnt", [median]))[
            1
        ] == [0.625]


def test_pivot_per_part_populates_only_codes_present_in_each_part(log):
    pivoted_df = pivot_per_part(
        log.withColumn("file", col("app_id") % 2),
        "file",
        "app_id",
        "mcc",
        [2, 5, 7],
        "amnt",
    )
    assert pivoted_df.columns == [
        "file",
        "app_id",
        "count_mcc_2",
        "count_mcc_5",
        "mean_mcc_2",
        "mean_mcc_5",
    ]
    counts_df = pivoted_df.select("app_id", "count_mcc_2", "count_mcc_5")
    assert collect_by_id(counts_df) == {
        1: [2, 0],
        2: [None, 1],
        3: [1, 2],
        4: [None, 0],
    }


def test_pivot_per_part_scales_to_thousands_of_distinct_code_sets(spark):
    df = spark.range(1, 5000).selectExpr(
        "id AS file", "id AS app_id", "1D AS amnt", "explode(sequence(0, 12)) AS mcc"
    )
    pivoted_df = pivot_per_part(
        df.filter("getbit(file, mcc) = 1"), "file", "app_id", "mcc", range(13), "amnt"
    )
    bitmask_expr = " + ".join(
        f"IF(count_mcc_{code} IS NULL, 0, {2**code})" for code in range(13)
    )
    assert pivoted_df.filter(f"file = {bitmask_expr}").count() == 4999


def test_describe_preserves_mixed_categorical_types(log):
    profile_df = describe(
        log.withColumn("shop", expr("concat('shop ', 11 - mcc)")),
        "app_id",
        categories=["mcc", "shop"],
    )
    assert collect_by_id(profile_df.select("app_id", "mcc_most_pop", "shop_most_pop"))[
        1
    ] == [2, "shop 2"]


def test_join_on_keys_supports_full_outer_and_inner_joins(spark):
    dfs = [
        create_constant_table(spark, [(1, 5), (n, 6)], f"id int, block_{n} int")
        for n in (2, 3)
    ]
    assert collect_by_id(join_on_keys(dfs, ["id"], "full")) == {
        1: [5, 5],
        2: [6, None],
        3: [None, 6],
    }
    assert collect_by_id(join_on_keys(dfs, ["id"])) == {1: [5, 5]}


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.floats(-1e6, 1e6), min_size=1, max_size=30),
        min_size=5,
        max_size=12,
    )
)
def test_medians_of_hot_keys_are_exact(spark, histories):
    rows = [
        (key, float(value)) for key, values in enumerate(histories) for value in values
    ]
    with changed_settings(spark, {HOT_KEY_ROWS_CONF: 1}):
        medians_df = build_profile(
            create_constant_table(spark, rows, "id int, x double"),
            ["id"],
            [NumericFeature("x", "median")],
        )
    assert dict(medians_df.collect()) == pytest.approx(
        dict(enumerate(map(statistics.median, histories)))
    )


def test_features_ignore_row_order_and_partitioning(spark, messy):
    transactions = read_table(spark, messy, "card_transactions")
    names = [
        "amnt_median",
        "amnt_rub_std",
        "mcc_most_pop",
        "hour_nunique",
        "mean_city_2",
        "count_currency_11",
    ]
    shuffled_df = transactions.repartition(5).sortWithinPartitions(rand(1))
    assert_same_rows(
        build_application_features(shuffled_df, names),
        build_application_features(transactions, names),
    )


def test_feature_catalogue_has_1179_features():
    assert len(build_feature_catalogue()) == 1179


def test_select_features_preserves_order_and_adds_amount_features_without_duplicates():
    available = ["amnt_rub_max", "amnt_rub_sum", "a", "b", "c"]
    selected = select_features(["b", "A", "amnt_rub_sum", "a", "b"], available)
    assert selected == ["b", "amnt_rub_sum", "a", "amnt_rub_max"]


def test_unknown_features_raise_value_error(log):
    with pytest.raises(ValueError, match="amnt_mode"):
        build_profile(log, ["app_id"], [NumericFeature("amnt", "mode")])
    with pytest.raises(ValueError, match="count_mcc_999"):
        build_application_features(log, ["count_mcc_999"])


def test_short_histories_are_packed_for_shuffle_and_aggregated_without_explode(
    spark, small, capsys
):
    names = [
        name for name in build_feature_catalogue() if name.endswith("most_pop")
    ] + ["mean_city_2", "amnt_rub_median"]
    features_df = build_application_features(
        read_table(spark, small, "card_transactions"), names
    )
    features_df.explain()
    assert "Generate" not in capsys.readouterr().out
    (schema,) = get_shuffle_schemas(features_df)
    assert "mcc" not in schema and "amnt_rub" not in schema


@pytest.mark.parametrize("direct_cells", [0, 10])
def test_build_profile_preserves_codes_outside_byte_range(
    spark, any_plan, monkeypatch, direct_cells
):
    monkeypatch.setattr(categories, "MAX_DIRECT_CELLS", direct_cells)
    names = [f"c{n}" for n in range(9)]
    codes = [0, 255, 256, -1, 2**31 - 1, -(2**31)]
    rows = [(key, 2.0, *[code] * 9) for key in codes for code in (key, 7, key, None)]
    df = create_constant_table(
        spark, rows, "id int, x double, " + ", ".join(f"{name} int" for name in names)
    )
    features = [
        categories.CategoricalFeature(name, statistic)
        for name in names
        for statistic in categories.CATEGORY_STATISTICS
    ]
    actual = collect_by_id(
        build_profile(
            df,
            ["id"],
            [
                *features,
                *build_pivot_cells({"c7": [256]}, "x"),
                NumericFeature("c0", "max"),
            ],
        )
    )
    assert actual == {
        key: [2, key, 2 / 3] * 9 + [2 * (key == 256)] * 2 + [max(key, 7)]
        for key in codes
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type, alphabet", [("int", [-1, 0, 300]), ("string", ["", "a", "b"])]
)
def test_mode_is_correct_with_and_without_majority(spark, ansi, data_type, alphabet):
    histories = [
        codes
        for size in range(1, 7)
        for codes in combinations_with_replacement([*alphabet, None], size)
    ]
    rows = [
        (key, code) for key, codes in enumerate(histories) for code in reversed(codes)
    ]
    expected = {}
    for key, codes in enumerate(histories):
        mode = max(alphabet, key=codes.count)
        non_null_count = len(codes) - codes.count(None)
        expected[key] = (
            [mode, codes.count(mode) / non_null_count]
            if non_null_count
            else [None, None]
        )
    features = [
        categories.CategoricalFeature("code", statistic)
        for statistic in ("most_pop", "most_pop_share")
    ]
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            collect_by_id(
                build_profile(
                    create_constant_table(spark, rows, f"id int, code {data_type}"),
                    ["id"],
                    features,
                )
            )
            == expected
        )


def test_pivot_split_across_aggregations_uses_one_shuffle(log, monkeypatch):
    monkeypatch.setattr(categories, "MAX_COMPILED_FIELDS", 3)
    wide_df = build_profile(log, ["app_id"], build_pivot_cells({"mcc": [2, 5]}, "amnt"))
    assert collect_by_id(wide_df) == {
        1: [2, 0, 0.625, 0],
        2: [0, 1, 0, 0.5],
        3: [1, 2, 0.75, 0],
        4: [0, 0, 0, 0],
    }
    assert len(get_shuffle_schemas(wide_df)) == 1
