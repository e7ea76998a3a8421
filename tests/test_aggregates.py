import re

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, mode, percentile, when

from tests.compare import assert_same_rows
from tests.settings import changed_settings
from txscore.operators import aggregates, robust
from txscore.operators.aggregates import Formula, Mergeable, Quantile, SecondPass
from txscore.operators.pivots import backfill_pivot, pivot
from txscore.plans.features import TOP_THREE_MEAN
from txscore.runtime import (
    BROADCAST_ROWS_CONF,
    HOT_KEY_ROWS_CONF,
    MAX_HOT_KEYS_CONF,
    RANGE_ROWS_CONF,
)
from txscore.sources.versions import Table

CODES = [1, 2, 3]
HOT_KEY_CONF = {
    HOT_KEY_ROWS_CONF: 200,
    RANGE_ROWS_CONF: 10,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
}
ALL_HOT_KEYS_CONF = HOT_KEY_CONF | {HOT_KEY_ROWS_CONF: 1, MAX_HOT_KEYS_CONF: 1}


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Return skewed data with about half of the rows on key 0, many tied values and some missing values."""
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random(3000) < 0.4,
        rng.choice([0.0, -0.0, 1.5, np.nan], 3000),
        rng.normal(size=3000),
    )
    keys = rng.geometric(0.03, 3000) * rng.integers(0, 2, 3000)
    return pd.DataFrame(
        {"id": keys, "code": rng.integers(0, 4, 3000), "x": values.round(2)}
    )


@pytest.fixture(scope="module")
def events(spark, frame):
    return (
        spark.createDataFrame(frame)
        .withColumn("x", expr("nanvl(x, NULL)"))
        .repartition(5)
    )


@pytest.mark.parametrize(
    "limits",
    [{}, HOT_KEY_CONF, ALL_HOT_KEYS_CONF],
    ids=["no hot key", "one hot key", "all keys hot"],
)
def test_all_aggregate_types_match_pandas(spark, frame, events, limits, monkeypatch):
    def p25(column):
        return percentile(column, 0.25)

    builtin_names = ["size", "count", "var", "sem", "skew", "kurt", "median", "nunique"]
    pandas_aggs = dict(zip(builtin_names, builtin_names)) | {
        "kurt": pd.Series.kurt,
        "mode": lambda x: x.mode().min(),
        "p25": lambda x: x.quantile(0.25),
        "p90": lambda x: x.quantile(0.9),
        "p100": "max",
        "top3": lambda x: x.nlargest(3).mean(),
    }
    agg_specs = [
        *builtin_names,
        mode,
        p25,
        Quantile("p90", 0.9),
        Quantile("p100", 1),
        TOP_THREE_MEAN,
    ]
    monkeypatch.setattr(aggregates, "MAX_OPEN_CELLS", 50)
    with changed_settings(spark, limits):
        actual = (
            pivot(events, ["id"], "code", CODES, "x", agg_specs)
            .toPandas()
            .set_index("id")
            .sort_index()
        )
    for name, pandas_agg in pandas_aggs.items():
        expected = (
            frame.groupby(["id", "code"]).x.agg(pandas_agg).unstack().fillna(0)[CODES]
        )
        np.testing.assert_allclose(
            actual[[f"{name}_code_{code}" for code in CODES]],
            expected,
            atol=1e-9,
            err_msg=name,
        )


@pytest.mark.parametrize(
    "limits", [{}, HOT_KEY_CONF], ids=["no hot key", "one hot key"]
)
def test_derived_and_two_pass_aggregates_match_pandas(spark, frame, events, limits):
    def absolute_deviations(x):
        return (x - x.quantile()).abs()

    def outlier_fraction(x):
        lower, upper = x.quantile([0.25, 0.75])
        return (
            np.maximum(lower - x, x - upper).dropna() > 0.7317 * (upper - lower)
        ).mean()

    def mask_outliers(value, median, deviation):
        return when(F.abs(value - median) <= 1.2345 * deviation, value)

    pandas_aggs = {
        robust.INTERQUARTILE_RANGE: lambda x: x.quantile(0.75) - x.quantile(0.25),
        robust.MEDIAN_ABSOLUTE_DEVIATION: lambda x: absolute_deviations(x).quantile(),
        robust.winsorised_mean(0.2): lambda x: x.clip(*x.quantile([0.2, 0.8])).mean(),
        robust.outlier_share(0.7317): outlier_fraction,
        SecondPass(
            "near",
            ["median", robust.MEDIAN_ABSOLUTE_DEVIATION],
            mask_outliers,
            TOP_THREE_MEAN,
        ): (
            lambda x: x[
                absolute_deviations(x) <= 1.2345 * absolute_deviations(x).quantile()
            ]
            .nlargest(3)
            .mean()
        ),
        Formula(
            "missing", ["size", "count"], lambda size, count: size - count
        ): lambda x: x.isna().sum(),
    }
    with changed_settings(spark, limits):
        actual = (
            pivot(events, ["id"], "code", CODES, "x", list(pandas_aggs))
            .toPandas()
            .set_index("id")
            .sort_index()
        )
    for agg_spec, pandas_agg in pandas_aggs.items():
        expected = (
            frame.groupby(["id", "code"]).x.agg(pandas_agg).unstack().fillna(0)[CODES]
        )
        columns = [f"{agg_spec.name}_code_{code}" for code in CODES]
        np.testing.assert_allclose(
            actual[columns], expected, atol=1e-9, err_msg=agg_spec.name
        )


def test_two_pass_aggregates_add_no_shuffle_without_hot_keys(events, capsys):
    pivot(
        events,
        ["id"],
        "code",
        CODES,
        "x",
        [robust.MEDIAN_ABSOLUTE_DEVIATION, robust.winsorised_mean()],
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_two_pass_aggregate_keeps_hot_group_distributed_above_broadcast_limit(
    spark, events
):
    max_partial_size = SecondPass(
        "part",
        ["mean"],
        lambda value, mean: value - mean,
        Mergeable("part", len, max, float),
    )
    with changed_settings(
        spark,
        ALL_HOT_KEYS_CONF
        | {
            BROADCAST_ROWS_CONF: 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        hot_key_row = (
            pivot(events, ["id"], "code", [1], "x", ["count", max_partial_size])
            .where("id = 0")
            .first()
        )
    assert hot_key_row.part_code_1 < hot_key_row.count_code_1 / 3


def test_hot_group_is_split_across_tasks(spark, events, capsys):
    max_partial_size = Mergeable("part", partial=len, merge=max, finish=float)
    with changed_settings(spark, ALL_HOT_KEYS_CONF):
        hot_key_row = (
            pivot(events, ["id"], "code", [1], "x", ["count", max_partial_size])
            .where("id = 0")
            .first()
        )
        pivot(
            events, ["id"], "code", [1], "x", [F.median, mode, Quantile("p90", 0.9)]
        ).explain()
    assert hot_key_row.part_code_1 < hot_key_row.count_code_1 / 3
    assert not re.search(
        r"percentile\(|mode\(|collect_list\(_value", capsys.readouterr().out
    )


def test_backfill_adds_only_missing_columns_and_recovers_from_failure(
    spark, events, tmp_path
):
    base_df = pivot(events, ["id"], "code", CODES, "x").withColumn(
        "mean_code_1", lit(-7.0)
    )
    table = Table(spark, str(tmp_path), key=["id"]).replace(base_df, source="kept")
    subset_df = events.where("id != 1")
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        backfill_pivot(
            table,
            subset_df,
            "code",
            CODES,
            "x",
            [Mergeable("top3", len, max, lambda _: 1 / 0)],
        )
    assert table.read().columns == base_df.columns

    backfilled_df = backfill_pivot(
        table, subset_df, "code", CODES, "x", ["mean", TOP_THREE_MEAN]
    ).read()
    assert backfilled_df.columns == [
        *base_df.columns,
        "top3_code_1",
        "top3_code_2",
        "top3_code_3",
    ]
    assert_same_rows(backfilled_df.select(*base_df.columns), base_df)
    assert (
        backfilled_df.where("id = 1").first().top3_code_1
        == 0
        < backfilled_df.where("id = 0").first().top3_code_1
    )

    version = table.current()
    assert (
        backfill_pivot(
            table, subset_df, "code", CODES, "x", ["mean", TOP_THREE_MEAN]
        ).current()
        == version
    )
    assert table.notes() == {"source": "kept"}


def test_rejects_invalid_aggregates(events):
    for agg_specs in (["mean", "mean"], ["middle"], []):
        with pytest.raises(ValueError, match="aggregate"):
            pivot(events, ["id"], "code", CODES, "x", agg_specs)
    with pytest.raises(ValueError, match="from 0 to 1"):
        Quantile("p", 90)
