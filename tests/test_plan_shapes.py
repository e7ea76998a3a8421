"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, size

from tests.compare import assert_same_rows
from tests.settings import LARGE_DATA_CONF, changed_settings
from txscore.layout import KEY, NETWORK_MEMBERS, ORDER
from txscore.models.networks import load_networks, score_sequences
from txscore.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_application_features,
)
from txscore.operators.sequences import (
    get_latest_events,
    padded_sequences,
    scoring_sequences,
)
from txscore.operators.skew import skew_aware_join
from txscore.plans.blending import approx_rank_blend, score_average_ranks
from txscore.plans.exploration import approx_bin_edges, approx_category_reach
from txscore.runtime import (
    BROADCAST_ROWS_CONF,
    HOT_KEY_ROWS_CONF,
    MAX_HOT_KEYS_CONF,
    get_shared_dir,
)
from txscore.sources.release import Release
from txscore.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def transactions(spark, small):
    return read_table(spark, small, "card_transactions")


def test_features_use_one_pruned_scan_one_shuffle_and_no_python_udfs(
    spark, plan_of, transactions
):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(
            build_application_features(
                transactions, ["hour_diff_median", "mcc_most_pop", "mean_city_2"]
            )
        )
    scans = [
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert scans == [(KEY, "mcc", "city", "amnt", "hour_diff")]
    assert re.findall(r"- (\w*Exchange)", plan) == ["Exchange", "ReusedExchange"]
    assert not re.search("Python|Arrow|Pandas", plan)


def test_sequences_shuffle_once_and_truncate_before_collect_list(
    spark, small, plan_of, transactions
):
    plan = plan_of(padded_sequences(transactions, Release(spark, small)))
    assert plan.count("Exchange") == 1
    assert plan.rindex("collect_list") < plan.index("WindowGroupLimit")
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "job", [approx_bin_edges, approx_category_reach, approx_rank_blend]
)
def test_sketches_do_not_coalesce_scan_partitions(
    spark, small, plan_of, monkeypatch, job
):
    def capture_plan(df):
        plans.append(plan_of(df))
        return original_to_arrow(df)

    plans = []
    original_to_arrow = type(spark.range(0)).toArrow
    monkeypatch.setattr(type(spark.range(0)), "toArrow", capture_plan)
    job(spark, small).toArrow()
    assert any("approx" in plan for plan in plans) and not any(
        "Coalesce" in plan for plan in plans
    )


def test_skew_aware_join_uses_salted_shuffle_when_hot_keys_exceed_limit(
    spark, plan_of, transactions
):
    counts_df = transactions.groupBy(KEY).agg(count("*").alias("n"))
    with changed_settings(spark, LARGE_DATA_CONF | {MAX_HOT_KEYS_CONF: 2}):
        joined_df = skew_aware_join(transactions.select(KEY, "mcc"), counts_df, KEY)
        assert re.search(
            r"Exchange hashpartitioning\(app_id#\d+L, _salt", plan_of(joined_df)
        )
        assert_same_rows(
            joined_df, transactions.select(KEY, "mcc").join(counts_df, KEY)
        )


def test_filtering_by_large_applications_table_adds_no_transaction_shuffle(
    spark, small, plan_of, transactions
):
    applications = read_table(spark, small, "applications")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        sequences_df = padded_sequences(
            transactions, Release(spark, small), applications
        )
        features_df = build_application_features(
            transactions, ["mcc_most_pop"], applications=applications
        )
        for plan in map(plan_of, (sequences_df, features_df)):
            assert plan.count("Exchange") == plan.count("FileScan") == 3


def test_hot_key_rows_are_limited_before_first_shuffle(spark, plan_of, transactions):
    with changed_settings(spark, {HOT_KEY_ROWS_CONF: 500}):
        plan = plan_of(get_latest_events(transactions, KEY, ORDER))
    assert re.search(
        r"Exchange hashpartitioning\(app_id#\d+L, _salt.*\n.*WindowGroupLimit .* 750, Partial",
        plan,
    )
    assert re.search(r"PushedFilters: \[.*\bEqualTo\(app_id", plan)


def test_ranking_windows_are_partitioned_by_range_and_salt(spark, messy, plan_of):
    plan = plan_of(score_average_ranks(spark, messy))
    score_windows = [
        line for line in plan.splitlines() if "Window [" in line and "score#" in line
    ]
    assert score_windows and all(
        "_range#" in line and "_salt#" in line for line in score_windows
    )
    assert "SinglePartition" not in plan


def test_skew_aware_join_broadcasts_only_within_row_limit(spark, plan_of, transactions):
    counts_df = transactions.groupBy(KEY).agg(count("*").alias("n"))
    for max_rows, expected_join in (
        (10_000, "BroadcastHashJoin"),
        (10, "SortMergeJoin"),
    ):
        with changed_settings(
            spark,
            {BROADCAST_ROWS_CONF: max_rows, "spark.sql.autoBroadcastJoinThreshold": -1},
        ):
            assert re.findall(
                r"\w+Join", plan_of(skew_aware_join(transactions, counts_df, KEY))
            ) == [expected_join]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_scoring_sequences_stay_packed_and_match_unpacked_scores(
    spark, small, transactions
):
    release = Release(spark, small)
    applications = read_table(spark, small, "applications")
    packed_df, unpacked_df = (
        build(transactions, release, applications)
        for build in (scoring_sequences, padded_sequences)
    )
    assert packed_df.select(size("sequences")).distinct().collect() == [(2,)]
    networks = load_networks(release, [NETWORK_MEMBERS[0].model])
    assert_same_rows(
        *(
            score_sequences(df, networks, release.embedding_sizes)
            for df in (packed_df, unpacked_df)
        )
    )


def test_pivot_mean_reuses_count_aggregate(plan_of, transactions):
    plan = plan_of(
        build_application_features(transactions, ["count_city_2", "mean_city_2"])
    )
    assert sorted(re.findall(r"partial_(\w+)", plan)) == ["count", "sum"]


def test_features_collect_lists_in_one_aggregate_and_pivot_with_codegen(
    spark, plan_of, transactions, capsys
):
    pivot_names = [
        f"{statistic}_city_{code}"
        for statistic in ("count", "mean")
        for code in range(1, 61)
    ]
    feature_names = [
        feature.name for feature in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    ]
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        features_df = build_application_features(
            transactions, feature_names + pivot_names
        )
        plan = plan_of(features_df)
        features_df.explain("codegen")
    assert len(re.findall(r"ObjectHashAggregate.*partial_", plan)) == 1
    assert len(re.findall(r"\*\(\d+\) HashAggregate.*partial_", plan)) == 2
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
