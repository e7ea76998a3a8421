"""Check that sketch-based and bootstrap jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from txscore.layout import BIN_COUNTS, CODE_COLUMNS, KEY
from txscore.operators.bootstrap import bootstrap_roc_auc
from txscore.operators.metrics import estimate_roc_auc, roc_auc
from txscore.operators.ranking import estimate_rank_columns
from txscore.plans.blending import approx_rank_blend
from txscore.plans.evaluation import approx_roc_auc, auc_bootstrap_interval
from txscore.plans.exploration import approx_bin_edges, approx_category_reach
from txscore.plans.features import approx_median_profile
from txscore.plans.shared_sql import (
    AMOUNTS_CTE,
    MAX_SCORES_CTE,
    LABELS_CTE,
    roc_auc_sql,
    unpivot_sql,
)

SCORED_CTE = f"WITH {MAX_SCORES_CTE}, {LABELS_CTE}, scored AS (FROM best JOIN labels USING (app_id) WHERE score IS NOT NULL)"


@pytest.fixture(params=["medium", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_scores(spark):
    """Return enough rows to trigger sketch compression, with a third of the scores tied."""
    df = spark.range(0, 150_000, 1, 12).selectExpr(
        "id AS app_id", "'m' AS model", "int(rand(1) < 0.15) AS flag"
    )
    return df.withColumn("score", expr("IF(app_id % 3 = 0, 0.25D, randn(2) + flag)"))


def test_approx_bin_edges_within_error_bound(spark, folder):
    transactions_pdf = pd.read_parquet(f"{folder}/card_transactions.parquet")
    actual = approx_bin_edges(spark, folder).toPandas().sort_values("edge_no")
    for feature, num_bins in BIN_COUNTS.items():
        values = transactions_pdf[feature][np.isfinite(transactions_pdf[feature])]
        edges = actual[actual.feature == feature]
        assert (
            edges.edge_no.tolist() == list(range(1, num_bins))
            and edges.edge.is_monotonic_increasing
        )
        assert set(edges.value_count) == {len(values)} and edges.edge.isin(values).all()
        for edge_no, edge in zip(edges.edge_no, edges.edge):
            assert (values < edge).sum() <= (edge_no / num_bins + 0.001) * len(
                values
            ) + 1
            assert (values <= edge).sum() >= (edge_no / num_bins - 0.001) * len(
                values
            ) - 1


def test_approx_medians_within_error_bound(spark, folder):
    transactions_pdf = run_sql(folder, f"WITH {AMOUNTS_CTE} FROM amounts").to_pandas()
    actual = approx_median_profile(spark, folder).toPandas().set_index(KEY).sort_index()
    assert actual.row_count.to_dict() == transactions_pdf.groupby(KEY).size().to_dict()
    for measure in ("amnt", "amnt_rub", "hour_diff", "days_before"):
        counts = transactions_pdf.groupby(KEY)[measure].count()
        estimate = transactions_pdf[KEY].map(actual[f"{measure}_median"])
        assert (actual[f"{measure}_median"].isna() == (counts == 0)).all()
        for sign in (-1, 1):
            is_beyond_estimate = (
                sign * (transactions_pdf[measure] - estimate) > 1e-12 * estimate.abs()
            )
            assert (
                is_beyond_estimate.groupby(transactions_pdf[KEY]).sum() <= 0.51 * counts
            ).all()


def test_approx_category_reach_within_error_bound(spark, folder):
    exact_sql = f"""
        SELECT feature, code, count(*) AS row_count, count(DISTINCT app_id) AS reach
        FROM {unpivot_sql("card_transactions", CODE_COLUMNS, KEY)} WHERE code IS NOT NULL GROUP BY ALL"""
    joined_pdf = (
        approx_category_reach(spark, folder)
        .toPandas()
        .merge(run_sql(folder, exact_sql).to_pandas(), how="outer")
    )
    assert (
        (joined_pdf.applications - joined_pdf.reach).abs()
        <= np.maximum(0.05 * joined_pdf.reach, 2)
    ).all()
    assert joined_pdf.applications.min() >= 1


def test_approx_rank_blend_within_error_bound(spark, folder):
    exact = brute_force.load_logged_scores(folder).set_index(KEY).sort_index()
    actual = approx_rank_blend(spark, folder).toPandas().set_index(KEY).sort_index()
    assert actual.mean_boosting.equals(exact.mean_boosting)
    assert actual.flag.isna().equals(exact.blend.isna())
    assert (actual.flag - exact.blend).abs().max() <= 0.001 * len(exact) + 1
    assert actual.flag.dropna().between(1, len(exact)).all()


def test_approx_ranks_within_error_bound_with_many_ties(many_scores):
    actual = estimate_rank_columns(many_scores, KEY, ["score"]).toArrow().to_pandas()
    assert (actual.score_rank - actual.score.rank()).abs().max() <= 0.001 * len(
        actual
    ) + 1
    assert actual[actual.score == 0.25].score_rank.nunique() == 1


def test_approx_auc_within_error_bound(spark, folder):
    exact = run_sql(folder, SCORED_CTE + roc_auc_sql("scored", "model_name, product"))
    assert_same_rows(approx_roc_auc(spark, folder), exact, 0.003)


def test_approx_auc_within_error_bound_after_sketch_compression(many_scores):
    assert_same_rows(
        estimate_roc_auc(many_scores, ["model"]), roc_auc(many_scores, ["model"]), 0.003
    )


def test_bootstrap_interval_matches_delong_variance(spark, medium):
    scored_pdf = run_sql(medium, f"{SCORED_CTE} FROM scored").to_pandas()
    actual = auc_bootstrap_interval(spark, medium).collect()
    assert {row.model_name for row in actual} == set(scored_pdf.model_name)
    for row in actual:
        model_pdf = scored_pdf[scored_pdf.model_name == row.model_name]
        positives = model_pdf.score[model_pdf.flag == 1]
        negatives = model_pdf.score[model_pdf.flag == 0]
        concordance = (
            np.sign(positives.to_numpy()[:, None] - negatives.to_numpy()) + 1
        ) / 2
        std_error = np.sqrt(
            concordance.mean(axis=1).var() / len(positives)
            + concordance.mean(axis=0).var() / len(negatives)
        )
        assert row.roc_auc == pytest.approx(concordance.mean())
        assert row.std_error == pytest.approx(std_error, rel=0.25)
        assert [row.auc_low, row.auc_high] == pytest.approx(
            row.roc_auc + np.array([-1.96, 1.96]) * std_error, abs=std_error
        )


def test_bootstrap_auc_is_exact_with_ties_and_independent_of_partitioning(many_scores):
    scores_df = many_scores.where("app_id < 3000").checkpoint()
    actual = bootstrap_roc_auc(scores_df, "model", resamples=20)
    assert actual.first().roc_auc == pytest.approx(roc_auc(scores_df).first().roc_auc)
    assert_same_rows(
        bootstrap_roc_auc(scores_df.repartition(3), "model", resamples=20), actual
    )
