import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from tests import brute_force, made_up
from txscore.layout import KEY, NETWORK_SCORE_COLUMNS, SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.models.calibration import (
    fit_isotonic_calibration,
    with_calibrated_probability,
)
from txscore.models.linear import fit_blend_weights
from txscore.operators.blend_analysis import run_forward_selection
from txscore.operators.blending import (
    rank_blend_with_details,
    join_score_tables,
    rank_blend,
)
from txscore.operators.metrics import (
    compute_batch_losses,
    log_loss,
    roc_auc,
    running_loss,
)
from txscore.plans.blending import (
    blend_calibration,
    blend_forward_selection,
    blend_score_files,
    blend_weights_fit,
)
from txscore.sources.tables import create_constant_table
from txscore.sources.versions import Table


@pytest.fixture
def scores(spark):
    rows = [
        (1, 0.125, 0.125, 0.25, 0.0, -2.0, -1.0, -3.0, 0),
        (2, 0.5, 0.25, 0.5, 0.25, 0.0, 1.0, -1.0, 0),
        (3, 0.25, 0.5, 0.25, 0.5, 0.0, 0.0, 2.0, 1),
        (4, 0.75, 0.75, 0.5, 1.0, 1.0, 2.0, 1.0, 1),
    ]
    return create_constant_table(
        spark,
        rows,
        f"app_id bigint, {', '.join(f'{name} double' for name in SCORE_COLUMNS)}, flag int",
    )


def test_rank_blend_ignores_id_missing_from_one_model(spark, scores):
    unmatched_df = create_constant_table(
        spark, [(5, 0.3)], "app_id bigint, score double"
    )
    tables = {
        name: scores.select(KEY, name).union(unmatched_df) for name in SCORE_COLUMNS
    } | {"sol_9": scores.select(KEY, "sol_9")}
    actual = rank_blend_with_details(join_score_tables(tables)).orderBy(KEY).toPandas()
    assert actual.boost_rank.tolist() == [1, 2.5, 2.5, 4]
    assert actual.nn_1_soft.tolist() == pytest.approx(
        [0.027883, 0.206032, 0.206032, 0.560053], abs=1e-6
    )
    assert actual.blend.tolist() == [1, 2.5, 2.75, 3.75]


def test_rank_blend_accepts_custom_model_lists(scores):
    blended_df = rank_blend(scores, trees=["sol_10"], networks=["score_2"])
    assert dict(blended_df.select(KEY, "blend").collect()) == {
        1: 1,
        2: 2.5,
        3: 2.5,
        4: 4,
    }


def test_roc_auc_and_log_loss_match_known_values(scores):
    assert roc_auc(scores, score="score_1").first() == (4, 2, 0.875)
    assert roc_auc(scores.where("flag = 1"), score="score_1").first() == (2, 2, None)
    assert log_loss(scores, logit="score_1").first().log_loss == pytest.approx(
        0.456621, abs=1e-6
    )


def test_running_loss_is_reported_at_intervals_and_on_last_batch(spark):
    df = spark.range(9).selectExpr("id AS app_id", "double(id) AS score", "0 AS flag")
    actual = (
        running_loss(compute_batch_losses(df, [], size=2), [], report_every=2)
        .orderBy("batch_no")
        .toPandas()
    )
    batch_losses = (
        pd.Series(np.logaddexp(0, np.arange(9))).groupby(np.arange(9) // 2).mean()
    )
    assert actual.running_loss.tolist() == pytest.approx(
        batch_losses.expanding().mean().tolist()
    )
    assert actual.reported.tolist() == [False, True, False, True, True]


def test_blend_raises_on_missing_score_file(spark, tmp_path):
    lines = made_up.generate_dirty_tables()["score_lines"].filter(
        pc.field("file_name") != "nn_mod2.csv"
    )
    with pytest.raises(FileNotFoundError, match="nn_mod2.csv"):
        blend_score_files(
            spark, made_up.write_data_folder(tmp_path, {"score_lines": lines})
        )


def test_malformed_score_lines_are_quarantined(spark, messy, tmp_path):
    blend_score_files(spark, messy, str(tmp_path))
    quarantine_df = (
        Table(spark, f"{tmp_path}/quarantine").read().where("file_name = 'sol_9.csv'")
    )
    assert dict(quarantine_df.groupBy("verdict").count().collect()) == {
        "bad_shape": 5,
        "bad_app_id": 3,
    }


def test_forward_selection_matches_reference_greedy_search(spark, messy):
    val_pdf = (
        brute_force.load_logged_scores(messy)
        .dropna(subset=list(SCORE_COLUMNS))
        .query("dataset == 'val' and flag in (0, 1)")
    )
    selected, expected = [], []
    while candidates := sorted(set(SCORE_COLUMNS) - set(selected)):
        blends = {
            model: brute_force.blend_of(val_pdf, [*selected, model])
            for model in candidates
        }
        aucs = {
            model: brute_force.pairwise_auc(val_pdf.flag, blend)
            for model, blend in blends.items()
        }
        selected.append(max(aucs, key=aucs.get))
        expected.append((len(selected), selected[-1], aucs[selected[-1]]))
    assert sorted(blend_forward_selection(spark, messy).collect()) == expected


def test_blend_weights_match_newtons_method(spark, medium):
    labeled_pdf = (
        brute_force.load_logged_scores(medium)
        .dropna(subset=list(SCORE_COLUMNS))
        .query("flag in (0, 1)")
    )
    model_groups = [
        TREE_SCORE_COLUMNS,
        *([network] for network in NETWORK_SCORE_COLUMNS),
    ]
    inputs = np.column_stack(
        [
            np.ones(len(labeled_pdf)),
            *(
                brute_force.blend_of(labeled_pdf, group) / len(labeled_pdf)
                for group in model_groups
            ),
        ]
    )
    labels = labeled_pdf.flag.to_numpy()
    weights = np.zeros(5)
    penalty = np.diag([0, *[0.002] * 4])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs / len(
            labeled_pdf
        ) + penalty
        weights -= np.linalg.solve(
            hessian,
            inputs.T @ (probabilities - labels) / len(labeled_pdf) + penalty @ weights,
        )

    actual = blend_weights_fit(spark, medium).toPandas().set_index("term")
    assert actual.weight[
        ["intercept", "mean_boosting", *NETWORK_SCORE_COLUMNS]
    ].tolist() == pytest.approx(weights, abs=1e-3)
    objective = (
        brute_force.mean_log_loss(labels, inputs @ weights)
        + weights @ penalty @ weights / 2
    )
    assert actual.objective.tolist() == pytest.approx([objective] * 5, abs=1e-9)
    assert set(actual.applications) == {len(labeled_pdf)}


def test_fitting_blend_on_single_class_returns_no_rows(scores):
    assert run_forward_selection(scores.where("flag = 0")).isEmpty()
    assert fit_blend_weights(scores.where("flag = 0")).isEmpty()


def test_isotonic_calibration_matches_max_min_formula(spark, messy, tmp_path):
    scores_pdf = brute_force.load_logged_scores(messy).dropna(subset="blend")
    points = (
        scores_pdf.query("dataset == 'train' and flag in (0, 1)")
        .groupby("blend")
        .flag.agg(["sum", "count"])
    )
    sums = points["sum"].to_numpy()
    counts = points["count"].to_numpy()
    num_points = len(points)
    intervals = [
        [slice(first, last + 1) for last in range(num_points)]
        for first in range(num_points)
    ]
    means = np.array(
        [
            [sums[interval].sum() / max(counts[interval].sum(), 1) for interval in row]
            for row in intervals
        ]
    )
    fitted = np.array([means[: i + 1, i:].min(axis=1).max() for i in range(num_points)])
    expected = fitted[
        np.maximum(points.index.searchsorted(scores_pdf.blend, side="right") - 1, 0)
    ]

    actual = dict(
        blend_calibration(spark, messy, str(tmp_path))
        .select(KEY, "probability")
        .collect()
    )
    assert actual == pytest.approx(dict(zip(scores_pdf.app_id, expected)))
    saved_df = Table(spark, f"{tmp_path}/calibration").read()
    assert {row.probability for row in saved_df.collect()} == set(actual.values())


def test_calibration_without_training_rows_returns_nulls(scores):
    calibration = fit_isotonic_calibration(scores.where("false"), "sol_9")
    assert {
        row.probability
        for row in with_calibrated_probability(scores, "sol_9", calibration).collect()
    } == {None}
