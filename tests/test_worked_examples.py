"""Tests for reports on a small synthetic dataset, with all expected values computed by hand."""

import math
from datetime import datetime

import pyarrow as pa
import pytest

from tests import made_up
from txscore.layout import AMOUNT_SCALE, SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.plans import evaluation, exploration, features, ingest

TRANSACTIONS = [
    ("app_id", "transaction_number", "file_no", "mcc", "amnt", "days_before"),
    (1, 1, 0, 2, 0.0, 100),
    (1, 1, 0, 2, 0.0, 100),
    (1, 4, 0, 5, 0.5, 30),
    (1, 4, 1, 5, 0.25, 30),
    (2, 1, 0, 2, math.nan, None),
    (2, 2, 0, 200, 0.75, 31),
    (3, 1, 1, None, 0.5, 400),
    (4, 1, 1, 2, 0.25, 10),
    (9, 7, 2, 5, 1.0, 20),
]
APPLICATIONS = [
    ("app_id", "product", "flag", "dataset"),
    (1, 0, 1, "train"),
    (2, 0, 0, "train"),
    (3, None, 0, "train"),
    (4, 1, None, "test"),
    (5, 1, 1, "val"),
    (6, 1, 0, "val"),
]
# Per application: the score shared by all four tree models, then the three network scores.
# The blended scores are 4.5, 2.5, 2.125, 2.875 and 3.
LOGGED_SCORES = {
    1: (0.9, 5, 5, 3),
    2: (0.1, 4, 4, 1),
    3: (0.5, 1, 3, 2),
    5: (0.5, 3, 2, 4),
    6: (0.7, 2, 1, 5),
}
EVENTS = [
    ("user_id", "ts", "event_id", "event_type", "value"),
    (1, datetime(2024, 1, 2), 1, "view", 1.0),
    (1, datetime(2024, 1, 1), 8, "buy", None),
    (1, datetime(2024, 1, 1), 8, "Buy", 2.0),
    (1, None, 9, None, 3.0),
    (None, datetime(2024, 1, 1), 2, "view", 4.0),
]
# Null and NaN map to each feature's highest bin: 1, 2 and 1 respectively.
BIN_EDGES = [
    ("feature", "edges"),
    ("amnt", [0.5]),
    ("days_before", [30.0, 90.0]),
    ("hour_diff", [0.0]),
]


def records(table: list[tuple]) -> list[dict]:
    return [dict(zip(table[0], row)) for row in table[1:]]


@pytest.fixture(scope="module")
def run(spark, small, tmp_path_factory):
    scores = [
        ("app_id", "model_name", "score"),
        (4, "sol_10", None),
        (1, "score_3", -7.0),
    ]
    for app_id, (tree_score, *network_scores) in LOGGED_SCORES.items():
        scores += [
            (app_id, *pair)
            for pair in zip(
                SCORE_COLUMNS, [tree_score] * len(TREE_SCORE_COLUMNS) + network_scores
            )
        ]
    rows_by_table = {
        "card_transactions": TRANSACTIONS,
        "applications": APPLICATIONS,
        "model_scores": scores,
        "bin_edges": BIN_EDGES,
    }
    tables = {
        name: made_up.table(name, records(table))
        for name, table in rows_by_table.items()
    }
    tables["events"] = pa.Table.from_pylist(records(EVENTS))
    data_dir = made_up.write_data_folder(
        tmp_path_factory.mktemp("worked"), tables, small
    )
    return lambda job, where="true": sorted(
        map(tuple, job(spark, data_dir).filter(where).collect()), key=repr
    )


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_scoring_coverage(run):
    assert run(ingest.scoring_coverage, "app_id IN (1, 4, 5, 9)") == [
        (1, True, 4, [], "complete"),
        (
            4,
            True,
            1,
            [model for model in SCORE_COLUMNS if model != "sol_10"],
            "missing_scores",
        ),
        (5, True, 0, [], "no_transactions"),
        (9, False, 1, list(SCORE_COLUMNS), "unregistered"),
    ]


def test_history_integrity(run):
    assert run(ingest.history_integrity, "app_id <= 2") == [
        (1, 4, 2, 2, 2, 1, 2),
        (2, 2, 2, 0, 0, 0, 1),
    ]


def test_recent_window_profile(run):
    total_amount = math.exp(AMOUNT_SCALE / 2) + math.exp(AMOUNT_SCALE / 4) - 2
    actual = run(
        features.recent_window_profile,
        "app_id = 1 AND window_days = 180 OR app_id < 3 AND window_days = 30",
    )
    assert actual[:2] == approx_rows(
        (1, 180, 4, 0.1875, 0.5, total_amount, 2, 2),
        (1, 30, 2, 0.375, 0, total_amount, 1, 5),
    )
    assert actual[2:] == [(2, 30, 0, None, None, 0, 0, None)]


def test_amount_cells_long(run):
    expected = [
        (1, "mcc", 2, 2, 2, 0),
        (1, "mcc", 5, 2, 2, 0.375),
        (2, "mcc", 2, 1, 0, 0),
        (2, "mcc", 200, 1, 1, 0.75),
    ]
    assert run(features.amount_cells_long, "app_id <= 3") == expected


def test_model_rank_correlation(run):
    actual = run(
        evaluation.model_rank_correlation,
        "model_a = 'score_1' AND model_b IN ('score_2', 'sol_9')",
    )
    assert actual == approx_rows(
        ("score_1", "score_2", 5, 1 - 6 * (4 + 1 + 1) / (5 * 24)),
        ("score_1", "sol_9", 5, 2 / math.sqrt(10 * 9.5)),
    )


def test_blend_auc_by_product(run):
    expected = [("train", 0, 2, 1, 1), ("train", None, 1, 0, None), ("val", 1, 2, 1, 0)]
    assert run(evaluation.blend_auc_by_product) == expected


def test_blend_ablation(run):
    # The defaulter's four ranks differ from the non-defaulter's by -1.5 (tree models), +1, +1 and -1.
    expected = dict.fromkeys(["none", *SCORE_COLUMNS], 0) | {"score_3": 1}
    assert run(evaluation.blend_ablation) == sorted(
        (name, 2, auc) for name, auc in expected.items()
    )


def test_blend_cutoff_curve(run):
    expected = [
        (100, 4.5, 5, 2, 0.4),
        (20, 2.125, 1, 0, 0),
        (21, 2.5, 2, 0, 0),
        (60, 2.875, 3, 1, 1 / 3),
    ]
    assert (
        run(evaluation.blend_cutoff_curve, "target_percent IN (20, 21, 60, 100)")
        == expected
    )


def test_category_domains(run):
    expected = [
        ("mcc", 2, 1, 4, 4 / 9, True),
        ("mcc", 200, 3, 1, 1 / 9, False),
        ("mcc", 5, 2, 3, 3 / 9, True),
    ]
    assert run(exploration.category_domains) == expected


def test_category_default_rates(run):
    expected = approx_rows(
        ("mcc", 2, 2, 1, 0.5, 1.5), ("mcc", 200, 1, 0, 0, 0), ("mcc", 5, 1, 1, 1, 3)
    )
    assert run(exploration.category_default_rates) == expected


def test_feature_drift(run):
    # Codes 2, 5, 200 and null have 3, 2, 1 and 1 training rows respectively; the only test row has code 2.
    proportions = [
        (3.5 / 9, 1.5 / 3),
        (2.5 / 9, 0.5 / 3),
        (1.5 / 9, 0.5 / 3),
        (1.5 / 9, 0.5 / 3),
    ]
    expected_psi = sum((p - q) * math.log(p / q) for p, q in proportions)
    assert run(exploration.feature_drift, "feature = 'mcc'") == approx_rows(
        ("mcc", 4, 7, 1, expected_psi)
    )


def test_feature_correlations(run):
    # In units of 0.25, the maximum amounts per application are 2, 3, 2, 1, 4 and the minimums are 0, 3, 2, 1, 4.
    predicate = "feature_a = 'amnt_max' AND feature_b IN ('amnt_min', 'hour_diff_max')"
    expected = ("amnt_max", "amnt_min", 5, 6 / math.sqrt(5.2 * 10)), (
        "amnt_max",
        "hour_diff_max",
        0,
        None,
    )
    assert run(exploration.feature_correlations, predicate) == approx_rows(*expected)


def test_feature_auc_screen(run):
    predicate = "feature IN ('amnt_count', 'amnt_max', 'amnt_std', 'count_city_1')"
    assert run(exploration.feature_auc_screen, predicate) == [
        ("amnt_count", 3, 1, 1),
        ("amnt_max", 3, 1, 0.25),
        ("amnt_std", 1, 1, None),
        ("count_city_1", 3, 1, 0.5),
    ]
