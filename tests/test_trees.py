import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from txscore.layout import KEY
from txscore.models.reasons import compute_top_reasons
from txscore.models.trees import compute_feature_importance, score_trees
from txscore.sources.release import ReleaseError, Split, Tree, TreeModel
from txscore.sources.tables import create_constant_table
from txscore.sources.versions import Table

TREE = Tree(
    [Split("x", "gt", -1.0), Split("kind", "eq", 2.0)], np.array([-1.0, 0.0, 1.0, 2.0])
)
MODEL = TreeModel(["x", "kind", "app_id"], ["kind"], [TREE])


@pytest.fixture
def rows(spark):
    values = [(0, None, None), (1, 0.0, 3), (2, -1.0, 2), (3, 5.0, 2)]
    return create_constant_table(spark, values, "app_id int, x double, kind int")


@pytest.fixture
def planted(spark):
    """Return synthetic data where the default flag is set for two non-adjacent `kind` codes or a null `x`."""
    return spark.range(-300, 300).selectExpr(
        "id AS app_id",
        "nullif(int(pmod(id, 7)), 6) AS kind",
        "CASE pmod(id, 11) WHEN 0 THEN NULL WHEN 1 THEN double('inf') ELSE sin(id) END AS x",
        "1 AS constant",
        "int(coalesce(kind IN (1, 4), false) OR x IS NULL) AS flag",
    )


def test_split_conditions_select_leaf_and_nulls_evaluate_to_false(rows):
    expected = {n: 1 / (1 + math.exp(-leaf)) for n, leaf in enumerate(TREE.leaves)}
    assert dict(score_trees(rows, {"score": MODEL}).collect()) == pytest.approx(
        expected
    )


def test_top_reasons_match_brute_force_shapley_values(rows):
    repeated_feature_splits = [
        Split("x", "gt", 1.0),
        Split("app_id", "gt", 0.5),
        Split("x", "gt", -0.5),
        Split("kind", "eq", 3.0),
    ]
    trees = [
        TREE,
        Tree(repeated_feature_splits, np.random.default_rng(0).normal(size=16)),
        Tree([], np.array([0.5])),
    ]
    model = MODEL._replace(inputs=["x", "unused", "kind", "app_id"], trees=trees)
    rows = rows.withColumn("unused", lit(1.0))
    samples = [row.asDict() for row in rows.collect()]

    def predict_margin(values):
        def evaluate_split(feature, op, threshold):
            value = values[feature]
            return value is not None and (
                value > threshold if op == "gt" else value == threshold
            )

        return sum(
            leaves[sum(evaluate_split(*split) << n for n, split in enumerate(splits))]
            for splits, leaves in trees
        )

    def compute_coalition_value(sample, coalition):
        return np.mean(
            [
                predict_margin(background | {name: sample[name] for name in coalition})
                for background in samples
            ]
        )

    actual = (
        compute_top_reasons(rows, {"model": model}).orderBy(KEY, "reason_no").collect()
    )
    assert len({(row.app_id, row.feature) for row in actual}) == 16
    assert actual == sorted(
        actual, key=lambda row: (row.app_id, -row.contribution, row.feature)
    )
    for row in actual:
        sample, coalitions = samples[row.app_id], [
            order[: order.index(row.feature)] for order in permutations(model.inputs)
        ]
        shapley = np.mean(
            [
                compute_coalition_value(sample, [*coalition, row.feature])
                - compute_coalition_value(sample, coalition)
                for coalition in coalitions
            ]
        )
        assert row[-3:] == pytest.approx(
            (shapley, predict_margin(sample), compute_coalition_value(sample, [])),
            abs=1e-12,
        )


def test_feature_without_splits_has_zero_importance(rows):
    actual = {
        row.feature: row[2:]
        for row in compute_feature_importance(rows, {"model": MODEL}).collect()
    }
    assert actual["app_id"] == (0, 0)
    assert actual["x"][1] == pytest.approx(0.5 - 1 / (1 + math.e))


@pytest.mark.parametrize(
    ("model", "complaint"),
    [
        (MODEL._replace(inputs=["x", "kind", "age"]), "not available: age"),
        (MODEL._replace(inputs=["kind"]), "does not list: x"),
        (MODEL._replace(trees=[TREE._replace(leaves=np.zeros(3))]), "malformed"),
    ],
)
def test_invalid_model_raises_before_scoring(rows, model, complaint):
    with pytest.raises(ReleaseError, match=complaint):
        score_trees(rows, {"score": model})
