"""Batch inference with stored gradient-boosted tree models.

Trees are evaluated with vectorized operations on Arrow columns. In SQL, a model becomes one expression with thousands
of split conditions, which the JVM does not compile; that is over ten times slower and gets worse as models grow.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txscore.functions.sql import quoted
from txscore.layout import KEY
from txscore.models.gru import sigmoid
from txscore.sources.release import ReleaseError, Tree, TreeModel
from txscore.sources.schemas import extend_schema
from txscore.sources.tables import create_constant_table

SPLIT_OPERATORS = {"gt": np.greater, "eq": np.equal}

TreeModels = Mapping[str, TreeModel]


def get_input_names(models: Iterable[TreeModel]) -> list[str]:
    """Return the distinct input feature names of all models, in first-seen order."""
    return list(dict.fromkeys(name for model in models for name in model.inputs))


def score_trees(
    df: DataFrame, models: TreeModels, keep: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the `keep` columns of `df` and one probability-of-default column per model."""
    broadcast_trees = df.sparkSession.sparkContext.broadcast(
        validate_and_export_trees(df, models)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = unpack_inputs(batch)
            scores = {
                name: sigmoid(compute_tree_logits(trees, features, len(batch)))
                for name, trees in broadcast_trees.value.items()
            }
            yield pa.record_batch({name: batch[name] for name in keep} | scores)

    score_fields = ", ".join(f"{quoted(name)} double" for name in models)
    return with_packed_inputs(df, models, keep).mapInArrow(
        score_batches, extend_schema(df.schema, keep, score_fields)
    )


def compute_feature_importance(df: DataFrame, models: TreeModels) -> DataFrame:
    """Compute ablation feature importance per model and feature.

    `mean_change` and `max_change` summarize the absolute change in probability when only that feature is set to null.
    """
    broadcast_trees = df.sparkSession.sparkContext.broadcast(
        validate_and_export_trees(df, models)
    )

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, stats = unpack_inputs(batch), []
            for name, trees in broadcast_trees.value.items():
                logit = compute_tree_logits(trees, features, len(batch))
                for feature, delta in _compute_ablation_deltas(trees, features).items():
                    abs_change = np.abs(sigmoid(logit + delta) - sigmoid(logit))
                    stats.append(
                        (name, feature, len(batch), abs_change.sum(), abs_change.max())
                    )
            yield pa.record_batch(
                list(map(list, zip(*stats))),
                ["model_name", "feature", "n", "total", "largest"],
            )

    schema = "model_name string, feature string, n bigint, total double, largest double"
    importance_df = (
        with_packed_inputs(df, models, [])
        .mapInArrow(compute_batch_stats, schema)
        .groupBy("model_name", "feature")
        .agg(
            expr("sum(total) / sum(n) AS mean_change"),
            F.max("largest").alias("max_change"),
        )
    )
    model_features = [
        (name, feature)
        for name, model in models.items()
        for feature in dict.fromkeys(model.inputs)
    ]
    model_features_df = create_constant_table(
        df.sparkSession, model_features, "model_name string, feature string"
    )
    return model_features_df.join(importance_df, ["model_name", "feature"], "left")


def validate_and_export_trees(
    df: DataFrame, models: TreeModels
) -> dict[str, list[tuple]]:
    """Validate each model's inputs and tree structure, then return the trees as plain tuples for the executors."""
    for name, model in models.items():
        if missing := sorted(set(model.inputs) - set(df.columns)):
            raise ReleaseError(
                f"{name} lists inputs that are not available: {', '.join(missing)}"
            )
        split_features = {
            split.feature for tree in model.trees for split in tree.splits
        }
        if undeclared := sorted(
            split_features.union(model.categorical) - set(model.inputs)
        ):
            raise ReleaseError(
                f"{name} uses inputs that it does not list: {', '.join(undeclared)}"
            )
        for splits, leaves in model.trees:
            if len(leaves) != 2 ** len(splits) or any(
                split.op not in SPLIT_OPERATORS for split in splits
            ):
                raise ReleaseError(f"{name} has a malformed tree")
    return {
        name: [(list(map(tuple, splits)), leaves) for splits, leaves in model.trees]
        for name, model in models.items()
    }


def with_packed_inputs(
    df: DataFrame, models: TreeModels, keep: Sequence[str]
) -> DataFrame:
    """Select the `keep` columns and pack the model inputs into an `_inputs` struct for `unpack_inputs`."""
    cast_exprs = ", ".join(
        f"double({name}) AS {name}"
        for name in map(quoted, get_input_names(models.values()))
    )
    return df.selectExpr(*map(quoted, keep), f"struct({cast_exprs}) AS _inputs")


def unpack_inputs(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the inputs as NumPy arrays by name. Nulls become NaN, so they fail every split condition as required."""
    inputs = batch["_inputs"]
    return {
        name: inputs.field(name).to_numpy(zero_copy_only=False)
        for name in inputs.type.names
    }


def compute_leaf_indices(
    splits: Sequence[tuple], features: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index in a tree, where each split contributes one bit."""
    return sum(
        SPLIT_OPERATORS[op](features[feature], threshold) << level
        for level, (feature, op, threshold) in enumerate(splits)
    )


def compute_tree_logits(
    trees: Sequence[Tree], features: Mapping[str, np.ndarray], num_rows: int
) -> np.ndarray:
    """Return each row's logit as the sum of its leaf values across all trees."""
    return sum(
        (leaves[compute_leaf_indices(splits, features)] for splits, leaves in trees),
        np.zeros(num_rows),
    )


def _compute_ablation_deltas(
    trees: Sequence[Tree], features: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return the change in logit when each feature is set to null.

    Only trees that split on the feature are affected: its bits are cleared from the leaf index.
    """
    deltas = dict.fromkeys(features, 0.0)
    for splits, leaves in trees:
        leaf_indices = compute_leaf_indices(splits, features)
        split_features = [feature for feature, _, _ in splits]
        for feature in set(split_features):
            mask = sum(
                1 << level
                for level, name in enumerate(split_features)
                if name == feature
            )
            deltas[feature] += leaves[leaf_indices & ~mask] - leaves[leaf_indices]
    return deltas
