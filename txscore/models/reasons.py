"""Exact Shapley values for tree models, using all scored rows as the background dataset (Lundberg et al., 2020).

A tree's output depends only on a row's leaf index, which has one bit per split. The background therefore reduces
to row counts per leaf, computed in one aggregation. These counts give a small table of Shapley values by feature
and leaf, so a row's contributions are the sum of one lookup per tree. No cross join is needed.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txscore.layout import KEY
from txscore.models.trees import (
    TreeModels,
    validate_and_export_trees,
    unpack_inputs,
    compute_leaf_indices,
    with_packed_inputs,
)
from txscore.sources.schemas import extend_schema

_REASONS_SCHEMA = "model_name string, reason_no int, feature string, contribution double, margin double, base_margin double"


def compute_top_reasons(df: DataFrame, models: TreeModels, top_k: int = 4) -> DataFrame:
    """Return the `top_k` features that increase the `margin` most, for each model and row of a stored table.

    Ties are broken by feature name. Features outside a coalition take their values from a background row, averaged
    over all rows. A row's contributions across all features sum to its `margin` minus `base_margin`, the mean margin.
    """
    trees_by_model = validate_and_export_trees(df, models)
    packed_df = with_packed_inputs(df, models, [KEY])
    leaf_fractions = iter(
        _compute_leaf_shares(
            packed_df, [tree for trees in trees_by_model.values() for tree in trees]
        )
    )
    explainers = {}
    for name, trees in trees_by_model.items():
        features, tables, base_margin = sorted(set(models[name].inputs)), [], 0.0
        for (splits, leaves), fractions in zip(trees, leaf_fractions):
            split_features, shap_values = _build_shapley_table(
                splits, leaves, fractions
            )
            tables.append(
                (splits, leaves, list(map(features.index, split_features)), shap_values)
            )
            base_margin += float(fractions @ leaves)
        explainers[name] = features, tables, base_margin
    broadcast_explainers = df.sparkSession.sparkContext.broadcast(explainers)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_values = unpack_inputs(batch)
            for name, (
                features,
                tables,
                base_margin,
            ) in broadcast_explainers.value.items():
                margins = np.zeros(len(batch))
                contributions = np.zeros((len(features), len(batch)))
                for splits, leaves, feature_indices, shap_table in tables:
                    leaf_indices = _get_row_leaf_indices(
                        splits, feature_values, len(batch)
                    )
                    margins += leaves[leaf_indices]
                    contributions[feature_indices] += shap_table[:, leaf_indices]
                for reason_no, top_indices in enumerate(
                    np.argsort(-contributions, axis=0, kind="stable")[:top_k], 1
                ):
                    yield pa.record_batch(
                        {
                            KEY: batch[KEY],
                            "model_name": pa.repeat(name, len(batch)),
                            "reason_no": np.full(len(batch), reason_no, np.int32),
                            "feature": pa.array(features).take(top_indices),
                            "contribution": contributions[
                                top_indices, np.arange(len(batch))
                            ],
                            "margin": margins,
                            "base_margin": np.full(len(batch), base_margin),
                        }
                    )

    reasons_df = packed_df.mapInArrow(
        explain_partition, extend_schema(df.schema, [KEY], _REASONS_SCHEMA)
    )
    return reasons_df.select("model_name", *reasons_df.drop("model_name").columns)


def _get_row_leaf_indices(
    splits: Sequence[tuple], feature_values: dict[str, np.ndarray], num_rows: int
) -> np.ndarray:
    return np.broadcast_to(compute_leaf_indices(splits, feature_values), num_rows)


def _compute_leaf_shares(packed_df: DataFrame, trees: list[tuple]) -> list[np.ndarray]:
    """Return, for each tree, the fraction of rows that fall in each leaf."""
    broadcast_trees = packed_df.sparkSession.sparkContext.broadcast(trees)
    offsets = np.cumsum([0, *(len(leaves) for _, leaves in trees)])

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.int64)
        for batch in batches:
            feature_values = unpack_inputs(batch)
            for offset, (splits, _) in zip(offsets, broadcast_trees.value):
                np.add.at(
                    counts,
                    offset + _get_row_leaf_indices(splits, feature_values, len(batch)),
                    1,
                )
        yield pa.record_batch(
            {"leaf": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    totals = (
        packed_df.mapInArrow(count_leaf_rows, "leaf long, rows long")
        .groupBy("leaf")
        .sum("rows")
        .toArrow()
    )
    counts = np.zeros(offsets[-1])
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return [
        tree_counts / max(tree_counts.sum(), 1)
        for tree_counts in np.split(counts, offsets[1:-1])
    ]


def _build_shapley_table(
    splits: Sequence[tuple], leaves: np.ndarray, fractions: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the features that a tree splits on, and their Shapley values with shape [feature, leaf]."""
    split_features = list(dict.fromkeys(feature for feature, _, _ in splits))
    masks = [
        sum(1 << level for level, split in enumerate(splits) if split[0] == feature)
        for feature in split_features
    ]
    leaf_ids = np.arange(len(leaves))
    coalitions = [
        members
        for size in range(len(masks) + 1)
        for members in combinations(masks, size)
    ]
    payoffs = {
        bits: leaves[leaf_ids[:, None] & bits | leaf_ids & ~bits] @ fractions
        for bits in map(sum, coalitions)
    }

    shap_values = np.zeros((len(masks), len(leaves)))
    for feature_shap, mask in zip(shap_values, masks):
        for coalition in (members for members in coalitions if mask not in members):
            marginal_contribution = (
                payoffs[sum(coalition) | mask] - payoffs[sum(coalition)]
            )
            feature_shap += marginal_contribution / (
                len(masks) * math.comb(len(masks) - 1, len(coalition))
            )
    return split_features, shap_values
