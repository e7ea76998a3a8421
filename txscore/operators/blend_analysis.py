"""Blend analysis: model ablation, forward selection and approval cutoff curves."""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from txscore.functions.numeric import row_mean
from txscore.layout import KEY, NETWORK_SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.operators.labels import count_classes
from txscore.operators.metrics import count_classes_by_score, roc_auc_by_column
from txscore.operators.ordering import with_running_totals
from txscore.operators.ranking import rank_columns
from txscore.runtime import materialize
from txscore.sources.tables import create_constant_table

BLENDS_PER_PASS = 16

# Maps each blend name to its member models.
BlendVariants = Mapping[str, Collection[str]]


def run_ablation(
    scores_df: DataFrame,
    labels_df: DataFrame,
    trees: Sequence[str] = TREE_SCORE_COLUMNS,
    networks: Sequence[str] = NETWORK_SCORE_COLUMNS,
) -> DataFrame:
    """Compute the blend's ROC AUC on `labels_df` with each model `left_out` in turn; 'none' is the full blend.

    Ranks are computed over all of `scores_df`, as in production, before filtering to the labelled rows.
    """
    models = [*trees, *networks]
    variants = {
        left_out: [model for model in models if model != left_out]
        for left_out in ["none", *models]
    }
    blends_df = _compute_blends(
        _with_component_ranks(scores_df, variants, trees), variants, trees, [KEY]
    )
    return roc_auc_by_column(
        blends_df.join(labels_df.select(KEY, "flag"), KEY), list(variants), "left_out"
    )


def run_forward_selection(
    examples_df: DataFrame,
    trees: Sequence[str] = TREE_SCORE_COLUMNS,
    networks: Sequence[str] = NETWORK_SCORE_COLUMNS,
) -> DataFrame:
    """Run greedy forward selection on labelled scores: each `step` adds the model that gives the highest `roc_auc`.

    One pass evaluates all candidates for a step, or for several steps once few remain, and ranks are reused
    across passes. Ties are broken by model name. The result is empty unless both classes are present.
    """
    ranked_df = materialize(examples_df)
    remaining = sorted([*trees, *networks]) if all(count_classes(ranked_df)) else []
    selected, aucs, steps = frozenset(), {}, []
    while remaining:
        if selected | {remaining[0]} not in aucs:
            variants = {
                f"blend_{n}": selected.union(addition)
                for n, addition in enumerate(_get_candidate_additions(remaining))
            }
            ranked_df = _with_component_ranks(ranked_df, variants, trees)
            auc_df = roc_auc_by_column(
                _compute_blends(ranked_df, variants, trees, ["flag"]), list(variants)
            )
            aucs = {variants[row.model_name]: row.roc_auc for row in auc_df.collect()}
        candidate_aucs = {model: aucs[selected | {model}] for model in remaining}
        best_model = max(candidate_aucs, key=candidate_aucs.get)
        remaining.remove(best_model)
        selected |= {best_model}
        steps.append((len(selected), best_model, candidate_aucs[best_model]))
    return create_constant_table(
        examples_df.sparkSession, steps, "step int, model_name string, roc_auc double"
    )


def compute_cutoff_curve(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Return the `cutoff` score and the default rate at or below it for each approval `target_percent` from 1 to 100.

    Tied scores are approved together, so `approved` can exceed the target.
    """
    counts_df = materialize(
        count_classes_by_score(scored_df, [], score_col)
    ).withColumn("members", expr("repaid + defaults"))
    cumulative_df = with_running_totals(
        counts_df, [], score_col, ["members", "defaults"]
    ).withColumns(
        {
            "_first": expr("100 * (members_through - members) DIV members_total + 1"),
            "_last": expr("100 * members_through DIV members_total"),
        }
    )
    return cumulative_df.filter("_first <= _last").select(
        expr("explode(sequence(int(_first), int(_last))) AS target_percent"),
        col(score_col).alias("cutoff"),
        expr("members_through AS approved"),
        expr("defaults_through AS defaults"),
        expr("defaults_through / members_through AS default_rate"),
    )


def _get_candidate_additions(remaining: Sequence[str]) -> list[tuple[str, ...]]:
    """Return all single models, then all pairs and larger combinations while the total fits in `BLENDS_PER_PASS`."""
    additions = []
    for size in range(1, len(remaining) + 1):
        if (
            additions
            and len(additions) + math.comb(len(remaining), size) > BLENDS_PER_PASS
        ):
            break
        additions += combinations(remaining, size)
    return additions


def _get_blend_components(
    members: Collection[str], trees: Sequence[str]
) -> dict[str, list[str]]:
    """Map each blend component's column name to its models: one component for all trees and one per network."""
    groups = [
        [tree for tree in trees if tree in members],
        *([net] for net in sorted(set(members) - set(trees))),
    ]
    return {"mean_of_" + "_".join(group): group for group in groups if group}


def _with_component_ranks(
    scores_df: DataFrame, variants: BlendVariants, trees: Sequence[str]
) -> DataFrame:
    """Add any component rank columns that the variants require and `scores_df` is missing."""
    components = {
        name: group
        for members in variants.values()
        for name, group in _get_blend_components(members, trees).items()
    }
    mean_exprs = {
        name: row_mean(group)
        for name, group in components.items()
        if f"{name}_rank" not in scores_df.columns
    }
    if not mean_exprs:
        return scores_df
    return materialize(
        rank_columns(scores_df.withColumns(mean_exprs), KEY, list(mean_exprs)).drop(
            *mean_exprs
        )
    )


def _compute_blends(
    ranked_df: DataFrame,
    variants: BlendVariants,
    trees: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    rank_cols = {
        name: [
            f"{component}_rank" for component in _get_blend_components(members, trees)
        ]
        for name, members in variants.items()
    }
    return ranked_df.select(
        *keep, *(row_mean(columns).alias(name) for name, columns in rank_cols.items())
    )
