"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from functools import cache

import numpy as np
import pandas as pd

from tests.compare import run_sql
from txscore.layout import FEATURES, NETWORK_SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.plans.shared_sql import MAX_SCORES_CTE, BLENDED_CTE, SEQUENCES_CTE


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels, float)
    scores = np.asarray(scores, float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return (
        float(np.mean((positives > negatives) + (positives == negatives) / 2))
        if positives.size and negatives.size
        else None
    )


def mean_log_loss(labels, logits) -> float:
    return float(np.mean(np.logaddexp(0, logits) - logits * labels))


def blend_of(
    scores: pd.DataFrame, models=TREE_SCORE_COLUMNS + NETWORK_SCORE_COLUMNS
) -> pd.Series:
    """Compute the rank-averaged blend of the given models, for rows with no missing scores."""
    tree_scores = [scores[model] for model in TREE_SCORE_COLUMNS if model in models]
    components = [scores[model] for model in NETWORK_SCORE_COLUMNS if model in models]
    if tree_scores:
        components.append(sum(tree_scores) / len(tree_scores))
    return sum(component.rank() for component in components) / len(components)


def load_logged_scores(folder: str) -> pd.DataFrame:
    """Load the scores and exact blend of the covered applications, left-joined to the `applications` table."""
    return run_sql(
        folder,
        f"WITH {MAX_SCORES_CTE}, {BLENDED_CTE} FROM blended LEFT JOIN applications USING (app_id)",
    ).to_pandas()


def applications(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/applications.parquet").set_index("app_id")


@cache
def sequences(folder: str) -> dict[int, np.ndarray]:
    """Return all padded sequences, keyed by `app_id`."""
    rows = run_sql(folder, f"WITH {SEQUENCES_CTE} FROM padded").to_pylist()
    return {row["app_id"]: np.array(row["sequences"]) for row in rows}


@cache
def network(folder: str, name: str) -> dict[str, np.ndarray]:
    rows = pd.read_parquet(f"{folder}/network_weights.parquet").query(
        "model_name == @name"
    )
    return {
        row["tensor_name"]: row["weights"].astype(float).reshape(row["shape"])
        for _, row in rows.iterrows()
    }


def compute_pooled_vector(
    tensors: dict, codes: np.ndarray, features=FEATURES
) -> np.ndarray:
    """Run one sequence through the bidirectional GRU step by step in double precision, then max- and mean-pool."""
    embeddings = np.hstack(
        [
            tensors[f"embedding.{name}"][feature_codes]
            for name, feature_codes in zip(features, codes)
        ]
    )
    states = {}
    for direction, inputs in (("forward", embeddings), ("backward", embeddings[::-1])):
        state, states[direction] = (
            np.zeros(tensors[f"{direction}.w_state"].shape[1]),
            [],
        )
        for step_input in inputs:
            input_proj = (
                tensors[f"{direction}.w_input"] @ step_input
                + tensors[f"{direction}.b_input"]
            ).reshape(3, -1)
            state_proj = (
                tensors[f"{direction}.w_state"] @ state
                + tensors[f"{direction}.b_state"]
            ).reshape(3, -1)
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
            state = (1 - update) * np.tanh(
                input_proj[2] + reset * state_proj[2]
            ) + update * state
            states[direction].append(state)
    return np.concatenate(
        [
            pool(outputs, axis=0)
            for pool in (np.max, np.mean)
            for outputs in states.values()
        ]
    )


def compute_head_logit(tensors: dict, pooled: np.ndarray, product) -> float:
    product_embeddings = tensors["embedding.product"]
    head_input = np.concatenate(
        [
            pooled,
            product_embeddings[
                int(product) if product in range(len(product_embeddings)) else 0
            ],
        ]
    )
    hidden = np.maximum(tensors["hidden.w"] @ head_input + tensors["hidden.b"], 0)
    return (tensors["output.w"] @ hidden + tensors["output.b"]).item()


@cache
def vectors(folder: str, name: str) -> dict[int, np.ndarray]:
    return {
        app_id: compute_pooled_vector(network(folder, name), codes)
        for app_id, codes in sequences(folder).items()
    }


def compute_logits(folder: str, name: str) -> dict[int, float]:
    """Compute a stored network's logit for every application in the `applications` table that has transactions."""
    products = applications(folder)["product"]
    pooled = {
        app_id: vector
        for app_id, vector in vectors(folder, name).items()
        if app_id in products
    }
    return {
        app_id: compute_head_logit(network(folder, name), vector, products[app_id])
        for app_id, vector in pooled.items()
    }
