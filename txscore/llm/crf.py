"""A binary linear-chain conditional random field (Lafferty et al., 2001) over flat token arrays.

The score of a tag sequence is the sum of `transitions[previous tag, tag]` and the feature weights of tokens tagged 1.
Sequences are concatenated and processed as a batch; `start_mask` marks the first token of each.
"""

import math

import numpy as np

from txscore.llm.batches import index_ranges

# Scores are clipped to this magnitude so that products of their exponentials stay finite.
MAX_SCORE = 30.0
STEPS_PER_EPOCH = 400
MIN_SEQUENCES_PER_CLASS = 64
LEARNING_RATE = 0.3
# Initial value of the Adagrad accumulators, so that small gradients produce only small updates.
DAMPING = 0.05


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Compute the exact marginal probability of tag 1 for each token from the tokens' summed feature weights."""
    _, forward, backward = _forward_backward(scores, transitions, start_mask)
    odds = forward * backward
    return odds / (1 + odds)


def compute_gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    start_mask: np.ndarray,
    tags: np.ndarray,
) -> tuple:
    """Compute the gradients of the negative log-likelihood of `tags` with respect to the scores and transitions."""
    emissions, forward, backward = _forward_backward(scores, transitions, start_mask)
    non_starts = np.flatnonzero(~start_mask)
    ones = np.ones(len(non_starts))
    alpha = np.stack([ones, forward[non_starts - 1]])
    beta = np.stack([ones, (emissions * backward)[non_starts]])
    pair_potentials = alpha[:, None] * np.exp(transitions)[:, :, None] * beta[None]
    expected_counts = (pair_potentials / pair_potentials.sum(axis=(0, 1))).sum(axis=2)
    observed_counts = np.bincount(
        2 * tags[non_starts - 1] + tags[non_starts], minlength=4
    ).reshape(2, 2)
    odds = forward * backward
    return odds / (1 + odds) - tags, expected_counts - observed_counts


def fit(
    features: np.ndarray,
    word_ids: np.ndarray,
    tags: np.ndarray,
    start_mask: np.ndarray,
    num_features: int,
    epochs: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the feature weights and transitions by maximum likelihood, using Adagrad.

    A token's features are `features[:, word_id]`. Feature 0 is the bias, initialized to the log odds of tag 1 so that
    a token with unseen features defaults to the base rate. Every sequence is visited at least `epochs` times.
    """
    weights = np.zeros(num_features)
    transitions = np.zeros((2, 2))
    weights[0] = np.log((tags.sum() + 1) / (len(tags) + 2))
    if not len(tags):
        return weights, transitions
    starts = np.flatnonzero(start_mask)
    lengths = np.diff(starts, append=len(tags))
    weight_accum = np.full(num_features, DAMPING)
    transition_accum = np.full((2, 2), DAMPING)

    for batch in build_batch_schedule(np.logical_or.reduceat(tags, starts), epochs):
        token_idx = index_ranges(starts[batch], lengths[batch])
        batch_features = features[:, word_ids[token_idx]]
        score_grad, transition_grad = compute_gradients(
            weights[batch_features].sum(axis=0),
            transitions,
            start_mask[token_idx],
            tags[token_idx],
        )
        feature_ids, inverse = np.unique(batch_features.ravel(), return_inverse=True)
        weight_grad = np.bincount(inverse, np.tile(score_grad, len(batch_features)))
        weight_accum[feature_ids] += weight_grad**2
        transition_accum += transition_grad**2
        weights[feature_ids] -= (
            LEARNING_RATE * weight_grad / np.sqrt(weight_accum[feature_ids])
        )
        transitions -= LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
    return weights, transitions


def build_batch_schedule(is_positive: np.ndarray, epochs: int) -> np.ndarray:
    """Return the sequence indices of each mini-batch, with shape [step, sequence].

    An epoch has `STEPS_PER_EPOCH` steps, so the batch size grows with the sample. Positive sequences (those with a
    token tagged 1) may be very rare, so each batch has at least `MIN_SEQUENCES_PER_CLASS` from each non-empty class.
    """
    rng, class_batches = np.random.default_rng(0), []
    for class_idx in filter(
        len, (np.flatnonzero(is_positive), np.flatnonzero(~is_positive))
    ):
        batch_size = max(
            math.ceil(len(class_idx) / STEPS_PER_EPOCH), MIN_SEQUENCES_PER_CLASS
        )
        permutations = [
            rng.permutation(class_idx)
            for _ in range(
                math.ceil(epochs * STEPS_PER_EPOCH * batch_size / len(class_idx))
            )
        ]
        class_batches.append(
            np.concatenate(permutations)[
                : epochs * STEPS_PER_EPOCH * batch_size
            ].reshape(-1, batch_size)
        )
    return np.hstack(class_batches)


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's emission potential, forward message and backward message, as odds of tag 1 to tag 0."""
    emissions = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE), dtype=np.float64)
    potentials = np.exp(transitions)
    forward = _propagate_messages(emissions, potentials, start_mask)
    backward = (
        _propagate_messages(
            emissions[::-1], potentials.T, np.roll(start_mask, -1)[::-1]
        )[::-1]
        / emissions
    )
    return emissions, forward, backward


def _propagate_messages(
    emissions: np.ndarray, potentials: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Return the odds after each token, which maps incoming odds x to (a x + b) / (c x + 1). Start tokens ignore x."""
    potentials = potentials / potentials[0, 0]
    a = emissions * potentials[1, 1]
    b = emissions * potentials[0, 1]
    c = np.full(len(emissions), potentials[1, 0])
    starts = np.flatnonzero(start_mask)
    a[starts], b[starts], c[starts] = 0, emissions[starts], 0
    return _scan(a, b, c)


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Run a prefix scan over the maps from odds 0. Each recursion composes adjacent pairs, halving the chain."""
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    odds = np.empty(len(a))
    odds[odd] = _scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_odds = odds[1:-1:2]
    odds[0], odds[2::2] = b[0], (a[2::2] * prev_odds + b[2::2]) / (
        c[2::2] * prev_odds + 1
    )
    return odds
