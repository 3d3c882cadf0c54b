"""Weak supervision: learn from the votes of noisy labelers, without ground-truth labels.

See Dawid and Skene (1979) and Ratner et al., "Data Programming" (2016). Both steps take distinct rows
and their counts, so their cost is independent of corpus size.
"""

from __future__ import annotations

import numpy as np

_PRIOR_VOTES = 20
_RELIABILITY_RANGE = 0.5, 0.995
_MAX_STEPS = 2_000
_TOLERANCE = 1e-7
_L2_PENALTY = 0.05


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Assumes balanced classes and labelers that make independent errors and are no worse than chance.
    A labeler that always abstains keeps its ``prior``.

    Args:
        votes: Matrix of 1, -1 or 0 (abstain), with one column per labeler and one row per vote pattern.
        counts: Number of occurrences of each row.
    """
    reliabilities = prior
    vote_counts = counts @ np.abs(votes)
    for _ in range(_MAX_STEPS):
        positive_probs = sigmoid(votes @ log_odds(reliabilities))
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = np.clip(
            (expected_correct + _PRIOR_VOTES * prior) / (vote_counts + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft ``targets`` by Newton's method and return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _L2_PENALTY * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
