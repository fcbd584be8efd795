"""Weak supervision: estimate labeler accuracies by expectation-maximisation, then fit a classifier.

The label model follows data programming (Ratner et al., 2016): classes are balanced, labeler errors
are independent, and abstentions are uninformative. Both fits need only the count of each distinct
evidence bitmask, and there are at most a few thousand of those regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from takerate.llm.pii.labelers import PRIOR_ACCURACY, SURFACE_FEATURES

N_VOTE_BITS = 2 * len(PRIOR_ACCURACY)
N_BITS = N_VOTE_BITS + len(SURFACE_FEATURES)
# Strength of the accuracy prior, as a pseudo-count of votes.
PRIOR_VOTES = 20
# Clip accuracies so that no labeler is treated as worse than chance or as perfect.
ACCURACY_RANGE = (0.5, 0.99)
L2_PENALTY = 1.0
N_ITERATIONS = 200


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the classifier's weight for each evidence bit."""

    reliabilities: Mapping[str, float]
    weights: tuple[float, ...]
    bias: float


def fit_span_model(counts: Mapping[int, int]) -> SpanModel:
    """Fit the model for one PII kind from its candidate counts per evidence bitmask."""
    bitmasks = np.array(sorted(counts), np.int64)
    n_spans = np.array([counts[bitmask] for bitmask in bitmasks], float)
    bits = bitmasks[:, None] >> np.arange(N_BITS) & 1
    votes = bits[:, 0:N_VOTE_BITS:2] - bits[:, 1:N_VOTE_BITS:2]

    accuracies = estimate_accuracies(
        votes, n_spans, np.array(list(PRIOR_ACCURACY.values()))
    )
    log_odds = _logit(accuracies)
    posterior = _sigmoid(votes @ log_odds)
    initial_weights = np.zeros(N_BITS + 1)
    initial_weights[0:N_VOTE_BITS:2], initial_weights[1:N_VOTE_BITS:2] = (
        log_odds,
        -log_odds,
    )
    # Down-weight uncertain labels, and log-scale counts so a heavily duplicated text can't dominate.
    sample_weights = np.log1p(n_spans) * np.abs(2 * posterior - 1)
    features = np.column_stack([bits, np.ones(len(bits))])
    *weights, bias = _fit_logistic_regression(
        features, posterior > 0.5, sample_weights, initial_weights
    ).tolist()
    return SpanModel(
        dict(zip(PRIOR_ACCURACY, accuracies.tolist())), tuple(weights), bias
    )


def estimate_accuracies(
    votes: np.ndarray, n_spans: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy from rows of votes (1, -1 or 0) and their counts."""
    accuracies = prior
    n_votes = n_spans @ (votes != 0) + PRIOR_VOTES
    for _ in range(N_ITERATIONS):
        posterior = _sigmoid(votes @ _logit(accuracies))[:, None]
        n_correct = n_spans @ (posterior * (votes > 0) + (1 - posterior) * (votes < 0))
        accuracies = ((n_correct + PRIOR_VOTES * prior) / n_votes).clip(*ACCURACY_RANGE)
    return accuracies


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit weights with an L2 penalty on their distance from ``initial_weights``.

    Newton steps use a fixed upper bound on the Hessian, so they cannot overshoot.
    """
    hessian_bound = features.T * sample_weights @ features / 4 + L2_PENALTY * np.eye(
        len(initial_weights)
    )
    inverse_hessian = np.linalg.inv(hessian_bound)
    weights = initial_weights
    for _ in range(N_ITERATIONS):
        residuals = sample_weights * (labels - _sigmoid(features @ weights))
        weights = weights + inverse_hessian @ (
            residuals @ features - L2_PENALTY * (weights - initial_weights)
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
