"""Fit interpolation weights by expectation-maximisation on a histogram of held-out events.

An event is a token's bucket and its probability estimates, quantised to a logarithmic grid. The
histogram counts every held-out token, but the grid bounds its size regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MAX_ORDER = 4
# Context counts are binned into classes by their base-2 logarithm.
CLASSES_PER_ORDER = 64
STEPS_PER_OCTAVE = 2
GRID_STEPS = 128
ZERO_STEP = GRID_STEPS - 1
MAX_ITERATIONS = 200
TOLERANCE = 1e-5


def assign_buckets(context_counts: Sequence[np.ndarray]) -> np.ndarray:
    """Bucket each token by its highest order with an observed context and that context's count class."""
    buckets = np.zeros(len(context_counts[0]), np.int64)
    for order, counts in enumerate(context_counts, 1):
        _, count_class = np.frexp(counts)
        buckets = np.where(counts > 0, order * CLASSES_PER_ORDER + count_class, buckets)
    return buckets


def encode_event_keys(
    buckets: np.ndarray, estimates: Sequence[np.ndarray]
) -> np.ndarray:
    """Encode each token's bucket and quantised estimates as a single integer key."""
    keys = buckets
    for estimate in estimates:
        neg_log_probs = -np.log2(np.where(estimate > 0, estimate, 1))
        steps = np.where(
            estimate > 0, np.rint(neg_log_probs * STEPS_PER_OCTAVE), ZERO_STEP
        )
        keys = keys * GRID_STEPS + steps.astype(np.int64)
    return keys


def fit_weights(
    keys: np.ndarray, n_events: np.ndarray, order: int, uniform: float
) -> np.ndarray:
    """Fit per-bucket weights for the ``uniform`` probability, followed by each order's estimate.

    Orders with an unseen context get zero weight, so each mixture is a valid distribution. The
    other components get a pseudocount of one, which keeps their weights positive. A bucket with
    no events takes the weights of the nearest observed bucket of the same order.
    """
    buckets, columns = keys, []
    for _ in range(order):
        buckets, steps = np.divmod(buckets, GRID_STEPS)
        columns.insert(
            0, np.where(steps == ZERO_STEP, 0, 2.0 ** (-steps / STEPS_PER_OCTAVE))
        )
    estimates = np.column_stack([np.full(len(keys), uniform), *columns])

    bucket_orders = np.arange((order + 1) * CLASSES_PER_ORDER) // CLASSES_PER_ORDER
    pseudocounts = (np.arange(order + 1) <= bucket_orders[:, None]).astype(float)
    weights = _normalize_rows(pseudocounts)
    for _ in range(MAX_ITERATIONS):
        weighted_posteriors = (
            _normalize_rows(weights[buckets] * estimates) * n_events[:, None]
        )
        expected_counts = np.column_stack(
            [
                np.bincount(buckets, component, len(weights))
                for component in weighted_posteriors.T
            ]
        )
        prev_weights, weights = weights, _normalize_rows(expected_counts + pseudocounts)
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break

    observed_buckets = np.flatnonzero(np.bincount(buckets))
    for bucket, bucket_order in enumerate(bucket_orders):
        candidates = observed_buckets[bucket_orders[observed_buckets] == bucket_order]
        if len(candidates):
            weights[bucket] = weights[candidates[np.abs(candidates - bucket).argmin()]]
    return weights


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
