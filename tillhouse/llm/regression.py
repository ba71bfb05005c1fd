"""Ordinal regression with a cumulative logit link: P(grade > k) = sigmoid(score - threshold[k])."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, slice_by_weight

_BLOCK_FEATURES = 200_000
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -scores))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS, starting from ``params``. The objective returns the loss and gradient."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ step / curvature)
            step -= alphas[-1] * grad_delta
        step *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / max(1, np.linalg.norm(gradient))
        )
        for param_delta, grad_delta, curvature in history:
            step += (alphas.pop() - grad_delta @ step / curvature) * param_delta

        next_loss, next_gradient = objective(params + step)
        while not next_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            next_loss, next_gradient = objective(params + step)
        if (curvature := step @ (next_gradient - gradient)) > 0:
            history.append((step, next_gradient - gradient, curvature))
        has_converged = loss - next_loss <= _TOLERANCE * loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if has_converged:
            break
    return params


def fit_cumulative_link(
    features: RaggedArray, feature_values: np.ndarray, ranks: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with a ``ridge`` (L2) penalty on the weights.

    List ``i`` of ``features`` holds the feature indices of example ``i``, and ``feature_values`` is aligned with
    ``features.values``. ``ranks`` are zero-based grade indices, and every rank must occur. The thresholds are
    parameterized as the first threshold and the logs of the gaps between them, which keeps them ordered.
    """
    n_features = int(features.values.max(initial=-1)) + 1
    n_thresholds = int(ranks.max(initial=0))
    # Process the examples in blocks to avoid copying the full dataset at once.
    blocks = []
    for rows in slice_by_weight(features.lengths, _BLOCK_FEATURES):
        span = slice(features.offsets[rows.start], features.offsets[rows.stop])
        blocks.append(
            (
                rows,
                RaggedArray(
                    features.values[span], lengths_to_offsets(features.lengths[rows])
                ),
                feature_values[span],
            )
        )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            np.append(
                params[n_features : n_features + 1], np.exp(params[n_features + 1 :])
            )
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.concatenate(
            [block.sums(weights[block.values] * values) for _, block, values in blocks]
        )
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper_margin = bounds[ranks + 1] - scores
        lower_margin = scores - bounds[ranks]
        gap_factor = -np.expm1(-(upper_margin + lower_margin))
        loss = (
            np.logaddexp(0, -upper_margin)
            + np.logaddexp(0, -lower_margin)
            - np.log(gap_factor)
        )
        grad_upper = sigmoid(upper_margin) - 1 / gap_factor
        grad_lower = sigmoid(lower_margin) - 1 / gap_factor

        grad_scores = grad_lower - grad_upper
        grad_weights = ridge * weights
        for rows, block, values in blocks:
            grad_weights += np.bincount(
                block.values,
                np.repeat(grad_scores[rows], block.lengths) * values,
                n_features,
            )
        grad_thresholds = (
            np.bincount(ranks, grad_upper, n_thresholds + 1)[:-1]
            - np.bincount(ranks, grad_lower, n_thresholds + 1)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_gaps[1:] *= np.diff(thresholds)
        return loss.sum() + ridge / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_gaps]
        )

    initial_params = np.zeros(n_features + n_thresholds)
    return unpack_params(
        minimize(objective, initial_params) if n_thresholds else initial_params
    )
