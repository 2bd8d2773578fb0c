"""Logistic regression on a sample of sparse rows that fits in memory."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from meterhouse.llm import arrays
from meterhouse.llm.calibration import sigmoid

_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like matrix: ``features`` (column indices) and ``values`` in row-major order, with per-row ``lengths``."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's inner product with the weights."""
        return arrays.segment_sums(
            weights[self.features] * self.values,
            arrays.lengths_to_offsets(self.lengths),
            np.float64,
        )


def inner_products(chunks: Sequence[SparseRows], weights: np.ndarray) -> np.ndarray:
    """Return the inner product of the weights with each row of each chunk."""
    return np.concatenate([chunk.times(weights) for chunk in chunks])


def fit_logistic(
    chunks: Sequence[SparseRows],
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
    l2_penalty: float,
    max_iter: int = 40,
) -> tuple[np.ndarray, float]:
    """Minimise the weighted logistic loss plus L2 penalty with L-BFGS, and return the weights and intercept.

    Chunks are processed one at a time, so the working memory is that of a single chunk.
    """
    chunk_ends = np.cumsum([len(chunk.lengths) for chunk in chunks])

    def compute_loss(params: np.ndarray, margins: np.ndarray) -> float:
        return (
            sample_weights @ (np.logaddexp(0, margins) - is_positive * margins)
            + l2_penalty / 2 * params @ params
        )

    def compute_gradient(params: np.ndarray, margins: np.ndarray) -> np.ndarray:
        errors = sample_weights * (sigmoid(margins) - is_positive)
        gradient = l2_penalty * params
        for chunk, chunk_errors in zip(chunks, np.split(errors, chunk_ends)):
            np.add.at(
                gradient,
                chunk.features,
                np.repeat(chunk_errors, chunk.lengths) * chunk.values,
            )
        gradient[-1] += errors.sum()
        return gradient

    params, margins, history = (
        np.zeros(n_features + 1),
        np.zeros(len(is_positive)),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    gradient = compute_gradient(params, margins)
    for _ in range(max_iter):
        step = _lbfgs_direction(gradient, history)
        margin_delta = inner_products(chunks, step[:-1]) + step[-1]
        while (
            compute_loss(params + step, margins + margin_delta)
            > compute_loss(params, margins) + _SUFFICIENT_DECREASE * gradient @ step
        ):
            step, margin_delta = step / 2, margin_delta / 2
        params, margins, prev_gradient = params + step, margins + margin_delta, gradient
        gradient = compute_gradient(params, margins)
        if (curvature := step @ (gradient - prev_gradient)) < 1e-12:
            break
        history.append((step, gradient - prev_gradient, curvature))
    return params[:-1], float(params[-1])


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton search direction from recent steps with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - gradient_delta @ direction / curvature) * step
    return direction
