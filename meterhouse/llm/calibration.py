"""Platt scaling for converting classifier margins to probabilities (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from margins to probabilities. The default treats margins as calibrated log odds."""

    slope: float = 1.0
    shift: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.shift)

    @classmethod
    def fit(cls, margins: np.ndarray, is_positive: np.ndarray) -> "Calibration":
        """Fit the calibration on held-out samples. Return the default if either class is missing.

        The targets are smoothed away from 0 and 1, so the parameters stay finite for separable classes.
        """
        n_positive = np.count_nonzero(is_positive)
        n_negative = np.count_nonzero(~is_positive)
        if not n_positive or not n_negative:
            return cls()
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        params = np.zeros(2)

        def loss(candidate: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
            )

        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ params)
            hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None])
            step = np.linalg.lstsq(hessian, inputs.T @ (targets - probs), rcond=None)[0]
            while loss(params + step) > loss(params):
                step /= 2
            params += step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*params.tolist())
