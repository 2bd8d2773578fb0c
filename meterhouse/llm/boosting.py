"""Gradient-boosted trees for small training sets, stored as plain arrays that any task can evaluate.

The trees are oblivious: all nodes at a level share the same split, so a row's leaf index is the
binary number formed by its comparison results.
"""

from dataclasses import dataclass

import numpy as np

from meterhouse.llm.calibration import sigmoid

_MAX_CUTS = 31


@dataclass(frozen=True)
class BoostedTrees:
    """An oblivious tree ensemble. Level ``d`` of tree ``t`` tests if column ``features[t, d]`` exceeds ``cuts[t, d]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        margins = np.zeros(len(samples))
        bit_weights = 1 << np.arange(self.features.shape[1])
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            margins += leaves[(samples[:, features] > cuts) @ bit_weights]
        return margins

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        is_positive: np.ndarray,
        n_trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.5,
    ) -> "BoostedTrees":
        """Minimise the logistic loss using Newton steps and histogram-based split finding."""
        candidate_cuts = [_cut_points(column) for column in samples.T]
        bins = np.array(
            [
                np.searchsorted(cuts, column)
                for cuts, column in zip(candidate_cuts, samples.T)
            ]
        )
        model = cls(
            np.zeros((n_trees, depth), int),
            np.zeros((n_trees, depth)),
            np.zeros((n_trees, 1 << depth)),
        )
        margins = np.zeros(len(samples))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians, leaf_ids = (
                is_positive - probs,
                probs * (1 - probs),
                np.zeros(len(samples), int),
            )
            for level in range(depth):
                gains = [
                    _split_gains(
                        leaf_ids * (len(cuts) + 1) + bin_ids,
                        residuals,
                        hessians,
                        1 << level,
                        len(cuts) + 1,
                    )
                    for cuts, bin_ids in zip(candidate_cuts, bins)
                ]
                feature = int(np.argmax([gain.max() for gain in gains]))
                cut = int(gains[feature].argmax())
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    candidate_cuts[feature][cut],
                )
                leaf_ids |= (bins[feature] > cut) << level
            leaf_sums = [
                np.bincount(leaf_ids, values, 1 << depth)
                for values in (residuals, hessians)
            ]
            model.leaves[tree] = learning_rate * leaf_sums[0] / (leaf_sums[1] + 1)
            margins += model.leaves[tree, leaf_ids]
        return model


def _cut_points(column: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between adjacent distinct values. A constant column gets one dummy cut."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2 if len(values) > 1 else values
    return midpoints[:: -(-len(midpoints) // _MAX_CUTS)]


def _split_gains(
    leaf_bin_ids: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    n_leaves: int,
    n_bins: int,
) -> np.ndarray:
    """Return the loss reduction, up to a constant, from splitting every leaf at each cut point of one feature."""
    cum_residual, cum_hessian = (
        np.bincount(leaf_bin_ids, values, n_leaves * n_bins)
        .reshape(n_leaves, n_bins)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + 1)
    right_gain = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + 1
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
