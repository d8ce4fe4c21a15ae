"""Gradient-boosted trees for a bounded training sample, with calibrated probabilities.

Trees are complete binary trees stored as arrays, so a task can score a whole batch level by level.
"""

from dataclasses import dataclass

import numpy as np

_MAX_CUTS = 31
_LEAF_PENALTY = 1.0
_CALIBRATION_STEPS = 100


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble. Node `i` routes a row to `2i + 2` if feature > threshold, else to `2i + 1`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimize the logistic loss using Newton boosting and histogram-based split finding."""
        quantiles = np.linspace(0, 1, _MAX_CUTS)
        unique_values = [np.unique(column) for column in x.T]
        bin_edges = np.array(
            [np.quantile(values, quantiles, method="lower") for values in unique_values]
        )
        bins = np.column_stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        )
        rows = np.arange(len(y))
        margins = np.zeros(len(y))
        features, thresholds, leaves = [], [], []
        for _ in range(n_trees):
            probabilities = _sigmoid(margins)
            residuals, hessians = y - probabilities, probabilities * (1 - probabilities)
            nodes = np.zeros(len(y), np.int64)
            for level in range(depth):
                split_feature, split_bin = _find_best_splits(
                    bins, nodes, 2**level, residuals, hessians
                )
                nodes = 2 * nodes + (
                    bins[rows, split_feature[nodes]] > split_bin[nodes]
                )
                features.append(split_feature)
                thresholds.append(bin_edges[split_feature, split_bin])
            residual_sums, hessian_sums = (
                np.bincount(nodes, w, 2**depth) for w in (residuals, hessians)
            )
            leaves.append(
                learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
            )
            margins += leaves[-1][nodes]
        tree_params = features, thresholds, leaves
        return cls(
            *(np.concatenate(param).reshape(n_trees, -1) for param in tree_params)
        )

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        rows = np.arange(len(x))
        margins = np.zeros(len(x))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.zeros(len(x), np.int64)
            for _ in range(len(thresholds).bit_length()):
                nodes = 2 * nodes + 1 + (x[rows, features[nodes]] > thresholds[nodes])
            margins += leaves[nodes - len(thresholds)]
        return margins


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from margins to probabilities (Platt, 1999)."""

    slope: float
    offset: float

    @classmethod
    def fit(cls, margins: np.ndarray, y: np.ndarray) -> "Calibration":
        """Fit on held-out margins. Label smoothing keeps weights finite under perfect separation."""
        n_positive = y.sum()
        targets = np.where(
            y, (n_positive + 1) / (n_positive + 2), 1 / (len(y) - n_positive + 2)
        )
        design_matrix = np.column_stack([margins, np.ones(len(y))])
        weights = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            predictions = _sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (predictions * (1 - predictions))
            ) @ design_matrix + np.eye(2)
            weights += np.linalg.solve(
                hessian, design_matrix.T @ (targets - predictions)
            )
        return cls(*weights.tolist())

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each margin."""
        return _sigmoid(self.slope * margins + self.offset)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of the highest-gain split for each node in a level."""
    shape = (n_nodes, bins.shape[1], _MAX_CUTS)
    flat_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + bins
    ).ravel()

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, np.repeat(weights, shape[1]), np.prod(shape)
        )
        return histogram.reshape(shape).cumsum(axis=2)

    left_resid = cumulative_histogram(residuals)
    left_hess = cumulative_histogram(hessians)
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_resid**2 / (left_hess + _LEAF_PENALTY) + right_resid**2 / (
        right_hess + _LEAF_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _MAX_CUTS)
