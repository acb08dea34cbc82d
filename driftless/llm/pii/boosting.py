"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are stored as NumPy arrays, so a task can score spans as it processes each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row; node ``i`` has children ``2i + 1``, ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
        edges = np.stack([_bin_edges(values) for values in samples.T])
        bins = np.stack(
            [np.searchsorted(e, v) for e, v in zip(edges, samples.T, strict=True)],
            axis=1,
        )
        margins, fitted_trees = np.zeros(len(samples)), []
        for _ in range(trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            node, features, thresholds = np.zeros(len(samples), int), [], []
            for level in range(depth):
                feature, split_bin = _best_splits(
                    bins, node, 1 << level, residuals, hessians
                )
                node = 2 * node + (
                    bins[np.arange(len(samples)), feature[node]] > split_bin[node]
                )
                features.append(feature)
                thresholds.append(edges[feature, split_bin])
            residual_sum, hessian_sum = (
                np.bincount(node, w, 1 << depth) for w in (residuals, hessians)
            )
            leaves = learning_rate * residual_sum / (hessian_sum + L2_PENALTY)
            margins += leaves[node]
            fitted_trees.append(
                (np.concatenate(features), np.concatenate(thresholds), leaves)
            )
        return cls(*map(np.stack, zip(*fitted_trees, strict=True)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the raw log-odds of each sample, summed over all trees."""
        n_internal_nodes = self.features.shape[1]
        tree_idx = np.arange(len(self.features))
        node = np.zeros((len(samples), len(tree_idx)), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_idx, node], axis=1)
            node = 2 * node + 1 + (values > self.cuts[tree_idx, node])
        return self.leaves[tree_idx, node - n_internal_nodes].sum(axis=1)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map held-out margins to calibrated log-odds (Platt, 1999)."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design @ weights)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches the target precision on held-out samples."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        accepted = labels[probabilities >= threshold]
        if accepted.sum() >= target_precision * len(accepted):
            return float(threshold)
    return np.inf


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's inclusive upper edge; low-cardinality features get one bin per value."""
    edges = np.unique(values)
    if len(edges) >= NUM_BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, NUM_BINS) / NUM_BINS, method="lower")
        )
    return np.append(edges, np.full(NUM_BINS - len(edges), np.inf))


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin of the left child for each node in a level."""
    n_features = bins.shape[1]
    histogram_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * NUM_BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            histogram_idx, w.repeat(n_features), n_nodes * n_features * NUM_BINS
        )
        .reshape(n_nodes, n_features, NUM_BINS)
        .cumsum(2)
        for w in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + L2_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), NUM_BINS
    )
