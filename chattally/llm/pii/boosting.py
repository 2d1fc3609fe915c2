"""Gradient-boosted trees for small in-memory datasets, with probability calibration."""

from dataclasses import dataclass

import numpy as np

from chattally.llm.arrays import sigmoid

_BINS = 32
_L2 = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has children ``2 * i`` and ``2 * i + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimise logistic loss using Newton boosting with histogram-based splits."""
        n_features, n_leaves = rows.shape[1], 1 << depth
        quantiles = np.linspace(0, 1, _BINS)
        edges = np.array(
            [np.quantile(np.unique(c), quantiles, method="lower") for c in rows.T]
        )
        bins = np.column_stack(
            [np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)]
        )
        bin_ids = bins + np.arange(n_features) * _BINS
        model = cls(
            np.zeros((n_trees, n_leaves), int), *np.zeros((2, n_trees, n_leaves))
        )
        logits = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves, strict=True
        ):
            probs = sigmoid(logits)
            derivatives, nodes = (labels - probs, probs * (1 - probs)), np.ones(
                len(rows), int
            )
            for level_start in 1 << np.arange(depth):
                best_splits = _find_best_splits(
                    bin_ids, nodes - level_start, level_start, derivatives
                )
                feature, split_bin = np.divmod(best_splits, _BINS)
                (
                    features[level_start : 2 * level_start],
                    thresholds[level_start : 2 * level_start],
                ) = (feature, edges[feature, split_bin])
                nodes = _child_nodes(rows, nodes, features, thresholds)
            neg_gradient, hessian = (
                np.bincount(nodes - n_leaves, d, n_leaves) for d in derivatives
            )
            leaves[:] = learning_rate * neg_gradient / (hessian + _L2)
            logits += leaves[nodes - n_leaves]
        return model

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's logit, the sum of its leaf values across all trees."""
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.cuts, self.leaves, strict=True
        ):
            nodes = np.ones(len(rows), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = _child_nodes(rows, nodes, features, thresholds)
            total += leaves[nodes - len(leaves)]
        return total


def calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to held-out logits and return the slope and intercept (Platt, 1999).

    The coefficients are regularised towards 1 and 0, so small or single-class samples have little
    effect.
    """
    inputs = np.column_stack([logits, np.ones(len(logits))])
    prior = np.array([1.0, 0.0])
    coefs = prior.copy()
    for _ in range(100):
        probs = sigmoid(inputs @ coefs)
        neg_gradient = inputs.T @ (labels - probs) - _L2 * (coefs - prior)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2 * np.eye(2)
        step = np.linalg.solve(hessian, neg_gradient)
        coefs += step / max(10 * np.abs(step).max(), 1)
    return coefs


def _child_nodes(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
):
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])


def _find_best_splits(
    bin_ids: np.ndarray, nodes: np.ndarray, n_nodes: int, derivatives
) -> np.ndarray:
    """Return the flat (feature, bin) index of the highest-gain split for each node in a level."""
    n_features = bin_ids.shape[1]
    flat_idx = (bin_ids + nodes[:, None] * n_features * _BINS).ravel()
    shape = (n_nodes, n_features, _BINS)
    neg_gradient, hessian = (
        np.bincount(flat_idx, values.repeat(n_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in derivatives
    )
    left_gain = neg_gradient**2 / (hessian + _L2)
    right_gain = (neg_gradient[..., -1:] - neg_gradient) ** 2 / (
        hessian[..., -1:] - hessian + _L2
    )
    return (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1)
