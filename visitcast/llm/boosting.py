"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017).

All trees are complete and have the same depth, so the model is stored as three flat arrays. The children of node
``n`` are ``2n + 1`` and ``2n + 2``. Traversal is vectorized across rows and trees, with one array lookup per level.
"""

import json
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A fitted ensemble. Rows go right if ``feature`` exceeds ``threshold``; leaf values are added to ``bias``."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        tree_ids = np.arange(len(self.feature))
        num_internal_nodes = self.feature.shape[1]
        node_ids = np.zeros((len(features), len(tree_ids)), np.int32)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaf[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(
            [
                self.bias,
                self.feature.tolist(),
                self.threshold.tolist(),
                self.leaf.tolist(),
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        """Deserialize a model from the output of ``to_json``."""
        bias, *arrays = json.loads(text)
        return cls(bias, *map(np.array, arrays))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Splits are found from histograms with at most ``bins`` quantile bins per feature.

    Each tree samples a random ``feature_share`` of the features. With few labeled rows, many features separate
    the classes equally well, and subsampling makes the model use all of them instead of only the first.
    """

    trees: int = 150
    depth: int = 4
    rate: float = 0.1
    bins: int = 128
    min_leaf_share: float = 0.002
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the ensemble by minimizing log loss with Newton steps. A model fitted on no rows always predicts 0.5."""
        bin_edges = np.stack([self._cuts(values) for values in features.T])
        binned = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, features.T, strict=True)
            ]
        )
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(labels), bias)
        rng = np.random.default_rng(self.seed)
        trees = []
        for _ in range(self.trees):
            feature_ids = rng.permutation(len(bin_edges))[
                : max(round(self.feature_share * len(bin_edges)), 1)
            ]
            probabilities = _sigmoid(margins)
            gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            split_features, split_bins, leaf_ids = self._grow(
                binned[feature_ids], gradients, hessians
            )
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, weights, 2**self.depth)
                for weights in (gradients, hessians)
            )
            leaf_values = self.rate * grad_sum / (hess_sum + self.l2)
            margins += leaf_values[leaf_ids]
            trees.append(
                (
                    feature_ids[split_features],
                    bin_edges[feature_ids[split_features], split_bins],
                    leaf_values,
                )
            )
        return BoostedTrees(bias, *map(np.stack, zip(*trees, strict=True)))

    def _cuts(self, values: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as midpoints between observed values, padded with infinity.

        Half of the edges are quantiles. The rest are placed in the widest gaps, which quantiles tend to miss.
        """
        sorted_values = np.sort(values).astype(np.float64)
        gap_indices = np.flatnonzero(np.diff(sorted_values) > 0)
        if len(gap_indices) >= self.bins:
            half = (self.bins - 1) // 2
            quantiles = np.searchsorted(
                gap_indices[:-1], np.linspace(0, len(sorted_values), half + 2)[1:-1]
            )
            gap_indices = gap_indices[
                np.union1d(
                    quantiles, np.argsort(-np.diff(sorted_values)[gap_indices])[:half]
                )
            ]
        midpoints = (sorted_values[gap_indices] + sorted_values[gap_indices + 1]) / 2
        return np.pad(
            midpoints, (0, self.bins - len(midpoints)), constant_values=np.inf
        )

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree and return each internal node's split feature and split bin, and each row's leaf index.

        Bins up to and including the split bin go left, so the highest bin means no split.
        """
        row_ids = np.arange(len(gradients))
        min_rows = max(self.min_leaf_share * len(row_ids), 1)
        node_ids = np.zeros_like(row_ids)
        split_features = []
        split_bins = []
        for level in range(self.depth):
            bin_ids = node_ids * self.bins + binned
            grad, hess, count = (
                self._up_to_bin(bin_ids, weights, 2**level)
                for weights in (gradients, hessians, None)
            )
            grad_sum = grad[..., -1:]
            hess_sum = hess[..., -1:]
            n_rows = count[..., -1:]
            gain = self._worth(grad, hess) + self._worth(
                grad_sum - grad, hess_sum - hess
            )
            gain = np.where(
                np.minimum(count, n_rows - count) >= min_rows,
                gain - self._worth(grad_sum, hess_sum),
                0,
            )
            gain = gain.reshape(2**level, -1)
            best_feature, best_bin = np.divmod(gain.argmax(axis=1), self.bins)
            best_bin[gain.max(axis=1) <= 0] = self.bins - 1
            node_ids = 2 * node_ids + (
                binned[best_feature[node_ids], row_ids] > best_bin[node_ids]
            )
            split_features.append(best_feature)
            split_bins.append(best_bin)
        return np.concatenate(split_features), np.concatenate(split_bins), node_ids

    def _up_to_bin(
        self, bin_ids: np.ndarray, weights: np.ndarray | None, num_nodes: int
    ) -> np.ndarray:
        """Build cumulative histograms indexed by node, feature and bin."""
        histograms = [
            np.bincount(ids, weights, num_nodes * self.bins).reshape(
                num_nodes, self.bins
            )
            for ids in bin_ids
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def _worth(self, grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + self.l2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
