"""Gradient-boosted trees for small tables of features, with calibrated probabilities."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BoostedTrees:
    """Logistic loss, complete trees of fixed depth, splits between quantiles.

    A tree is one row of features, thresholds and leaf values; the node below
    node i is 2i + 1, or 2i + 2 where the feature exceeds the threshold.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32):
        self.count, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.scale, self.shift = 1.0, 0.0

    def _leaf(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), tree[0][node]] > tree[1][node])
        return node - len(tree[0])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return sum((t[2][self._leaf(t, x)] for t in self.trees), np.zeros(len(x)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(x) * self.scale + self.shift)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
        margin = np.zeros(len(y))
        for _ in range(self.count):
            p = _sigmoid(margin)
            tree = self._grow(binned, cuts, y - p, p * (1 - p))
            self.trees.append(tree)
            margin += tree[2][self._leaf(tree, x)]
        return self

    def _grow(self, binned: np.ndarray, cuts: list, slope: np.ndarray, bend: np.ndarray) -> tuple:
        inner = (1 << self.depth) - 1
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(slope), np.int64)
        for i in range(inner):
            rows, best = np.flatnonzero(node == i), 1e-6
            g, h = slope[rows], bend[rows]
            place = None
            for f, cut in enumerate(cuts):
                if not len(cut) or not len(rows):
                    continue
                left = np.cumsum(np.bincount(binned[rows, f], g, len(cut) + 1))[:-1]
                weight = np.cumsum(np.bincount(binned[rows, f], h, len(cut) + 1))[:-1]
                gain = left**2 / (weight + 1) + (g.sum() - left) ** 2 / (h.sum() - weight + 1) - g.sum() ** 2 / (h.sum() + 1)
                if gain.max() > best:
                    best, place = gain.max(), (f, int(gain.argmax()))
            if place:
                feature[i], threshold[i] = place[0], cuts[place[0]][place[1]]
                node[rows] = 2 * i + 1 + (binned[rows, place[0]] > place[1])
            else:
                node[rows] = 2 * i + 1
        leaf = node - inner
        size = 1 << self.depth
        return feature, threshold, self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, bend, size) + 1)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit the probabilities to rows that were not trained on."""
        inputs, w = np.stack([self.margin(x), np.ones(len(x))], axis=1), np.array([1.0, 0.0])
        for _ in range(25):
            p = _sigmoid(inputs @ w)
            bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
            w = w - np.clip(np.linalg.solve(bend, inputs.T @ (p - y) + 0.1 * (w - [1, 0])), -1, 1)
        self.scale, self.shift = max(float(w[0]), 0.01), float(w[1])
