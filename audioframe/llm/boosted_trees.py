"""Gradient-boosted trees for two classes and isotonic calibration, in NumPy."""

from __future__ import annotations

import numpy as np

BINS = 64


class BoostedTrees:
    """Shallow trees on binned dense features, each fitted to the log-loss gradient."""

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.15, ridge: float = 2.0, min_leaf: float = 1.0):
        self.rounds, self.depth, self.rate, self.ridge, self.min_leaf = rounds, depth, rate, ridge, min_leaf
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        if not len(y):
            return self
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree, leaf = self._grow(binned, cuts, p - y, p * (1 - p))
            self.trees.append(tree)
            score += tree[2][leaf]
        return self

    def _grow(self, binned, cuts, gradient, curvature):
        """A complete tree in heap order: split features, thresholds (a value above goes right), leaf values."""
        inner = 2 ** self.depth - 1
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(gradient), np.int64)
        for level in range(self.depth):
            n, start = 2 ** level, 2 ** level - 1
            best = np.full(n, 1e-9)
            cut = np.full(n, BINS)
            for f in range(binned.shape[1]):
                at = node * BINS + binned[:, f]
                g = np.bincount(at, gradient, n * BINS).reshape(n, BINS).cumsum(axis=1)
                h = np.bincount(at, curvature, n * BINS).reshape(n, BINS).cumsum(axis=1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g ** 2 / (h + self.ridge) + right_g ** 2 / (right_h + self.ridge)
                        - g[:, -1:] ** 2 / (h[:, -1:] + self.ridge))
                gain[(h < self.min_leaf) | (right_h < self.min_leaf)] = 0
                k = gain.argmax(axis=1)
                better = gain[np.arange(n), k] > best
                best = np.where(better, gain[np.arange(n), k], best)
                cut = np.where(better, k, cut)
                feature[start:start + n] = np.where(better, f, feature[start:start + n])
            for i in np.flatnonzero(cut < BINS):
                threshold[start + i] = cuts[feature[start + i]][cut[i]]
            node = 2 * node + (binned[np.arange(len(node)), feature[start + node]] > cut[node])
        g = np.bincount(node, gradient, 2 ** self.depth)
        h = np.bincount(node, curvature, 2 ** self.depth)
        return (feature, threshold, -self.rate * g / (h + self.ridge)), node

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - len(feature)]
        return out


def isotonic(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing map from score to probability that fits ``y`` best."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
    for s, v in zip(scores[order], y[order]):
        blocks.append([float(v), 1.0, float(s)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    at = np.array(blocks)
    return at[:, 2] / at[:, 1], at[:, 0] / at[:, 1]
