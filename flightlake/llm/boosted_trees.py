"""Gradient-boosted regression trees for a yes/no target, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth over binned features, each fitted to the loss that the others left.

    ``predict`` gives log-odds.
    """

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.3, bins: int = 32,
                 penalty: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.penalty = trees, depth, rate, bins, penalty
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, rows.T)], 1)

    def fit(self, rows: np.ndarray, target: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in rows.T]
        binned, score = self._binned(rows), np.zeros(len(rows))
        features, width = binned.shape[1], self.bins
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = target - chance, chance * (1 - chance)
            node = np.zeros(len(rows), np.int64)
            feature = np.zeros(2 ** self.depth - 1, np.int64)
            split = np.full(2 ** self.depth - 1, width)  # nothing lies above: all go left
            for level in range(self.depth):
                first = 2 ** level - 1
                place = ((node - first)[:, None] * features + np.arange(features)) * width + binned
                shape = (2 ** level, features, width)
                g, h = (np.bincount(place.ravel(), np.repeat(w, features), np.prod(shape)).reshape(shape).cumsum(2)
                        for w in (slope, curve))
                all_g, all_h = g[..., -1:], h[..., -1:]
                gain = (g ** 2 / (h + self.penalty) + (all_g - g) ** 2 / (all_h - h + self.penalty)
                        - all_g ** 2 / (all_h + self.penalty)).reshape(2 ** level, -1)
                best = gain.argmax(1)
                useful = gain.max(1) > 1e-9
                own = slice(first, first + 2 ** level)
                feature[own] = best // width
                split[own] = np.where(useful, best % width, width)
                node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[node]] > split[node])
            leaf = node - (2 ** self.depth - 1)
            value = self.rate * (np.bincount(leaf, slope, 2 ** self.depth)
                                 / (np.bincount(leaf, curve, 2 ** self.depth) + self.penalty))
            self.fitted.append((feature, split, value))
            score += value[leaf]
        return self

    def predict(self, rows: np.ndarray) -> np.ndarray:
        binned, score, every = self._binned(rows), np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, value in self.fitted:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[every, feature[node]] > split[node])
            score += value[node - (2 ** self.depth - 1)]
        return score
