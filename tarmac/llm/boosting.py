"""Small gradient-boosted trees for yes-or-no decisions inside Python tasks.

Candidates are judged in the same pass that finds them, so the trained trees
have to run beside the text instead of over a shuffled table of candidates.
"""

from __future__ import annotations

import numpy as np

DEPTH, BINS = 3, 32


class BoostedTrees:
    """Trees of fixed depth on binned features, fitted to the logistic loss.

    Their scores become probabilities by the rows in ``held_out``, which the trees do not see.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, held_out: np.ndarray, trees: int = 40, rate: float = 0.3):
        (aside, answers), x, y = (x[held_out], y[held_out]), x[~held_out], y[~held_out]
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        binned, score = self.bin(x), np.full(len(y), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            tree = self.grow(binned, y - p, p * (1 - p), rate)
            self.trees.append(tree)
            score += self.leaves(tree, binned)
        self.shift, self.scale = calibrate(self.score(aside), answers)

    def bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], 1)

    @staticmethod
    def grow(binned, gradient, curvature, rate):
        """The features, bins and leaf values of one tree, its nodes level by level."""
        feature, cut = np.zeros(2 ** DEPTH - 1, int), np.full(2 ** DEPTH - 1, BINS)
        node = np.zeros(len(binned), int)
        for level in range(DEPTH):
            first, n = 2 ** level - 1, 2 ** level
            best = np.full(n, 1e-6)
            for f in range(binned.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, gradient, n * BINS).reshape(n, BINS).cumsum(1)
                h = np.bincount(cell, curvature, n * BINS).reshape(n, BINS).cumsum(1)
                gain = (g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                        - g[:, -1:] ** 2 / (h[:, -1:] + 1))
                at = gain.argmax(1)
                better = gain[np.arange(n), at] > best
                best = np.where(better, gain[np.arange(n), at], best)
                feature[first:first + n][better], cut[first:first + n][better] = f, at[better]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node])
        leaf = node - (2 ** DEPTH - 1)
        value = (np.bincount(leaf, gradient, 2 ** DEPTH)
                 / (np.bincount(leaf, curvature, 2 ** DEPTH) + 1))
        return feature, cut, rate * value

    @staticmethod
    def leaves(tree, binned) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(binned), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node])
        return value[node - (2 ** DEPTH - 1)]

    def score(self, x: np.ndarray) -> np.ndarray:
        binned = self.bin(x)
        return self.base + sum(self.leaves(t, binned) for t in self.trees)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability that each row is a yes."""
        return 1 / (1 + np.exp(-(self.shift + self.scale * self.score(x))))


def calibrate(score: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Platt scaling: the line through the scores that fits the labels best,
    with labels drawn in a little so that it stays finite."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    design, w = np.stack([np.ones_like(score), score], 1), np.array([0.0, 1.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-design @ w))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w += np.linalg.solve(hessian, design.T @ (target - p) - 1e-3 * (w - [0, 1]))
    return float(w[0]), float(w[1])
