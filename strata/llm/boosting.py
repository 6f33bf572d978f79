"""Gradient-boosted trees for a yes-or-no target, fitted on a bounded sample and kept as flat numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Full binary trees of one depth, a row each: node i's children are 2 i + 1 and 2 i + 2."""

    features: np.ndarray  # of inner nodes
    cuts: np.ndarray  # rows with a value above the cut go right
    leaves: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row of ``x``; all rows go down a tree together."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def _best_split(codes, gradient, hessian, directions, low, high, smooth):
    """(gain, feature, bin) of the best split of a node's rows whose two values keep the constraints."""

    def value(g, h):
        return np.clip(-g / (h + smooth), low, high)

    def loss(g, h):
        return g * value(g, h) + (h + smooth) * value(g, h) ** 2 / 2

    n = codes.shape[1]
    flat = (codes + np.arange(n) * BINS).ravel()
    g = np.bincount(flat, np.repeat(gradient, n), n * BINS).reshape(n, BINS).cumsum(axis=1)
    h = np.bincount(flat, np.repeat(hessian, n), n * BINS).reshape(n, BINS).cumsum(axis=1)
    right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
    gain = loss(g[:, -1:], h[:, -1:]) - loss(g, h) - loss(right_g, right_h)
    wrong = directions[:, None] * (value(right_g, right_h) - value(g, h)) < 0
    gain[wrong | (h < 1) | (right_h < 1)] = 0
    at = int(gain.argmax())
    return gain.flat[at], at // BINS, at % BINS


def fit_trees(x: np.ndarray, y: np.ndarray, directions: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2,
              smooth: float = 1.0) -> Trees:
    """Fit to ``y`` (0 or 1) by second-order boosting.

    ``directions`` holds 1 for features that can only raise the score as they grow, -1 for those that can only lower it
    and 0 for the rest.  A split that goes the other way is not taken, and the middle of an allowed one bounds all that
    lies below it.
    """
    inner = 2**depth - 1
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    codes = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(y), base)
    features, cuts, leaves = np.zeros((rounds, inner), int), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    for t in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        gradient, hessian = chance - y, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            low, high = bounds[i]
            left, right = (low, high), (low, high)
            if len(rows):
                gain, f, b = _best_split(codes[rows], gradient[rows], hessian[rows], directions, low, high, smooth)
                if gain > 1e-6 and b < len(edges[f]):
                    features[t, i], cuts[t, i] = f, edges[f][b]
                    if directions[f]:
                        goes = codes[rows, f] > b
                        sides = [np.clip(-gradient[rows[s]].sum() / (hessian[rows[s]].sum() + smooth), low, high) for s in (~goes, goes)]
                        middle = float(np.mean(sides))
                        left, right = ((low, middle), (middle, high)) if directions[f] > 0 else ((middle, high), (low, middle))
                node[rows] = 2 * i + 1 + (x[rows, features[t, i]] > cuts[t, i])
            bounds[2 * i + 1], bounds[2 * i + 2] = left, right
        for leaf in range(inner + 1):
            rows = node == leaf + inner
            value = -gradient[rows].sum() / (hessian[rows].sum() + smooth)
            leaves[t, leaf] = rate * np.clip(value, *bounds[leaf + inner])
        total += leaves[t][node - inner]
    return Trees(features, cuts, leaves, base)
