"""Gradient-boosted trees for small feature tables, kept as flat arrays.

Trees are complete and of one depth, so a forest is three arrays and scoring is
a few indexing steps for all rows at once. Fitting takes the bounded sample of
labelled rows that the caller gathers; scoring runs in tasks on all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """``feature`` and ``threshold``: a row per tree, a column per inner node,
    the children of node k at 2k + 1 and 2k + 2; ``leaf``: the values below."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        inner = self.feature.shape[1]
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.intp)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, labels: np.ndarray, rising: dict[int, int] | None = None, trees: int = 60,
        depth: int = 3, rate: float = 0.2, penalty: float = 5.0) -> Forest:
    """Fit the probability of label 1 with logistic loss.

    ``rising`` maps a feature to 1 or -1 where the probability may only rise or
    only fall with it. Without rows, or with one label only, every row scores
    the smoothed share of that label.
    """
    rising = rising or {}
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return Forest(start, np.zeros((0, 2**depth - 1), int), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], 1)
    score = np.full(len(rows), start)
    inner = 2**depth - 1
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.intp)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        value, low, high = np.zeros(2 * inner + 1), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for k in range(inner):
            inside = np.flatnonzero(node == k)
            best = (1e-6, 0, np.inf, value[k], value[k])
            for f, c in enumerate(cuts):
                if not len(c) or len(inside) < 2:
                    continue
                g = np.cumsum(np.bincount(binned[inside, f], slope[inside], len(c) + 1))
                h = np.cumsum(np.bincount(binned[inside, f], bend[inside], len(c) + 1))
                left = np.clip(g[:-1] / (h[:-1] + penalty), low[k], high[k])
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + penalty), low[k], high[k])
                whole = np.clip(g[-1] / (h[-1] + penalty), low[k], high[k])
                worth = lambda v, g, h: v * g - (h + penalty) * v * v / 2
                gain = worth(left, g[:-1], h[:-1]) + worth(right, g[-1] - g[:-1], h[-1] - h[:-1]) - worth(whole, g[-1], h[-1])
                gain[(right - left) * rising.get(f, 0) < 0] = 0
                if gain.max() > best[0]:
                    j = int(gain.argmax())
                    best = (gain[j], f, c[j], left[j], right[j])
            _, feature[k], threshold[k], value[2 * k + 1], value[2 * k + 2] = best
            for side in (2 * k + 1, 2 * k + 2):
                low[side], high[side] = low[k], high[k]
            if way := rising.get(int(feature[k]), 0):
                middle = (value[2 * k + 1] + value[2 * k + 2]) / 2
                lesser, greater = (2 * k + 1, 2 * k + 2)[::way]
                high[lesser], low[greater] = middle, middle
            node[inside] = 2 * k + 1 + (rows[inside, feature[k]] > threshold[k])
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(rate * value[inner:])
        score += leaves[-1][node - inner]
    return Forest(start, np.array(features), np.array(thresholds), np.array(leaves))
