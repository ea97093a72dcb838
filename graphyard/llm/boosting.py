"""Histogram gradient-boosted trees for a yes-or-no label, in numpy.

Every feature is cut into at most ``BINS`` bins, so a split needs sums over bins only. All trees
have the same depth and lie in flat arrays, node ``i`` having the children ``2i + 1`` and
``2i + 2``; one array operation moves all rows down a level in all trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes): larger values go right
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), dtype=np.int64)
        rows, which = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[which, node]] > self.threshold[which, node])
        return self.base + self.leaf[which, node - inner].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        ridge: float = 1.0, least: float = 1.0) -> Trees:
    """Fit to the rows ``x`` with labels ``y`` of 0 and 1. With one kind of label only, or no
    rows, the answer is that label, or 0, for everything."""
    inner, features = 2**depth - 1, x.shape[1]
    share = float(y.mean()) if len(y) else 0.0
    base = float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -20, 20))
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if share in (0.0, 1.0):
        return Trees(feature, threshold, leaf, base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, wide = 2**level - 1, 2**level
            at = (node - first) * BINS
            best = np.full(wide, 1e-6)
            for f in range(features):
                g, h = (np.bincount(at + binned[:, f], weights=w, minlength=wide * BINS).reshape(wide, BINS).cumsum(axis=1) for w in (slope, bend))
                gl, hl, gr, hr = g[:, :-1], h[:, :-1], g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1]
                gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[(hl < least) | (hr < least)] = 0
                gain = gain[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(axis=1)
                top = gain[np.arange(wide), cut]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[t, first + better] = f
                threshold[t, first + better] = edges[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, weights=w, minlength=inner + 1) for w in (slope, bend))
        leaf[t] = rate * g / (h + ridge)
        score = score + leaf[t, node - inner]
    return Trees(feature, threshold, leaf, base)
