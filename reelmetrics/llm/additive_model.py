"""A generalised additive model with pairwise interactions for yes-or-no labels.

The log odds of a row are a constant, plus a value looked up for each feature,
plus a value looked up for some pairs of features.  The lookup tables are learned
by boosting: feature after feature, round after round, a tree of at most four
leaves on that feature alone is fitted to what the model still gets wrong, and a
small part of it is added to the feature's table.  Then the pairs that explain
most of the rest are boosted in the same way.  No tree is needed for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
#: Bins of each feature in a pair.
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 150
RATE = 0.1
RIDGE = 1.0


def _cuts(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.arange(1, bins) / bins))


def _odds(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass
class AdditiveModel:
    """``tables[f]`` has a value for each bin of feature f, ``pairs[i, j]`` one for each pair of coarse bins."""

    constant: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        z = np.full(len(features), self.constant)
        for f, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            z += table[np.searchsorted(cuts, features[:, f], "right")]
        for (i, j), table in self.pairs.items():
            z += table[tuple(np.searchsorted(self.coarse[f], features[:, f], "right") for f in (i, j))]
        return _odds(z)


def _best_cut(g: np.ndarray, h: np.ndarray, start: int, stop: int) -> tuple[float, int]:
    """Gain and place of the best cut of bins start to stop, by sums before each bin."""
    def worth(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + RIDGE)

    if stop - start < 2:
        return 0.0, stop
    at = np.arange(start + 1, stop)
    gain = worth(start, at) + worth(at, stop) - worth(start, stop)
    return float(gain.max()), int(at[gain.argmax()])


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values by bin of a tree of depth two."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    n = len(gradient)
    _, middle = _best_cut(g, h, 0, n)
    edges = sorted({0, _best_cut(g, h, 0, middle)[1], middle, _best_cut(g, h, middle, n)[1], n})
    values = [(g[b] - g[a]) / (h[b] - h[a] + RIDGE) for a, b in zip(edges, edges[1:])]
    return np.repeat(values, np.diff(edges))


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both features of a pair once."""
    g, h = (np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (gradient, weight))

    def parts(s):
        a, b, c = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1]
        return np.stack([a, b - a, c - a, s[-1, -1] - b - c + a])

    if 1 in gradient.shape:
        return 0.0, np.zeros_like(gradient)
    sums, weights = parts(g), parts(h)
    gain = (sums ** 2 / (weights + RIDGE)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = (sums / (weights + RIDGE))[:, i, j].reshape(2, 2)
    sizes = [(k + 1, n - k - 1) for k, n in zip((i, j), gradient.shape)]
    return float(gain[i, j]), np.repeat(np.repeat(value, sizes[0], 0), sizes[1], 1)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn from rows of ``features`` and their labels 0 or 1.

    Without rows every prediction is 0.5; with a single kind of label it is close to that label.
    """
    n, width = features.shape
    y = labels.astype(float)
    prior = (y.sum() + 0.5) / (n + 1)
    model = AdditiveModel(float(np.log(prior / (1 - prior))), [], [], [], {})
    if not n:
        return AdditiveModel(0.0, [np.zeros(0)] * width, [np.zeros(1)] * width, [np.zeros(0)] * width, {})
    model.cuts = [_cuts(features[:, f], BINS) for f in range(width)]
    model.coarse = [_cuts(features[:, f], PAIR_BINS) for f in range(width)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    fine = [np.searchsorted(c, features[:, f], "right") for f, c in enumerate(model.cuts)]
    rough = [np.searchsorted(c, features[:, f], "right") for f, c in enumerate(model.coarse)]
    z = np.full(n, model.constant)

    def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = _odds(z)
        return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)

    for _ in range(ROUNDS):
        for f, table in enumerate(model.tables):
            step = RATE * _tree(*sums(fine[f], len(table)))
            table += step
            z += step[fine[f]]

    shapes = [len(c) + 1 for c in model.coarse]
    cells = {(i, j): rough[i] * shapes[j] + rough[j] for i, j in combinations(range(width), 2)}

    def tree(i: int, j: int) -> tuple[float, np.ndarray]:
        return _quarters(*(s.reshape(shapes[i], shapes[j]) for s in sums(cells[i, j], shapes[i] * shapes[j])))

    best = sorted(cells, key=lambda pair: (-tree(*pair)[0], pair))[:PAIRS]
    model.pairs = {(i, j): np.zeros((shapes[i], shapes[j])) for i, j in best}
    for _ in range(ROUNDS):
        for pair, table in model.pairs.items():
            step = RATE * tree(*pair)[1]
            table += step
            z += step.reshape(-1)[cells[pair]]
    return model
