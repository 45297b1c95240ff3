"""A generalised additive model with pairwise interactions in numpy.

The log-odds of a row are a sum of table entries: one table per feature over its
bins, and one per pair of features over coarser bins. Boosting fills the tables:
each step grows a shallow tree on one feature, or on one pair, and adds a part of
its leaf values to that table. Sums of models are models again, so tables that
were learned from different rows can be averaged.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

BINS, COARSE = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS_USED = 150, 40, 6
#: Share of a tree's values that a step adds, and what keeps leaves with few rows near zero.
RATE, PRIOR = 0.1, 1.0


class Tables(NamedTuple):
    """Views into one flat vector: the constant, a row per feature, and a square per pair of features."""

    constant: np.ndarray
    single: np.ndarray
    pairs: np.ndarray


def length(features: int) -> int:
    return 1 + features * BINS + features * (features - 1) // 2 * COARSE**2


def tables(vector: np.ndarray, features: int) -> Tables:
    cut = 1 + features * BINS
    return Tables(vector[:1], vector[1:cut].reshape(features, BINS), vector[cut:].reshape(-1, COARSE, COARSE))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope**2 / (curve + PRIOR)


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin, equal within each of at most 2^depth ranges that fit the loss best."""
    if depth and len(slope) > 1:
        left, below = slope.cumsum()[:-1], curve.cumsum()[:-1]
        k = int(np.argmax(_gain(left, below) + _gain(slope.sum() - left, curve.sum() - below))) + 1
        return np.concatenate([_tree(slope[:k], curve[:k], depth - 1), _tree(slope[k:], curve[k:], depth - 1)])
    return np.full(len(slope), -slope.sum() / (curve.sum() + PRIOR))


def _quarters(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a square into four by one cut on each side: how much it gains, and a value per cell."""
    parts = []
    for values in (slope, curve):
        total = values.cumsum(axis=0).cumsum(axis=1)
        both = total[:-1, :-1]
        top, left = total[:-1, -1:] - both, total[-1:, :-1] - both
        parts.append(np.stack([both, top, left, total[-1, -1] - both - top - left]))
    gains = _gain(*parts).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    a, b, c, d = -parts[0][:, i, j] / (parts[1][:, i, j] + PRIOR)
    out = np.empty_like(slope)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = a, b, c, d
    return float(gains[i, j]), out


def learn(bins: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """The vector of a model fitted to ``truth`` (0 or 1) by each row's ``bins``, a column per feature."""
    features = bins.shape[1]
    vector = np.zeros(length(features))
    constant, single, pairs = tables(vector, features)
    constant += np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))
    odds = np.full(len(truth), constant[0])

    def sums(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(odds)
        return np.bincount(cells, chance - truth, n), np.bincount(cells, chance * (1 - chance), n)

    for _ in range(ROUNDS):
        for k in range(features):
            step = RATE * _tree(*sums(bins[:, k], BINS))
            single[k] += step
            odds += step[bins[:, k]]

    coarse = bins * COARSE // BINS
    cells = [coarse[:, a] * COARSE + coarse[:, b] for a, b in combinations(range(features), 2)]
    square = lambda k: _quarters(*(part.reshape(COARSE, COARSE) for part in sums(cells[k], COARSE**2)))
    best = sorted(range(len(cells)), key=lambda k: -square(k)[0])[:PAIRS_USED]
    for _ in range(PAIR_ROUNDS):
        for k in best:
            step = RATE * square(k)[1]
            pairs[k] += step
            odds += step.ravel()[cells[k]]
    return vector


def score(vector: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The chance that each row's truth is 1."""
    constant, single, pairs = tables(vector, bins.shape[1])
    odds = constant[0] + sum(table[bins[:, k]] for k, table in enumerate(single))
    coarse = bins * COARSE // BINS
    for (a, b), table in zip(combinations(range(bins.shape[1]), 2), pairs):
        if table.any():
            odds = odds + table[coarse[:, a], coarse[:, b]]
    return _chance(odds)
