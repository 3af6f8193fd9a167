"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Each feature is cut into bins, and a shallow tree over one feature's bins at a
time corrects what all others leave unexplained.  The trees of a feature add up
to one lookup table.  The strongest pairs of features get tables of their own in
the same way, so a score is a sum of table entries and each can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS, PAIR_BINS, PAIRS = 48, 8, 6
ROUNDS, PAIR_ROUNDS = 120, 40
RATE, SMOOTHING = 0.15, 1.0


@dataclass
class AdditiveModel:
    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.intercept)
        for column, cuts, table in zip(features.T, self.cuts, self.tables):
            total += table[np.searchsorted(cuts, column, "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            rows = np.searchsorted(self.pair_cuts[i], features[:, i], "right")
            total += table[rows, np.searchsorted(self.pair_cuts[j], features[:, j], "right")]
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + SMOOTHING)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step of each bin after at most ``depth`` levels of best cuts."""
    if depth and len(slope) > 1:
        left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = _gain(left, left_weight) + _gain(slope.sum() - left, weight.sum() - left_weight)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + SMOOTHING))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts each of two features once."""
    sums = []
    for table in (slope, weight):
        low = np.cumsum(np.cumsum(table, 0), 1)
        corner = low[:-1, :-1]
        top, side = low[:-1, -1:] - corner, low[-1:, :-1] - corner
        sums.append(np.stack([corner, top, side, low[-1, -1] - corner - top - side]))
    if not sums[0].size:
        return 0.0, np.zeros(slope.shape)
    gain = _gain(*sums).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps = sums[0][:, i, j] / (sums[1][:, i, j] + SMOOTHING)
    row, column = np.arange(slope.shape[0])[:, None] > i, np.arange(slope.shape[1])[None, :] > j
    return float(gain[i, j]), steps[2 * row + column]


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit labels 0 and 1; without rows of both, every row scores the smoothed share of 1."""
    ones = float(labels.sum())
    intercept = float(np.log((ones + 1) / (len(labels) - ones + 1)))
    width = features.shape[1]
    if ones in (0, len(labels)):
        return AdditiveModel(intercept, [np.zeros(0)] * width, [np.zeros(1)] * width)
    cuts = [_cuts(c, BINS) for c in features.T]
    bins = [np.searchsorted(k, c, "right") for k, c in zip(cuts, features.T)]
    tables = [np.zeros(len(k) + 1) for k in cuts]
    total = np.full(len(labels), intercept)
    for _ in range(ROUNDS):
        for own, table in zip(bins, tables):
            p = _sigmoid(total)
            step = RATE * _tree(np.bincount(own, labels - p, len(table)), np.bincount(own, p * (1 - p), len(table)))
            table += step
            total += step[own]
    coarse = [_cuts(c, PAIR_BINS) for c in features.T]
    places = [np.searchsorted(k, c, "right") for k, c in zip(coarse, features.T)]

    def best(i: int, j: int) -> tuple[float, np.ndarray]:
        shape, p = (len(coarse[i]) + 1, len(coarse[j]) + 1), _sigmoid(total)
        cell = places[i] * shape[1] + places[j]
        sums = (np.bincount(cell, w, shape[0] * shape[1]).reshape(shape) for w in (labels - p, p * (1 - p)))
        return _quadrants(*sums)

    pairs = sorted(combinations(range(width), 2), key=lambda ij: -best(*ij)[0])[:PAIRS]
    pair_tables = [np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in pairs]
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(pairs, pair_tables):
            step = RATE * best(i, j)[1]
            table += step
            total += step[places[i], places[j]]
    return AdditiveModel(intercept, cuts, tables, pairs, coarse, pair_tables)
