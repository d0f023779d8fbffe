"""Logistic regression on hashed features, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Sparse:
    """Entries of a matrix: row, column and value."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray, rows: int) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.column] * self.value, minlength=rows)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit(x: Sparse, labels: np.ndarray, size: int, alike: Sparse | None = None, alike_strength: float = 1.0,
        sparing: float = 1.5, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights for ``size`` columns and the intercept; both classes weigh the same.

    Columns are brought to one scale, and an absolute-value penalty keeps those at 0
    that tell no more than chance would in a sample of this size (``sparing`` standard
    errors); those that do are then fitted anew without it. Rows of ``alike`` are differences between examples that should score the
    same: the mean square of their scores is added to the loss. Solved by accelerated
    proximal gradient steps.
    """
    n = len(labels)
    if not n or labels.min() == labels.max():
        return np.zeros(size), float(20 * labels.mean() - 10) if n else 0.0
    ones = int(labels.sum())
    share = np.where(labels == 1, 0.5 / ones, 0.5 / (n - ones))
    used, column = np.unique(x.column, return_inverse=True)
    scale = np.sqrt(np.bincount(column, weights=share[x.row] * np.square(x.value, dtype=np.float64)))
    x = Sparse(x.row, column, x.value / scale[column])
    pairs = 0
    if alike is not None and len(alike.row):
        known = np.isin(alike.column, used)
        at = np.searchsorted(used, alike.column[known])
        pairs, alike = int(alike.row.max()) + 1, Sparse(alike.row[known], at, alike.value[known] / scale[at])

    def back(rows: np.ndarray, gaps: np.ndarray | None) -> np.ndarray:
        slope = np.bincount(x.column, weights=rows[x.row] * x.value, minlength=len(used))
        if gaps is not None:
            slope += 2 * alike_strength / pairs * np.bincount(alike.column, weights=gaps[alike.row] * alike.value, minlength=len(used))
        return slope

    gaps = lambda w: alike.times(w, pairs) if pairs else None
    probe = np.ones(len(used))
    for _ in range(15):  # the largest curvature sets the step
        probe /= np.linalg.norm(probe)
        probe = back(x.times(probe, n) * share / 4, gaps(probe))
    step, least = 1 / (1.1 * np.linalg.norm(probe) + 0.25), sparing / np.sqrt(min(ones, n - ones))
    weights, intercept, open_to = np.zeros(len(used)), 0.0, np.ones(len(used), dtype=bool)
    for penalty in (least / 2, 0.0):
        ahead, pace = weights, 1.0
        for _ in range(steps):
            error = (sigmoid(x.times(ahead, n) + intercept) - labels) * share
            moved = (ahead - step * (back(error, gaps(ahead)) + 1e-3 * ahead)) * open_to
            moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
            faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
            ahead, weights, pace = moved + (pace - 1) / faster * (moved - weights), moved, faster
            intercept -= 2 * error.sum()
        open_to = weights != 0
    out = np.zeros(size)
    out[used] = weights / scale
    return out, float(intercept)
