"""Sparse logistic regression for small labelled tables.

Meant for a bounded sample of labelled texts; the fitted weights are then applied
to any number of rows inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FEWEST = 3   # rows that must hold a term before a fit looks at it


@dataclass
class Linear:
    """Weights of hashed terms and of dense inputs, and the intercept."""

    terms: np.ndarray
    dense: np.ndarray
    intercept: float

    def predict(self, rows: np.ndarray, terms: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Probability per row of ``dense``; (rows, terms) are the distinct terms of each row."""
        z = self.intercept + dense @ self.dense + np.bincount(rows, self.terms[terms], len(dense))
        return sigmoid(z)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit(rows: np.ndarray, terms: np.ndarray, dense: np.ndarray, y: np.ndarray, n_terms: int,
        penalty: float = 3e-4, n_selected: int = 2048, steps: int = 80) -> Linear:
    """Fit with an L1 penalty by accelerated proximal gradient steps.

    Only the terms most associated with the label by a score test enter the fit.
    With one class only, the fit answers with that class.
    """
    n, rate = len(y), float(np.mean(y)) if len(y) else 0.0
    if rate in (0.0, 1.0):
        return Linear(np.zeros(n_terms), np.zeros(dense.shape[1]), 35.0 if rate else -35.0)
    seen = np.bincount(terms, minlength=n_terms)
    score = np.bincount(terms, y[rows] - rate, n_terms) ** 2 / np.maximum(seen, 1)
    score[seen < FEWEST] = 0
    chosen = np.sort(np.argsort(-score, kind="stable")[:n_selected])
    place = np.full(n_terms, -1)
    place[chosen] = np.arange(len(chosen))
    inside = place[terms] >= 0
    r, t = rows[inside], place[terms[inside]]
    k, d = len(chosen), dense.shape[1]
    w = np.zeros(k + d + 1)
    w[-1] = np.log(rate / (1 - rate))
    ahead, momentum, rate_ = w.copy(), 1.0, 1.0

    def margin(v):
        return np.bincount(r, v[t], n) + dense @ v[k:-1] + v[-1]

    def loss(z):
        return float(np.mean(np.logaddexp(0, z) - y * z))

    for _ in range(steps):
        z = margin(ahead)
        error = (sigmoid(z) - y) / n
        slope = np.concatenate([np.bincount(t, error[r], k), error @ dense, [error.sum()]])
        now, rate_ = loss(z), rate_ * 1.5
        while True:
            new = ahead - rate_ * slope
            new[:k] = np.sign(new[:k]) * np.maximum(np.abs(new[:k]) - rate_ * penalty, 0)
            step = new - ahead
            if loss(margin(new)) <= now + slope @ step + step @ step / (2 * rate_) + 1e-12:
                break
            rate_ /= 2
        if (ahead - new) @ (new - w) > 0:
            momentum = 1.0
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        if np.abs(new - w).max() < 1e-4:
            w = new
            break
        w, momentum = new, following
    full = np.zeros(n_terms)
    full[chosen] = w[:k]
    return Linear(full, w[k:-1], float(w[-1]))


def best_cut(probability: np.ndarray, y: np.ndarray) -> float:
    """The cut with the highest F1, halfway to the next lower probability."""
    if not len(y) or not y.any():
        return 0.5
    order = np.argsort(-probability, kind="stable")
    p, hits = probability[order], np.cumsum(y[order])
    f1 = 2 * hits / (y.sum() + np.arange(1, len(y) + 1))
    f1[:-1][p[:-1] == p[1:]] = 0  # equal scores fall on one side
    at = int(np.argmax(f1))
    below = p[at + 1] if at + 1 < len(p) else 0.0
    return float((p[at] + below) / 2)
