"""Splitting a series into the periods of steady change that fit it best."""

from __future__ import annotations

import numpy as np


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared error of the least-squares line over every stretch of points, from point i to point j."""
    x, y = x - x.mean(), y - y.mean()
    powers = np.stack([np.ones_like(x), x, y, x * x, x * y, y * y])
    before = np.concatenate([np.zeros((6, 1)), powers.cumsum(axis=1)], axis=1)
    n, sx, sy, sxx, sxy, syy = before[:, None, 1:] - before[:, :-1, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        spread, together = sxx - sx * sx / n, sxy - sx * sy / n
        errors = syy - sy * sy / n - np.where(spread > 0, together * together / spread, 0.0)
    return np.where(np.tri(len(x), k=-1, dtype=bool), np.inf, np.maximum(errors, 0.0))


def best_periods(x: np.ndarray, y: np.ndarray, shortest: int = 5, cost: float = 3.0, least_error: float = 1e-6) -> list[tuple[int, int]]:
    """First and last point of each period of the best split into periods of at least ``shortest`` points.

    For n points in k periods with the total squared error E, the best split has
    the smallest n ln(E / n) + cost k ln(n): a further period must earn its
    place. An error below ``least_error`` per point counts as that. On ties there
    are fewer periods. Without ``shortest`` points there are none.
    """
    n = len(x)
    errors = line_errors(x, y)
    errors[np.subtract.outer(np.arange(n), np.arange(n)) > 1 - shortest] = np.inf
    best, choice = np.full(n + 1, np.inf), None
    best[0] = 0.0
    splits, lowest = [], np.inf
    for k in range(1, n // shortest + 1):
        # The error of k periods up to each point, over all places where the last one can begin.
        totals = best[:n, None] + errors
        splits.append(totals.argmin(axis=0))
        best = np.concatenate([[np.inf], totals.min(axis=0)])
        score = n * np.log(max(best[n] / n, least_error)) + cost * k * np.log(n)
        if score < lowest:
            lowest, choice = score, k
    periods, end = [], n
    for k in range(choice or 0, 0, -1):
        begin = int(splits[k - 1][end - 1])
        periods.append((begin, end - 1))
        end = begin
    return periods[::-1]
