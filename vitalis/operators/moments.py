"""Elastic nets from sums alone: many settings and folds for one pass over the rows.

Everything a linear model needs to know about its rows is their number, the
sums of the variables and the sums of their products. These sums are added up
once per fold; the rows without a fold are then all sums less those of the fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Number of rows, and sums and sums of products of the features and the label (the last variable)."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.sums + other.sums, self.products + other.products)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.sums - other.sums, self.products - other.products)

    def squared_error(self, weights: np.ndarray, intercept: float) -> float:
        """Sum of the squared residuals of a model over these rows."""
        residual = np.append(-weights, 1.0)
        return float(residual @ self.products @ residual - 2 * intercept * (residual @ self.sums) + self.n * intercept**2)


def moments_by(rows: DataFrame, group: Column, variable_sets: Sequence[Sequence[Column]]) -> list[dict[int, Moments]]:
    """The moments of each set of variables (features, then label) in every group of rows, from one aggregate."""
    aggregates = []
    for variables in variable_sets:
        numbers = [v.cast("double") for v in variables]
        products = [F.sum(a * b) for i, a in enumerate(numbers) for b in numbers[i:]]
        aggregates.append(F.array(*(F.sum(v) for v in numbers), *products))
    found: list[dict[int, Moments]] = [{} for _ in variable_sets]
    for name, n, *sets in rows.groupBy(group).agg(F.count(F.lit(1)), *aggregates).collect():
        for moments, values in zip(found, sets):
            width = len(variable_sets[0])
            products = np.zeros((width, width))
            products[np.triu_indices(width)] = values[width:]
            moments[name] = Moments(n, np.array(values[:width]), products + np.triu(products, 1).T)
    return found


def fit_from_moments(moments: Moments, penalty: float, l1_share: float, tolerance: float = 1e-13) -> tuple[np.ndarray, float]:
    """Weights and intercept of the elastic net over the rows behind ``moments``, iterated until they stand still.

    Features and label are standardised by their population deviations, and the
    penalty is divided by the label's; constant features get no weight.
    """
    mean = moments.sums / moments.n
    covariance = moments.products / moments.n - np.outer(mean, mean)
    deviation = np.sqrt(np.clip(np.diag(covariance), 0, None))
    used = np.flatnonzero(deviation[:-1] > 1e-12 * (1 + np.abs(mean[:-1])))
    weights = np.zeros(len(mean) - 1)
    if deviation[-1] > 0:
        together = covariance[np.ix_(used, used)] / np.outer(deviation[used], deviation[used])
        with_label = covariance[used, -1] / (deviation[used] * deviation[-1])
        strength, standard, change = penalty / deviation[-1], np.zeros(len(used)), 1.0
        while change > tolerance:
            change = 0.0
            for j in range(len(used)):
                pull = with_label[j] - together[j] @ standard + standard[j]
                value = np.sign(pull) * max(abs(pull) - strength * l1_share, 0.0) / (1 + strength * (1 - l1_share))
                change, standard[j] = max(change, abs(value - standard[j])), value
        weights[used] = standard * deviation[-1] / deviation[used]
    return weights, float(mean[-1] - weights @ mean[:-1])
