"""Compute means and covariances in one distributed pass, and fit linear models from them."""

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# A correlation matrix with an eigenvalue below this is treated as singular, allowing for floating-point error.
SINGULARITY_THRESHOLD = 1e-10


class Moments(NamedTuple):
    """Row count, means and k-by-k sample covariance matrix of k columns. Constant columns have zero covariance."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def has_constant(self) -> bool:
        return bool((np.diag(self.covariance) <= 0).any())

    @property
    def correlation(self) -> np.ndarray:
        stddev = np.sqrt(np.diag(self.covariance))
        return self.covariance / np.outer(stddev, stddev)

    @property
    def is_singular(self) -> bool:
        return (
            self.has_constant
            or np.linalg.eigvalsh(self.correlation)[0] < SINGULARITY_THRESHOLD
        )


def compute_moments(df: DataFrame, columns: Sequence[Column]) -> Moments:
    """Compute the moments of columns that contain no nulls. Sums of products are precise enough for log-scale data."""
    num_columns = len(columns)
    names = [f"x{index}" for index in range(num_columns)]
    upper_indices = np.triu_indices(num_columns)
    count, sums, has_variance, product_sums = (
        df.select(
            *(column.cast("double").alias(name) for column, name in zip(columns, names))
        )
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'sum({name})' for name in names)})",
            f"array({', '.join(f'min({name}) < max({name})' for name in names)})",
            f"array({', '.join(f'sum(x{i} * x{j})' for i, j in zip(*upper_indices))})",
        )
        .first()
    )
    covariance = np.zeros((num_columns, num_columns))
    if count == 0:
        return Moments(0, np.zeros(num_columns), covariance)
    mean = np.array(sums) / count
    covariance[upper_indices] = covariance.T[upper_indices] = product_sums
    covariance = (covariance - count * np.outer(mean, mean)) / max(count - 1, 1)
    return Moments(count, mean, covariance * np.outer(has_variance, has_variance))


def weighted_sum(
    columns: Sequence[Column], weights: np.ndarray, intercept: float = 0.0
) -> Column:
    return reduce(
        add,
        (column * float(weight) for column, weight in zip(columns, weights)),
        lit(float(intercept)),
    )


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    ridge_penalty: float = 1e-6,
) -> Column:
    """Fit a least-squares model on `df` and return its prediction as a column expression over `features`.

    A small ridge penalty keeps the fit stable with collinear or constant features. Empty input predicts 0.
    """
    _, mean, covariance = compute_moments(df, [*features, target])
    weights = np.linalg.solve(
        covariance[:-1, :-1] + ridge_penalty * np.eye(len(features)),
        covariance[:-1, -1],
    )
    return weighted_sum(features, weights, mean[-1] - weights @ mean[:-1])
