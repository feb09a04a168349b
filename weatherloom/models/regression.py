"""Linear and logistic regression from sufficient statistics that Spark aggregates in one pass.

Only these statistics are collected to the driver. Their size depends on the features, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, exp, expr

# Inputs are quantized to this many steps per unit so that their products sum exactly in any order,
# which makes the fit deterministic.
_STEPS = 256

_NEWTON_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with one weight per feature. Features are SQL expressions that must never be null."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    examples: int

    def value(self) -> Column:
        """Return the weighted sum of the features."""
        return expr(
            " + ".join(
                f"{weight!r}D * ({feature})"
                for weight, feature in zip(self.weights, self.features)
            )
        )

    def probability(self) -> Column:
        """Convert ``value`` from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, ridge: float
) -> LinearModel:
    """Fit a ridge regression of ``target`` on ``features``. All weights are zero if ``df`` is empty."""
    num_features = len(features)
    terms = ", ".join(
        f"rint(({term}) * {_STEPS}) / {_STEPS}" for term in (*features, target)
    )
    products = (
        expr(f"sum(term * terms[{index}])") for index in range(num_features + 1)
    )
    sums = (
        df.selectExpr(f"array({terms}) AS terms")
        .selectExpr("terms", "posexplode(terms) AS (position, term)")
        .groupBy("position")
        .agg(count("*"), *products)
        .collect()
    )
    if not sums:
        return LinearModel(tuple(features), (0.0,) * num_features, 0)
    moments = np.array(sorted(sums))[:num_features, 2:]
    weights = np.linalg.solve(
        moments[:, :num_features] + ridge * np.eye(num_features),
        moments[:, num_features],
    )
    return LinearModel(tuple(features), tuple(weights.tolist()), sums[0][1])


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, ridge: float
) -> LinearModel:
    """Fit a ridge-penalised logistic regression of the boolean ``label``.

    Features must have low cardinality: rows are counted per combination of feature values, and
    Newton's method runs on those counts on the driver instead of rescanning the data in every iteration.
    """
    num_features = len(features)
    feature_columns = [
        expr(f"double({feature})").alias(f"feature_{index}")
        for index, feature in enumerate(features)
    ]
    group_counts = (
        df.groupBy(*feature_columns).agg(count("*"), count_if(expr(label))).collect()
    )
    table = np.array(sorted(group_counts), dtype=float).reshape(-1, num_features + 2)
    inputs = table[:, :num_features]
    totals = table[:, num_features]
    positives = table[:, num_features + 1]

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(num_features)
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -inputs @ weights))
        gradient = inputs.T @ (totals * probabilities - positives) + ridge * weights
        hessian = (
            inputs.T * (totals * probabilities * (1 - probabilities))
        ) @ inputs + ridge * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            return LinearModel(
                tuple(features), tuple(weights.tolist()), int(totals.sum())
            )
    raise ArithmeticError(
        f"The regression has not converged after {_NEWTON_STEPS} steps; try a larger ridge."
    )
