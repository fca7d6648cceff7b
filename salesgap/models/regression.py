"""Linear models whose features and predictions are SQL expressions.

Fitting aggregates the feature cross-products, which are additive across partitions and folds, and
solves the normal equations, whose size depends only on the feature count. All cross-validation folds
therefore share one pass. Constant, collinear or empty training data still yields finite coefficients.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from salesgap.functions import exprs

# Iteration limit. A fit that fails to converge raises instead of returning a partial result.
MAX_PASSES = 500


def cross_products(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1D",
    fold: str = "0",
    folds: int = 1,
) -> np.ndarray:
    """Compute the weighted Gram matrix ``X'WX`` for each fold, with ``X'Wy`` as its last column."""
    num_features = len(features)
    training_df = rows.selectExpr(
        f"{fold} AS _fold",
        f"{weight} AS _weight",
        *(f"double({x}) AS _x{i}" for i, x in enumerate([*features, label])),
    )
    upper_indices = [
        (i, j) for i in range(num_features) for j in range(i, num_features + 1)
    ]
    sum_exprs = ", ".join(f"sum(_weight * _x{i} * _x{j})" for i, j in upper_indices)
    products = np.zeros((folds, num_features + 1, num_features + 1))
    for fold_index, values in (
        training_df.groupBy("_fold").agg(*exprs(f"array({sum_exprs})")).collect()
    ):
        for (i, j), value in zip(upper_indices, values):
            products[fold_index, i, j] = products[fold_index, j, i] = value
    return products[:, :num_features]


def _solve_coefficients(products: np.ndarray, ridge: float) -> np.ndarray:
    gram, moments = products[:, :-1], products[:, -1]
    return np.linalg.lstsq(gram + ridge * np.eye(len(gram)), moments, rcond=None)[0]


def _linear_expression(coefficients: np.ndarray, features: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"{float(c)!r}D * ({x})" for c, x in zip(coefficients, features))
        + ")"
    )


def solve_least_squares(
    products: np.ndarray, features: Sequence[str], ridge: float
) -> str:
    """Return the least-squares model for one cross-product matrix as a SQL expression."""
    return _linear_expression(_solve_coefficients(products, ridge), features)


def _fit_irls(
    reweight: Callable[[str], np.ndarray],
    features: Sequence[str],
    ridge: float,
    tolerance: float,
) -> str:
    """Run iteratively reweighted least squares (IRLS) until no coefficient changes by more than ``tolerance``."""
    coefficients = np.zeros(len(features))
    for _ in range(MAX_PASSES):
        previous = coefficients
        coefficients = _solve_coefficients(
            reweight(_linear_expression(coefficients, features)), ridge
        )
        if np.abs(coefficients - previous).max() <= tolerance:
            return _linear_expression(coefficients, features)
    raise RuntimeError(f"the fit did not settle within {MAX_PASSES} passes")


def fit_median(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    floor: float,
    ridge: float,
    tolerance: float,
) -> str:
    """Fit a median regression by IRLS, weighting each row by ``1 / max(abs(residual), floor)``."""

    def reweight(prediction: str) -> np.ndarray:
        return cross_products(
            rows,
            features,
            label,
            f"1 / greatest(abs({label} - {prediction}), {floor}D)",
        )[0]

    return _fit_irls(reweight, features, ridge, tolerance)


def fit_logistic(
    rows: DataFrame, features: Sequence[str], label: str, ridge: float, tolerance: float
) -> str:
    """Fit a logistic regression, one Newton step per pass, and return a SQL expression for P(``label`` is true)."""

    def reweight(log_odds: str) -> np.ndarray:
        scored_df = rows.selectExpr(
            "*",
            f"{log_odds} AS _log_odds",
            "1 / (1 + exp(-_log_odds)) AS _p",
            "greatest(_p * (1 - _p), 1E-6) AS _slope",
        )
        return cross_products(
            scored_df, features, f"_log_odds + (int({label}) - _p) / _slope", "_slope"
        )[0]

    return f"1 / (1 + exp(-{_fit_irls(reweight, features, ridge, tolerance)}))"
