"""Unpenalised log-linear models, used as an interpretable baseline for boosted models.

Each Newton step is one aggregation over the rows. Unlike Spark ML's generalized linear regression,
the solver backtracks when a step would increase the loss, accepts constant or collinear features, and
detects when no finite optimum exists.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    explode,
    expr,
    lit,
    try_divide,
)

from calibrant.functions.arrays import constant_array
from calibrant.models.losses import Likelihood

_MAX_SCANS = 100
_STEP_TOLERANCE = 1e-7
_EIGENVALUE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogLinearModel:
    """A model that predicts ``exp(intercept + sum of coefficient * feature)``, on the features' original scale."""

    intercept: float
    coefficients: dict[str, float]
    converged: bool

    def transform(self, rows: DataFrame, output_col: str = "y_pred") -> DataFrame:
        """Add a column with the predicted mean per unit of exposure."""
        terms = [col(name) * weight for name, weight in self.coefficients.items()]
        return rows.withColumn(output_col, exp(sum(terms, lit(self.intercept))))


def fit_log_linear(
    rows: DataFrame,
    features: Sequence[str],
    loss: Likelihood,
    observed: str,
    exposure: str | None = None,
) -> LogLinearModel:
    """Fit a log-linear model that minimises ``loss``. The mean of ``observed`` is ``exposure`` times the prediction.

    All values must be finite, and ``rows`` is scanned about ten times. Check ``converged`` before using the model.
    """
    weight = lit(1.0) if exposure is None else col(exposure)
    columns = [col(name).cast("double") for name in features]
    rate, feature_means, covariance = rows.agg(
        try_divide(F.sum(observed), F.sum(weight)),
        array(*map(avg, columns)),
        array(
            *[
                covar_pop(columns[i], columns[j])
                for i, j in zip(*np.triu_indices(len(columns)))
            ]
        ),
    ).first()
    if not rate:
        return LogLinearModel(-math.inf, dict.fromkeys(features, 0.0), converged=False)

    design = [lit(1.0), *[value - mean for value, mean in zip(columns, feature_means)]]
    objective = _Objective(rows, design, loss, col(observed), weight)
    initial_weights = np.array([math.log(rate), *[0.0] * len(features)])
    weights, converged = _minimize_newton(
        objective, initial_weights, _whitening_basis(_to_symmetric_matrix(covariance))
    )
    intercept = float(weights[0] - weights[1:] @ feature_means)
    return LogLinearModel(
        intercept, dict(zip(features, weights[1:].tolist())), converged
    )


class _Objective:
    """Evaluates the total loss, gradient and Hessian for a given weight vector."""

    def __init__(
        self,
        rows: DataFrame,
        design: list[Column],
        loss: Likelihood,
        observed: Column,
        exposure: Column,
    ):
        self.size = len(design)
        self.rows = rows.select(observed, exposure, *design).toDF(
            "_y", "_exposure", *self._terms("_x{0}")
        )
        self.log_mean = expr(" + ".join(self._terms("_weights[{0}] * _x{0}")))
        y = col("_y")
        mean = expr("_exposure * exp(_log_mean)")
        gradient, hessian = loss.derivatives(y, mean)
        self.parts = {
            "_loss": loss.objective(y, mean, col("_log_mean")),
            "_g": gradient,
            "_h": hessian,
        }
        hessian_exprs = [
            f"sum(_h * _x{i} * _x{j})" for i, j in zip(*np.triu_indices(self.size))
        ]
        self.sums = f"array({', '.join(['sum(_loss)', *self._terms('sum(_g * _x{0})'), *hessian_exprs])})"

    def __call__(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        # Pass the weights as data rather than literals so that Spark's generated code is the same in every scan.
        weights_col = explode(constant_array([weights.tolist()], "array<double>"))
        df = (
            self.rows.withColumn("_weights", weights_col)
            .withColumn("_log_mean", self.log_mean)
            .withColumns(self.parts)
        )
        sums = df.selectExpr(self.sums).first()[0]
        return (
            sums[0],
            np.array(sums[1 : self.size + 1]),
            _to_symmetric_matrix(sums[self.size + 1 :]),
        )

    def _terms(self, template: str) -> list[str]:
        return [template.format(i) for i in range(self.size)]


def _minimize_newton(
    objective: _Objective, weights: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run damped Newton steps within the span of ``basis``. Return the weights and whether they converged."""
    best_loss, step = math.inf, np.zeros_like(weights)
    for _ in range(_MAX_SCANS):
        loss, gradient, hessian = objective(weights + step)
        if not loss <= best_loss + _EIGENVALUE_TOLERANCE * abs(best_loss):
            step /= 2
            continue
        best_loss, weights = loss, weights + step
        hessian = basis.T @ hessian @ basis
        if (
            not np.isfinite(hessian).all()
            or np.linalg.cond(hessian) > 1 / _EIGENVALUE_TOLERANCE
        ):
            # The Hessian is ill-conditioned: the loss is nearly flat in a direction where it is still decreasing.
            break
        whitened_step = -np.linalg.solve(hessian, basis.T @ gradient)
        step = basis @ whitened_step
        if np.abs(whitened_step).max() < _STEP_TOLERANCE:
            return weights + step, True
    return weights, False


def _whitening_basis(covariance: np.ndarray) -> np.ndarray:
    """Return basis columns for the intercept and each direction in which the features vary, scaled to unit variance."""
    stddev = np.sqrt(np.diag(covariance))
    stddev[stddev == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    nonzero = eigenvalues > _EIGENVALUE_TOLERANCE
    basis = np.pad(
        eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero]) / stddev[:, None],
        ((1, 0), (1, 0)),
    )
    basis[0, 0] = 1.0
    return basis


def _to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    matrix = np.zeros((math.isqrt(2 * len(upper_triangle)),) * 2)
    matrix[np.triu_indices(len(matrix))] = upper_triangle
    return matrix + np.triu(matrix, 1).T
