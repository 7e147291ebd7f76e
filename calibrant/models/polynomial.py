"""Univariate least-squares polynomial regression, computed from power sums."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from calibrant.functions.numeric import is_finite


@dataclass(frozen=True)
class PolynomialModel:
    """A polynomial whose ``weights`` apply to powers of ``(x - centre) / scale``, for numerical stability.

    ``leverage_weights`` are the coefficients of the polynomial ``v' (X'X)^-1 v`` in the same standardised variable.
    """

    x: str
    centre: float
    scale: float
    weights: tuple[float, ...]
    n_train: int
    leverage_weights: tuple[float, ...]

    @property
    def coefficients(self) -> list[float]:
        """The coefficients of ``x**0, x**1, ...`` on the original scale."""
        expanded = Polynomial(self.weights)(
            Polynomial([-self.centre, 1]) / self.scale
        ).coef
        return np.pad(expanded, (0, len(self.weights) - len(expanded))).tolist()

    def prediction(self) -> Column:
        """Return the fitted value at each row's ``x``."""
        return self._evaluate(self.weights)

    def leverage(self) -> Column:
        """Return the variance of the fitted value at each row's ``x``, relative to the noise variance."""
        return self._evaluate(self.leverage_weights)

    def transform(self, df: DataFrame, output_col: str = "y_pred") -> DataFrame:
        """Add the fitted value as ``output_col``."""
        return df.withColumn(output_col, self.prediction())

    def _evaluate(self, weights: Sequence[float]) -> Column:
        z = (col(self.x) - self.centre) / self.scale
        value = lit(weights[-1])
        for weight in reversed(weights[:-1]):
            value = value * z + weight
        return value


def fit_polynomials(
    train_df: DataFrame, degrees: Sequence[int], x: str = "x", y: str = "y"
) -> dict[int, PolynomialModel]:
    """Fit a polynomial of each degree to the rows with finite ``x`` and ``y``. All fits share the same two scans.

    A degree is omitted from the result unless the number of distinct ``x`` values exceeds it.
    """
    valid_df = train_df.filter(is_finite(x) & is_finite(y))
    n_train, centre, scale, n_distinct = valid_df.agg(
        count("*"), avg(x), stddev_pop(x), approx_count_distinct(x)
    ).first()
    n_required = max(degrees) + 1
    if n_distinct < 4 * n_required:
        n_distinct = len(valid_df.select(x).distinct().take(n_required))
    degrees = [degree for degree in degrees if degree < n_distinct]
    if not degrees:
        return {}

    scale = scale or 1.0
    z = (col(x) - centre) / scale
    powers = [lit(1.0)]
    for _ in range(2 * max(degrees)):
        powers.append(powers[-1] * z)
    projection_exprs = [F.sum(power * col(y)) for power in powers[: max(degrees) + 1]]
    moments, projections = valid_df.agg(
        array(*map(F.sum, powers)), array(*projection_exprs)
    ).first()

    def fit_degree(degree: int) -> PolynomialModel:
        gram = [moments[row : row + degree + 1] for row in range(degree + 1)]
        weights = np.linalg.lstsq(gram, projections[: degree + 1])[0]
        flipped_inverse = np.linalg.pinv(gram)[::-1]
        leverage = tuple(
            float(flipped_inverse.trace(power - degree))
            for power in range(2 * degree + 1)
        )
        return PolynomialModel(
            x, centre, scale, tuple(weights.tolist()), n_train, leverage
        )

    return {degree: fit_degree(degree) for degree in degrees}
