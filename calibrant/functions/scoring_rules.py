"""Proper scoring rules: losses whose expected value is minimised by the true mean or the true quantiles.

Each returns null for invalid inputs, so aggregations skip those rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log, nanvl, when

from calibrant.functions.numeric import (
    ColumnOrName,
    column,
    is_finite,
    is_finite_positive,
)


def poisson_deviance(observed: ColumnOrName, mean: ColumnOrName) -> Column:
    """Compute the Poisson deviance for a finite non-negative count and a finite positive mean."""
    observed = column(observed).cast("double")
    mean = column(mean)
    half_deviance = (
        when(observed > 0, observed * log(observed / mean)).otherwise(0.0)
        - observed
        + mean
    )
    return when(
        is_finite(observed) & (observed >= 0) & is_finite_positive(mean),
        2 * half_deviance,
    )


def gamma_deviance(observed: ColumnOrName, mean: ColumnOrName) -> Column:
    """Compute the gamma deviance for an observation and a mean that are both finite and positive."""
    ratio = column(observed).cast("double") / column(mean)
    return when(
        is_finite_positive(observed) & is_finite_positive(mean),
        2 * (ratio - 1 - log(ratio)),
    )


def interval_penalties(
    alpha: Column | float,
    lower: ColumnOrName = "lb",
    upper: ColumnOrName = "ub",
    observed: ColumnOrName = "y_obs",
) -> tuple[Column, Column, Column]:
    """Return the three components of the interval score (Gneiting and Raftery, 2007).

    They are the width, and ``2 / alpha`` times the distance by which the observation falls below and above the
    interval. All are null unless the observation is finite and both bounds are present.
    """
    lower, upper, observed = (
        column(value).cast("double") for value in (lower, upper, observed)
    )
    width = nanvl(upper - lower, lit(None))
    miss_penalties = (
        2 / lit(alpha) * greatest(gap, lit(0.0))
        for gap in (lower - observed, observed - upper)
    )
    return tuple(
        when(is_finite(observed) & width.isNotNull(), penalty)
        for penalty in (width, *miss_penalties)
    )
