"""Samples for residual and interval plots, stratified by quantile of the plotted value to preserve the tails."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from calibrant.functions.randomness import Key
from calibrant.operators.metrics import residual
from calibrant.operators.splits import sample_by_quantile

Range = tuple[float, float]

UNBOUNDED_RANGE: Range = (-math.inf, math.inf)


def residual_sample(
    rows: DataFrame,
    key: Key,
    fraction: float | None = None,
    seed: int | None = None,
    predicted_range: Range = UNBOUNDED_RANGE,
    residual_range: Range = UNBOUNDED_RANGE,
    n_bins: int = 10,
    by: tuple[str, ...] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Add ``residual`` and filter the rows to the given inclusive ranges.

    If ``fraction`` is set, sample that fraction of each residual quantile bin and add ``bin_no``.
    """
    in_range = rows.withColumn("residual", residual(predicted, observed)).filter(
        col(predicted).between(*predicted_range)
        & col("residual").between(*residual_range)
    )
    if fraction is None:
        return in_range
    return (
        sample_by_quantile(in_range, key, "residual", fraction, seed, n_bins, by)
        .filter("is_sampled")
        .drop("is_sampled")
    )


def interval_sample(
    intervals: DataFrame,
    key: Key,
    fraction: float | None = None,
    seed: int | None = None,
    predicted_range: Range = UNBOUNDED_RANGE,
    observed_range: Range = UNBOUNDED_RANGE,
    n_bins: int = 100,
    keep_unsampled: bool = False,
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Filter the intervals to the given inclusive ranges and add a ``coverage_label`` of Covered or Uncovered.

    If ``fraction`` is set, ``is_sampled`` flags that fraction of each quantile bin of the observed value.
    Unsampled rows are dropped unless ``keep_unsampled`` is set.
    """
    in_range = intervals.filter(
        col(predicted).between(*predicted_range)
        & col(observed).between(*observed_range)
    )
    in_range = in_range.withColumn(
        "coverage_label", expr("IF(is_covered, 'Covered', 'Uncovered')")
    )
    if fraction is None:
        return in_range
    flagged = sample_by_quantile(in_range, key, observed, fraction, seed, n_bins)
    return flagged if keep_unsampled else flagged.filter("is_sampled")
