"""Evaluation metrics for point predictions.

Predictions and observations must be finite; filter with ``functions.conformal.is_evaluable`` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, try_divide

from calibrant.functions.numeric import ColumnOrName, column
from calibrant.operators.binning import approx_quantile_bins, quantile_bins


def accuracy(
    rows: DataFrame,
    predicted: ColumnOrName,
    observed: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and ``accuracy`` per group."""
    is_correct = column(predicted) == column(observed)
    counts = rows.groupBy(*by).agg(
        count("*").alias("n_rows"), count_if(is_correct).alias("n_correct")
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def residual(
    predicted: ColumnOrName = "y_pred", observed: ColumnOrName = "y_obs"
) -> Column:
    """Return the observed value minus the predicted value."""
    return column(observed) - column(predicted)


def rmse(
    predicted: ColumnOrName = "y_pred", observed: ColumnOrName = "y_obs"
) -> Column:
    """Return an aggregate expression for the unweighted root mean squared error."""
    error = residual(predicted, observed).cast("double")
    return sqrt(avg(error * error))


def residual_summary(
    rows: DataFrame,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``min_residual`` and ``max_residual`` per group."""
    error = residual(predicted, observed)
    return rows.groupBy(*by).agg(
        count("*").alias("n_rows"),
        rmse(predicted, observed).alias("rmse"),
        F.min(error).alias("min_residual"),
        F.max(error).alias("max_residual"),
    )


def totals(
    rows: DataFrame,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``predicted_total`` and ``observed_total`` per group, to check for aggregate bias."""
    return rows.groupBy(*by).agg(
        *extra,
        count("*").alias("n_rows"),
        F.sum(predicted).alias("predicted_total"),
        F.sum(observed).cast("double").alias("observed_total"),
    )


def lift_table(
    rows: DataFrame,
    tie_break: str,
    n_bins: int = 10,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Compute predicted and observed totals per exact quantile bin of the prediction, in long format.

    For a model that ranks well, observed totals increase with the bin number. Returns ``bin_no``,
    ``measure_name`` (Predicted or Observed), ``n_rows`` and ``total_value``.
    """
    bin_keys = [*by, "bin_no"]
    wide = totals(
        quantile_bins(rows, [predicted, tie_break], n_bins, by),
        bin_keys,
        predicted,
        observed,
    )
    measures = [
        col("predicted_total").alias("Predicted"),
        col("observed_total").alias("Observed"),
    ]
    unpivoted = wide.unpivot(
        [*bin_keys, "n_rows"], measures, "measure_name", "total_value"
    )
    return unpivoted.select(*bin_keys, "measure_name", "n_rows", "total_value")


def approx_lift_table(
    rows: DataFrame,
    n_bins: int = 10,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Compute :func:`totals`, ``min_pred`` and ``max_pred`` per quantile bin; only the bin edges are approximate."""
    range_aggs = [
        F.min(predicted).alias("min_pred"),
        F.max(predicted).alias("max_pred"),
    ]
    return totals(
        approx_quantile_bins(rows, predicted, n_bins, by),
        [*by, "bin_no"],
        predicted,
        observed,
        range_aggs,
    )
