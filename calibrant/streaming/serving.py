"""Serve prediction intervals and prediction sets on a stream, using precalibrated thresholds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, get, when

from calibrant.functions.conformal import (
    is_probability_array,
    most_probable_label,
    set_mask,
)
from calibrant.operators.calibration import Calibration
from calibrant.operators.prediction import with_intervals, with_sets
from calibrant.streaming.running import RunningJob, append_batches


def serve_intervals(
    predictions: DataFrame,
    calibration: Calibration,
    output_dir: str,
    predicted: str = "y_pred",
    nonnegative: Column | bool = False,
    interval: str | None = None,
    enrich: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> RunningJob:
    """Append every prediction with its ``lb`` and ``ub`` to the ``intervals`` output.

    ``enrich`` is applied to each micro-batch first, e.g. to look up the columns that ``nonnegative`` references.
    """

    def add_intervals(batch_df: DataFrame) -> DataFrame:
        return with_intervals(
            enrich(batch_df), calibration, predicted, None, nonnegative
        )

    return append_batches(predictions, add_intervals, output_dir, "intervals", interval)


def serve_sets(
    predictions: DataFrame,
    calibration: Calibration,
    output_dir: str,
    labels: str,
    probs: str = "probs",
    interval: str | None = None,
    enrich: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> RunningJob:
    """Append every row with ``pred_label``, ``pred_set`` and ``pred_set_size`` to the ``sets`` output.

    Rows without one probability per element of the array column ``labels`` go to ``malformed``
    instead. Both outputs are views of the same table, so each batch commits to them atomically.
    ``enrich`` is applied to each micro-batch first, e.g. to look up the labels.
    """
    is_valid = is_probability_array(probs, array_size(labels))
    valid_probs = when(expr("status = 'scored'"), col(probs))
    status = when(is_valid, "scored").otherwise("malformed")
    top_label = get(labels, most_probable_label(valid_probs))

    def add_prediction_sets(batch_df: DataFrame) -> DataFrame:
        df = calibration.attach(enrich(batch_df)).withColumn("status", status)
        return (
            with_sets(df, set_mask(valid_probs), labels)
            .withColumn("pred_label", top_label)
            .drop(labels, "pred_mask")
        )

    job = append_batches(
        predictions, add_prediction_sets, output_dir, "cases", interval
    )
    outputs = {
        "sets": lambda: job.read("cases").filter("status = 'scored'").drop("status"),
        "malformed": lambda: job.read("cases")
        .filter("status = 'malformed'")
        .select(predictions.drop(labels).columns),
    }
    return RunningJob(job.queries, outputs)
