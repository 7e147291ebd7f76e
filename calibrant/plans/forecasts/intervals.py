"""Prediction intervals for the logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from calibrant.functions.numeric import finite_or_null, is_finite
from calibrant.operators.calibration import Alphas
from calibrant.operators.plot_samples import interval_sample
from calibrant.operators.prediction import with_intervals
from calibrant.plans import ALPHAS, SEED
from calibrant.plans.forecasts.inputs import (
    judged,
    read_forecasts,
    calibrate_models,
    with_catalog,
)

_INTERVAL_COLUMNS = ("forecast_id", "model_id", "y_pred", "y_obs", "lb", "ub")


def prediction_intervals(
    spark: SparkSession, folder: str, alpha: float = 0.25
) -> DataFrame:
    """Compute 75% intervals for validation and live predictions, setting ``is_covered`` where the outcome is known."""
    df = with_intervals(
        _read_predictions(spark, folder, "valid", "live"),
        calibrate_models(spark, folder, alpha),
    )
    return df.select(*_INTERVAL_COLUMNS, "is_covered")


def nonnegative_intervals(
    spark: SparkSession, folder: str, alpha: float = 0.01
) -> DataFrame:
    """Compute 99% intervals for models with a nonnegative target, clipping the lower bound at zero."""
    df = with_catalog(
        _read_predictions(spark, folder, "valid", "live"), folder, "nonnegative"
    ).filter("nonnegative")
    intervals_df = with_intervals(
        df, calibrate_models(spark, folder, alpha), nonnegative=True
    )
    return intervals_df.select(*_INTERVAL_COLUMNS, "is_covered")


def multi_alpha_intervals(
    spark: SparkSession, folder: str, alpha: Alphas = ALPHAS
) -> DataFrame:
    """Compute nested intervals for live predictions, one per alpha, clipped at zero for nonnegative targets."""
    df = with_catalog(_read_predictions(spark, folder, "live"), folder, "nonnegative")
    calibration = calibrate_models(spark, folder, alpha)
    intervals_df = with_intervals(
        df, calibration, observed=None, nonnegative=col("nonnegative"), clip_upper=True
    )
    return intervals_df.select("forecast_id", "alpha", "model_id", "y_pred", "lb", "ub")


def interval_diagnostic_sample(
    spark: SparkSession, folder: str, alpha: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Label 99% loss intervals as Covered or Uncovered and flag a 5% sample, stratified by loss, for plotting."""
    losses_df = with_catalog(
        judged(spark, folder, "valid"), folder, "target_kind"
    ).filter("target_kind = 'loss'")
    intervals_df = with_intervals(
        losses_df, calibrate_models(spark, folder, alpha), nonnegative=True
    )
    flagged_df = interval_sample(
        intervals_df,
        "forecast_id",
        0.05,
        seed,
        (0, 1000),
        (0, 20000),
        keep_unsampled=True,
    )
    return flagged_df.select(
        *_INTERVAL_COLUMNS, "coverage_label", "bin_no", "is_sampled"
    )


def _read_predictions(spark: SparkSession, folder: str, *sample_sets: str) -> DataFrame:
    return (
        read_forecasts(spark, folder, *sample_sets)
        .filter(is_finite("y_pred"))
        .withColumn("y_obs", finite_or_null("y_obs"))
    )
