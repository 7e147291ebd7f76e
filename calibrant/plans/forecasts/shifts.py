"""Jobs for distribution shift from the calibration data: covariate shift, outliers and drift over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from calibrant.functions.conformal import absolute_error
from calibrant.functions.numeric import is_finite
from calibrant.operators.drift import drift_by_period
from calibrant.operators.joins import lookup_join
from calibrant.operators.keys import get_latest_values
from calibrant.operators.outliers import screen_outliers
from calibrant.operators.weighting import shifted_thresholds
from calibrant.plans.forecasts.inputs import BY_MODEL, judged, read_forecasts
from calibrant.sources.tables import read_table


def covariate_shift_intervals(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Compute 90% intervals for live predictions, weighting calibration rows to match the live region distribution."""
    live_df = _read_live_forecasts(spark, folder)
    covariates = ["region_code"]
    thresholds_df = shifted_thresholds(
        judged(spark, folder, "calib"),
        absolute_error(),
        live_df,
        alpha,
        covariates,
        BY_MODEL,
    )
    return lookup_join(live_df, thresholds_df, [*BY_MODEL, *covariates]).selectExpr(
        "forecast_id",
        "model_id",
        "region_code",
        "y_pred",
        "weight AS zone_weight",
        "qhat",
        "y_pred - qhat AS lb",
        "y_pred + qhat AS ub",
    )


def outcome_outlier_screen(
    spark: SparkSession, folder: str, alpha: float = 0.25
) -> DataFrame:
    """Flag live predictions whose error against the latest outcome is an outlier, at a 25% false discovery rate.

    The rate is an upper bound in expectation per model, provided inliers are exchangeable with the calibration rows.
    """
    outcomes_df = get_latest_values(
        read_table(spark, folder, "late_outcomes"),
        "forecast_id",
        "y_obs",
        "observed_at",
    )
    joined_df = (
        _read_live_forecasts(spark, folder)
        .drop("y_obs")
        .join(outcomes_df, "forecast_id")
    )
    score = absolute_error().alias("score")
    cases_df = joined_df.select(
        "forecast_id", "model_id", col("y_obs").alias("outcome"), score
    )
    calib_df = judged(spark, folder, "calib").select("model_id", score)
    return screen_outliers(cases_df, calib_df, "forecast_id", alpha, BY_MODEL)


def exchangeability_audit(
    spark: SparkSession, folder: str, alpha: float = 0.01
) -> DataFrame:
    """Test at the 1% level whether each model's monthly error distribution differs from that of all prior months."""
    df = judged(spark, folder, "calib", "valid").withColumn(
        "month_start", trunc("scored_at", "month")
    )
    drift_df = drift_by_period(df, absolute_error(), "month_start", BY_MODEL, alpha)
    return drift_df.withColumnRenamed("n_period", "n_month")


def _read_live_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_forecasts(spark, folder, "live").filter(is_finite("y_pred"))
