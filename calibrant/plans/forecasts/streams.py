"""Streaming jobs over the prediction log. Each job processes all available files and returns its output.

Pass the same ``output`` folder again to resume: the stored thresholds are reused and only new files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from calibrant.functions.numeric import finite_or_null
from calibrant.operators.calibration import Calibration
from calibrant.plans.forecasts.inputs import calibrate_models, with_catalog
from calibrant.session import new_scratch_folder
from calibrant.sources.outputs import register_run_settings
from calibrant.sources.tables import stream_table
from calibrant.streaming.monitoring import (
    monitor_outcome_coverage,
    monitor_weekly_coverage,
)
from calibrant.streaming.serving import serve_intervals


def stream_prediction_intervals(
    spark: SparkSession, folder: str, output: str | None = None, alpha: float = 0.01
) -> DataFrame:
    """Attach 99% intervals to live predictions as they arrive, clipped at zero for nonnegative targets."""
    output = output or new_scratch_folder(spark, "live-intervals")
    live_forecasts = _read_forecast_stream(spark, folder, "live").select(
        "forecast_id", "model_id", "scored_at", finite_or_null("y_pred").alias("y_pred")
    )
    calibration = _load_or_calibrate(spark, folder, output, alpha)

    def add_nonnegative_flag(batch: DataFrame) -> DataFrame:
        return with_catalog(batch, folder, "nonnegative")

    job = serve_intervals(
        live_forecasts,
        calibration,
        output,
        nonnegative=col("nonnegative"),
        enrich=add_nonnegative_flag,
    )
    return job.wait().read("intervals").select(*live_forecasts.columns, "lb", "ub")


def stream_weekly_coverage(
    spark: SparkSession, folder: str, output: str | None = None, alpha: float = 0.1
) -> DataFrame:
    """Monitor the weekly coverage of each model's 90% intervals; late rows update their event-time week."""
    output = output or new_scratch_folder(spark, "weekly-coverage")
    calibration = _load_or_calibrate(spark, folder, output, alpha)
    job = monitor_weekly_coverage(
        _read_forecast_stream(spark, folder, "valid"), calibration, output, "scored_at"
    )
    return job.wait().read("coverage")


def stream_outcome_coverage(
    spark: SparkSession, folder: str, output: str | None = None, alpha: float = 0.1
) -> DataFrame:
    """Monitor the production coverage of each model's 90% intervals, handling duplicate and revised outcomes."""
    output = output or new_scratch_folder(spark, "outcome-coverage")
    live_forecasts = _read_forecast_stream(spark, folder, "live")
    outcomes = stream_table(spark, folder, "late_outcomes")
    calibration = _load_or_calibrate(spark, folder, output, alpha)
    job = monitor_outcome_coverage(
        live_forecasts, outcomes, calibration, output, "forecast_id", "observed_at"
    )
    return job.wait().read("coverage")


def _read_forecast_stream(
    spark: SparkSession, folder: str, sample_set: str
) -> DataFrame:
    return stream_table(spark, folder, "forecasts").filter(
        col("sample_set") == sample_set
    )


def _load_or_calibrate(
    spark: SparkSession, folder: str, output: str, alpha: float
) -> Calibration:
    register_run_settings(spark, output, {"source": folder, "alpha": alpha})
    return Calibration.stored(
        spark, f"{output}/calibration", lambda: calibrate_models(spark, folder, alpha)
    )
