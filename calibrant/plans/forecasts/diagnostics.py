"""Quality metrics for the logged point predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibrant.operators import metrics
from calibrant.operators.plot_samples import residual_sample
from calibrant.plans import SEED
from calibrant.plans.forecasts.inputs import BY_MODEL, judged


def forecast_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RMSE and extreme residuals per model and sample set."""
    return metrics.residual_summary(judged(spark, folder), ["model_id", "sample_set"])


def predicted_vs_observed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's predicted and observed totals for the training and validation sets."""
    return metrics.totals(
        judged(spark, folder, "train", "valid"), ["model_id", "sample_set"]
    )


def lift_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute predicted and observed totals per exact decile of each model's validation predictions."""
    return metrics.lift_table(
        judged(spark, folder, "valid"), "forecast_id", by=BY_MODEL
    )


def approx_lift_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a faster lift table from approximate deciles, with rank error within 0.1% of each model's rows."""
    return metrics.approx_lift_table(judged(spark, folder, "valid"), by=BY_MODEL)


def residual_decile_sample(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Sample 10% of each model's validation residuals, stratified by decile, for a residual plot."""
    sample_df = residual_sample(
        judged(spark, folder, "valid"),
        "forecast_id",
        0.1,
        seed,
        (0, 20000),
        by=("model_id",),
    )
    return sample_df.select("forecast_id", "model_id", "y_pred", "residual", "bin_no")
