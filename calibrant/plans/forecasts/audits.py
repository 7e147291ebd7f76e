"""Coverage audits and backtests for the prediction intervals of the logged models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from calibrant.functions.randomness import shuffle_key
from calibrant.operators import coverage
from calibrant.operators.adaptive import adaptive_levels
from calibrant.operators.backtest import backtest_predictions, width_by_covered_count
from calibrant.operators.calibration import Alphas
from calibrant.operators.ordering import assign_batches
from calibrant.operators.prediction import with_intervals
from calibrant.operators.sharpness import interval_scores
from calibrant.operators.theory import (
    compare_covered_counts_to_theory,
    with_coverage_probabilities,
)
from calibrant.plans import ALPHAS, SEED
from calibrant.plans.forecasts.inputs import (
    BY_MODEL,
    judged,
    calibrate_models,
    with_catalog,
)


def interval_coverage(
    spark: SparkSession, folder: str, alpha: Alphas = ALPHAS
) -> DataFrame:
    """Compute interval coverage on the validation rows per model and alpha."""
    return coverage.interval_coverage(
        judged(spark, folder, "valid"), calibrate_models(spark, folder, alpha)
    ).drop("k")


def interval_score_audit(
    spark: SparkSession, folder: str, alpha: Alphas = ALPHAS
) -> DataFrame:
    """Compute interval scores (width plus miscoverage penalty) on the validation rows per model and alpha.

    The lower bound is clipped at zero for models marked nonnegative in the catalog.
    """
    calibration = calibrate_models(spark, folder, alpha)
    valid_df = with_catalog(judged(spark, folder, "valid"), folder, "nonnegative")
    intervals_df = with_intervals(valid_df, calibration, nonnegative=col("nonnegative"))
    if len(calibration.alphas) == 1:
        intervals_df = intervals_df.withColumn("alpha", lit(calibration.alphas[0]))
    return interval_scores(intervals_df, col("alpha"), [*BY_MODEL, "alpha"])


def covered_count_vs_law(
    spark: SparkSession, folder: str, alpha: float = 0.25
) -> DataFrame:
    """Compare each model's covered count at 75% with its beta-binomial distribution.

    A very small lower-tail probability indicates undercoverage that is unlikely to be due to chance.
    """
    df = coverage.interval_coverage(
        judged(spark, folder, "valid"), calibrate_models(spark, folder, alpha)
    )
    return with_coverage_probabilities(
        df.select("model_id", "n_calib", "k", "n_valid", "n_covered"), BY_MODEL
    ).drop("k")


def coverage_by_prediction_decile(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Compute coverage of constant-width 90% intervals per prediction decile, counting misses below and above."""
    valid_df = judged(spark, folder, "valid")
    calibration = calibrate_models(spark, folder, alpha)
    return coverage.coverage_by_prediction_bin(
        valid_df, calibration, "forecast_id"
    ).select(
        "model_id",
        "bin_no",
        "min_pred",
        "max_pred",
        "n_valid",
        "n_below",
        "n_above",
        "coverage",
    )


def region_conditional_coverage(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Compare coverage per model and region under marginal and per-region 90% calibration."""
    calib_df = judged(spark, folder, "calib")
    valid_df = judged(spark, folder, "valid")
    return coverage.compare_segment_calibration(
        calib_df, valid_df, "region_code", alpha, BY_MODEL
    ).selectExpr(
        "model_id",
        "region_code",
        "n_calib",
        "n_valid",
        "qhat_marginal",
        "qhat_segment AS qhat_region",
        "coverage_marginal",
        "coverage_segment AS coverage_region",
    )


def monthly_recalibration_backtest(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Compare monthly coverage under 90% thresholds from the previous month and all prior months, to detect drift."""
    calib_df = judged(spark, folder, "calib")
    valid_df = judged(spark, folder, "valid")
    return coverage.monthly_recalibration(
        calib_df, valid_df, "scored_at", alpha, BY_MODEL
    ).select(
        "model_id",
        "month_start",
        "n_valid",
        "qhat_recent",
        "qhat_history",
        "coverage_recent",
        "coverage_history",
    )


def adaptive_level_backtest(
    spark: SparkSession, folder: str, alpha: float = 0.1, step: float = 0.2
) -> DataFrame:
    """Target 90% coverage under drift by updating each week's alpha from the previous week's miscoverage."""
    calib_df = judged(spark, folder, "calib")
    valid_df = judged(spark, folder, "valid")
    return adaptive_levels(calib_df, valid_df, "scored_at", alpha, step, BY_MODEL)


def shuffled_calibration_batches(
    spark: SparkSession, folder: str, seed: int = SEED, calib_size: int = 100
) -> DataFrame:
    """Randomly split each model's calibration rows into batches of ``calib_size``, leaving the remainder unassigned."""
    calib_df = judged(spark, folder, "calib").select("forecast_id", "model_id")
    batches_df = assign_batches(
        calib_df,
        [shuffle_key("forecast_id", seed, "batch order")],
        calib_size,
        BY_MODEL,
    )
    return batches_df.select("forecast_id", "model_id", "batch_no")


def backtest_fixed_model(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_size: int = 100,
    valid_size: int = 10,
) -> DataFrame:
    """Backtest each model in disjoint trials that calibrate at 90% on 100 rows and validate on the next 10."""
    holdout_df = judged(spark, folder, "calib", "valid")
    return backtest_predictions(
        holdout_df, "forecast_id", calib_size, valid_size, alpha, BY_MODEL
    )


def width_vs_coverage(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_size: int = 100,
    valid_size: int = 10,
) -> DataFrame:
    """Summarize interval half-width by covered count across each model's backtest trials."""
    return width_by_covered_count(
        backtest_fixed_model(spark, folder, alpha, calib_size, valid_size), BY_MODEL
    )


def backtest_vs_law(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_size: int = 100,
    valid_size: int = 10,
) -> DataFrame:
    """Compare covered counts from each model's backtest with the beta-binomial distribution."""
    trials_df = backtest_fixed_model(spark, folder, alpha, calib_size, valid_size)
    return compare_covered_counts_to_theory(
        trials_df, calib_size, valid_size, alpha, BY_MODEL
    )
