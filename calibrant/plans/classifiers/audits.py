"""Coverage and set size audits for the prediction sets of the logged classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from calibrant.functions.conformal import label_score, most_probable_label
from calibrant.operators import coverage
from calibrant.operators.calibration import Alphas
from calibrant.operators.metrics import accuracy
from calibrant.operators.splits import resplit_calibration
from calibrant.operators.stability import (
    batch_thresholds,
    evaluate_thresholds,
    threshold_coverage,
)
from calibrant.operators.theory import coverage_density, with_beta_density
from calibrant.plans import ALPHAS, SEED
from calibrant.plans.classifiers.inputs import BY_LABEL, BY_MODEL, ScoreLog
from calibrant.sources.tables import read_table


def class_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count calibration and validation rows per label, to show which have enough data for per-label calibration."""
    score_log = ScoreLog(spark, folder)
    count_exprs = [
        expr(f"count_if(sample_set = '{name}') AS n_{name}")
        for name in ("calib", "valid")
    ]
    counts_df = score_log.usable("calib", "valid").groupBy(*BY_LABEL).agg(*count_exprs)
    return (
        score_log.labels()
        .join(counts_df, BY_LABEL, "left")
        .fillna(0)
        .withColumnRenamed("y_true", "label_code")
    )


def holdout_resplit(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Resplit each classifier's calibration and validation rows, stratified by label, with 20% for calibration."""
    cases_df = read_table(spark, folder, "class_scores").select(
        "case_id", "model_id", "y_true", "sample_set"
    )
    holdout_df = cases_df.filter(
        "sample_set IN ('calib', 'valid') AND y_true IS NOT NULL"
    )
    return resplit_calibration(holdout_df, "case_id", 0.2, seed, ["y_true"], BY_MODEL)


def classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute top-1 accuracy per classifier and sample set."""
    return accuracy(
        ScoreLog(spark, folder).usable(),
        most_probable_label(),
        "y_true",
        ["model_id", "sample_set"],
    )


def set_coverage(spark: SparkSession, folder: str, alpha: Alphas = ALPHAS) -> DataFrame:
    """Compute coverage and average prediction set size per classifier and alpha."""
    score_log = ScoreLog(spark, folder)
    return coverage.set_coverage(
        score_log.usable("valid"), score_log.shared_thresholds(alpha)
    ).select(
        "model_id",
        "alpha",
        "qhat",
        "n_valid",
        "n_covered",
        "n_empty",
        "coverage",
        "avg_set_size",
    )


def coverage_by_set_size(
    spark: SparkSession, folder: str, alpha: float = 0.05
) -> DataFrame:
    """Compute the fraction of cases, coverage and accuracy by set size for the 95% prediction sets."""
    score_log = ScoreLog(spark, folder)
    return coverage.coverage_by_set_size(
        score_log.usable("valid"), score_log.shared_thresholds(alpha)
    ).select("model_id", "pred_set_size", "n_valid", "frac", "coverage", "accuracy")


def compare_calibrations(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Compare each label's cutoff, coverage and set size under marginal and per-label 90% calibration."""
    score_log = ScoreLog(spark, folder)
    calib_df = score_log.usable("calib")
    valid_df = score_log.usable("valid")
    comparison_df = coverage.compare_label_calibration(
        calib_df, valid_df, score_log.labels(), alpha, BY_MODEL
    )
    metric_cols = [
        "n_calib",
        "n_valid",
        "qhat",
        "prob_cutoff",
        "coverage",
        "avg_set_size",
    ]
    return comparison_df.selectExpr(
        "model_id", "y_true AS label_code", "calibration", "label_name", *metric_cols
    )


def calibration_stability(
    spark: SparkSession, folder: str, alpha: float = 0.1, calib_size: int = 100
) -> DataFrame:
    """Calibrate a 90% threshold per batch of ``calib_size`` rows and evaluate it on the model's full validation set."""
    score_log = ScoreLog(spark, folder)
    df = evaluate_thresholds(
        _calibrate_batches(score_log, [calib_size], alpha),
        score_log.usable("valid"),
        BY_MODEL,
    )
    return df.drop("calib_size")


def coverage_density_audit(
    spark: SparkSession, folder: str, alpha: float = 0.1, calib_size: int = 100
) -> DataFrame:
    """Compare the histogram of coverage across batches of ``calib_size`` rows with the theoretical density."""
    coverage_df = _batch_coverage(ScoreLog(spark, folder), [calib_size], alpha)
    return coverage_density(coverage_df, calib_size, alpha, by=BY_MODEL)


def coverage_by_calibration_size(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_sizes: Sequence[int] = (10, 100, 1_000, 10_000),
) -> DataFrame:
    """Compute per-batch coverage and its theoretical Beta density for each calibration size, to help choose one."""
    coverage_df = _batch_coverage(ScoreLog(spark, folder), calib_sizes, alpha)
    return with_beta_density(coverage_df, calib_sizes, alpha).drop(
        "n_valid", "n_covered"
    )


def _calibrate_batches(
    score_log: ScoreLog, calib_sizes: Sequence[int], alpha: float
) -> DataFrame:
    return batch_thresholds(
        score_log.usable("calib"), "case_id", calib_sizes, alpha, BY_MODEL
    )


def _batch_coverage(
    score_log: ScoreLog, calib_sizes: Sequence[int], alpha: float
) -> DataFrame:
    return threshold_coverage(
        _calibrate_batches(score_log, calib_sizes, alpha),
        score_log.usable("valid"),
        label_score(),
        BY_MODEL,
    )
