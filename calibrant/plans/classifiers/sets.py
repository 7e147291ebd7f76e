"""Thresholds and prediction sets for every logged classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from calibrant.functions.conformal import label_score, per_label_mask, set_mask
from calibrant.operators.calibration import (
    LARGEST_LABEL_SCORE,
    THRESHOLD_FIELDS,
    Alphas,
    calibrate,
)
from calibrant.operators.prediction import (
    summarize_sets,
    with_label_thresholds,
    with_sets,
)
from calibrant.plans import ALPHAS
from calibrant.plans.classifiers.inputs import (
    BY_MODEL,
    ScoreLog,
    is_usable,
    is_well_formed,
)


def classifier_thresholds(
    spark: SparkSession, folder: str, alpha: Alphas = ALPHAS
) -> DataFrame:
    """Compute the exact score threshold per classifier and alpha, with the number of malformed rows skipped."""
    score_log = ScoreLog(spark, folder)
    score = when(is_usable(), label_score())
    calibration = calibrate(
        score_log.cases("calib"), score, alpha, BY_MODEL, LARGEST_LABEL_SCORE
    )
    return calibration.attach(
        score_log.classifiers.select("model_id"), THRESHOLD_FIELDS
    )


def per_label_thresholds(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Calibrate a separate 90% threshold for each label, so that rare and hard labels are also covered."""
    score_log = ScoreLog(spark, folder)
    thresholds_df = score_log.label_thresholds(alpha).attach(
        score_log.labels(), ["n", "k", "qhat"]
    )
    return thresholds_df.withColumnRenamed("y_true", "label_code").withColumn(
        "prob_cutoff", expr("1 - qhat")
    )


def prediction_set_summary(
    spark: SparkSession, folder: str, alpha: float = 0.05
) -> DataFrame:
    """Return the 95% prediction set, predicted label and true label for each validation case."""
    score_log = ScoreLog(spark, folder)
    df = score_log.shared_thresholds(alpha).attach(score_log.usable("valid"))
    return summarize_sets(df, set_mask(), "class_labels").select(
        "case_id",
        "model_id",
        "rounded_probs",
        "pred_label",
        "pred_set",
        "true_label",
        "pred_set_size",
        "y_true_in_set",
    )


def per_label_prediction_sets(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Build 90% prediction sets for validation and live cases using per-label thresholds."""
    score_log = ScoreLog(spark, folder)
    df = with_label_thresholds(
        score_log.cases("valid", "live").filter(is_well_formed()),
        score_log.label_thresholds(alpha),
    )
    return with_sets(df, per_label_mask(), "class_labels").select(
        "case_id", "model_id", "pred_mask", "pred_set"
    )
