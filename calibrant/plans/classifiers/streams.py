"""Streaming jobs on the score log. Each job processes all available files and returns its output.

Pass the same ``output`` folder again to resume, reading only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibrant.functions.conformal import label_score
from calibrant.operators.calibration import LARGEST_LABEL_SCORE, Calibration
from calibrant.plans.classifiers.inputs import BY_LABEL, ScoreLog, is_usable
from calibrant.session import new_scratch_folder
from calibrant.sources.outputs import register_run_settings
from calibrant.sources.tables import stream_table
from calibrant.streaming.recalibration import recalibrate_continuously
from calibrant.streaming.serving import serve_sets


def stream_prediction_sets(
    spark: SparkSession, folder: str, output: str | None = None, alpha: float = 0.05
) -> DataFrame:
    """Build 95% prediction sets from the stream of live probabilities and quarantine malformed rows."""
    output = output or new_scratch_folder(spark, "live-sets")
    score_log = ScoreLog(spark, folder)
    register_run_settings(spark, output, {"source": folder, "alpha": alpha})
    calibration = Calibration.stored(
        spark, f"{output}/calibration", lambda: score_log.shared_thresholds(alpha)
    )
    live_df = (
        stream_table(spark, folder, "class_scores")
        .filter("sample_set = 'live'")
        .drop("sample_set", "y_true")
    )
    sets_df = (
        serve_sets(
            live_df, calibration, output, "class_labels", enrich=score_log.with_labels
        )
        .wait()
        .read("sets")
    )
    return sets_df.select(
        "case_id", "model_id", "pred_label", "pred_set", "pred_set_size"
    )


def stream_label_recalibration(
    spark: SparkSession, folder: str, output: str | None = None, alpha: float = 0.1
) -> DataFrame:
    """Update each label's exact 90% threshold as labelled calibration cases arrive."""
    output = output or new_scratch_folder(spark, "label-thresholds")
    register_run_settings(spark, output, {"source": folder, "alpha": alpha})
    calib_df = (
        ScoreLog(spark, folder).cases("calib", streaming=True).filter(is_usable())
    )
    job = recalibrate_continuously(
        calib_df, label_score(), alpha, BY_LABEL, LARGEST_LABEL_SCORE, output
    )
    return (
        job.wait()
        .read("thresholds")
        .selectExpr("model_id", "y_true AS label_code", "n", "k", "qhat")
    )
