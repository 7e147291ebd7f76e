"""Interval half-widths for every logged regression model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from calibrant.functions.conformal import absolute_error
from calibrant.operators.calibration import (
    THRESHOLD_FIELDS,
    Alphas,
    calibrate,
    calibrate_approximately,
    jittered_error,
)
from calibrant.operators.keys import get_latest_values
from calibrant.plans import ALPHAS, SEED
from calibrant.plans.forecasts.inputs import BY_MODEL, read_forecasts, calibrate_models
from calibrant.session import materialize, new_scratch_folder
from calibrant.sources.keyed_table import KeyedTable
from calibrant.sources.outputs import register_run_settings
from calibrant.sources.tables import read_table


def regression_thresholds(
    spark: SparkSession, folder: str, alpha: Alphas = ALPHAS
) -> DataFrame:
    """Compute the exact interval half-width per model and alpha; it is infinite with too few calibration rows."""
    models = read_forecasts(spark, folder).select("model_id").distinct()
    return calibrate_models(spark, folder, alpha).attach(models, THRESHOLD_FIELDS)


def approx_thresholds(
    spark: SparkSession, folder: str, alpha: Alphas = ALPHAS
) -> DataFrame:
    """Approximate half-widths in one scan with bounded memory per model, never underestimating the exact values."""
    score = when(expr("sample_set = 'calib'"), absolute_error())
    return calibrate_approximately(
        read_forecasts(spark, folder), score, alpha, BY_MODEL
    ).table.drop("n_skipped")


def jittered_thresholds(
    spark: SparkSession, folder: str, alpha: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Compute 99% half-widths with and without tie-breaking jitter, and count the scores at or below each.

    With tied errors, more than ``k`` scores can fall within the unjittered threshold, so the intervals over-cover.
    """
    is_calib = expr("sample_set = 'calib'")
    errors = {"plain": absolute_error(), "noisy": jittered_error("forecast_id", seed)}
    score_cols = [when(is_calib, error).alias(kind) for kind, error in errors.items()]
    scores = read_forecasts(spark, folder).unpivot(
        "model_id", score_cols, "kind", "score"
    )
    with_thresholds = calibrate(
        scores.dropna(), "score", alpha, ["model_id", "kind"]
    ).attach(scores, ["n", "k", "qhat"])
    return with_thresholds.groupBy("model_id", "n", "k").agg(
        expr("max(qhat) FILTER (WHERE kind = 'plain') AS qhat_plain"),
        expr("max(qhat) FILTER (WHERE kind = 'noisy') AS qhat"),
        expr("count_if(kind = 'plain' AND score <= qhat) AS n_within_plain"),
        expr("count_if(kind = 'noisy' AND score <= qhat) AS n_within"),
    )


def threshold_table_refresh(
    spark: SparkSession, folder: str, output: str | None = None, alpha: float = 0.1
) -> DataFrame:
    """Store 90% half-widths, merge late outcomes into the calibration data, and report what changed."""
    outcomes = read_table(spark, folder, "late_outcomes")
    return refresh_thresholds(
        read_forecasts(spark, folder),
        outcomes,
        output or new_scratch_folder(spark, "thresholds"),
        alpha,
    )


def get_threshold_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`refresh_thresholds` maintains in ``output``."""
    return KeyedTable(
        spark,
        f"{output}/thresholds",
        BY_MODEL,
        "model_id bigint, n bigint, qhat double",
    )


def refresh_thresholds(
    forecasts: DataFrame, outcomes: DataFrame, output: str, alpha: float
) -> DataFrame:
    """Update the stored thresholds using all ``outcomes`` received so far.

    The first call initializes each model's threshold from its calibration rows. Every live prediction
    with an outcome then adds one score, and changed thresholds are upserted. Thresholds are fully
    recomputed from the inputs, so reruns are idempotent and never double-count an outcome.

    Returns:
        One row per model with ``n`` and ``qhat`` before and after this call, and the ``merge_action`` taken.
    """
    spark = forecasts.sparkSession
    register_run_settings(spark, output, {"alpha": alpha})
    table = get_threshold_table(spark, output)

    def compute_scores(df: DataFrame) -> DataFrame:
        return df.select("model_id", absolute_error().alias("score")).dropna()

    def compute_thresholds(scores: DataFrame) -> DataFrame:
        return calibrate(scores, "score", alpha, BY_MODEL).table.select(
            "model_id", "n", "qhat"
        )

    calib_scores = compute_scores(forecasts.filter("sample_set = 'calib'"))
    if table.next_version() == 0:
        table.upsert(compute_thresholds(calib_scores), version=0)
    before = table.read()

    live_forecasts = forecasts.filter("sample_set = 'live'").drop("y_obs")
    latest_outcomes = get_latest_values(outcomes, "forecast_id", "y_obs", "observed_at")
    live_scores = materialize(
        compute_scores(live_forecasts.join(latest_outcomes, "forecast_id"))
    )
    changed = materialize(
        compute_thresholds(calib_scores.unionByName(live_scores)).join(
            before, before.columns, "left_anti"
        )
    )
    if not changed.isEmpty():
        table.upsert(changed, table.next_version())

    after = table.read().toDF("model_id", "n_after", "qhat_after")
    return after.join(before, "model_id", "left").selectExpr(
        "model_id",
        "coalesce(n, 0) AS n_before",
        "qhat AS qhat_before",
        "n_after",
        "qhat_after",
        "IF(n IS NULL, 'inserted', IF(n = n_after AND qhat = qhat_after, 'unchanged', 'updated')) AS merge_action",
    )
