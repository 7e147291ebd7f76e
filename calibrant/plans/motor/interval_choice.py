"""Select a prediction interval method for claim amounts without using the calibration set for selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from calibrant.models.boosting import BoostingSettings
from calibrant.models.evaluators import IntervalEvaluator
from calibrant.models.quantiles import SCALE_SETTINGS
from calibrant.models.stages import (
    BoostedRegressor,
    IntervalCalibrator,
    QuantileRegressor,
    RangeCalibrator,
)
from calibrant.operators.sharpness import interval_scores
from calibrant.operators.splits import part
from calibrant.plans import SEED
from calibrant.plans.motor.features import RATING_FEATURES
from calibrant.plans.motor.models import split_claims
from calibrant.plans.reporting import with_report
from calibrant.session import (
    run_concurrently,
    materialize,
    materialize_columns,
    new_scratch_folder,
    create_small_dataframe,
)
from calibrant.sources.outputs import register_run_settings, write_if_absent

LEAF_COUNTS = (4, 31)

_TRIAL_COLUMNS = "trial_no int, method string, max_leaves int, interval_score double, is_best boolean"


class Candidate(NamedTuple):
    """A fitted claim amount model and the unfitted calibrator that converts its predictions into intervals."""

    method: str
    max_leaves: int
    model: Transformer
    calibrator: Estimator


def fit_candidates(
    train: DataFrame,
    alpha: float,
    settings: BoostingSettings,
    leaf_counts: Sequence[int],
) -> list[Candidate]:
    """Fit one mean model per value in ``leaf_counts``, using shared scans, and one lower/upper quantile model."""
    model_params = {"labelCol": "claim_amount", "keyCol": "policy_id"}
    calib_params = {"labelCol": "claim_amount", "alpha": alpha, "nonnegative": True}
    mean_regressor = (
        BoostedRegressor(loss="gamma", **model_params)
        .setFeatures(RATING_FEATURES)
        .setSettings(settings)
    )
    quantile_regressor = (
        QuantileRegressor(alpha=alpha, **model_params)
        .setFeatures(RATING_FEATURES)
        .setSettings(settings)
    )
    fit_tasks = [
        partial(
            mean_regressor.fit,
            train,
            [{mean_regressor.maxLeaves: count} for count in leaf_counts],
        ),
        partial(quantile_regressor.fit, train),
    ]
    mean_models, quantile_model = run_concurrently(train.sparkSession, fit_tasks)
    candidates = [
        Candidate("constant_width", *pair, IntervalCalibrator(**calib_params))
        for pair in zip(leaf_counts, mean_models)
    ]
    return [
        *candidates,
        Candidate(
            "quantiles",
            settings.max_leaves,
            quantile_model,
            RangeCalibrator(**calib_params),
        ),
    ]


def claim_interval_selection(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    alpha: float = 0.1,
    seed: int = SEED,
    settings: BoostingSettings = SCALE_SETTINGS,
    leaf_counts: Sequence[int] = LEAF_COUNTS,
) -> DataFrame:
    """Return claim amount prediction intervals (90% by default) from the method with the best interval score.

    Each candidate is fitted on the training set, then calibrated and scored on the test set. Only the best one (the
    first on ties) is calibrated on the calibration set, so selection does not affect its coverage guarantee. The
    pipeline is saved to ``choice/model`` under ``output`` and reloaded for scoring. Attaches the ``trials`` and
    ``valid_scores`` reports.
    """
    output = output or new_scratch_folder(spark, "interval-choice")
    search_settings = {
        "alpha": alpha,
        "seed": seed,
        "boosting": vars(settings),
        "leaf_counts": leaf_counts,
    }
    register_run_settings(spark, output, {"source": folder, **search_settings})
    claims = split_claims(spark, folder, seed)
    evaluator = IntervalEvaluator(labelCol="claim_amount", alpha=alpha)

    def evaluate_candidate(candidate: Candidate) -> float:
        predictions = materialize(candidate.model.transform(part(claims, "test")))
        return evaluator.evaluate(
            candidate.calibrator.fit(predictions).transform(predictions)
        )

    def select_and_save_model(staging_path: str) -> None:
        candidates = fit_candidates(part(claims, "train"), alpha, settings, leaf_counts)
        scores = run_concurrently(
            spark, [partial(evaluate_candidate, candidate) for candidate in candidates]
        )
        best = candidates[scores.index(min(scores))]
        interval_model = best.calibrator.fit(
            best.model.transform(part(claims, "calib"))
        )
        PipelineModel([best.model, interval_model]).save(f"{staging_path}/model")
        rows = [
            (trial, c.method, c.max_leaves, scores[trial], c is best)
            for trial, c in enumerate(candidates)
        ]
        create_small_dataframe(spark, rows, _TRIAL_COLUMNS).write.parquet(
            f"{staging_path}/trials"
        )

    write_if_absent(spark, f"{output}/choice", select_and_save_model)
    trials = spark.read.parquet(f"{output}/choice/trials").orderBy("trial_no")
    method = lit(trials.filter("is_best").first()["method"]).alias("method")
    scored = (
        PipelineModel.load(f"{output}/choice/model")
        .transform(claims)
        .withColumnRenamed("claim_amount", "y_obs")
    )
    columns = [
        "claim_id",
        "policy_id",
        "split_name",
        "y_obs",
        method,
        "qhat",
        "lb",
        "ub",
        "is_covered",
    ]
    scored = materialize_columns(scored.select(columns), "split_name")
    result = with_report(scored, "trials", trials)
    return with_report(
        result, "valid_scores", interval_scores(part(scored, "valid"), alpha)
    )
