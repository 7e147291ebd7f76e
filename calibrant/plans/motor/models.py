"""Claim frequency, claim severity and expected loss models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, when

from calibrant.functions.numeric import is_finite, is_finite_positive
from calibrant.functions.randomness import shuffle_key
from calibrant.models.boosting import BoostedModel, BoostingSettings
from calibrant.models.log_linear import LogLinearModel, fit_log_linear
from calibrant.models.loss_model import LossModel, fit_frequency, fit_severity
from calibrant.models.losses import GAMMA, POISSON
from calibrant.models.tuning import Search, draw_boosting_settings, tune_boosted_model
from calibrant.operators.claims import join_policies
from calibrant.operators.metrics import lift_table, totals
from calibrant.operators.splits import part
from calibrant.plans import SEED
from calibrant.plans.motor.book import (
    read_policies_and_claims,
    read_reconciled_policies,
    split_policies,
    stored_split,
)
from calibrant.plans.motor.features import RATING_FEATURES
from calibrant.plans.reporting import with_report
from calibrant.session import (
    run_concurrently,
    materialize,
    materialize_columns,
    new_scratch_folder,
    create_small_dataframe,
)
from calibrant.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = BoostingSettings()
TUNING_TRIALS = 5

_LINEAR_FEATURES = ("veh_power", "veh_age", "driv_age", "bonus_malus", "density")


def claim_frequency_model(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each insured policy's annual claim rate with boosted trees fitted on the training set (Poisson loss).

    Reports the predicted and observed ``totals`` of the training and validation policies.
    """
    policies = read_insured_policies(spark, folder, seed)
    scored = fit_frequency(
        part(policies, "train"), RATING_FEATURES, settings
    ).transform(policies, "pred_rate")
    scored = scored.selectExpr(
        "policy_id",
        "split_name",
        "exposure",
        "claim_nb",
        "pred_rate",
        "pred_rate * exposure AS pred_count",
    )
    return _materialize_with_totals(scored, "pred_count", "claim_nb")


def claim_severity_model(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each claim's expected amount with boosted trees fitted on the training policies' claims (gamma loss).

    Reports the predicted and observed ``totals`` of the training and validation claims.
    """
    claims = split_claims(spark, folder, seed)
    scored = fit_severity(part(claims, "train"), RATING_FEATURES, settings).transform(
        claims, "pred_amount"
    )
    scored = scored.select(
        "claim_id", "policy_id", "split_name", "claim_amount", "pred_amount"
    )
    return _materialize_with_totals(scored, "pred_amount", "claim_amount")


def policy_loss_scoring(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    frequency_settings: BoostingSettings = DEFAULT_SETTINGS,
    severity_settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the loss model, then reload it to score all policies. Scoring does not read claims."""
    policies, claims = read_policies_and_claims(spark, folder)
    train = stored_split(_read_model_inputs(spark, folder), seed, ["train"])
    model_path = new_scratch_folder(spark, "loss-model")
    fit_loss_model(train, claims, frequency_settings, severity_settings).save(
        spark, model_path
    )
    scored = LossModel.load(spark, model_path).transform(policies)
    return scored.select(
        "policy_id", "exposure", "pred_rate", "pred_severity", "pred_loss"
    )


def frequency_model_tuning(
    spark: SparkSession, folder: str, seed: int = SEED, n_trials: int = TUNING_TRIALS
) -> DataFrame:
    """Run a random search over the frequency model's boosting settings and return each trial's test error."""
    return tune_frequency(
        read_insured_policies(spark, folder, seed), seed, n_trials
    ).trials


def severity_model_tuning(
    spark: SparkSession, folder: str, seed: int = SEED, n_trials: int = TUNING_TRIALS
) -> DataFrame:
    """Run a random search over the severity model's boosting settings and return each trial's test error."""
    return tune_severity(split_claims(spark, folder, seed), seed, n_trials).trials


def frequency_early_stopping(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the frequency model's deviance per boosting round, stopping after ten rounds without test improvement."""
    policies = read_insured_policies(spark, folder, seed, ["train", "test"])
    history = fit_frequency(
        part(policies, "train"), RATING_FEATURES, settings, part(policies, "test")
    ).history
    split_sizes = policies.selectExpr(
        "count_if(split_name = 'train')", "count_if(split_name = 'test')"
    ).first()
    best = min(history, key=lambda step: step.held_out_deviance or 0.0, default=None)
    rows = [
        (
            step.round_no,
            *split_sizes,
            step.train_deviance,
            step.held_out_deviance,
            step is best,
        )
        for step in history
    ]
    schema = "round_no int, n_train bigint, n_test bigint, train_deviance double, test_deviance double"
    return create_small_dataframe(spark, rows, f"{schema}, is_best boolean")


def frequency_rating_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Predict policy claim rates with a log-linear Poisson model. Return no rows if it has no finite optimum."""
    scored = _predict_if_converged(*fit_frequency_baseline(spark, folder), "pred_rate")
    return scored.selectExpr(
        "policy_id", "claim_nb", "pred_rate", "exposure * pred_rate AS pred_count"
    )


def severity_rating_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each claim's expected amount with a log-linear gamma model."""
    scored = _predict_if_converged(*fit_severity_baseline(spark, folder), "pred_amount")
    return scored.select("claim_id", "policy_id", "claim_amount", "pred_amount")


def rating_relativities(spark: SparkSession, folder: str) -> DataFrame:
    """Return both log-linear models' coefficients and relativities (the multiplier on the mean per unit increase)."""
    fit_functions = {
        "frequency": fit_frequency_baseline,
        "severity": fit_severity_baseline,
    }
    fit_results = run_concurrently(
        spark, [partial(fit, spark, folder) for fit in fit_functions.values()]
    )
    rows = [
        (target, term, coefficient, model.converged)
        for target, (model, _) in zip(fit_functions, fit_results)
        for term, coefficient in {
            "intercept": model.intercept,
            **model.coefficients,
        }.items()
    ]
    coefficients = create_small_dataframe(
        spark,
        rows,
        "target_name string, term string, coefficient double, converged boolean",
    )
    return coefficients.withColumn("relativity", exp("coefficient"))


def motor_model_lift(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    frequency_settings: BoostingSettings = DEFAULT_SETTINGS,
    severity_settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the boosted models' lift tables: predicted and observed validation totals per prediction decile."""
    policies = read_insured_policies(spark, folder, seed, ["train", "valid"])
    claims = read_table(spark, folder, "motor_claims")
    model = fit_loss_model(policies, claims, frequency_settings, severity_settings)
    return lift_by_target(score_targets(model, part(policies, "valid"), claims), seed)


def tune_frequency(
    policies: DataFrame,
    seed: int,
    n_trials: int,
    reference_settings: Sequence[BoostingSettings] = (),
) -> Search[BoostingSettings, BoostedModel]:
    """Tune the frequency model on split policies and return the trials, best settings and best model."""
    train = part(policies, "train")
    test = part(policies, "test")
    candidates = draw_boosting_settings(n_trials, seed)
    search = tune_boosted_model(
        train,
        test,
        RATING_FEATURES,
        POISSON,
        "claim_nb",
        "exposure",
        candidates,
        "policy_id",
        reference_settings,
    )
    log.info("Best frequency settings: %s", search.best_settings)
    return search


def tune_severity(
    claims: DataFrame,
    seed: int,
    n_trials: int,
    reference_settings: Sequence[BoostingSettings] = (),
) -> Search[BoostingSettings, BoostedModel]:
    """Tune the severity model on :func:`paid_claims` and return the trials, best settings and best model."""
    train = part(claims, "train")
    test = part(claims, "test")
    candidates = draw_boosting_settings(n_trials, seed)
    search = tune_boosted_model(
        train,
        test,
        RATING_FEATURES,
        GAMMA,
        "claim_amount",
        None,
        candidates,
        "policy_id",
        reference_settings,
    )
    log.info("Best severity settings: %s", search.best_settings)
    return search


def fit_frequency_baseline(
    spark: SparkSession, folder: str
) -> tuple[LogLinearModel, DataFrame]:
    """Fit the log-linear frequency model and return it with the policies it was fitted on."""
    train = read_reconciled_policies(spark, folder).filter(
        is_finite_positive("exposure") & is_finite("density")
    )
    train = materialize(
        train.select("policy_id", "claim_nb", "exposure", *_LINEAR_FEATURES)
    )
    return (
        fit_log_linear(train, _LINEAR_FEATURES, POISSON, "claim_nb", "exposure"),
        train,
    )


def fit_severity_baseline(
    spark: SparkSession, folder: str
) -> tuple[LogLinearModel, DataFrame]:
    """Fit the log-linear severity model and return it with the claims it was fitted on."""
    policies, claims = read_policies_and_claims(spark, folder)
    train = paid_claims(
        claims,
        policies.filter(is_finite("density")).select("policy_id", *_LINEAR_FEATURES),
    )
    return fit_log_linear(train, _LINEAR_FEATURES, GAMMA, "claim_amount"), train


def fit_loss_model(
    policies: DataFrame,
    claims: DataFrame,
    frequency_settings: BoostingSettings = DEFAULT_SETTINGS,
    severity_settings: BoostingSettings = DEFAULT_SETTINGS,
) -> LossModel:
    """Fit both the frequency and severity models on the training split of ``policies``."""
    train = part(policies, "train")
    return LossModel.fit(
        train,
        paid_claims(claims, train),
        RATING_FEATURES,
        frequency_settings,
        severity_settings,
    )


def score_targets(
    model: LossModel, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return ``y_obs`` and ``y_pred`` for each ``target_name``: frequency and loss per policy, severity per claim.

    Stacking the three targets in one table lets them share scans during calibration and evaluation.
    """
    scored = materialize(model.transform(policies).drop(*RATING_FEATURES.names))
    per_policy = scored.selectExpr(
        "policy_id AS case_id",
        "policy_id",
        "split_name",
        """stack(2, 'frequency', double(claim_nb), exposure * pred_rate,
                    'loss', total_loss, pred_loss) AS (target_name, y_obs, y_pred)""",
    )
    per_claim = paid_claims(
        claims, scored.select("policy_id", "split_name", "pred_severity")
    ).selectExpr(
        "claim_id AS case_id",
        "policy_id",
        "split_name",
        "'severity' AS target_name",
        "claim_amount AS y_obs",
        "pred_severity AS y_pred",
    )
    return per_policy.unionByName(per_claim)


def lift_by_target(predictions: DataFrame, seed: int) -> DataFrame:
    """Compute the lift table for each target. Trees predict few distinct values, so ties are broken randomly."""
    with_tiebreaker = predictions.withColumn(
        "tie_order", shuffle_key("case_id", seed, "lift order")
    )
    return lift_table(with_tiebreaker, "tie_order", by=["target_name"])


def read_insured_policies(
    spark: SparkSession, folder: str, seed: int = SEED, sets: Sequence[str] = ()
) -> DataFrame:
    """Read and split reconciled policies with finite positive exposure. Return all four splits, or only ``sets``."""
    return stored_split(
        _read_model_inputs(spark, folder).filter(is_finite_positive("exposure")),
        seed,
        sets,
    )


def paid_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the claims with a finite positive amount, joined to their policies.

    Claims inherit ``split_name`` through the join, so a policy's claims never span multiple splits.
    """
    return materialize(
        join_policies(claims.filter(is_finite_positive("claim_amount")), policies)
    )


def split_claims(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Assign all policies to the four splits, regardless of exposure, and return their :func:`paid_claims`.

    The split is computed over all policies, but only those with claims need to keep their features and be joined.
    """
    has_claims = col("claim_nb") > 0
    features = [
        when(has_claims, col(name)).alias(name) for name in RATING_FEATURES.names
    ]
    policies = read_reconciled_policies(spark, folder).select(
        "policy_id", "claim_nb", "total_loss", *features
    )
    policies_with_claims = (
        split_policies(policies, seed=seed)
        .filter(has_claims)
        .drop("claim_nb", "loss_bin")
    )
    return paid_claims(read_table(spark, folder, "motor_claims"), policies_with_claims)


def _read_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reconciled policies and drop columns no model uses, since splitting writes each column twice."""
    return read_reconciled_policies(spark, folder).drop("declared_nb", "frequency")


def _materialize_with_totals(
    scored: DataFrame, predicted: str, observed: str
) -> DataFrame:
    scored = materialize_columns(scored, "split_name")
    return with_report(
        scored,
        "totals",
        totals(part(scored, "train", "valid"), ["split_name"], predicted, observed),
    )


def _predict_if_converged(
    model: LogLinearModel, rows: DataFrame, output: str
) -> DataFrame:
    log.log(logging.INFO if model.converged else logging.WARNING, "Fitted %s", model)
    return model.transform(rows, output).filter(lit(model.converged))
