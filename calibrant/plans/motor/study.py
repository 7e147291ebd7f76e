"""The end-to-end motor study as a single restartable job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from calibrant.functions.conformal import validate_alpha
from calibrant.models.boosting import BoostingSettings
from calibrant.models.loss_model import LossModel
from calibrant.operators import metrics
from calibrant.operators.calibration import Calibration, calibrate, jittered_error
from calibrant.operators.claims import reconcile
from calibrant.operators.prediction import with_intervals
from calibrant.operators.splits import part
from calibrant.plans import SEED
from calibrant.plans.motor.book import amount_profile, count_profile, split_policies
from calibrant.plans.motor.ingest import land_motor_files, load_policy_book
from calibrant.plans.motor.intervals import ALPHA
from calibrant.plans.motor.models import (
    DEFAULT_SETTINGS,
    fit_loss_model,
    lift_by_target,
    score_targets,
)
from calibrant.session import run_concurrently, new_scratch_folder
from calibrant.sources.outputs import (
    register_run_settings,
    write_if_absent,
    materialize_table,
)

_BY_TARGET = ["target_name"]


def motor_study_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    alpha: float = ALPHA,
    seed: int = SEED,
    frequency_settings: BoostingSettings = DEFAULT_SETTINGS,
    severity_settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the motor study on the archived CSV lines and report totals and 99% interval coverage for each target."""
    output = output or new_scratch_folder(spark, "motor-study")
    source = land_motor_files(spark, folder, f"{output}/input")
    return run_motor_study(
        spark, source, output, alpha, seed, frequency_settings, severity_settings
    )


def run_motor_study(
    spark: SparkSession,
    source: str,
    output: str,
    alpha: float = ALPHA,
    seed: int = SEED,
    frequency_settings: BoostingSettings = DEFAULT_SETTINGS,
    severity_settings: BoostingSettings = DEFAULT_SETTINGS,
    by_name: bool = False,
) -> DataFrame:
    """From ``policies.csv`` and ``claims.csv`` in ``source`` to saved models, diagnostics and intervals.

    ``output`` receives the validated ``book``, two ``profiles``, the ``split``, the ``model``, all
    scored ``cases``, the ``thresholds``, three ``diagnostics``, the validation ``intervals`` and the
    ``report``, which is also returned. Run again after a stop, the study reuses whatever was finished.
    With ``by_name``, columns are found by the files' headers instead of by their order.
    """
    validate_alpha(alpha)
    settings = [frequency_settings, severity_settings]
    register_run_settings(
        spark,
        output,
        {
            "source": source,
            "alpha": alpha,
            "seed": seed,
            "boosting": [*map(vars, settings)],
        },
    )

    def materialize_output(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return materialize_table(spark, f"{output}/{name}", build)

    book = load_policy_book(spark, source, f"{output}/book", by_name=by_name)
    reconciled = reconcile(book.policies, book.claims)
    policies = materialize_output(
        "split", lambda: split_policies(reconciled.filter("exposure > 0"), seed=seed)
    )
    model_path = f"{output}/model"
    write_if_absent(
        spark,
        model_path,
        lambda staging_path: fit_loss_model(policies, book.claims, *settings).save(
            spark, staging_path
        ),
    )
    predictions = materialize_output(
        "cases",
        lambda: score_targets(LossModel.load(spark, model_path), policies, book.claims),
    )
    score = jittered_error(["target_name", "case_id"], seed)
    calibration = Calibration.stored(
        spark,
        f"{output}/thresholds",
        lambda: calibrate(part(predictions, "calib"), score, alpha, _BY_TARGET),
    )
    intervals = with_intervals(predictions, calibration, nonnegative=True)

    frequency_and_severity = predictions.filter("target_name != 'loss'")
    validation = part(frequency_and_severity, "valid")
    builders = {
        "report": lambda: _summarize_intervals(intervals, calibration),
        "intervals": lambda: part(intervals, "valid"),
        "diagnostics/lift": lambda: lift_by_target(validation, seed),
        "diagnostics/residuals": lambda: validation.withColumn(
            "residual", metrics.residual()
        ),
        "diagnostics/totals": lambda: metrics.totals(
            part(frequency_and_severity, "train", "valid"), [*_BY_TARGET, "split_name"]
        ),
        "profiles/claim_counts": lambda: count_profile(reconciled),
        "profiles/claim_amounts": lambda: amount_profile(book.claims),
    }
    report, *_ = run_concurrently(
        spark,
        [partial(materialize_output, name, build) for name, build in builders.items()],
    )
    return report


def _summarize_intervals(intervals: DataFrame, calibration: Calibration) -> DataFrame:
    coverage_aggs = [
        expr("count_if(split_name = 'valid') AS n_valid"),
        expr("count_if(split_name = 'valid' AND is_covered) AS n_covered"),
    ]
    targets = intervals.sparkSession.sql(
        "SELECT explode(array('frequency', 'severity', 'loss')) AS target_name"
    )
    totals = targets.join(
        metrics.totals(intervals, _BY_TARGET, extra=coverage_aggs), _BY_TARGET, "left"
    ).fillna(0)
    return calibration.attach(totals, ["n", "qhat"]).selectExpr(
        "target_name",
        "n_rows",
        "observed_total",
        "predicted_total",
        "n AS n_calib",
        "n_valid",
        "qhat",
        "n_covered",
        "try_divide(n_covered, n_valid) AS coverage",
    )
