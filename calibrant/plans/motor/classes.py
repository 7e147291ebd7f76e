"""Conformal prediction sets for a policy's claim count class (0, 1 or 2+), using a standard Spark ML classifier."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibrant.models.conformal import ConformalClassifier, PointModel
from calibrant.operators.coverage import aggregate_coverage
from calibrant.operators.splits import part
from calibrant.plans import SEED
from calibrant.plans.motor.features import RATING_FEATURES
from calibrant.plans.motor.models import read_insured_policies
from calibrant.plans.reporting import with_report
from calibrant.session import materialize_columns, new_scratch_folder

CLAIM_CLASSES = (0, 1, 2)

_CATEGORICAL_FEATURES = (*RATING_FEATURES.unordered, "area")
_NUMERIC_FEATURES = ("exposure", "veh_power", *RATING_FEATURES.numeric)


def fit_claim_classifier(train: DataFrame) -> PointModel:
    """Fit a multinomial logistic regression of ``y_true`` on the exposure and rating features of raw policies.

    Numeric features use log and squared-log terms to capture nonlinear effects. Missing numeric values are imputed
    as 0, and unseen categories have no effect. An empty training set yields uniform class probabilities.
    """
    if train.isEmpty():
        return SQLTransformer(
            statement="SELECT *, array_repeat(1d / 3, 3) AS probability FROM __THIS__"
        )
    feature_exprs = {
        f"{name}_level": f"coalesce(concat('=', {name}), 'null')"
        for name in _CATEGORICAL_FEATURES
    }
    for name in _NUMERIC_FEATURES:
        log_expr = f"ln(0.05 + IF({name} > 0 AND {name} < double('inf'), {name}, 0))"
        feature_exprs |= {
            f"{name}_log": log_expr,
            f"{name}_bend": f"pow({log_expr}, 2)",
        }
    level_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("level", "code", "flags")
    )
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        StringIndexer(
            inputCols=level_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *list(feature_exprs)[len(level_cols) :]],
            outputCol="features",
        ),
        LogisticRegression(
            labelCol="y_true", family="multinomial", regParam=0.001, tol=1e-4
        ),
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLAIM_CLASSES)}}
    return Pipeline(stages=stages).fit(train.withMetadata("y_true", label_metadata))


def claim_class_sets(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    seed: int = SEED,
    fit_classifier: Callable[[DataFrame], PointModel] = fit_claim_classifier,
) -> DataFrame:
    """Build marginal and class-conditional 90% prediction sets for each insured policy's claim count (0, 1 or 2+).

    ``fit_classifier`` may fit any classifier of ``y_true`` that adds ``probability``. The model is calibrated, saved
    and reloaded before scoring. Reports each class's ``coverage`` and set size on the validation policies.
    """
    policies = read_insured_policies(spark, folder, seed).select(
        "policy_id",
        "split_name",
        "exposure",
        *RATING_FEATURES.names,
        F.expr("int(least(claim_nb, 2)) AS y_true"),
    )
    model = fit_classifier(part(policies, "train"))
    model_path = new_scratch_folder(spark, "claim-classifier")
    ConformalClassifier.calibrate(
        model, part(policies, "calib"), CLAIM_CLASSES, alpha, "y_true"
    ).save(spark, model_path)
    predictions = ConformalClassifier.load(spark, model_path).transform(policies)
    columns = [
        "policy_id",
        "split_name",
        "y_true",
        "probs",
        "qhat",
        "label_qhats",
        "pred_set",
        "label_pred_set",
    ]
    prediction_sets = materialize_columns(predictions.select(columns), "split_name")

    unpivot_expr = "stack(2, 'marginal', pred_set, 'per_label', label_pred_set) AS (calibration, members)"
    validation_df = part(prediction_sets, "valid").selectExpr("y_true", unpivot_expr)
    avg_set_size = F.expr("avg(size(members)) AS avg_set_size")
    summary = aggregate_coverage(
        validation_df,
        F.expr("array_contains(members, y_true)"),
        ["calibration", "y_true"],
        [avg_set_size],
    )
    return with_report(prediction_sets, "coverage", summary)
