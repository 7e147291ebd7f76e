"""Conformal predictors that pair a point model with calibrated thresholds to guarantee coverage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, nullif

from calibrant.functions.conformal import per_label_mask, set_mask, set_members
from calibrant.models.text_classifier import TextClassifier
from calibrant.operators.calibration import (
    Alphas,
    Calibration,
    calibrate_classifier,
    calibrate_regressor,
)
from calibrant.operators.prediction import (
    with_intervals,
    with_label_thresholds,
    with_sets,
)
from calibrant.session import run_concurrently, materialize
from calibrant.sources.outputs import read_json, write_json


class PointModel(Protocol):
    """Any model that adds a prediction column, such as a fitted Spark ML pipeline."""

    def transform(self, df: DataFrame, /) -> DataFrame:
        """Return the DataFrame with predictions added."""


@dataclass(frozen=True)
class ConformalRegressor:
    """Wraps a regression model to add prediction intervals around its ``predicted`` column."""

    model: PointModel
    calibration: Calibration
    predicted: str = "y_pred"

    @classmethod
    def calibrate(
        cls,
        model: PointModel,
        calib: DataFrame,
        alphas: Alphas,
        observed: str = "y_obs",
        predicted: str = "y_pred",
    ) -> ConformalRegressor:
        """Calibrate a fitted model on rows held out from training."""
        scored_df = materialize(model.transform(calib).select(predicted, observed))
        return cls(
            model,
            calibrate_regressor(scored_df, alphas, (), predicted, observed),
            predicted,
        )

    @classmethod
    def fit(
        cls,
        fit_fn: Callable[[DataFrame], PointModel],
        train: DataFrame,
        calib: DataFrame,
        alphas: Alphas,
        observed: str = "y_obs",
        predicted: str = "y_pred",
    ) -> ConformalRegressor:
        """Fit a model with ``fit_fn``, such as a Spark ML estimator's ``fit``, and then :meth:`calibrate` it."""
        return cls.calibrate(fit_fn(train), calib, alphas, observed, predicted)

    def transform(
        self, df: DataFrame, observed: str | None = None, nonnegative: bool = False
    ) -> DataFrame:
        """Add the prediction, ``qhat``, ``lb`` and ``ub``, plus ``is_covered`` if ``observed`` is given."""
        return with_intervals(
            self.model.transform(df),
            self.calibration,
            self.predicted,
            observed,
            nonnegative,
        )


@dataclass(frozen=True)
class SetThresholds:
    """Prediction set thresholds: a marginal one shared by all labels, and a class-conditional one per label."""

    shared: Calibration
    per_label: Calibration

    @classmethod
    def calibrate(cls, scored_df: DataFrame, alpha: float) -> SetThresholds:
        """Calibrate on the ``probs`` and encoded label ``y_true`` of rows held out from training."""
        scored_df = materialize(scored_df.select("probs", "y_true"))
        jobs = [
            partial(calibrate_classifier, scored_df, alpha, group_cols)
            for group_cols in ([], ["y_true"])
        ]
        return cls(*run_concurrently(scored_df.sparkSession, jobs))

    def with_sets(self, scored_df: DataFrame, labels: Column | None) -> DataFrame:
        """Add ``qhat, pred_mask, pred_set, pred_set_size`` and the per-label ``label_qhats, label_pred_set``."""
        sets_df = with_label_thresholds(
            with_sets(self.shared.attach(scored_df), set_mask(), labels), self.per_label
        )
        sets_df = sets_df.withColumn(
            "label_pred_set", set_members(per_label_mask(), labels)
        )
        return sets_df.withColumnRenamed("qhats", "label_qhats")

    def save(self, path: str) -> None:
        """Write the shared and per-label thresholds to a directory."""
        self.shared.save(f"{path}/threshold")
        self.per_label.save(f"{path}/label_thresholds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SetThresholds:
        """Load thresholds written by :meth:`save`."""
        return cls(
            *(
                Calibration.load(spark, f"{path}/{name}")
                for name in ("threshold", "label_thresholds")
            )
        )


@dataclass(frozen=True)
class ConformalClassifier:
    """Wraps any fitted classifier to produce prediction sets.

    The model adds the column ``probs``, an array or Spark ML vector with a probability for each of the ``labels``.
    """

    model: PointModel
    labels: Sequence[str | int]
    probs: str
    thresholds: SetThresholds

    @classmethod
    def calibrate(
        cls,
        model: PointModel,
        calib: DataFrame,
        labels: Sequence[str | int],
        alpha: float,
        label_col: str = "label",
        probs_col: str = "probability",
    ) -> ConformalClassifier:
        """Calibrate on rows held out from training, ignoring those whose label is not in ``labels``."""
        label_index = (
            nullif(array_position(lit(list(labels)), col(label_col)), lit(0)).cast(
                "int"
            )
            - 1
        )
        scored_df = _with_probs(model, calib, probs_col).withColumn(
            "y_true", label_index
        )
        return cls(
            model, list(labels), probs_col, SetThresholds.calibrate(scored_df, alpha)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probs`` array and the :meth:`SetThresholds.with_sets` columns to a batch or streaming DataFrame."""
        return self.thresholds.with_sets(
            _with_probs(self.model, df, self.probs), lit(list(self.labels))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write model, labels and thresholds to a new directory. Non-Spark ML models need ``save(spark, path)``."""
        if isinstance(self.model, Transformer):
            PipelineModel([self.model]).save(f"{path}/model")
        else:
            self.model.save(spark, f"{path}/model")
        self.thresholds.save(path)
        write_json(
            spark, f"{path}/labels.json", {"labels": self.labels, "probs": self.probs}
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        load_model: Callable[[SparkSession, str], PointModel] | None = None,
    ) -> ConformalClassifier:
        """Load a classifier written by :meth:`save`. Pass ``load_model`` for a non-Spark ML model."""
        model = (
            load_model(spark, f"{path}/model")
            if load_model
            else PipelineModel.load(f"{path}/model").stages[0]
        )
        return cls(
            model,
            **read_json(spark, f"{path}/labels.json"),
            thresholds=SetThresholds.load(spark, path),
        )


@dataclass(frozen=True)
class ConformalTextClassifier:
    """Wraps a text classifier to produce prediction sets."""

    model: TextClassifier
    thresholds: SetThresholds

    @classmethod
    def calibrate(
        cls,
        model: TextClassifier,
        calib: DataFrame,
        key_col: str,
        text_col: str,
        label_col: str,
        alpha: float,
    ) -> ConformalTextClassifier:
        """Calibrate on labelled documents held out from training."""
        scored_df = model.transform(calib, key_col, text_col).withColumn(
            "y_true", model.labels.encode(label_col)
        )
        return cls(model, SetThresholds.calibrate(scored_df, alpha))

    def transform(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Add ``probs``, ``y_pred`` and the columns of :meth:`SetThresholds.with_sets`."""
        return self.thresholds.with_sets(
            self.model.transform(df, key_col, text_col), self.model.labels.as_array()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, label dictionary and thresholds to a new directory."""
        self.model.save(spark, f"{path}/model")
        self.thresholds.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConformalTextClassifier:
        """Load a classifier written by :meth:`save`."""
        return cls(
            TextClassifier.load(spark, f"{path}/model"), SetThresholds.load(spark, path)
        )


def probability_array(df: DataFrame, col_name: str) -> Column:
    """Return the column as an array, converting it from a Spark ML vector if needed."""
    return (
        vector_to_array(col(col_name))
        if isinstance(df.schema[col_name].dataType, VectorUDT)
        else col(col_name)
    )


def _with_probs(model: PointModel, df: DataFrame, probs_col: str) -> DataFrame:
    scored_df = model.transform(df)
    return scored_df.withColumn("probs", probability_array(scored_df, probs_col))
