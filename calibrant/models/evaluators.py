"""Spark ML evaluators for rates, amounts, prediction intervals and prediction sets, for use with ``CrossValidator``.

Each metric is computed in a single aggregation. Rows that cannot be scored are ignored. If no rows remain, the
evaluator returns the worst possible value so that the candidate model is never preferred.
"""

from __future__ import annotations

import math
from abc import abstractmethod

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from calibrant.functions.scoring_rules import gamma_deviance, poisson_deviance
from calibrant.models.params import HasAlpha, Stage, option
from calibrant.operators.sharpness import interval_scores

_DEVIANCES = {"poisson": poisson_deviance, "gamma": gamma_deviance}
_INTERVAL_METRICS = {
    "intervalScore": "interval_score",
    "width": "mean_width",
    "coverage": "coverage",
}
_SET_METRICS = {
    "size": "sum(n_members) / sum(n_rows)",
    "coverage": "sum(n_covered) / sum(n_rows)",
    "worstLabelCoverage": "min(n_covered / n_rows)",
}


class _BaseEvaluator(Stage, Evaluator, HasLabelCol):
    @abstractmethod
    def _metric(self, dataset: DataFrame) -> DataFrame:
        """Return the metric as a one-row, one-column DataFrame. The value is null if no rows can be scored."""

    def _evaluate(self, dataset: DataFrame) -> float:
        [metric] = self._metric(dataset).first()
        worst = -math.inf if self.isLargerBetter() else math.inf
        return worst if metric is None else metric


class DevianceEvaluator(_BaseEvaluator, HasPredictionCol):
    """Evaluator for mean deviance, which unlike squared error is not dominated by a few very large claims."""

    loss = option("loss", "poisson for counts, or gamma for positive amounts")
    exposureCol = option("exposureCol", "what the predictions are per unit of")
    defaults = {"loss": "poisson", "exposureCol": ""}

    def isLargerBetter(self) -> bool:
        return False

    def _metric(self, dataset: DataFrame) -> DataFrame:
        deviance = self._chosen("loss", _DEVIANCES)
        exposure_col = self.getOrDefault("exposureCol")
        mean = col(self.getPredictionCol()) * (
            col(exposure_col) if exposure_col else 1.0
        )
        return dataset.agg(avg(deviance(self.getLabelCol(), mean)))


class IntervalEvaluator(_BaseEvaluator, HasAlpha):
    """Evaluator for the bounds ``lb`` and ``ub``, based on :func:`~calibrant.operators.sharpness.interval_scores`."""

    metricName = option("metricName", "intervalScore, width or coverage")
    defaults = {"metricName": "intervalScore"}

    def isLargerBetter(self) -> bool:
        return self.getOrDefault("metricName") == "coverage"

    def _metric(self, dataset: DataFrame) -> DataFrame:
        scores = interval_scores(
            dataset, self.getOrDefault("alpha"), observed=self.getLabelCol()
        )
        return scores.select(self._chosen("metricName", _INTERVAL_METRICS))


class SetEvaluator(_BaseEvaluator):
    """Evaluator for prediction sets: mean set size, overall coverage or minimum per-label coverage."""

    setCol = option(
        "setCol", "the sets, as arrays of the values that the label column has"
    )
    metricName = option("metricName", "size, coverage or worstLabelCoverage")
    defaults = {"setCol": "pred_set", "metricName": "size"}

    def isLargerBetter(self) -> bool:
        return self.getOrDefault("metricName") != "size"

    def _metric(self, dataset: DataFrame) -> DataFrame:
        valid_df = (
            dataset.select(self.getLabelCol(), self.getOrDefault("setCol"))
            .toDF("label", "members")
            .dropna()
        )
        label_stats = valid_df.groupBy("label").agg(
            count("*").alias("n_rows"),
            expr("count_if(array_contains(members, label)) AS n_covered"),
            expr("sum(size(members)) AS n_members"),
        )
        return label_stats.selectExpr(self._chosen("metricName", _SET_METRICS))
