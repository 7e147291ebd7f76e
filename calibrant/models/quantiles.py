"""Lower and upper conditional quantiles of a positive amount, for asymmetric, risk-dependent prediction intervals."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit

from calibrant.functions.numeric import is_finite_positive
from calibrant.functions.randomness import Key
from calibrant.models.boosting import BoostedModel, BoostingSettings, fit_boosted_models
from calibrant.models.encoding import FeatureSpec
from calibrant.models.losses import GAMMA, Pinball
from calibrant.operators.selection import order_statistics
from calibrant.session import run_concurrently, materialize

SCALE_SETTINGS = BoostingSettings(max_leaves=8)
# Tail models need large leaves, because few of a leaf's rows lie beyond an extreme quantile.
TAIL_SETTINGS = BoostingSettings(max_leaves=4, min_leaf_rows=200, patience=5)


@dataclass(frozen=True)
class QuantileModel:
    """Boosted models for the mean amount (``scale``) and its ``low`` and ``high`` quantiles as ratios to that mean.

    All rows inform the mean, but only a few inform a tail. Each quantile is therefore initialised to a single global
    ratio, then boosted under pinball loss with early stopping on validation rows.
    """

    scale: BoostedModel
    low: BoostedModel
    high: BoostedModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec,
        observed: str,
        levels: tuple[float, float],
        validation_key: Key | None = None,
        scale_settings: BoostingSettings = SCALE_SETTINGS,
        tail_settings: BoostingSettings = TAIL_SETTINGS,
    ) -> QuantileModel:
        """Fit both quantile ``levels`` on the rows of the materialized ``train_df`` with a finite positive amount."""
        if not 0 < levels[0] < levels[1] < 1:
            raise ValueError(
                f"The levels must ascend strictly between 0 and 1: {levels}."
            )
        fit_models = partial(
            fit_boosted_models,
            spec=spec,
            observed=observed,
            validation_key=validation_key,
        )
        [scale_model] = fit_models(train_df, loss=GAMMA, candidates=[scale_settings])
        scaled_df = scale_model.transform(
            train_df.filter(is_finite_positive(observed)), "_scale"
        )
        scaled_df = materialize(
            scaled_df.withColumn("_multiple", col(observed) / col("_scale"))
        )

        def add_quantile_ranks(df: DataFrame) -> DataFrame:
            return df.withColumn("level", explode(lit(list(levels)))).selectExpr(
                "*", "ceil(n * level) AS rank"
            )

        quantiles_df = order_statistics(
            scaled_df, ["_multiple"], add_quantile_ranks
        ).table
        baselines = dict(quantiles_df.select("level", "_multiple").collect())
        fit_tail = partial(
            fit_models, scaled_df, exposure="_scale", candidates=[tail_settings]
        )
        tail_jobs = [
            partial(fit_tail, loss=Pinball(level), baseline=baselines.get(level))
            for level in levels
        ]
        [low_model], [high_model] = run_concurrently(train_df.sparkSession, tail_jobs)
        return cls(scale_model, low_model, high_model)

    def transform(
        self, df: DataFrame, low_col: str = "pred_low", high_col: str = "pred_high"
    ) -> DataFrame:
        """Add ``low_col`` and ``high_col``, swapping the quantiles if they cross. Both are positive for any input."""
        scored_df = self.high.transform(
            self.low.transform(self.scale.transform(df, "_scale"), "_low"), "_high"
        )
        bounds = {
            name: col("_scale") * fn("_low", "_high")
            for name, fn in ((low_col, least), (high_col, greatest))
        }
        return scored_df.withColumns(bounds).drop("_scale", "_low", "_high")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the three models to a new folder."""
        for name, model in vars(self).items():
            model.save(spark, f"{folder}/{name}.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QuantileModel:
        """Load a model written by :meth:`save`."""
        return cls(
            *(
                BoostedModel.load(spark, f"{folder}/{field.name}.json")
                for field in fields(cls)
            )
        )
