"""Read the score log and validate it against each classifier's labels in the model catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, posexplode

from calibrant.functions.conformal import is_probability_array
from calibrant.operators.calibration import Alphas, Calibration, calibrate_classifier
from calibrant.operators.joins import Lookup
from calibrant.sources.tables import read_table, stream_table

BY_MODEL = ["model_id"]
BY_LABEL = ["model_id", "y_true"]


def is_well_formed() -> Column:
    """Check that a case has one probability for each label of its model."""
    return is_probability_array("probs", array_size("class_labels"))


def is_usable() -> Column:
    """Check that a case is well-formed and ``y_true`` is a valid label index for its model."""
    return is_well_formed() & expr("y_true >= 0 AND y_true < size(probs)")


class ScoreLog:
    """Reader for the logged classifier scores in a folder of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        catalog_df = read_table(spark, folder, "model_catalog")
        self.classifiers = catalog_df.filter("size(class_labels) > 0").select(
            "model_id", "class_labels"
        )
        self._labels = Lookup(self.classifiers)

    def labels(self) -> DataFrame:
        """Return one row per classifier and label: ``model_id``, ``y_true`` (the label code) and ``label_name``."""
        return self.classifiers.select(
            "model_id", posexplode("class_labels").alias("y_true", "label_name")
        )

    def cases(self, *sample_sets: str, streaming: bool = False) -> DataFrame:
        """Read the cases in the given sample sets (all by default), with their model's ``class_labels`` if known."""
        df = (stream_table if streaming else read_table)(
            self._spark, self._folder, "class_scores"
        )
        if sample_sets:
            df = df.filter(col("sample_set").isin(*sample_sets))
        return self.with_labels(df)

    def with_labels(self, cases_df: DataFrame) -> DataFrame:
        """Left join ``class_labels`` on ``model_id``; null if the model is not a classifier in the catalog."""
        return self._labels.attach(cases_df, BY_MODEL, "left")

    def usable(self, *sample_sets: str) -> DataFrame:
        """Filter :meth:`cases` to well-formed rows with a valid true label."""
        return self.cases(*sample_sets).filter(is_usable())

    def shared_thresholds(self, alphas: Alphas) -> Calibration:
        """Calibrate one marginal threshold per classifier and alpha."""
        return calibrate_classifier(self.usable("calib"), alphas, BY_MODEL)

    def label_thresholds(self, alpha: float) -> Calibration:
        """Calibrate one threshold per classifier and label."""
        return calibrate_classifier(self.usable("calib"), alpha, BY_LABEL)
