"""Prediction log readers and helpers shared by the forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from calibrant.functions.conformal import is_evaluable
from calibrant.operators.calibration import Alphas, Calibration, calibrate_regressor
from calibrant.operators.joins import lookup_join
from calibrant.sources.tables import read_table

BY_MODEL = ["model_id"]


def read_forecasts(spark: SparkSession, folder: str, *sample_sets: str) -> DataFrame:
    """Read the logged predictions in the given sample sets (all by default)."""
    df = read_table(spark, folder, "forecasts")
    return df.filter(col("sample_set").isin(*sample_sets)) if sample_sets else df


def judged(spark: SparkSession, folder: str, *sample_sets: str) -> DataFrame:
    """Filter :func:`read_forecasts` to rows with a finite prediction and a finite observation."""
    return read_forecasts(spark, folder, *sample_sets).filter(is_evaluable())


def calibrate_models(spark: SparkSession, folder: str, alphas: Alphas) -> Calibration:
    """Compute each model's interval half-widths from its calibration rows."""
    return calibrate_regressor(read_forecasts(spark, folder, "calib"), alphas, BY_MODEL)


def with_catalog(df: DataFrame, folder: str, *columns: str) -> DataFrame:
    """Left join catalog columns onto a batch or streaming DataFrame; null for models not in the catalog."""
    catalog_df = read_table(df.sparkSession, folder, "model_catalog").select(
        "model_id", *columns
    )
    return lookup_join(df, catalog_df, BY_MODEL, "left")
