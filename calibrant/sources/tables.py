"""Schemas and readers for the built-in jobs' input tables, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from calibrant.sources.outputs import file_size

_RAW_LINES_SCHEMA = "line_no bigint, raw_line string"

SCHEMAS = {
    "motor_policies": (
        "policy_id bigint, claim_nb bigint, exposure double, area string, veh_power bigint, veh_age bigint, "
        "driv_age bigint, bonus_malus bigint, veh_brand string, veh_gas string, density double, region_code string"
    ),
    "motor_claims": "claim_id bigint, policy_id bigint, claim_amount double",
    "policy_lines": _RAW_LINES_SCHEMA,
    "claim_lines": _RAW_LINES_SCHEMA,
    "news_articles": (
        "article_id bigint, story_link string, headline string, category string, short_description string, "
        "authors string, published_at timestamp_ntz"
    ),
    "article_lines": _RAW_LINES_SCHEMA,
    "stop_words": "word string",
    "curve_points": "point_id bigint, sample_set string, x double, y double",
    "model_catalog": (
        "model_id bigint, model_name string, target_kind string, nonnegative boolean, class_labels array<string>"
    ),
    "forecasts": (
        "forecast_id bigint, model_id bigint, sample_set string, region_code string, y_pred double, y_obs double, "
        "scored_at timestamp_ntz"
    ),
    "late_outcomes": "forecast_id bigint, y_obs double, observed_at timestamp_ntz",
    "class_scores": "case_id bigint, model_id bigint, sample_set string, probs array<double>, y_true int",
}

BYTES_PER_TRIGGER = 64 * 2**30
ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a single Parquet file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition before expensive work if the input files are too few and too small to use all cores."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < cores
        and sum(file_size(spark, unquote(file)) for file in files)
        < cores * ROW_GROUP_BYTES
    ):
        return df.repartition(cores, partition_key)
    return df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a file stream, including both existing and newly arriving files."""
    # Use a glob so that the path can match a single file as well as a folder.
    path = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )
