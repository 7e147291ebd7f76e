"""Restore raw files to a landing folder from an archive table of their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibrant.operators.ordering import number_rows
from calibrant.sources.outputs import exists, write_if_absent, write_json

_MARKER_FILE = "_pieces.json"


def land_lines(lines: DataFrame, folder: str) -> str:
    """Write each ``raw_line``, in ``line_no`` order, to text part files in ``folder`` and return the folder path.

    The files are consecutive parts of a single export, with no content added. Existing output is reused.
    """

    def write(staging_path: str) -> None:
        lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select(
            "raw_line"
        ).write.text(staging_path)
        write_json(
            lines.sparkSession,
            f"{staging_path}/{_MARKER_FILE}",
            "These files are consecutive pieces of one file.",
        )

    write_if_absent(lines.sparkSession, folder, write)
    return folder


def is_landed_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder written by :func:`land_lines`."""
    return exists(spark, f"{path}/{_MARKER_FILE}")


def with_archive_line_numbers(df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Map each row's ``line_no`` from its position in the landed file to its original line number in the archive."""
    line_mapping = number_rows(archive_df.select("line_no"), ["line_no"]).selectExpr(
        "row_index + 1", "line_no"
    )
    joined_df = df.withColumnRenamed("line_no", "_position").join(
        line_mapping.toDF("_position", "line_no"), "_position"
    )
    return joined_df.select(df.columns)
