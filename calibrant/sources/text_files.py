"""Read text files in parallel blocks while tracking each line's original position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, when, xxhash64

from calibrant.operators.joins import lookup_join
from calibrant.session import materialize, materialize_columns
from calibrant.sources.outputs import list_names


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a text file or folder into a ``raw_line`` column, adding ``line_no`` if ``numbered`` is set."""
    lines = read_lines_with_positions(spark, path)
    return (
        with_line_numbers(materialize_columns(lines))
        if numbered
        else lines.select("raw_line")
    )


def read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw_line`` with the position columns required by :func:`with_line_numbers`."""
    return _with_positions(spark.read.text(path))


def _with_positions(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "value AS raw_line",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _start",
        "monotonically_increasing_id() AS _serial",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` that continues across files in part-number order.

    Positions within each block are offset by the line count of preceding blocks, which avoids sorting the lines.
    File splits can differ between scans, so the input must be materialized and contain every row returned by
    :func:`read_lines_with_positions`.
    """
    block_id = xxhash64("_file", "_start").alias("_block")
    blocks = lines.groupBy("_file", "_start").agg(
        count("*").alias("_lines"), F.max("_serial").alias("_last")
    )
    cumulative_lines = F.sum("_lines").over(
        Window.orderBy(length("_file"), "_file", "_start")
    )
    offsets = materialize(
        blocks.select(block_id, (cumulative_lines - col("_last")).alias("_shift"))
    )
    joined_df = lookup_join(
        lines.select("*", block_id).drop("_file", "_start"), offsets, ["_block"]
    )
    return joined_df.withColumn("line_no", expr("_serial + _shift")).drop(
        "_serial", "_block", "_shift"
    )


def find_files_by_first_line(
    spark: SparkSession, path: str, expected: Sequence[str]
) -> dict[str | None, str]:
    """Map each ``expected`` line that starts a file to one such file, and None to a file with any other first line."""
    line, row_id = col("raw_line"), col("_serial")
    first_line = coalesce(
        *[
            when(F.min(when(line == text, row_id)) == F.min(row_id), text)
            for text in expected
        ]
    )
    first_blocks = _with_positions(
        spark.read.text(path).filter("_metadata.file_block_start = 0 AND value != ''")
    )
    files = first_blocks.groupBy("_file").agg(first_line.alias("_opening"))
    return dict(files.groupBy("_opening").agg(F.min("_file")).collect())


def read_first_line(spark: SparkSession, folder: str) -> str:
    """Return the first non-empty line in a folder of part files, or an empty string if there is none."""
    for name in sorted(list_names(spark, folder), key=len):
        if (
            first_row := spark.read.text(f"{folder}/{name}")
            .filter("value != ''")
            .first()
        ):
            return first_row.value
    return ""
