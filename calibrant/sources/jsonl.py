"""Batch and streaming readers for JSON Lines files with string fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)

from calibrant.sources.tables import BYTES_PER_TRIGGER
from calibrant.sources.text_files import read_lines

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_jsonl(
    spark: SparkSession, path: str, fields: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Read a JSON Lines file or folder; see :func:`parse_json_lines`.

    If ``numbered`` is set, add a ``line_no`` column, which can serve as the record key.
    """
    return parse_json_lines(read_lines(spark, path, numbered), fields)


def stream_jsonl(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str],
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream JSON Lines files as they arrive in ``folder``; see :func:`parse_json_lines`."""
    lines = spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger).text(
        folder
    )
    return parse_json_lines(lines.toDF("raw_line"), fields)


def parse_json_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each non-empty ``raw_line`` into the given string ``fields`` and add ``line_status``.

    A line containing exactly one JSON object is ``ok``: missing fields are null, unknown fields are
    ignored, and non-string values are returned as JSON text. Any other line is ``rejected``: its
    fields are null and its ``raw_line`` is kept.
    """
    # from_json stops after the first value and ignores trailing content. To detect such content, wrap
    # the line in an array whose second element must be a sentinel derived from the line's own hash.
    line = col("raw_line")
    sentinel = xxhash64("raw_line").cast("string")
    wrapped = concat(lit("["), line, lit(',{"_end":"'), sentinel, lit('"}]'))
    schema = ", ".join(f"`{name}`: string" for name in [*fields, "_end"])
    parsed = when(
        line.rlike(r"\A\s*\{"),
        from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS),
    )
    is_single_object = get("_values", 1)["_end"] == sentinel
    return (
        lines.filter(line != "")
        # explode() blocks predicate pushdown, so the line is parsed once rather than in every downstream filter.
        .withColumn("_values", explode(array(parsed)))
        .withColumn("_record", when(is_single_object, get("_values", 0)))
        .select(
            *[col("_record")[name].alias(name) for name in fields],
            expr("IF(_record IS NULL, 'rejected', 'ok') AS line_status"),
            expr("IF(_record IS NULL, raw_line, NULL) AS raw_line"),
            *[name for name in lines.columns if name != "raw_line"],
        )
    )
