"""CSV I/O with an explicit schema. Malformed records are kept and marked as rejected rather than coerced."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    struct,
    transform,
    when,
)

from calibrant.functions.numeric import is_finite
from calibrant.operators.joins import lookup_join
from calibrant.session import materialize
from calibrant.sources.csv_records import CsvRecords, split_fields, unquoted
from calibrant.sources.landing import is_landed_export
from calibrant.sources.outputs import materialize_table
from calibrant.sources.text_files import (
    read_first_line,
    find_files_by_first_line,
    read_lines_with_positions,
    read_lines,
    with_line_numbers,
)

# Accepted field formats for each type. Spark's own casts would also accept padded
# numbers, "NaN", "Inf" and suffixes such as "1d".
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL = r"(?:[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?)?"
_TIMESTAMP = r"(?:[+-]?\d{4,}+-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?)?)?"
_FIELD_PATTERNS = {
    "bigint": f'{_INTEGER_PATTERN}|"{_INTEGER_PATTERN}"',
    "double": f'"{_DECIMAL}"|{_DECIMAL}',
    "timestamp_ntz": f'"{_TIMESTAMP}"|{_TIMESTAMP}',
    "string": r'"(?:[^"]++|"")*+"|(?!")[^,]*+',
}
_LINE_STATUS_SQL = "IF(_record IS NULL, 'rejected', 'ok')"


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV file, as ordered (header name, output column name, type) tuples.

    Supported types are ``bigint`` (non-nullable), ``double``, ``timestamp_ntz`` and ``string``.

    With ``by_name``, column positions are resolved from each file's header and extra columns are ignored. Such files
    follow RFC 4180: quoted fields may span lines, and unquoted fields cannot contain quotes. An empty field is then
    read as null, and a quoted empty field as an empty string.
    """

    columns: tuple[tuple[str, str, str], ...]
    by_name: bool = False

    @property
    def header(self) -> str:
        """The expected header line of each file."""
        return ",".join(header_name for header_name, _, _ in self.columns)

    @property
    def quoted_header(self) -> str:
        """The header line with every name quoted, as some tools write it."""
        return ",".join(f'"{header_name}"' for header_name, _, _ in self.columns)

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [name for _, name, _ in self.columns]


def scan_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read a CSV file or folder with one record per line, skipping headers and empty lines.

    Returns the typed columns plus ``line_status`` and ``raw_line``. ``raw_line`` is null for ``ok`` lines, and the
    typed columns are null for ``rejected`` lines. For ``by_name`` layouts, see :func:`read_csv_by_name`.

    Raises:
        ValueError: A file does not start with the layout's header. An export restored from archived
            lines may also start with a data record, but not with a different header.
    """
    if layout.by_name:
        parsed_df = read_csv_by_name(spark, path, layout).drop("n_lines", "line_no")
    else:
        is_record = ~col("raw_line").isin(_get_lines_to_skip(spark, path, layout))
        parsed_df = parse_csv_lines(read_lines(spark, path).filter(is_record), layout)
    return parsed_df.withColumn(
        "raw_line", expr("IF(line_status = 'ok', NULL, raw_line)")
    )


def materialize_csv(
    spark: SparkSession, path: str, layout: CsvLayout, table_path: str
) -> DataFrame:
    """Like :func:`scan_csv`, but written once to ``table_path``, with ``raw_line`` and ``line_no`` for every record.

    Line numbers count headers and empty lines, so they match those shown in an editor.
    """
    if layout.by_name:
        return materialize_table(
            spark, table_path, lambda: read_csv_by_name(spark, path, layout)
        )

    def parse() -> DataFrame:
        is_record = ~col("raw_line").isin(_get_lines_to_skip(spark, path, layout))
        lines = parse_csv_lines(read_lines_with_positions(spark, path), layout)
        return lines.withColumn("line_status", when(is_record, col("line_status")))

    return with_line_numbers(materialize_table(spark, table_path, parse)).filter(
        "line_status IS NOT NULL"
    )


def read_csv_by_name(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read CSV files, resolving columns by header name and allowing multiline quoted fields.

    Returns each record's typed columns, ``line_status``, ``raw_line``, ``n_lines`` and first ``line_no``. A record is
    ``rejected`` if its field count differs from the header's or a field is invalid for its type. Empty lines and
    repeated headers are skipped.

    Raises:
        ValueError: A header does not contain each of the layout's columns exactly once, or a quote is unclosed.
    """
    records = CsvRecords.read(spark, path)
    required_names = [header_name for header_name, _, _ in layout.columns]
    header_names = transform(split_fields("raw_line"), unquoted).alias("_names")
    headers = materialize(
        records.headers.select("file", col("raw_line").alias("_header"), header_names)
    )
    invalid_names = F.filter(
        lit(required_names),
        lambda name: size(F.filter("_names", lambda x: x == name)) != 1,
    )
    if (
        bad_header := headers.select("file", invalid_names.alias("amiss"))
        .filter("size(amiss) > 0")
        .first()
    ):
        raise ValueError(
            f"The header of {bad_header.file} must name each of these once: {', '.join(bad_header.amiss)}."
        )
    field_indices = array(
        *[array_position("_names", name).cast("int") - 1 for name in required_names]
    )
    file_layouts = headers.select(
        "file",
        "_header",
        field_indices.alias("_places"),
        size("_names").alias("_width"),
    )

    body = lookup_join(records.body, file_layouts, ["file"]).filter(
        "raw_line != _header"
    )
    # explode() blocks predicate pushdown, so the record is split once rather than in every downstream filter.
    body = body.withColumn("_fields", explode(array(split_fields("raw_line"))))
    is_valid = expr(
        "size(_fields) = _width AND octet_length(array_join(_fields, ',')) = octet_length(raw_line)"
    )
    values = []
    for i, (_, name, dtype) in enumerate(layout.columns):
        value, is_valid_field = _parse_field(get("_fields", col("_places")[i]), dtype)
        values.append(value.alias(name))
        is_valid &= is_valid_field
    validated_df = body.withColumn(
        "_record", explode(array(when(is_valid, struct(*values))))
    )
    return validated_df.selectExpr(
        "_record.*",
        f"{_LINE_STATUS_SQL} AS line_status",
        "raw_line",
        "n_lines",
        "line_no",
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder. They round-trip losslessly through :func:`read_csv_by_name`.

    Strings are always quoted to distinguish empty strings from nulls, which are written as empty fields.
    """

    def format_field(value: Column, is_quoted: bool) -> Column:
        value = value.cast("string")
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return coalesce(quoted if is_quoted else value, lit(""))

    header = concat_ws(
        ",", *[format_field(lit(name), not name.isidentifier()) for name in df.columns]
    )
    record = concat_ws(
        ",",
        *[
            format_field(col(f"`{name}`"), dtype == "string")
            for name, dtype in df.dtypes
        ],
    )
    # The lower 33 bits of this ID are the row index within the partition, and each partition becomes one file.
    first_row_header = when(monotonically_increasing_id() % 2**33 == 0, header)
    df.select(concat_ws("\n", first_row_header, record)).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)


def _parse_field(field: Column, dtype: str) -> tuple[Column, Column]:
    """Parse a raw field as ``dtype`` and return its value and a validity flag."""
    text = unquoted(field)
    if dtype == "string":
        return text, lit(True)
    value = text.try_cast(dtype)
    in_range = is_finite(value) if dtype == "double" else value.isNotNull()
    return value, field.rlike(rf"\A(?:{_FIELD_PATTERNS[dtype]})\z") & (
        field.isin("", '""') | in_range
    )


def _get_lines_to_skip(spark: SparkSession, path: str, layout: CsvLayout) -> list[str]:
    """Validate the file headers and return the non-data lines to skip: empty lines and headers."""
    accepted = [layout.header, layout.quoted_header]
    if is_landed_export(spark, path):
        first_line = read_first_line(spark, path)
        headers = (
            {first_line if first_line in accepted else None: path}
            if _is_header_line(first_line, layout)
            else {}
        )
    else:
        headers = find_files_by_first_line(spark, path, accepted)
    if None in headers:
        raise ValueError(
            f"{headers[None]} does not open with the header {layout.header}."
        )
    return ["", layout.header, *headers]


def _is_header_line(line: str, layout: CsvLayout) -> bool:
    """Detect a header: any field is one of the layout's header names, or all start with a letter or underscore."""
    fields = [field.strip('" ').lower() for field in line.split(",")]
    header_names = layout.header.lower().split(",")
    return any(field in header_names for field in fields) or all(
        re.match(r"[^\W\d]", field) for field in fields
    )


def parse_csv_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each ``raw_line`` and prepend the typed columns and ``line_status`` to the columns of ``lines``."""
    pattern = ",".join(
        f"(?:{_FIELD_PATTERNS[dtype]})" for _, _, dtype in layout.columns
    )
    schema = ", ".join(f"`{name}` {dtype}" for _, name, dtype in layout.columns)
    line, record = col("raw_line"), col("_record")
    parsed = when(
        line.rlike(rf"\A{pattern}\z"), from_csv(line, schema, {"escape": '"'})
    )
    is_valid = record.isNotNull()
    for _, name, dtype in layout.columns:
        if dtype == "bigint":
            is_valid &= record[name].isNotNull()
        elif dtype == "double":
            is_valid &= coalesce(is_finite(record[name]), lit(True))
    # explode() blocks predicate pushdown, so the line is parsed once rather than in every downstream filter.
    validated_df = lines.withColumn("_record", explode(array(parsed))).withColumn(
        "_record", when(is_valid, record)
    )
    return validated_df.select(
        "_record.*", expr(f"{_LINE_STATUS_SQL} AS line_status"), *lines.columns
    )
