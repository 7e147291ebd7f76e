"""A splittable reader for CSV files with multiline quoted fields.

A line break ends a record if an even number of quotes precedes it in the file. Spark's ``multiLine`` reader handles
this by reading each file in a single task. Here each file block computes its counts independently, for both possible
starting quote parities, and a prefix sum over the block totals determines the actual parity. Only headers and the
lines of multiline records are shuffled; single-line data records stay in their partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
    xxhash64,
)

from calibrant.functions.numeric import ColumnOrName
from calibrant.operators.joins import lookup_join
from calibrant.session import materialize, materialize_columns

# Two stray quotes merge everything between them into one record, so reject files with a record above this size.
MAX_RECORD_BYTES = 256 * 2**20

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_RUNNING_COUNT_COLUMNS = {
    "_bytes": "int",
    "_line": "bigint",
    "_begins_odd": "boolean",
    "_ends_odd": "boolean",
    "_is_blank": "boolean",
    "_even_ends": "bigint",
    "_odd_ends": "bigint",
}


@dataclass(frozen=True)
class CsvRecords:
    """Raw CSV records, split into each file's header and the remaining body. Empty lines between records are skipped.

    Both DataFrames have the columns ``file``, ``raw_line`` (the record without its line terminator), ``n_lines`` and
    ``line_no`` (the record's first line). Line numbers are 1-based and continue across files in part-number order.
    """

    headers: DataFrame
    body: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CsvRecords:
        """Read a CSV file or folder with LF or CRLF line endings.

        Raises:
            ValueError: A file has an unclosed quote or a record larger than ``MAX_RECORD_BYTES``.
        """
        lines = _read_record_lines(spark, path)
        is_single_line_data = expr(
            "NOT _begins_quoted AND NOT _ends_quoted AND _record > 0"
        )
        fragments = materialize_columns(
            lines.filter(~is_single_line_data).select(
                "file", "_record", "line_no", "_bytes", "raw_line"
            )
        )
        sizes = fragments.groupBy("file", "_record").agg(
            F.min("line_no").alias("line_no"), F.sum("_bytes").alias("size")
        )
        if oversized := sizes.filter(col("size") > MAX_RECORD_BYTES).first():
            raise ValueError(
                f"{oversized.file} has a record of {oversized.size:,} bytes from line {oversized.line_no:,}."
            )
        merged_df = fragments.groupBy("file", "_record").agg(
            expr(
                "array_join(sort_array(collect_list(struct(line_no, raw_line))).raw_line, '\\n') AS raw_line"
            ),
            count("*").alias("n_lines"),
            F.min("line_no").alias("line_no"),
        )
        single_line_df = (
            lines.filter(is_single_line_data)
            .withColumn("n_lines", lit(1).cast("long"))
            .select(merged_df.columns)
        )
        stripped_line = expr(
            "IF(endswith(raw_line, '\\r'), left(raw_line, length(raw_line) - 1), raw_line)"
        )
        headers_and_body = merged_df.filter("_record = 0"), single_line_df.union(
            merged_df.filter("_record > 0")
        )
        return cls(
            *(
                df.withColumn("raw_line", stripped_line).drop("_record")
                for df in headers_and_body
            )
        )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, keeping quotes and stopping before the first field with a misplaced quote."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all records, with a per-file record index and flags for starting and ending inside quotes."""
    raw_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS raw_line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS _start",
    )
    raw_df = raw_df.withColumn("_block", xxhash64("file", "_start"))
    schema = ", ".join(
        [
            raw_df.schema.toDDL(),
            *(f"{name} {dtype}" for name, dtype in _RUNNING_COUNT_COLUMNS.items()),
        ]
    )
    # File splits can differ between scans, so scan once and materialize the result.
    lines = materialize_columns(raw_df.mapInArrow(_add_running_counts, schema))

    totals = [F.max(name).alias(name) for name in ("_line", "_even_ends", "_odd_ends")]
    blocks = lines.groupBy("file", "_start", "_block").agg(
        expr("int(max_by(_ends_odd, _line)) AS _odd"), *totals
    )
    file_window = Window.partitionBy("file").orderBy("_start")
    global_window = Window.orderBy(length("file"), "file", "_start")
    n_record_ends = expr("IF(_is_inverted, _odd_ends, _even_ends)")
    offsets = materialize(
        blocks.withColumn(
            "_is_inverted", (F.sum("_odd").over(file_window) - col("_odd")) % 2 == 1
        ).select(
            "_block",
            "_is_inverted",
            (F.sum(n_record_ends).over(file_window) - n_record_ends).alias(
                "_records_before"
            ),
            (F.sum("_line").over(global_window) - col("_line")).alias("_lines_before"),
            when(
                F.sum("_odd").over(Window.partitionBy("file")) % 2 == 1, col("file")
            ).alias("_unclosed"),
        )
    )
    if unclosed_quote_file := offsets.agg(F.min("_unclosed")).first()[0]:
        raise ValueError(f"{unclosed_quote_file} ends within quotes.")
    numbered_lines = lookup_join(
        lines, offsets.drop("_unclosed"), ["_block"]
    ).selectExpr(
        "*",
        "_lines_before + _line AS line_no",
        "_begins_odd != _is_inverted AS _begins_quoted",
        "_ends_odd != _is_inverted AS _ends_quoted",
    )
    record_index = (
        col("_records_before") + n_record_ends - expr("int(NOT _ends_quoted)")
    )
    return numbered_lines.filter("_begins_quoted OR NOT _is_blank").withColumn(
        "_record", record_index
    )


def _add_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add inclusive running totals per block: line count, quote parity and non-blank lines ending on each parity.

    A window function would shuffle every line, whereas a task already receives each block's lines in order.
    """
    current_block, carry = None, {}
    for batch in batches:
        block_ids = batch["_block"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1), len(block_ids)]
        ):
            if block_ids[start] != current_block:
                current_block = block_ids[start]
                carry = dict.fromkeys(_RUNNING_COUNT_COLUMNS, 0)
            lines = batch["raw_line"][start:end]
            flips_parity = pc.count_substring(lines, '"').to_numpy() % 2 == 1
            is_odd = (flips_parity.cumsum() + carry["_ends_odd"]) % 2 == 1
            is_blank = pc.is_in(lines, pa.array(["", "\r"], lines.type)).to_numpy(
                zero_copy_only=False
            )
            running_counts = {
                "_bytes": pc.binary_length(lines).to_numpy().astype(np.int32) + 1,
                "_line": np.arange(1, len(lines) + 1) + carry["_line"],
                "_begins_odd": is_odd ^ flips_parity,
                "_ends_odd": is_odd,
                "_is_blank": is_blank,
                "_even_ends": np.cumsum(~is_odd & ~is_blank) + carry["_even_ends"],
                "_odd_ends": np.cumsum(is_odd & ~is_blank) + carry["_odd_ends"],
            }
            carry = {name: values[-1] for name, values in running_counts.items()}
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch[start:end].columns)) | running_counts
            )
