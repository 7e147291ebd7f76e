"""Spark SQL expressions for finding regex match spans and replacing spans in text.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets, with ``end``
exclusive. All operations are row-local and run in near-linear time regardless of the number of spans.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from calibrant.llm.frames import let

SubstringFn = Callable[[Column, Column], Column]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over non-negative integers in a logarithmic number of passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc, lambda total, i: combine(total, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda xs: aggregate(
            sequence(lit(0), log2(size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def matches(text: Column, pattern: Column) -> Column:
    """Find the leftmost non-overlapping matches as ``(start, end, value)`` structs.

    The pattern must not produce zero-length matches.
    """

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            Column.__add__,
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), to_spans)


def with_text_slicer(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` extracts a substring of the text.

    ``substring`` would rescan UTF-8 text from the start on every call, so slices come from a fixed-width UTF-32 copy.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading U+FEFF, so prepend a BOM to preserve one that belongs to the text.
            encoded = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return decode(encoded, "UTF-32")

        return body(slice_text)

    return let(encode(text, "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace the given spans in the text. The spans must be sorted by start offset.

    ``replacement(span, length)`` replaces the ``length`` characters of a span that no earlier span covers.
    A span fully covered by earlier spans is skipped.
    """

    def rebuild(span_array: Column, slicer: SubstringFn, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            cursor = coalesce(get(max_ends, i - 1), lit(0))
            start = greatest(cursor, span["start"])
            return when(
                span["end"] > cursor,
                concat(slicer(cursor, start), replacement(span, span["end"] - start)),
            )

        return concat(
            array_join(transform(span_array, build_segment), ""),
            slicer(array_max(max_ends), length(text)),
        )

    def replace_if_any(span_array: Column) -> Column:
        ends = prefix_scan(transform(span_array, lambda span: span["end"]), greatest)
        replaced = with_text_slicer(
            text,
            lambda slicer: let(
                ends, lambda max_ends: rebuild(span_array, slicer, max_ends)
            ),
        )
        return when(size(span_array) > 0, replaced).otherwise(text)

    return let(spans, replace_if_any)
