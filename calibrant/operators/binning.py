"""Equally filled bins and equally wide bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnan,
    isnotnull,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from calibrant.functions.numeric import is_finite
from calibrant.functions.randomness import Key, shuffle_key, tie_break_noise
from calibrant.operators.joins import null_safe_join, lookup_join
from calibrant.operators.selection import order_statistics
from calibrant.session import materialize


def quantile_bins(
    rows: DataFrame,
    order: Sequence[str],
    n_bins: int,
    by: Sequence[str] = (),
    output: str = "bin_no",
) -> DataFrame:
    """Put the rows of each group into equally filled bins ``0..n_bins-1``.

    The row of 0-based rank r among N gets bin ``max(0, ceil(r * n_bins / (N - 1)) - 1)``. ``order``
    names a numeric value and a unique numeric tie-break, so equal values can spread over neighbouring
    bins. A null or NaN value gets no bin. Only the cut points are searched for; the rows stay in place.
    """
    _check_bin_count(n_bins)

    def last_rank_of_each_bin(groups: DataFrame) -> DataFrame:
        return groups.withColumn(
            "_edge", expr(f"explode(sequence(1, {max(1, n_bins - 1)}))")
        ).withColumn("rank", expr(f"_edge * (n - 1) div {n_bins} + 1"))

    position = struct(*order)
    cuts = order_statistics(rows, order, last_rank_of_each_bin, by).condense(
        lambda found: found.groupBy(*by).agg(
            sort_array(collect_list(position)).alias("_cuts")
        )
    )
    binned = _count_cuts_below(cuts.attach(rows, by), position, n_bins, output)
    return binned.withColumn(output, when(_is_number(order[0]), col(output)))


def jittered_quantile_bins(
    rows: DataFrame,
    value: str,
    n_bins: int,
    key: Key,
    seed: int,
    by: Sequence[str] = (),
    output: str = "bin_no",
) -> DataFrame:
    """:func:`quantile_bins` with equal and all but equal values in a repeatable random order."""
    order = {
        "_jittered": col(value) + tie_break_noise(key, seed, "tie order"),
        "_tie_order": shuffle_key(key, seed, "tie order"),
    }
    return quantile_bins(rows.withColumns(order), list(order), n_bins, by, output).drop(
        *order
    )


def approx_quantile_bins(
    rows: DataFrame,
    value: str,
    n_bins: int,
    by: Sequence[str] = (),
    rank_error: float = 0.001,
    output: str = "bin_no",
) -> DataFrame:
    """Bins from a one-scan sketch: each cut is within ``rank_error`` times the group size of its rank.

    Equal values always share a bin, so heavy ties leave some bins empty.
    """
    _check_bin_count(n_bins)
    levels = [edge / n_bins for edge in range(1, n_bins + 1)]
    accuracy = round(4 / rank_error)
    cuts = (
        rows.filter(_is_number(value))
        .groupBy(*by)
        .agg(percentile_approx(value, levels, accuracy).alias("_cuts"))
    )
    binned = _count_cuts_below(
        lookup_join(rows, materialize(cuts), by, "left"), col(value), n_bins, output
    )
    return binned.withColumn(output, when(_is_number(value), col(output)))


def histogram(
    rows: DataFrame,
    value: str,
    n_bins: int,
    by: Sequence[str] = (),
    constant_margin: Column | float = 0.5,
) -> DataFrame:
    """Count the finite values of each group in equally wide bins from its smallest to its largest.

    Returns ``bin_no, bin_start, bin_end, n_rows, density`` for every bin, empty ones too, with the
    group's ``range_start`` and ``range_end``. A bin includes its lower edge, and the last its upper
    edge as well. If all values are equal, the range extends ``constant_margin`` to either side.
    """
    _check_bin_count(n_bins)
    values = rows.filter(is_finite(value)).select(
        *by, col(value).cast("double").alias("_value")
    )
    margin = when(F.min("_value") == F.max("_value"), constant_margin).otherwise(0.0)
    ranges = materialize(
        values.groupBy(*by).agg(
            (F.min("_value") - margin).alias("range_start"),
            (F.max("_value") + margin).alias("range_end"),
            expr("min(_value) = max(_value) AS _constant"),
            count("*").alias("_total"),
        )
    )
    # Multiplying before dividing keeps whole-number values exact on the edges.
    bin_no = f"""IF(_constant, {n_bins // 2},
        least(int((_value - range_start) * {n_bins} / (range_end - range_start)), {n_bins - 1}))"""
    counts = (
        lookup_join(values, ranges, by)
        .groupBy(*by, expr(bin_no).alias("bin_no"))
        .agg(count("*").alias("_rows"))
    )
    bins = ranges.filter("_total > 0").withColumn(
        "bin_no", expr(f"explode(sequence(0, {n_bins - 1}))")
    )
    width = f"((range_end - range_start) / {n_bins})"
    return null_safe_join(bins, counts, [*by, "bin_no"], "left").select(
        *by,
        "bin_no",
        expr(f"range_start + bin_no * {width} AS bin_start"),
        expr(
            f"IF(bin_no = {n_bins - 1}, range_end, range_start + (bin_no + 1) * {width}) AS bin_end"
        ),
        expr("coalesce(_rows, 0) AS n_rows"),
        expr(f"try_divide(coalesce(_rows, 0), _total * {width}) AS density"),
        "range_start",
        "range_end",
    )


def _check_bin_count(n_bins: int) -> None:
    if n_bins < 1:
        raise ValueError(f"At least one bin is needed, not {n_bins}.")


def _is_number(name: str) -> Column:
    return isnotnull(name) & ~isnan(name)


def _count_cuts_below(
    rows: DataFrame, position: Column, n_bins: int, output: str
) -> DataFrame:
    """A binary search of the sorted ``_cuts``, unrolled so that it stays in generated code."""
    rows = rows.withColumns({"_position": position, "_below": lit(0)})
    for stride in [1 << bit for bit in reversed(range((n_bins - 1).bit_length()))]:
        step = f"IF(get(_cuts, _below + {stride - 1}) < _position, {stride}, 0)"
        rows = rows.withColumn("_below", expr(f"_below + {step}"))
    return rows.withColumn(output, col("_below")).drop("_cuts", "_position", "_below")
