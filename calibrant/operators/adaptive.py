"""Adaptive conformal inference (Gibbs and Candès, 2021): each week's miscoverage updates the next week's level.

The updates are sequential, but the data does not need a scan per week. The largest level at which each validation
row is still covered is computed once. The weekly updates then need only the row count per level, and there are
at most a million such levels. The thresholds for the selected ranks are computed afterwards in a single exact
order-statistic selection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from calibrant.functions.conformal import absolute_error, validate_alpha, is_evaluable
from calibrant.functions.numeric import as_written
from calibrant.operators.joins import null_safe_join, lookup_join
from calibrant.operators.ordering import running_totals
from calibrant.operators.selection import order_statistics
from calibrant.session import materialize

# Levels are stored as integer millionths.
_LEVEL_SCALE = 10**6
_UNBOUNDED = 2**62


def adaptive_levels(
    calib: DataFrame,
    valid: DataFrame,
    timestamp: str,
    alpha: float,
    step: float,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Return the level, threshold (calibrated on all earlier weeks) and coverage per group and validation week.

    Weeks start on Monday. The level starts at ``alpha`` and each update adds ``step * (coverage - (1 - alpha))``,
    rounded down to six decimals and not clipped. A week with no earlier calibration rows leaves the level unchanged.
    Rows with a non-finite prediction or observation are excluded.
    """
    validate_alpha(alpha)
    week_start = date_sub(to_date(timestamp), weekday(timestamp))
    week_keys = [*by, "week_start"]
    calib, valid = (
        df.filter(is_evaluable(predicted, observed) & week_start.isNotNull())
        for df in (calib, valid)
    )
    error = absolute_error(predicted, observed).cast("double")
    calib_scores = calib.select(*by, week_start.alias("_week"), error.alias("_score"))
    min_half_width = arrow_udf(_min_half_width, "double")(
        *[col(name).cast("double") for name in (predicted, observed)]
    )
    valid_scores = valid.select(
        *by, week_start.alias("week_start"), min_half_width.alias("_score")
    )
    valid_scores = materialize(
        valid_scores.groupBy(*week_keys, "_score").agg(count("*").alias("_rows"))
    )

    calib_weeks = calib_scores.groupBy(*by, "_week").count()
    valid_weeks = valid_scores.select(*week_keys).distinct()
    weeks_by_group = (
        calib_weeks.unionByName(valid_weeks, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            collect_list(
                when(col("_week").isNotNull(), struct("_week", "count"))
            ).alias("_sources"),
            collect_list("week_start").alias("_judged"),
        )
    )
    prior_weeks = materialize(
        weeks_by_group.select(
            *by, "_sources", explode("_judged").alias("week_start")
        ).select(
            *week_keys,
            expr("inline_outer(filter(_sources, source -> source._week < week_start))"),
        )
    )
    calib_sizes = materialize(
        prior_weeks.groupBy(*week_keys).agg(expr("coalesce(sum(count), 0) AS n_calib"))
    )

    # To cover a row, the rank k = max(1, ceil((n + 1)(1 - level))) must exceed the number of smaller scores.
    max_level = f"IF(_too_small = 0, {_UNBOUNDED}, ({_LEVEL_SCALE} * (n_calib + 1 - _too_small) - 1) div (n_calib + 1))"
    level_counts = (
        lookup_join(
            _with_smaller_score_counts(valid_scores, calib_scores, prior_weeks, by),
            calib_sizes,
            week_keys,
        )
        .groupBy(*week_keys, "n_calib", expr(f"{max_level} AS _level"))
        .agg(F.sum("_rows").alias("_rows"))
        .groupBy(*week_keys, "n_calib")
        .agg(collect_list(struct("_level", "_rows")).alias("_profile"))
    )
    weekly_levels = materialize(
        _walk(level_counts, by, Fraction(as_written(alpha)), Fraction(as_written(step)))
    )

    def attach_ranks(groups: DataFrame) -> DataFrame:
        return null_safe_join(
            groups, weekly_levels.select(*week_keys, "rank"), week_keys
        )

    pools = prior_weeks.filter("_week IS NOT NULL").drop("count")
    thresholds = order_statistics(
        calib_scores, ["_score"], attach_ranks, week_keys, pools
    ).table.select(*week_keys, "_score")
    return null_safe_join(
        weekly_levels, materialize(thresholds), week_keys, "left"
    ).select(
        *week_keys,
        (col("_level") / _LEVEL_SCALE).alias("alpha_used"),
        "n_calib",
        coalesce("_score", lit(math.inf)).alias("qhat"),
        "n_valid",
        "n_covered",
        expr("n_covered / n_valid AS coverage"),
    )


def _min_half_width(predicted: pa.Array, observed: pa.Array) -> pa.Array:
    """Return the smallest double ``q`` such that ``predicted - q <= observed <= predicted + q``.

    Rounding can put it above or below the absolute error, so it is found by binary search on the bits of ``q``.
    """
    y_pred = predicted.to_numpy()
    y_obs = observed.to_numpy()
    low = np.zeros(len(y_pred), np.int64)
    high = np.full(len(y_pred), np.inf).view(np.int64)
    with np.errstate(over="ignore"):
        while np.any(low < high):
            mid = low + (high - low) // 2
            is_covered = (y_pred - mid.view(np.float64) <= y_obs) & (
                y_obs <= y_pred + mid.view(np.float64)
            )
            low, high = np.where(is_covered, low, mid + 1), np.where(
                is_covered, mid, high
            )
    return pa.array(low.view(np.float64))


def _with_smaller_score_counts(
    valid_scores: DataFrame,
    calib_scores: DataFrame,
    prior_weeks: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Add ``_too_small``, the number of calibration scores from earlier weeks below each validation score.

    The week range is bisected recursively. A calibration score is compared with a later validation score only in the
    span that puts them in opposite halves, so each row is sorted O(log n_weeks) times instead of once per later week.
    """
    first_week, last_week = prior_weeks.selectExpr(
        "min(coalesce(_week, week_start))", "max(week_start)"
    ).first()
    n_weeks = (last_week - first_week).days // 7 + 1 if first_week else 1

    def assign_spans(df: DataFrame, week_col: str, half: int) -> DataFrame:
        week_idx = (datediff(week_col, lit(first_week)) / 7).cast("int")
        depths = explode(sequence(lit(0), lit(max(n_weeks - 1, 1).bit_length() - 1)))
        exploded = df.withColumns({"_number": week_idx, "_depth": depths}).filter(
            col("_number").between(0, n_weeks - 1)
        )
        selected_half = exploded.filter(f"shiftright(_number, _depth) % 2 = {half}")
        return selected_half.withColumns(
            {"_span": expr("shiftright(_number, _depth + 1)"), "_scores": lit(1 - half)}
        )

    merged = assign_spans(valid_scores, "week_start", 1).unionByName(
        assign_spans(calib_scores, "_week", 0), allowMissingColumns=True
    )
    span_keys = [*by, "_depth", "_span"]
    counts = materialize(
        merged.groupBy(*span_keys, "_score", "week_start").agg(
            F.sum("_scores").alias("_scores")
        )
    )
    cumulative = running_totals(
        counts, ["_score", "_scores", "week_start"], ["_scores"], span_keys
    ).filter("_scores = 0")
    partial_counts = cumulative.select(
        *by, "week_start", "_score", "running__scores"
    ).unionByName(valid_scores, allowMissingColumns=True)
    return partial_counts.groupBy(*by, "week_start", "_score").agg(
        F.sum("_rows").alias("_rows"),
        expr("coalesce(sum(running__scores), 0) AS _too_small"),
    )


def _walk(
    level_counts: DataFrame, by: Sequence[str], alpha: Fraction, step: Fraction
) -> DataFrame:
    """Update each group's level in chronological order, processing one week's level counts at a time."""
    output_cols = ["_level", "rank", "n_valid", "n_covered"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, level = None, 0
        for batch in batches:
            weeks = batch.drop_columns("_profile")
            results = []
            for row, profile in zip(weeks.to_pylist(), batch["_profile"]):
                if (group := [row[name] for name in by]) != current_group:
                    current_group = group
                    level = math.floor(alpha * _LEVEL_SCALE)
                max_levels, counts = (
                    values.to_numpy() for values in profile.values.flatten()
                )
                n_valid = int(counts.sum())
                n_covered = int(counts[max_levels >= level].sum())
                rank = max(
                    1,
                    math.ceil(
                        (row["n_calib"] + 1) * (1 - Fraction(level, _LEVEL_SCALE))
                    ),
                )
                results.append((level, rank, n_valid, n_covered))
                if row["n_calib"]:
                    level += math.floor(
                        _LEVEL_SCALE * step * (Fraction(n_covered, n_valid) - 1 + alpha)
                    )
            yield pa.record_batch(
                [*weeks.columns, *map(pa.array, zip(*results))],
                [*weeks.schema.names, *output_cols],
            )

    schema = (
        level_counts.drop("_profile")
        .withColumns(dict.fromkeys(output_cols, lit(None).cast("long")))
        .schema
    )
    ordered = level_counts.repartition(lit(0), *by).sortWithinPartitions(
        *by, "week_start"
    )
    return ordered.mapInArrow(process_partition, schema.toNullable())
