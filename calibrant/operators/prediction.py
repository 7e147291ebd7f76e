"""Build prediction intervals and prediction sets from model outputs and calibrated thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from calibrant.functions.conformal import (
    most_probable_label,
    rounded_probabilities,
    set_members,
    set_size,
)
from calibrant.functions.numeric import ColumnOrName, column, finite_or_null
from calibrant.operators.calibration import Calibration
from calibrant.operators.joins import lookup_join
from calibrant.session import materialize


def with_intervals(
    rows: DataFrame,
    calibration: Calibration,
    predicted: str = "y_pred",
    observed: str | None = "y_obs",
    nonnegative: Column | bool = False,
    clip_upper: bool = False,
) -> DataFrame:
    """Add ``qhat``, the bounds ``lb`` and ``ub``, and ``is_covered`` unless ``observed`` is None.

    Where ``nonnegative`` is true, the lower bound is clipped at zero, as is the upper bound if ``clip_upper``
    is set. A non-finite prediction yields null bounds, and a non-finite observation yields a null ``is_covered``.
    """
    return with_range_intervals(
        rows, calibration, predicted, predicted, observed, nonnegative, clip_upper
    )


def with_range_intervals(
    rows: DataFrame,
    calibration: Calibration,
    low: str = "pred_low",
    high: str = "pred_high",
    observed: str | None = "y_obs",
    nonnegative: Column | bool = False,
    clip_upper: bool = False,
) -> DataFrame:
    """Like :func:`with_intervals`, but for a predicted range, such as two quantiles, instead of a point."""
    should_clip = lit(nonnegative)

    def clip_at_zero(bound: Column) -> Column:
        return when(should_clip & (bound < 0), 0.0).otherwise(bound)

    lower = finite_or_null(low) - col("qhat")
    upper = finite_or_null(high) + col("qhat")
    bounds = {
        "lb": clip_at_zero(lower),
        "ub": clip_at_zero(upper) if clip_upper else upper,
    }
    intervals = calibration.attach(rows).withColumns(bounds)
    if observed is None:
        return intervals
    return intervals.withColumn(
        "is_covered", finite_or_null(observed).between(col("lb"), col("ub"))
    )


def with_label_thresholds(
    rows: DataFrame,
    calibration: Calibration,
    probs: str = "probs",
    label: str = "y_true",
) -> DataFrame:
    """Add ``qhats``, an array with one threshold per candidate label, from a calibration grouped by ``label``.

    The input does not need a label column, so this also works on unlabeled data.
    """
    if label not in calibration.by or len(calibration.alphas) > 1:
        raise ValueError(f"A calibration at one level, grouped by {label}, is needed.")
    by = [name for name in calibration.by if name != label]
    threshold_maps = (
        calibration.table.filter(col(label) >= 0)
        .filter("n > 0")
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct(label, "qhat"))).alias("_by_label"),
            F.max(label).alias("_last"),
        )
    )
    lookup = threshold_maps.select(
        *by, expr("transform(sequence(0, _last), code -> _by_label[code]) AS _known")
    )
    qhats = transform(
        probs,
        lambda _, index: coalesce(get("_known", index), lit(calibration.fallback)),
    )
    return (
        lookup_join(rows, materialize(lookup), by, "left")
        .withColumn("qhats", qhats)
        .drop("_known")
    )


def with_sets(
    rows: DataFrame,
    mask: Column,
    labels: ColumnOrName | None = None,
    label: str | None = None,
) -> DataFrame:
    """Add ``pred_mask``, ``pred_set`` and ``pred_set_size``, and ``y_true_in_set`` if ``label`` is given.

    ``labels`` is the array of label names; if omitted, the sets contain label indices.
    """
    columns = {
        "pred_set": set_members("pred_mask", labels),
        "pred_set_size": set_size("pred_mask"),
    }
    if label is not None:
        columns["y_true_in_set"] = get("pred_mask", col(label))
    return rows.withColumn("pred_mask", mask).withColumns(columns)


def summarize_sets(
    rows: DataFrame,
    mask: Column,
    labels: ColumnOrName,
    probs: str = "probs",
    label: str = "y_true",
    decimals: int = 3,
) -> DataFrame:
    """Apply :func:`with_sets` and add ``rounded_probs``, ``pred_label`` and ``true_label`` for display."""
    return with_sets(rows, mask, labels, label).withColumns(
        {
            "rounded_probs": rounded_probabilities(probs, decimals),
            "pred_label": get(column(labels), most_probable_label(probs)),
            "true_label": get(column(labels), col(label)),
        }
    )
