"""Measure the empirical coverage of prediction intervals and sets, overall and by subgroup.

Interval metrics exclude rows whose prediction or observation is not finite. Set metrics expect
well-formed probabilities and label codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
    trunc,
    try_divide,
)

from calibrant.functions.conformal import (
    absolute_error,
    interval_covers,
    is_evaluable,
    most_probable_label,
    per_label_mask,
    set_mask,
    set_size,
)
from calibrant.functions.numeric import ColumnOrName
from calibrant.operators.binning import quantile_bins
from calibrant.operators.calibration import (
    Calibration,
    calibrate,
    calibrate_classifier,
    calibrate_regressor,
)
from calibrant.operators.joins import null_safe_join
from calibrant.operators.prediction import with_label_thresholds, with_sets
from calibrant.session import run_concurrently, materialize


def aggregate_coverage(
    rows: DataFrame,
    covered: ColumnOrName = "is_covered",
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_valid``, ``n_covered`` and ``coverage`` per group, over rows where ``covered`` is not null."""
    counts = rows.groupBy(*by).agg(
        count(covered).alias("n_valid"), count_if(covered).alias("n_covered"), *extra
    )
    return counts.withColumn("coverage", try_divide("n_covered", "n_valid"))


def interval_coverage(
    valid: DataFrame,
    calibration: Calibration,
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Compute the coverage of ``predicted +/- qhat`` per group and alpha, with ``n_calib``, ``k`` and ``qhat``."""
    fields = ["alpha", "n", "k", "qhat"]
    covered = interval_covers("qhat", predicted, observed)
    rows = calibration.attach(valid.filter(is_evaluable(predicted, observed)), fields)
    return aggregate_coverage(
        rows, covered, [*calibration.by, *fields]
    ).withColumnRenamed("n", "n_calib")


def set_quality(
    sets: DataFrame, by: Sequence[str] = (), probs: str = "probs", label: str = "y_true"
) -> DataFrame:
    """Compute coverage, ``n_empty``, ``avg_set_size`` and top-1 ``accuracy`` for rows with prediction sets."""
    extra = [
        expr("count_if(pred_set_size = 0) AS n_empty"),
        avg("pred_set_size").alias("avg_set_size"),
        avg((most_probable_label(probs) == col(label)).cast("double")).alias(
            "accuracy"
        ),
    ]
    return aggregate_coverage(sets, "y_true_in_set", by, extra)


def set_coverage(
    valid: DataFrame,
    calibration: Calibration,
    probs: str = "probs",
    label: str = "y_true",
) -> DataFrame:
    """Compute :func:`set_quality` per group and alpha, for a calibration shared by all labels."""
    sets = with_sets(
        calibration.attach(valid, ["alpha", "qhat"]), set_mask(probs), label=label
    )
    return set_quality(sets, [*calibration.by, "alpha", "qhat"], probs, label)


def coverage_by_set_size(
    valid: DataFrame,
    calibration: Calibration,
    probs: str = "probs",
    label: str = "y_true",
) -> DataFrame:
    """Compute :func:`set_quality` per set size, with ``frac``, the fraction of the group's rows of that size."""
    group_keys = [*calibration.by, "alpha"]
    sets = with_sets(
        calibration.attach(valid, ["alpha", "qhat"]), set_mask(probs), label=label
    )
    frac = col("n_valid") / F.sum("n_valid").over(Window.partitionBy(*group_keys))
    return set_quality(sets, [*group_keys, "pred_set_size"], probs, label).withColumn(
        "frac", frac
    )


def coverage_by_prediction_bin(
    valid: DataFrame,
    calibration: Calibration,
    key: str,
    n_bins: int = 10,
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Compute coverage, ``n_below`` and ``n_above`` per prediction quantile bin, breaking ties by ``key``."""
    y_pred, y_obs = col(predicted), col(observed)
    extra = [
        F.min(y_pred).alias("min_pred"),
        F.max(y_pred).alias("max_pred"),
        count_if(y_obs < y_pred - col("qhat")).alias("n_below"),
        count_if(y_obs > y_pred + col("qhat")).alias("n_above"),
    ]
    valid = valid.filter(is_evaluable(predicted, observed))
    binned = calibration.attach(
        quantile_bins(valid, [predicted, key], n_bins, calibration.by),
        ["alpha", "qhat"],
    )
    return aggregate_coverage(
        binned,
        interval_covers("qhat", y_pred, y_obs),
        [*calibration.by, "alpha", "bin_no"],
        extra,
    )


def compare_segment_calibration(
    calib: DataFrame,
    valid: DataFrame,
    segment: str,
    alpha: float,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Compare each segment's coverage under marginal (group-wide) and per-segment calibration.

    Returns ``n_calib``, ``n_valid``, and ``qhat_*`` and ``coverage_*`` for ``marginal`` and ``segment``.
    """
    segment_keys = [*by, segment]
    marginal, per_segment = run_concurrently(
        calib.sparkSession,
        [
            partial(calibrate_regressor, calib, alpha, keys, predicted, observed)
            for keys in (by, segment_keys)
        ],
    )
    rows = marginal.attach(valid).withColumnRenamed("qhat", "qhat_marginal")
    rows = per_segment.attach(rows, ["n", "qhat"]).withColumnsRenamed(
        {"n": "n_calib", "qhat": "qhat_segment"}
    )
    return _coverage_by_variant(
        rows, [*segment_keys, "n_calib"], ["marginal", "segment"], predicted, observed
    )


def monthly_recalibration(
    calib: DataFrame,
    valid: DataFrame,
    timestamp: str,
    alpha: float,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Backtest each month with thresholds from the previous month (``recent``) and all prior months (``history``).

    The expanding windows overlap, but calibration rows are not duplicated: each month is counted once
    and its counts are added to every later month's history.
    """
    month = trunc(timestamp, "month")
    calib = calib.withColumn("_source_month", month)
    valid = valid.withColumn("month_start", month)
    months = calib.select(*by, "_source_month").unionByName(
        valid.select(*by, "month_start"), allowMissingColumns=True
    )
    months_by_group = (
        months.distinct()
        .groupBy(*by)
        .agg(
            collect_set("_source_month").alias("_sources"),
            collect_set("month_start").alias("_judged"),
        )
    )
    scopes = "IF(add_months(_source_month, 1) = month_start, array('history', 'recent'), array('history'))"
    pools = (
        months_by_group.selectExpr("*", "explode(_judged) AS month_start")
        .selectExpr(
            "*",
            "explode(filter(_sources, source -> source < month_start)) AS _source_month",
        )
        .select(
            *by, "_source_month", "month_start", expr(f"explode({scopes}) AS _scope")
        )
    )
    score = absolute_error(predicted, observed)
    calibration = calibrate(
        calib, score, alpha, [*by, "month_start", "_scope"], pools=materialize(pools)
    )
    for scope in ("recent", "history"):
        valid = calibration.attach(
            valid.withColumn("_scope", lit(scope))
        ).withColumnRenamed("qhat", f"qhat_{scope}")
    return _coverage_by_variant(
        valid, [*by, "month_start"], ["recent", "history"], predicted, observed
    )


def compare_label_calibration(
    calib: DataFrame,
    valid: DataFrame,
    labels: DataFrame,
    alpha: float,
    by: Sequence[str] = (),
    probs: str = "probs",
    label: str = "y_true",
) -> DataFrame:
    """Compare a shared threshold (``marginal``) with class-conditional ones (``per_label``) for each true label.

    A shared threshold only guarantees marginal coverage, and tends to undercover rare or hard labels.
    ``labels`` has one row per group and label code. Each produces two output rows, with
    ``calibration, n_calib, n_valid, qhat, prob_cutoff, coverage, avg_set_size``.
    """
    label_keys = [*by, label]
    marginal, per_label = run_concurrently(
        calib.sparkSession,
        [
            partial(calibrate_classifier, calib, alpha, keys, probs, label)
            for keys in (by, label_keys)
        ],
    )
    masks = {"marginal": set_mask(probs), "per_label": per_label_mask(probs)}
    metric_aggs = [
        struct(
            avg(get(f"_mask_{name}", col(label)).cast("double")).alias("coverage"),
            avg(set_size(f"_mask_{name}")).alias("avg_set_size"),
        ).alias(f"_{name}")
        for name in masks
    ]
    stats = (
        with_label_thresholds(marginal.attach(valid), per_label, probs, label)
        .withColumns({f"_mask_{name}": mask for name, mask in masks.items()})
        .groupBy(*label_keys)
        .agg(count("*").alias("n_valid"), *metric_aggs)
    )
    rows = marginal.attach(
        null_safe_join(labels, stats, label_keys, "left")
    ).withColumnRenamed("qhat", "_qhat_marginal")
    rows = per_label.attach(rows, ["n", "qhat"]).withColumnRenamed(
        "qhat", "_qhat_per_label"
    )
    variant_structs = ", ".join(
        f"struct('{name}' AS calibration, _qhat_{name} AS qhat, 1 - _qhat_{name} AS prob_cutoff, "
        f"_{name}.coverage AS coverage, _{name}.avg_set_size AS avg_set_size)"
        for name in masks
    )
    counts = [col("n").alias("n_calib"), expr("coalesce(n_valid, 0) AS n_valid")]
    return rows.select(
        *labels.columns, *counts, expr(f"inline(array({variant_structs}))")
    )


def _coverage_by_variant(
    rows: DataFrame,
    by: Sequence[str],
    variants: Sequence[str],
    predicted: str,
    observed: str,
) -> DataFrame:
    """Compute ``coverage_<variant>`` for each ``qhat_<variant>`` column in a single aggregation."""
    coverage_aggs = [
        avg(interval_covers(f"qhat_{name}", predicted, observed).cast("double")).alias(
            f"coverage_{name}"
        )
        for name in variants
    ]
    grouped = rows.filter(is_evaluable(predicted, observed)).groupBy(
        *by, *[f"qhat_{name}" for name in variants]
    )
    return grouped.agg(count("*").alias("n_valid"), *coverage_aggs)
