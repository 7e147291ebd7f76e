"""Measure the sensitivity of coverage and prediction set size to the choice of calibration set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from calibrant.functions.conformal import label_score, threshold_rank
from calibrant.functions.numeric import ColumnOrName
from calibrant.operators.calibration import LARGEST_LABEL_SCORE, calibrate
from calibrant.operators.ordering import batch_number, number_rows, running_totals

MAX_SORTED_ROWS = 1_000_000


def batch_thresholds(
    calib: DataFrame,
    order: ColumnOrName,
    sizes: Sequence[int],
    alpha: float,
    by: Sequence[str] = (),
    probs: str = "probs",
    label: str = "y_true",
) -> DataFrame:
    """Split each group, sorted by ``order``, into disjoint batches of each size and calibrate on every batch.

    Returns ``calib_size, batch_no, qhat``. An incomplete final batch is dropped. Each batch is fully sorted,
    unless any size exceeds ``MAX_SORTED_ROWS``, in which case exact selection is used instead.
    """
    scores = calib.select(*by, order, label_score(probs, label)).toDF(
        *by, "_order", "_score"
    )
    batch_structs = [
        struct(
            lit(size).alias("calib_size"),
            batch_number(size).alias("batch_no"),
            lit(threshold_rank(size, alpha)).alias("_k"),
        )
        for size in sizes
    ]
    numbered = number_rows(scores, ["_order"], by).select(
        *by, "_score", inline(array(*batch_structs))
    )
    batched = numbered.filter("batch_no IS NOT NULL")
    batch_keys = [*by, "calib_size", "batch_no"]
    if max(sizes) > MAX_SORTED_ROWS:
        return calibrate(
            batched, "_score", alpha, batch_keys, LARGEST_LABEL_SCORE
        ).table.select(*batch_keys, "qhat")
    qhat = expr(
        f"coalesce(get(sort_array(collect_list(_score)), _k - 1), {LARGEST_LABEL_SCORE}d) AS qhat"
    )
    return batched.groupBy(*batch_keys, "_k").agg(qhat).drop("_k")


def evaluate_thresholds(
    thresholds: DataFrame,
    valid: DataFrame,
    by: Sequence[str] = (),
    probs: str = "probs",
    label: str = "y_true",
) -> DataFrame:
    """Add ``n_valid, n_covered, coverage, avg_set_size`` for each ``qhat``, using its group's validation rows.

    To avoid joining every threshold to every row, thresholds are sorted together with the scores of all
    candidate labels. A running count then gives the number of scores at or below each threshold.
    Thresholds for groups without validation rows are dropped.
    """
    candidates = valid.select(*by, label, posexplode(probs).alias("_code", "_prob"))
    counts = candidates.groupBy(*by, expr("1 - _prob AS qhat")).agg(
        count_if(col("_code") == col(label)).alias("true_labels"),
        count("*").alias("labels"),
    )
    return (
        _cumulative_counts_at_thresholds(
            thresholds, counts, ["true_labels", "labels"], by
        )
        .withColumn("avg_set_size", expr("running_labels / n_valid"))
        .select(*thresholds.columns, "n_valid", "n_covered", "coverage", "avg_set_size")
    )


def threshold_coverage(
    thresholds: DataFrame, valid: DataFrame, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`evaluate_thresholds`, but without set sizes, so only one ``score`` per row is needed."""
    counts = (
        valid.withColumn("qhat", score)
        .groupBy(*by, "qhat")
        .agg(count("*").alias("true_labels"))
    )
    coverage = _cumulative_counts_at_thresholds(thresholds, counts, ["true_labels"], by)
    return coverage.select(*thresholds.columns, "n_valid", "n_covered", "coverage")


def _cumulative_counts_at_thresholds(
    thresholds: DataFrame,
    counts: DataFrame,
    count_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return each threshold with the running totals of ``count_cols`` over the scores at or below it."""
    threshold_rows = thresholds.withColumns(
        {"_is_threshold": lit(True), **dict.fromkeys(count_cols, lit(0))}
    )
    combined = counts.withColumn("_is_threshold", lit(False)).unionByName(
        threshold_rows, allowMissingColumns=True
    )
    # Break ties on the remaining columns so that equal thresholds can be distributed across blocks.
    tiebreakers = [name for name in thresholds.columns if name not in (*by, "qhat")]
    return (
        running_totals(
            combined, ["qhat", "_is_threshold", *tiebreakers], count_cols, by
        )
        .withColumnsRenamed(
            {"running_true_labels": "n_covered", "total_true_labels": "n_valid"}
        )
        .filter("_is_threshold AND n_valid > 0")
        .withColumn("coverage", expr("n_covered / n_valid"))
    )
