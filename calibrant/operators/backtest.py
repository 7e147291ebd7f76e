"""Backtest conformal prediction on disjoint trials drawn from one table.

Each trial has a fixed row count, so its cost is bounded regardless of table or group size.
Rows with non-finite values and any incomplete final trial are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from calibrant.functions.conformal import is_evaluable, threshold_rank
from calibrant.functions.numeric import is_finite
from calibrant.operators.ordering import assign_batches


def backtest_predictions(
    df: DataFrame,
    order: str,
    calib_size: int,
    valid_size: int,
    alpha: float,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> DataFrame:
    """Backtest a fixed model, calibrating on the first rows of each trial and validating on the rest.

    Returns ``sample_idx, qhat, num_covered`` per group.
    """
    examples = df.select(*by, order, predicted, observed).toDF(
        *by, "_order", "_fitted", "_y"
    )
    trials = _assign_trials(
        examples.filter(is_evaluable("_fitted", "_y")), calib_size + valid_size, by
    )
    return _evaluate_trials(trials, calib_size, alpha, by)


def backtest_polynomial(
    points: DataFrame,
    order: str,
    train_size: int,
    calib_size: int,
    valid_size: int,
    alpha: float,
    degree: int = 2,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Backtest with a polynomial refitted in each trial, so the results include training variability.

    Returns ``sample_idx, qhat, num_covered``; the last two are null where the training points have
    too few distinct inputs for the degree.
    """
    examples = (
        points.filter(is_finite(x) & is_finite(y))
        .select(order, x, y)
        .toDF("_order", "_x", "_y")
    )
    trials = _assign_trials(examples, train_size + calib_size + valid_size, ())
    held_out = (
        _fit_each_trial(trials, train_size, degree)
        .withColumn("batch_pos", col("batch_pos") - train_size)
        .filter("batch_pos >= 0")
    )
    return _evaluate_trials(held_out, calib_size, alpha, ["_determined"]).selectExpr(
        "sample_idx",
        "IF(_determined, qhat, NULL) AS qhat",
        "IF(_determined, num_covered, NULL) AS num_covered",
    )


def width_by_covered_count(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the trial count, empirical probability and min, mean and max half-width per observed ``num_covered``."""
    counts = trials.groupBy(*by, "num_covered").agg(
        count("*").alias("n_trials"),
        *[F.expr(f"{stat}(qhat) AS {stat}_qhat") for stat in ("min", "avg", "max")],
    )
    pmf = col("n_trials") / F.sum("n_trials").over(Window.partitionBy(*by))
    return counts.select(
        *by,
        "num_covered",
        "n_trials",
        pmf.alias("observed_pmf"),
        "min_qhat",
        "avg_qhat",
        "max_qhat",
    )


def _assign_trials(
    examples: DataFrame, trial_size: int, by: Sequence[str]
) -> DataFrame:
    return assign_batches(examples, ["_order"], trial_size, by).filter(
        "batch_no IS NOT NULL"
    )


def _evaluate_trials(
    trials: DataFrame, calib_size: int, alpha: float, by: Sequence[str]
) -> DataFrame:
    scores = f"sort_array(collect_list(IF(batch_pos < {calib_size}, abs(_y - _fitted), NULL)))"
    qhat = f"coalesce(get({scores}, {threshold_rank(calib_size, alpha) - 1}), double('inf')) AS qhat"
    validation = f"collect_list(IF(batch_pos < {calib_size}, NULL, struct(_fitted, _y))) AS _validation"
    covered = "filter(_validation, row -> row._y >= row._fitted - qhat AND row._y <= row._fitted + qhat)"
    return (
        trials.groupBy(*by, col("batch_no").alias("sample_idx"))
        .agg(F.expr(qhat), F.expr(validation))
        .select(
            *by, "sample_idx", "qhat", F.expr(f"bigint(size({covered})) AS num_covered")
        )
    )


def _fit_each_trial(trials: DataFrame, train_size: int, degree: int) -> DataFrame:
    """Add the least-squares prediction ``_fitted`` and a ``_determined`` flag for whether the fit is unique.

    Uses polynomials that are orthogonal on the trial's training points (Forsythe, 1957). Each needs
    only a few window sums per trial, which avoids solving a linear system.
    """

    def build_train_agg(aggregate: str, value: str) -> str:
        return f"{aggregate}(IF(batch_pos < {train_size}, {value}, NULL)) OVER (PARTITION BY batch_no)"

    def with_exprs(df: DataFrame, **columns: str) -> DataFrame:
        return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})

    trials = with_exprs(
        trials,
        _determined=f"size({build_train_agg('collect_set', '_x + 0d')}) > {degree}",
        _basis="1d",
        _previous="0d",
        _previous_norm="1d",
        _fitted="0d",
    )
    for _ in range(degree + 1):
        trials = with_exprs(
            trials,
            _norm=build_train_agg("sum", "_basis * _basis"),
            _moment=build_train_agg("sum", "_x * _basis * _basis"),
            _projection=build_train_agg("sum", "(_y - _fitted) * _basis"),
        )
        trials = with_exprs(
            trials,
            _fitted="_fitted + try_divide(_projection, _norm) * _basis",
            _basis="(_x - try_divide(_moment, _norm)) * _basis - try_divide(_norm, _previous_norm) * _previous",
            _previous="_basis",
            _previous_norm="_norm",
        )
    return trials
