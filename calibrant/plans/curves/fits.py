"""Polynomial fits, their prediction intervals, and empirical checks of the coverage guarantee.

Only points with finite ``x`` and ``y`` are used. Jobs that need the quadratic fit return no rows if
the fit is underdetermined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from calibrant.functions.numeric import is_finite
from calibrant.models.classical import compare_with_classical
from calibrant.models.conformal import ConformalRegressor
from calibrant.models.polynomial import PolynomialModel, fit_polynomials
from calibrant.operators.backtest import backtest_polynomial, backtest_predictions
from calibrant.operators.calibration import Alphas
from calibrant.operators.coverage import aggregate_coverage
from calibrant.operators.metrics import rmse
from calibrant.operators.theory import compare_covered_counts_to_theory
from calibrant.plans import ALPHAS
from calibrant.plans.reporting import with_report
from calibrant.session import create_small_dataframe
from calibrant.sources.tables import read_table

BAND_ALPHA = 0.25

_DEGREE = 2
_GRID_POINTS = 100
_INTERVAL_COLUMNS = "point_id bigint, x double, y_obs double, y_pred double, qhat double, lb double, ub double, is_covered boolean"


def polynomial_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit least-squares polynomials of degrees 1 to 3 and return their coefficients and validation RMSE."""
    models = fit_polynomials(_read_points(spark, folder, "train"), [1, 2, 3])
    rmse_df = _read_points(spark, folder, "valid").agg(
        array(*[rmse(m.prediction(), "y") for m in models.values()])
    )
    rows = [
        (degree, power, coefficient, model.n_train, valid_rmse)
        for (degree, model), valid_rmse in zip(models.items(), rmse_df.first()[0])
        for power, coefficient in enumerate(model.coefficients)
    ]
    schema = "poly_degree int, x_power int, coefficient double, n_train bigint, valid_rmse double"
    return create_small_dataframe(spark, rows, schema)


def curve_conformal_intervals(
    spark: SparkSession, folder: str, alpha: float = BAND_ALPHA
) -> DataFrame:
    """Fit a quadratic, calibrate it on held-out points and compute a 75% interval for each validation point.

    Reports the intervals' ``coverage``.
    """
    empty_df = create_small_dataframe(spark, [], _INTERVAL_COLUMNS)
    regressor = fit_calibrated_quadratic(spark, folder, alpha)
    if regressor is None:
        return empty_df
    intervals_df = regressor.transform(
        _read_points(spark, folder, "valid").withColumnRenamed("y", "y_obs"), "y_obs"
    )
    return with_report(
        intervals_df.select(empty_df.columns),
        "coverage",
        aggregate_coverage(intervals_df),
    )


def conformal_vs_classical(
    spark: SparkSession, folder: str, alpha: Alphas = ALPHAS
) -> DataFrame:
    """Compare the coverage and width of conformal and normal-theory intervals for fits of degrees 1 to 3.

    The classical interval assumes the correct degree and normal noise of constant variance. The conformal one does not.
    """
    train_df, calib_df, valid_df = (
        _read_points(spark, folder, name) for name in ("train", "calib", "valid")
    )
    return compare_with_classical(
        fit_polynomials(train_df, [1, 2, 3]), train_df, calib_df, valid_df, alpha
    )


def prediction_band_grid(
    spark: SparkSession, folder: str, alpha: float = BAND_ALPHA
) -> DataFrame:
    """Evaluate the calibrated quadratic and its 75% band at 100 evenly spaced points spanning the validation inputs."""
    empty_df = create_small_dataframe(
        spark, [], "grid_no int, x double, y_pred double, lb double, ub double"
    )
    regressor = fit_calibrated_quadratic(spark, folder, alpha)
    if regressor is None:
        return empty_df
    grid_df = (
        _read_points(spark, folder, "valid")
        .selectExpr("min(x) AS lo", "max(x) AS hi")
        .dropna()
        .selectExpr("*", f"explode(sequence(0, {_GRID_POINTS - 1})) AS grid_no")
        .selectExpr("grid_no", f"lo + (hi - lo) * grid_no / {_GRID_POINTS - 1} AS x")
    )
    return regressor.transform(grid_df).select(empty_df.columns)


def curve_coverage_trials(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_size: int = 100,
    valid_size: int = 10,
) -> DataFrame:
    """Backtest a fixed quadratic in disjoint trials that calibrate at 90% on 100 points and validate on the next 10."""
    model = _fit_quadratic(spark, folder)
    if model is None:
        return create_small_dataframe(
            spark, [], "sample_idx bigint, qhat double, num_covered bigint"
        )
    holdout_df = _read_points(spark, folder).filter("sample_set != 'train'")
    return backtest_predictions(
        model.transform(holdout_df),
        "point_id",
        calib_size,
        valid_size,
        alpha,
        observed="y",
    )


def curve_coverage_study(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_size: int = 100,
    valid_size: int = 10,
) -> DataFrame:
    """Compare covered counts from the fixed-quadratic trials with the beta-binomial distribution."""
    trials_df = curve_coverage_trials(spark, folder, alpha, calib_size, valid_size)
    return compare_covered_counts_to_theory(trials_df, calib_size, valid_size, alpha)


def backtest_refit(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_size: int = 100,
    valid_size: int = 10,
    train_size: int = 100,
) -> DataFrame:
    """Run disjoint trials that each fit a quadratic on 100 points, calibrate on 100 and validate on 10."""
    return backtest_polynomial(
        _read_points(spark, folder),
        "point_id",
        train_size,
        calib_size,
        valid_size,
        alpha,
        _DEGREE,
    )


def refit_coverage_study(
    spark: SparkSession,
    folder: str,
    alpha: float = 0.1,
    calib_size: int = 100,
    valid_size: int = 10,
    train_size: int = 100,
) -> DataFrame:
    """Compare covered counts from the refit trials with the beta-binomial distribution, which holds for any fit."""
    trials_df = backtest_refit(spark, folder, alpha, calib_size, valid_size, train_size)
    return compare_covered_counts_to_theory(trials_df, calib_size, valid_size, alpha)


def fit_calibrated_quadratic(
    spark: SparkSession, folder: str, alpha: float = BAND_ALPHA
) -> ConformalRegressor | None:
    """Fit a quadratic on the training points and calibrate its 75% half-width, for use on new points."""
    model = _fit_quadratic(spark, folder)
    if model is None:
        return None
    return ConformalRegressor.calibrate(
        model, _read_points(spark, folder, "calib"), alpha, "y"
    )


def _read_points(
    spark: SparkSession, folder: str, sample_set: str | None = None
) -> DataFrame:
    points_df = read_table(spark, folder, "curve_points").filter(
        is_finite("x") & is_finite("y")
    )
    return (
        points_df.filter(col("sample_set") == sample_set) if sample_set else points_df
    )


def _fit_quadratic(spark: SparkSession, folder: str) -> PolynomialModel | None:
    return fit_polynomials(_read_points(spark, folder, "train"), [_DEGREE]).get(_DEGREE)
