"""Normal-theory prediction intervals for least-squares fits, used as a baseline for conformal intervals."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, expr, inline, lit, struct

from calibrant.models.polynomial import PolynomialModel
from calibrant.operators.calibration import Alphas, calibrate
from calibrant.operators.coverage import aggregate_coverage
from calibrant.session import create_small_dataframe

_COMPARISON_SCHEMA = (
    "poly_degree int, alpha double, method_name string, n_valid bigint, avg_half_width double, n_covered bigint, "
    "coverage double"
)


def t_critical_value(alpha: float, dof: int) -> float:
    """Return the ``1 - alpha / 2`` quantile of Student's t-distribution with ``dof`` degrees of freedom.

    Substituting ``t = sqrt(dof) tan(a)`` makes the density proportional to ``cos(a) ** (dof - 1)``. This is smooth
    on a finite range, so it is integrated by Gauss-Legendre quadrature, and the angle is found by bisection.
    """
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_density(angle: float) -> float:
        sines = np.sin(angle * (nodes + 1) / 2)
        return angle * weights @ np.exp((dof - 1) / 2 * np.log1p(-(sines**2)))

    low = 0.0
    high = min(math.pi / 2, 12 / math.sqrt(dof))
    target_mass = (1 - alpha) * integrate_density(high)
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if integrate_density(mid) < target_mass else (low, mid)
    return math.sqrt(dof) * math.tan(low)


def compare_with_classical(
    models: Mapping[int, PolynomialModel],
    train: DataFrame,
    calib: DataFrame,
    valid: DataFrame,
    alphas: Alphas,
    target_col: str = "y",
) -> DataFrame:
    """Return mean half-width and coverage on the finite ``valid`` rows, by degree, alpha and ``method_name``.

    The ``classical`` half-width is ``t sqrt((1 + leverage) RSS / dof)``. Models with no residual degrees of
    freedom are skipped. All models and alphas share the same scans.
    """
    dofs = {
        degree: model.n_train - degree - 1
        for degree, model in models.items()
        if model.n_train > degree + 1
    }
    empty_df = create_small_dataframe(train.sparkSession, [], _COMPARISON_SCHEMA)
    if not dofs:
        return empty_df
    residual_structs = [
        struct(
            lit(degree).alias("poly_degree"),
            F.abs(col(target_col) - models[degree].prediction()).alias("error"),
            models[degree].leverage().alias("leverage"),
        )
        for degree in dofs
    ]
    train, calib, valid = (
        df.select(inline(array(*residual_structs))) for df in (train, calib, valid)
    )
    calibration = calibrate(calib, "error", alphas, ["poly_degree"])
    rss_by_degree = dict(
        train.groupBy("poly_degree").agg(expr("sum(error * error)")).collect()
    )
    margins = [
        (
            degree,
            alpha,
            t_critical_value(alpha, dof) * math.sqrt(rss_by_degree[degree] / dof),
        )
        for degree, dof in dofs.items()
        for alpha in calibration.alphas
    ]
    classical_df = create_small_dataframe(
        train.sparkSession, margins, "poly_degree int, alpha double, spread double"
    )
    unpivot = "stack(2, 'conformal', qhat, 'classical', spread * sqrt(1 + leverage)) AS (method_name, half_width)"
    df = calibration.attach(valid, ["alpha", "qhat"]).join(
        broadcast(classical_df), ["poly_degree", "alpha"]
    )
    width = avg("half_width").alias("avg_half_width")
    stats = aggregate_coverage(
        df.selectExpr("*", unpivot),
        expr("error <= half_width"),
        empty_df.columns[:3],
        [width],
    )
    return stats.select(empty_df.columns)
