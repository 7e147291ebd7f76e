"""Conformal p-values and outlier detection with false discovery rate control (Bates et al., 2023)."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, lit

from calibrant.functions.conformal import validate_alpha
from calibrant.functions.numeric import as_written
from calibrant.operators.ordering import running_minima, running_totals
from calibrant.session import materialize


def screen_outliers(
    test_df: DataFrame,
    calib: DataFrame,
    key: str,
    fdr: float,
    by: Sequence[str] = (),
    score: str = "score",
) -> DataFrame:
    """Add ``p_value``, ``adjusted_p`` and ``is_flagged`` to ``test_df``, which must have a unique ``key``.

    The p-value is the fraction of the group's calibration scores, plus the test score itself, that are greater than
    or equal to the test score. A row is flagged if its Benjamini-Hochberg (1995) adjusted p-value is at most ``fdr``,
    compared in exact arithmetic. Tied scores get identical results. Rows with a null or NaN score are dropped.

    Test and calibration scores are sorted together in blocks, so there is no limit on group size.
    """
    validate_alpha(fdr)
    counts = (
        calib.dropna(subset=score)
        .groupBy(*by, score)
        .agg(count("*").alias("_known"), lit(0).alias("_new"))
    )
    test_rows = test_df.dropna(subset=score).withColumns(
        {"_known": lit(0), "_new": lit(1)}
    )
    combined = materialize(test_rows.unionByName(counts, allowMissingColumns=True))
    ranked = running_totals(
        combined, [desc(score), "_new", key], ["_known", "_new"], by
    ).filter("_new = 1")

    # Among rows with tied p-values, the last has the highest rank and so the smallest ratio, which applies to them all.
    exact_fdr = Fraction(as_written(fdr))
    lhs = f"CAST({exact_fdr.denominator} * (running__known + 1) AS decimal(19, 0)) * total__new"
    rhs = f"CAST({exact_fdr.numerator} * (total__known + 1) AS decimal(19, 0)) * running__new"
    p_value = "(running__known + 1) / (total__known + 1)"
    metrics = {
        "p_value": p_value,
        "_ratio": f"{p_value} * total__new / running__new",
        "_fails": f"{lhs} > {rhs}",
    }
    stats = ranked.select(
        *test_df.columns,
        "running__new",
        *[expr(sql).alias(name) for name, sql in metrics.items()],
    )
    adjusted = running_minima(
        materialize(stats), [desc("running__new")], ["_ratio", "_fails"], by
    )
    result_cols = expr("least__ratio AS adjusted_p"), expr(
        "NOT least__fails AS is_flagged"
    )
    return adjusted.select(*test_df.columns, "p_value", *result_cols)
