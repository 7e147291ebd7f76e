"""Weighted conformal calibration under covariate shift (Tibshirani et al., 2019).

If only the stratum proportions have changed, weighting each calibration row by its stratum's likelihood ratio restores
the coverage guarantee. Weights are fixed-point integers (millionths), so all sums and comparisons are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, ceil, coalesce, col, desc, expr, lit

from calibrant.functions.conformal import validate_alpha
from calibrant.functions.numeric import ColumnOrName, as_written, column, exact_share
from calibrant.operators.joins import lookup_join
from calibrant.operators.ordering import running_minima, running_totals
from calibrant.session import materialize

WEIGHT_UNIT = 1_000_000


def shifted_thresholds(
    calib: DataFrame,
    score: ColumnOrName,
    test_df: DataFrame,
    alpha: float,
    strata: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute and materialize ``weight`` and ``qhat`` for each group and stratum in ``test_df``.

    A stratum with ``c`` scored calibration rows and ``l`` test rows has weight ``(l + 1) / (c + 1)``, rounded up to
    six decimal places. Null is treated as its own stratum. Null and NaN scores are dropped.
    """
    keys = [*by, *strata]
    scores = calib.select(*keys, column(score).cast("double").alias("score")).dropna(
        subset="score"
    )
    tagged = scores.select(*keys, lit(False).alias("_is_case")).union(
        test_df.select(*keys, lit(True))
    )
    counts = tagged.groupBy(*keys).agg(
        expr("count_if(_is_case) AS _cases"), expr("count_if(NOT _is_case) AS _calib")
    )
    weight_sql = f"({WEIGHT_UNIT} * (_cases + 1) + _calib) div (_calib + 1)"
    weights = materialize(
        counts.select(
            *keys, expr(f"{weight_sql} AS weight"), expr("_cases > 0 AS _is_wanted")
        )
    )
    test_weights = weights.filter("_is_wanted").drop("_is_wanted")
    thresholds = weighted_thresholds(
        lookup_join(scores, weights, keys), test_weights, alpha, by
    )
    return materialize(thresholds.withColumn("weight", col("weight") / WEIGHT_UNIT))


def weighted_thresholds(
    scores: DataFrame, test_df: DataFrame, alpha: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``qhat`` to ``test_df``. Both inputs need an integer ``weight``, and ``scores`` also needs a ``score``.

    ``qhat`` is the smallest score whose cumulative weight reaches ``1 - alpha`` of the combined weight of the group's
    scores and the test row, or infinity if there is none. Test rows are sorted together with the cumulative weights,
    so neither input is ever collected per group.
    """
    validate_alpha(alpha)
    target_coverage = 1 - as_written(alpha)
    score_weights = materialize(
        scores.groupBy(*by, "score").agg(F.sum("weight").alias("weight"))
    )
    totals = materialize(
        score_weights.groupBy(*by).agg(F.sum("weight").alias("_total"))
    )
    candidates = (
        running_totals(score_weights, ["score"], ["weight"], by)
        .filter(col("running_weight") >= exact_share("total_weight", target_coverage))
        .select(*by, expr("running_weight AS _mass"), expr("score AS _score"))
    )
    required_weight = ceil(
        exact_share(expr("coalesce(_total, 0) + weight"), target_coverage)
    ).cast("long")
    combined = lookup_join(test_df, totals, by, "left").select(
        *test_df.columns, required_weight.alias("_mass")
    )
    combined = combined.unionByName(candidates, allowMissingColumns=True)
    order = [
        desc("_mass"),
        asc_nulls_last("_score"),
        *(name for name in test_df.columns if name not in by),
    ]
    thresholds = running_minima(materialize(combined), order, ["_score"], by).filter(
        "_score IS NULL"
    )
    return thresholds.select(
        *test_df.columns, coalesce("least__score", lit(math.inf)).alias("qhat")
    )
