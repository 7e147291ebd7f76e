"""Interval quality metrics. All calibrated methods meet the target coverage, so coverage alone cannot rank them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from calibrant.functions.conformal import validate_alpha
from calibrant.functions.scoring_rules import interval_penalties
from calibrant.operators.coverage import aggregate_coverage


def interval_scores(
    intervals: DataFrame,
    alpha: Column | float,
    by: Sequence[str] = (),
    observed: str = "y_obs",
) -> DataFrame:
    """Compute the coverage and mean ``interval_score`` of ``[lb, ub]`` per group. Lower scores are better.

    The score is the sum of ``mean_width``, ``below_penalty`` and ``above_penalty``, in the units of the outcome. It is
    infinite if any interval is unbounded. Only rows with both bounds and a finite outcome are included.
    """
    if not isinstance(alpha, Column):
        validate_alpha(alpha)
    width, below, above = interval_penalties(alpha, observed=observed)
    components = {"mean_width": width, "below_penalty": below, "above_penalty": above}
    means = [avg(penalty).alias(name) for name, penalty in components.items()]
    scores = aggregate_coverage(intervals, below + above == 0, by, means)
    total = expr(" + ".join(components)).alias("interval_score")
    return scores.select(*by, "n_valid", "n_covered", "coverage", *components, total)
