"""Compare observed coverage with its theoretical distribution to separate sampling noise from guarantee violations."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from calibrant.functions.conformal import threshold_rank
from calibrant.functions.laws import (
    NEGLIGIBLE_PROBABILITY,
    beta_binomial_pmf,
    beta_density,
    law_applies,
    zero_if_negligible,
)
from calibrant.operators.binning import histogram
from calibrant.operators.joins import null_safe_join
from calibrant.session import materialize

_TERMS_PER_RUN = 1024


def compare_covered_counts_to_theory(
    trials: DataFrame,
    calib_size: int,
    valid_size: int,
    alpha: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the fraction of backtest trials at each ``num_covered`` with its beta-binomial probability.

    Returns one row per count from the group's minimum to its maximum, with ``n_trials``, ``observed_pmf``
    and ``theory_pmf``. If ``alpha`` is too small for ``calib_size``, warns and returns a null ``theory_pmf``.
    """
    law_applies(calib_size, alpha)
    counts = (
        trials.filter("num_covered IS NOT NULL").groupBy(*by, "num_covered").count()
    )
    count_ranges = counts.groupBy(*by).agg(
        expr("map_from_entries(collect_list(struct(num_covered, count))) AS _counts"),
        expr("sequence(min(num_covered), max(num_covered)) AS _span"),
        F.sum("count").alias("_total"),
    )
    return count_ranges.withColumn("num_covered", explode("_span")).select(
        *by,
        "num_covered",
        expr("coalesce(_counts[num_covered], 0) AS n_trials"),
        expr("coalesce(_counts[num_covered], 0) / _total AS observed_pmf"),
        _covered_count_pmf(
            col("num_covered"), lit(valid_size), calib_size, alpha
        ).alias("theory_pmf"),
    )


def coverage_density(
    batches: DataFrame,
    calib_size: int,
    alpha: float,
    n_bins: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a histogram of coverage across calibration batches, along with the theoretical density.

    ``batches`` contains each batch's ``n_covered`` out of the ``n_valid`` rows shared by its group.
    Binning uses these integer counts, so batches on a bin edge are assigned without rounding error.
    """
    law_applies(calib_size, alpha)
    n_valid = col("n_valid")
    counts = materialize(batches.select(*by, "n_valid", "n_covered"))
    bins = histogram(
        counts, "n_covered", n_bins, [*by, "n_valid"], constant_margin=n_valid / 2
    )
    midpoint = expr(
        f"rint(range_start + (2 * bin_no + 1) * (range_end - range_start) / {2 * n_bins})"
    )
    return bins.withColumn(
        "_theory", n_valid * _covered_count_pmf(midpoint, n_valid, calib_size, alpha)
    ).select(
        *by,
        "bin_no",
        expr("bin_start / n_valid AS bin_start"),
        expr("bin_end / n_valid AS bin_end"),
        col("n_rows").alias("n_batches"),
        expr("density * n_valid AS observed_density"),
        zero_if_negligible(col("_theory")).alias("theory_density"),
    )


def with_beta_density(
    batches: DataFrame, sizes: Sequence[int], alpha: float
) -> DataFrame:
    """Add ``beta_density``, the theoretical density of each row's ``coverage`` given its ``calib_size``."""
    density = lit(None).cast("double")
    for size in sizes:
        if law_applies(size, alpha):
            k = threshold_rank(size, alpha)
            density_for_size = beta_density(col("coverage"), k, size + 1 - k)
            density = when(col("calib_size") == size, density_for_size).otherwise(
                density
            )
    return batches.withColumn("beta_density", zero_if_negligible(density))


def with_coverage_probabilities(coverage: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add beta-binomial probabilities for ``n_covered`` out of ``n_valid``, given ``n_calib`` and ``k``.

    Adds ``law_applies``, ``expected_covered``, ``theory_pmf`` and ``lower_tail``, the probability of
    covering at most ``n_covered`` rows. ``by`` must uniquely identify each row. Warns if any group has
    too few calibration rows for its alpha; the last three columns are null for those groups.
    """
    coverage = materialize(coverage.withColumn("law_applies", expr("k <= n_calib")))
    n_undersized = coverage.filter("NOT law_applies").count()
    if n_undersized:
        warnings.warn(
            f"alpha is too small for the calibration size of {n_undersized:,} group(s): "
            "everything is covered there and the coverage law does not apply.",
            stacklevel=2,
        )
    pmf = beta_binomial_pmf(
        col("_j"), col("n_valid"), col("k"), expr("n_calib + 1 - k")
    )
    # Sum the tail in chunks distributed across the cluster. The PMF is unimodal, so a chunk can be
    # skipped if its term closest to the mode is far below the smallest reported probability.
    mode = "coalesce(floor(try_divide((n_valid + 1d) * (k - 1), n_calib - 1)), 0)"
    chunks = (
        coverage.filter("law_applies")
        .selectExpr(
            "*", f"explode(sequence(0, n_covered, {_TERMS_PER_RUN**2})) AS _span"
        )
        .repartition(*by, "_span")
        .withColumn(
            "_span_end", expr(f"least(_span + {_TERMS_PER_RUN**2 - 1}, n_covered)")
        )
        .withColumn(
            "_from", expr(f"explode(sequence(_span, _span_end, {_TERMS_PER_RUN}))")
        )
        .withColumn("_to", expr(f"least(_from + {_TERMS_PER_RUN - 1}, n_covered)"))
        .withColumn("_j", expr(f"greatest(_from, least(_to, {mode}))"))
        .filter(pmf > NEGLIGIBLE_PROBABILITY * 1e-30)
    )
    tails = (
        chunks.withColumn("_j", expr("explode(sequence(_from, _to))"))
        .withColumn("_term", pmf)
        .groupBy(*by)
        .agg(
            expr("max(IF(_j = n_covered, _term, 0)) AS _last"),
            expr("least(sum(_term), 1) AS _sum"),
        )
    )

    def probability_or_null(prob_col: str) -> Column:
        return when(
            col("law_applies"), zero_if_negligible(coalesce(prob_col, lit(0.0)))
        )

    return null_safe_join(coverage, tails, by, "left").select(
        *coverage.columns,
        expr(
            "IF(law_applies, double(n_valid) * k / (n_calib + 1), NULL) AS expected_covered"
        ),
        probability_or_null("_last").alias("theory_pmf"),
        probability_or_null("_sum").alias("lower_tail"),
    )


def _covered_count_pmf(
    n_covered: Column, n_valid: Column, calib_size: int, alpha: float
) -> Column:
    k = threshold_rank(calib_size, alpha)
    return beta_binomial_pmf(n_covered, n_valid, lit(k), lit(calib_size + 1 - k))
