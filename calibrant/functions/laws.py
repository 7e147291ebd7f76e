"""Theoretical coverage distributions for exchangeable scores without ties.

With the k-th of n calibration scores as the threshold, coverage on new rows follows
Beta(k, n + 1 - k), and the covered count among m new rows is beta-binomial (Vovk, 2012).

Both are computed with the saddle-point expansion of Loader (2000). The leading factorial terms cancel analytically,
leaving small Stirling remainders and each count's deviance from its expectation. The relative error therefore does
not grow with the counts.
"""

from __future__ import annotations

import math
import warnings
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, exp, get, lit, log, when

from calibrant.functions.arrays import constant_array
from calibrant.functions.conformal import threshold_rank

NEGLIGIBLE_PROBABILITY = 1e-100

# Coefficients of 1/z, 1/z^3, ... in Stirling's series for ln z!, and the minimum z for double-precision accuracy.
_STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
_STIRLING_MIN_COUNT = 16
_DEVIANCE_TERMS = 8


def law_applies(calib_size: int, alpha: float) -> bool:
    """Return whether the calibration set is large enough to yield a threshold at ``alpha``, and warn if not."""
    applies = threshold_rank(calib_size, alpha) <= calib_size
    if not applies:
        warnings.warn(
            f"alpha {alpha} is too small for {calib_size} calibration rows: "
            "everything is covered and the coverage law does not apply.",
            stacklevel=2,
        )
    return applies


def zero_if_negligible(probability: Column) -> Column:
    """Replace probabilities below ``NEGLIGIBLE_PROBABILITY`` with 0."""
    return probability * (probability >= NEGLIGIBLE_PROBABILITY).cast("double")


def beta_density(x: Column, a: int, b: int) -> Column:
    """Compute the Beta(a, b) density at ``x`` in [0, 1], for integers ``a, b >= 1``."""
    successes, failures, n = a - 1, b - 1, a + b - 2
    # Split the mode into a float and a correction term, so that its rounding error is not multiplied by n.
    mode = Fraction(successes, max(n, 1))
    residual = (float(mode) - x + float(mode - Fraction(float(mode)))) * float(n)
    cells = (lit(successes), x * float(n), residual), (
        lit(failures),
        (1 - x) * float(n),
        -residual,
    )
    return (n + 1.0) * exp(
        _sum_stirling_remainders(lit(n))
        - _sum_stirling_remainders(lit(successes), lit(failures))
        - _sum_deviances(*cells)
    )


def beta_binomial_pmf(j: Column, m: Column, a: Column, b: Column) -> Column:
    """Compute the beta-binomial PMF ``C(m, j) B(j + a, m - j + b) / B(a, b)`` for integer arguments.

    Returns 0 for ``j`` outside ``0..m``, and null unless ``b`` is positive. Up to a simple factor, this is the
    hypergeometric probability of the contingency table ``[[j, m - j], [a, b]]``.
    """
    decimal_counts = [count.cast("decimal(19, 0)") for count in (j, m - j, a, b)]
    j, failures, m, a, b = (count.cast("double") for count in (j, m - j, m, a, b))
    total = m + a + b
    left_total = j + a
    right_total = failures + b
    residual = (
        decimal_counts[0] * decimal_counts[3] - decimal_counts[1] * decimal_counts[2]
    ).cast("double") / total
    deviances = _sum_deviances(
        (j, m * left_total / total, residual),
        (failures, m * right_total / total, -residual),
        (a, (a + b) * left_total / total, -residual),
        (b, (a + b) * right_total / total, residual),
    )
    table_prob = exp(
        _sum_stirling_remainders(m, a + b, left_total, right_total)
        - _sum_stirling_remainders(j, failures, a, b, total)
        - deviances
    )
    return when(
        b > 0,
        when(
            j.between(0, m),
            table_prob * a * b * total / ((a + b) * left_total * right_total),
        ).otherwise(0.0),
    )


def _sum_stirling_remainders(*counts: Column) -> Column:
    """Sum ``ln z! - (z ln z - z)`` over the counts."""
    lookup = constant_array(
        [math.log(math.factorial(z) / z**z) + z for z in range(_STIRLING_MIN_COUNT)],
        "double",
    )

    def remainder(z: Column) -> Column:
        series = sum(
            F.pow(z, -1.0 - 2 * i) * coefficient
            for i, coefficient in enumerate(_STIRLING_SERIES)
        )
        return when(z < _STIRLING_MIN_COUNT, get(lookup, z.cast("int"))).otherwise(
            log(2 * math.pi * z) / 2 + series
        )

    return aggregate(
        array(*counts).cast("array<double>"),
        lit(0.0),
        lambda acc, z: acc + remainder(z),
    )


def _sum_deviances(*cells: tuple[Column, Column, Column]) -> Column:
    """Sum ``x ln(x / e) - (x - e)`` over cells given as count ``x``, expectation ``e`` and residual ``x - e``."""

    def deviance(cell: Column) -> Column:
        count = cell[0]
        expected = cell[1]
        residual = cell[2]
        ratio = residual / (count + expected)
        series = sum(
            F.pow(ratio, 2.0 * i + 1) / (2 * i + 1)
            for i in range(1, _DEVIANCE_TERMS + 1)
        )
        return (
            when(count == 0, expected)
            .when(expected == 0, math.inf)
            .when(F.abs(ratio) < 0.1, residual * ratio + 2 * count * series)
            .otherwise(count * log(count / expected) - residual)
        )

    cell_array = array(*[array(*cell).cast("array<double>") for cell in cells])
    return aggregate(cell_array, lit(0.0), lambda acc, cell: acc + deviance(cell))
