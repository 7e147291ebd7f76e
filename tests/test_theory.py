"""Test theoretical coverage distributions against exact arithmetic and backtests on exchangeable data."""

import math
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from calibrant.functions.laws import beta_binomial_pmf, beta_density
from calibrant.functions.randomness import uniform
from calibrant.operators.backtest import backtest_predictions
from calibrant.operators.theory import (
    compare_covered_counts_to_theory,
    with_coverage_probabilities,
)


def exact_pmf(j: int, m: int, a: int, b: int) -> Fraction:
    return Fraction(
        math.comb(j + a - 1, j) * math.comb(m - j + b - 1, m - j),
        math.comb(m + a + b - 1, m),
    )


def test_beta_binomial_probabilities(table):
    cases = [
        (0, 2, 3, 1),
        (2, 2, 3, 1),
        (8, 10, 91, 10),
        (45, 50, 46, 5),
        (0, 0, 1, 1),
        (44_000, 50_000, 901, 100),
    ]
    df = table(
        "j bigint, m bigint, a bigint, b bigint",
        [*cases, (-1, 2, 3, 1), (3, 2, 3, 1), (1, 2, 9, 0)],
    )
    actual = [
        row[0] for row in df.select(beta_binomial_pmf(*map(col, "jmab"))).collect()
    ]
    assert actual[: len(cases)] == pytest.approx(
        [float(exact_pmf(*case)) for case in cases], rel=1e-9
    )
    assert actual[len(cases) :] == [0.0, 0.0, None]


def test_beta_density_at_interior_and_boundary_points(spark):
    points = [(0.9, 46, 5), (1.0, 10, 1), (1.0, 91, 10), (0.0, 10, 1), (0.0, 1, 4)]
    actual = (
        spark.range(1)
        .select([beta_density(lit(x), a, b) for x, a, b in points])
        .first()
    )
    assert list(actual) == pytest.approx([9.246230045, 10.0, 0.0, 0.0, 4.0])


def log_gamma(z: int) -> Decimal:
    """Compute log-gamma from the exact factorial for small ``z``, otherwise with Stirling's series.

    Accurate to about 30 decimal places, provided the decimal context has enough precision.
    """
    if z < 5000:
        return Decimal(math.factorial(z - 1)).ln()
    z = Decimal(z)
    two_pi = 2 * Decimal("3.14159265358979323846264338327950288")
    return (
        (z - Decimal("0.5")) * z.ln()
        - z
        + two_pi.ln() / 2
        + 1 / (12 * z)
        - 1 / (360 * z**3)
        + 1 / (1260 * z**5)
    )


def test_beta_and_beta_binomial_stay_accurate_at_100_billion_rows(spark, table):
    sizes = [
        (10**11, 9 * 10**10 + 1, 10**10),
        (10**11, 91, 10),
        (100, 10**11, 10**10),
        (10**14, 10**11, 1),
    ]
    cases = [
        (
            min(
                max(
                    round(
                        m * a / (a + b)
                        + z * math.sqrt(m * a * b * (a + b + m) / (a + b) ** 3)
                    ),
                    0,
                ),
                m,
            ),
            m,
            a,
            b,
        )
        for m, a, b in sizes
        for z in (-20, -5, -0.3, 0, 2, 6)
    ]
    pmf_df = table("j bigint, m bigint, a bigint, b bigint", cases).select(
        beta_binomial_pmf(*map(col, "jmab"))
    )
    points, a, b = [0.9, 0.899_999_1, 0.900_017], 9 * 10**10 + 1, 10**10
    densities = (
        spark.range(1).select([beta_density(lit(x), a, b) for x in points]).first()
    )
    with localcontext() as context:
        context.prec = 50
        log_norm = log_gamma(a + b) - log_gamma(a) - log_gamma(b)
        exact = [
            (
                log_norm + (a - 1) * Decimal(x).ln() + (b - 1) * (1 - Decimal(x)).ln()
            ).exp()
            for x in points
        ]
        for j, m, a, b in cases:
            numerator_args, denominator_args = (m + 1, j + a, m - j + b, a + b), (
                j + 1,
                m - j + 1,
                m + a + b,
                a,
                b,
            )
            exact.append(
                (
                    sum(map(log_gamma, numerator_args))
                    - sum(map(log_gamma, denominator_args))
                ).exp()
            )
    assert [*densities, *(row[0] for row in pmf_df.collect())] == pytest.approx(
        [*map(float, exact)], rel=1e-12, abs=0
    )


def test_lower_tail_probabilities_match_exact_sums_over_many_terms(table):
    cases = [
        (0, 99, 75, 5000, 3500),
        (1, 99, 75, 5000, 5000),
        (2, 399, 300, 5000, 1900),
        (3, 1, 1, 3, 1),
    ]
    edge_cases = [(4, 3999, 3000, 5000, 10), (5, 2, 3, 9, 9)]
    df = table(
        "id int, n_calib bigint, k bigint, n_valid bigint, n_covered bigint",
        cases + edge_cases,
    )
    with pytest.warns(UserWarning, match="too small"):
        rows_by_id = {
            row.id: row for row in with_coverage_probabilities(df, ["id"]).collect()
        }
    for key, n, k, m, n_covered in cases:
        terms = [float(exact_pmf(j, m, k, n + 1 - k)) for j in range(n_covered + 1)]
        assert rows_by_id[key][-3:] == pytest.approx(
            (m * k / (n + 1), terms[-1], sum(terms)), rel=1e-8, abs=0
        )
    assert rows_by_id[4][-2:] == (0.0, 0.0)
    assert rows_by_id[5][-4:] == (False, None, None, None)


def test_coverage_on_exchangeable_rows_matches_theoretical_pmf(spark):
    df = spark.range(110 * 2000).select(
        "id", lit(0.0).alias("y_pred"), uniform("id", 1, "error").alias("y_obs")
    )
    audit = compare_covered_counts_to_theory(
        backtest_predictions(df, "id", 100, 10, 0.1), 100, 10, 0.1
    ).collect()
    assert sum(row.n_trials for row in audit) == 2000
    assert max(abs(row.observed_pmf - row.theory_pmf) for row in audit) < 0.035


def test_insufficient_calibration_rows_give_full_coverage_and_warn(spark):
    df = spark.range(100).selectExpr("id", "0d AS y_pred", "double(id) AS y_obs")
    with pytest.warns(UserWarning, match="too small"):
        audit_df = compare_covered_counts_to_theory(
            backtest_predictions(df, "id", 8, 2, 0.1), 8, 2, 0.1
        )
    assert [tuple(row) for row in audit_df.collect()] == [(2, 10, 1.0, None)]
