"""Test weighted thresholds, outlier flags and drift statistics against their exact definitions."""

import math
import random
from fractions import Fraction

import pytest

from calibrant.operators.drift import drift_by_period
from calibrant.operators.outliers import screen_outliers
from calibrant.operators.weighting import shifted_thresholds
from tests.support import INF, NAN, assert_same_rows, collect_sorted_rows, threshold

pytestmark = pytest.mark.usefixtures("as_if_huge")


def test_weighted_thresholds_adjust_for_covariate_shift(table):
    rng = random.Random(1)
    calib = [
        (zone, float(rng.randrange(40) * (1 + (zone == "b"))))
        for zone in rng.choices(["a", "b", None], k=200)
    ]
    cases = ["b"] * 150 + [None] * 7 + ["new"] * 3 + ["crowd"] * 90
    weights = {
        zone: Fraction(
            math.ceil(
                Fraction(cases.count(zone) + 1, 1 + sum(z == zone for z, _ in calib))
                * 10**6
            ),
            10**6,
        )
        for zone in ("a", *cases)
    }

    def cumulative_weight(limit: float) -> Fraction:
        return sum(weights[zone] for zone, score in calib if score <= limit)

    def compute_qhat(zone: str | None) -> float:
        target_weight = Fraction(9, 10) * (cumulative_weight(INF) + weights[zone])
        return min(
            (score for _, score in calib if cumulative_weight(score) >= target_weight),
            default=INF,
        )

    calib_df = table("zone string, error double", [*calib, ("a", None), ("b", NAN)])
    result_df = shifted_thresholds(
        calib_df, "error", table("zone string", zip(cases)), 0.1, ["zone"]
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(zone, float(weights[zone]), compute_qhat(zone)) for zone in set(cases)],
    )
    assert compute_qhat(None) < compute_qhat("new") < compute_qhat("crowd") == INF


@pytest.mark.parametrize("n_scores", [0, 9, 29])
def test_equal_weights_match_unweighted_threshold_at_rank_boundaries(table, n_scores):
    scores = [float(score) for score in range(n_scores)]
    calib_df = table("zone string, error double", [("a", score) for score in scores])
    result_df = shifted_thresholds(
        calib_df, "error", table("zone string", [("a",)] * 6), 0.1, ["zone"]
    )
    assert result_df.first().qhat == threshold(scores, 0.1)


def test_outlier_flags_match_benjamini_hochberg(table):
    rng = random.Random(2)
    calib = {
        "wide": [rng.randrange(60) for _ in range(299)],
        "edge": [1] * 11,
        "bare": [],
        None: [INF, 2],
    }
    cases = {
        "wide": [rng.randrange(75) for _ in range(90)],
        "edge": [2, 1, 0],
        "bare": [5],
        None: [INF, 3],
    }
    expected = []
    for group, scores in cases.items():
        p_values = [
            Fraction(
                1 + sum(other >= score for other in calib[group]), len(calib[group]) + 1
            )
            for score in scores
        ]
        for score, p_value in zip(scores, p_values):
            adjusted_p = min(
                p * len(p_values) / sum(other <= p for other in p_values)
                for p in p_values
                if p >= p_value
            )
            expected.append(
                (
                    len(expected),
                    group,
                    score,
                    float(p_value),
                    float(adjusted_p),
                    adjusted_p <= Fraction(1, 4),
                )
            )
    calib_df = table(
        "model string, score double",
        [(group, score) for group in calib for score in [*calib[group], NAN]],
    )
    cases_df = table(
        "id int, model string, score double",
        [*(row[:3] for row in expected), (-1, "wide", None)],
    )
    assert_same_rows(
        collect_sorted_rows(screen_outliers(cases_df, calib_df, "id", 0.25, ["model"])),
        expected,
    )
    assert (
        expected[90][4:] == (0.25, True) and 5 < sum(row[-1] for row in expected) < 60
    )


def test_ks_statistics_are_exact_with_ties_and_ignore_later_periods(table):
    rng = random.Random(3)
    scores = {
        week: [rng.randrange(size) for _ in range(150)]
        for week, size in {1: 30, 2: 30, 5: 60, 6: 2}.items()
    }
    expected = []
    for period in (2, 5, 6):
        baseline, current = [
            score for other in scores if other < period for score in scores[other]
        ], scores[period]
        cdf_diffs = [
            sum(e <= s for e in baseline) / len(baseline)
            - sum(e <= s for e in current) / 150
            for s in range(60)
        ]
        ks_stat = max(map(abs, cdf_diffs))
        critical_value = 1.628 * math.sqrt(1 / 150 + 1 / len(baseline))
        expected.append(
            (
                period,
                150,
                len(baseline),
                ks_stat,
                max(cdf_diffs),
                critical_value,
                ks_stat > critical_value,
            )
        )
    df = table(
        "week int, error double",
        [(period, score) for period in scores for score in [*scores[period], NAN]],
    )
    assert_same_rows(
        collect_sorted_rows(drift_by_period(df, "error", "week")), expected
    )
    assert [row[-1] for row in expected] == [False, True, True] and expected[2][4] == 0
    assert drift_by_period(df.filter("false"), "error", "week").collect() == []
