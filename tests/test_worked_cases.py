"""Test jobs against hand-calculated results. All test data is synthetic."""

import math
from datetime import date, datetime

import pytest

from calibrant.plans.catalog import JOBS
from tests.made_up_tables import write_tables
from tests.support import INF, NAN, assert_same_rows, collect_sorted_rows, side_by_side

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
FEATURES = ("A", 4, 1, 30, 50, None, "Petrol", 1.5, "Z1")


def day(month: int) -> datetime:
    return datetime(2024, month, 15)


# Model 1 has absolute errors of 10 to 19 in January (null zone) and 1 to 9 in February (Z1). At 90% coverage,
# the thresholds are 19 and 9 respectively, or 18 when pooled.
FORECASTS = [
    *[(error, 1, "calib", None, 0.0, error, day(1)) for error in range(10, 20)],
    *[(error, 1, "calib", "Z1", 0.0, -error, day(2)) for error in range(1, 10)],
    (101, 1, "valid", "Z1", 10.0, 19.0, day(2)),
    (102, 1, "valid", "Z1", 10.0, 20.0, day(3)),
    (103, 1, "valid", None, 30.0, 11.0, day(3)),
    (104, 1, "valid", "Z2", 40.0, 100.0, day(1)),
    (105, 1, "valid", "Z1", NAN, 1.0, day(4)),
]
# Model 2 has three trials with thresholds 91, 182 and 273, each validated on ten rows with an error of 100.
TRIAL_ERRORS = [
    error
    for scale in (1, 2, 3)
    for error in [*range(scale, 101 * scale, scale), *[100] * 10]
] + [5] * 7
FORECASTS += [
    (1000 + i, 2, "calib", None, 0.0, error, day(1))
    for i, error in enumerate(TRIAL_ERRORS)
]

# The first 100 calibration cases have label 0 and score 0.25, the next 100 label 1 and score 0.5.
CLASS_SCORES = [
    *[(case_id, 11, "calib", [0.75, 0.25, 0.0], 0) for case_id in range(100)],
    *[(case_id, 11, "calib", [0.5, 0.5, 0.0], 1) for case_id in range(100, 200)],
    (201, 11, "valid", [0.75, 0.25, 0.0], 0),
    (202, 11, "valid", [0.5, 0.5, 0.0], 1),
    (203, 11, "valid", [0.75, 0.25, 0.0], 1),
    (204, 11, "valid", [0.375, 0.375, 0.25], 0),
    (205, 11, "valid", [0.5, 0.5], 0),
]

# The first trial trains on an exact parabola, with calibration residuals 1 to 100 and validation residuals
# 86.5 to 95.5. The second trial has only two distinct inputs.
RESIDUALS = [*[0] * 100, *range(1, 101), *(86.5 + step for step in range(10))]
POINTS = [
    (i, "train", i % 5, (i % 5) ** 2 + residual) for i, residual in enumerate(RESIDUALS)
]
POINTS += [(1000 + i, "valid", i % 2, i) for i in range(215)]

TABLES = {
    "forecasts": FORECASTS,
    "class_scores": CLASS_SCORES,
    "model_catalog": [(11, "three labels", "class", None, ["a", "b", "c"])],
    "curve_points": POINTS,
    "motor_policies": [
        (1, 3, 0.5, *FEATURES),
        (2, 1, 1.0, *FEATURES),
        (3, 0, None, *FEATURES),
    ],
    "motor_claims": [
        (4, 1, 0.0),
        (1, 1, 9.99999),
        (2, 1, None),
        (3, 3, 0.5),
        (5, 9, 7.0),
        (6, 9, -2.0),
        (7, 8, NAN),
    ],
    "news_articles": [
        (key, None, None, category, None, None, month and day(month))
        for key, (category, month) in enumerate(
            [
                ("U.S. NEWS", 3),
                ("U.S. NEWS", 1),
                ("u.s. news", 1),
                ("3D", 1),
                ("3D", None),
                (None, 2),
            ]
        )
    ],
}


def expected_density(bin_no: int) -> tuple:
    """Return the expected ``coverage_density_audit`` row for a bin.

    The two batches cover 1 and 2 of 4 rows. The lower ten bins round to one covered row, the upper ten to two.
    """
    pmf_numerator = (
        4 * 91 * (10 * 11 * 12) if bin_no < 10 else 6 * (91 * 92) * (10 * 11)
    )
    start = 0.25 + bin_no / 80
    n_batches = int(bin_no in (0, 19))
    return (
        11,
        bin_no,
        start,
        start + 1 / 80,
        n_batches,
        40.0 * n_batches,
        4 * pmf_numerator / (101 * 102 * 103 * 104),
    )


EXPECTED = {
    "monthly_recalibration_backtest": [
        (1, JANUARY, 1, INF, INF, 1, 1),
        (1, FEBRUARY, 1, 19, 19, 1, 1),
        (1, MARCH, 2, 9, 18, 0, 0.5),
    ],
    "region_conditional_coverage": [
        (1, None, 10, 1, 18, 19, 0, 1),
        (1, "Z1", 9, 2, 18, 9, 1, 0.5),
        (1, "Z2", 0, 1, 18, INF, 0, 1),
    ],
    "coverage_by_prediction_decile": [
        (1, 0, 10, 10, 1, 0, 0, 1),
        (1, 3, 10, 10, 1, 0, 0, 1),
        (1, 6, 30, 30, 1, 1, 0, 0),
        (1, 9, 40, 40, 1, 0, 1, 0),
    ],
    "adaptive_level_backtest": [
        (1, date(2024, 1, 15), 0.1, 0, INF, 1, 1, 1),
        (1, date(2024, 2, 12), 0.1, 10, 19, 1, 1, 1),
        (1, date(2024, 3, 11), 0.12, 19, 18, 2, 1, 0.5),
    ],
    "lift_table": [
        (1, bin_no, measure, 1, total)
        for bin_no, totals in {
            0: (10, 19),
            3: (10, 20),
            6: (30, 11),
            9: (40, 100),
        }.items()
        for measure, total in zip(("Predicted", "Observed"), totals)
    ],
    "width_vs_coverage": [
        (2, 0, 1, 1 / 3, 91, 91, 91),
        (2, 10, 2, 2 / 3, 182, 227.5, 273),
    ],
    "backtest_refit": [(0, 91, 5), (1, None, None)],
    "class_sizes": [(11, 0, "a", 100, 2), (11, 1, "b", 100, 2), (11, 2, "c", 0, 0)],
    "coverage_by_set_size": [
        (11, 0, 1, 0.25, 0, 1),
        (11, 1, 2, 0.5, 0.5, 0.5),
        (11, 2, 1, 0.25, 1, 0),
    ],
    "compare_calibrations": [
        (11, 0, "marginal", "a", 100, 2, 0.5, 0.5, 0.5, 0.5),
        (11, 0, "per_label", "a", 100, 2, 0.25, 0.75, 0.5, 1.5),
        (11, 1, "marginal", "b", 100, 2, 0.5, 0.5, 0.5, 1.5),
        (11, 1, "per_label", "b", 100, 2, 0.5, 0.5, 0.5, 2),
        (11, 2, "marginal", "c", 0, 0, 0.5, 0.5, None, None),
        (11, 2, "per_label", "c", 0, 0, 1, 0, None, None),
    ],
    "calibration_stability": [
        (11, 0, 0.25, 4, 1, 0.25, 0.5),
        (11, 1, 0.5, 4, 2, 0.5, 1),
    ],
    "coverage_density_audit": list(map(expected_density, range(20))),
    "coverage_by_calibration_size": [
        *[
            (11, 10, batch, rate, rate, 10 * rate**9)
            for batch, rate in enumerate([0.25] * 10 + [0.5] * 10)
        ],
        (11, 100, 0, 0.25, 0.25, 91 * math.comb(100, 9) * 0.25**90 * 0.75**9),
        (11, 100, 1, 0.5, 0.5, 91 * math.comb(100, 9) * 0.5**99),
    ],
    "claim_level_rows": [
        (1, 0, 9.99999, 3, 0.5, *FEATURES),
        (1, 2, 0, 3, 0.5, *FEATURES),
        (3, 0, 0.5, 1, None, *FEATURES),
    ],
    "policy_claim_match_summary": [
        ("both", 2, 4, 10.49999),
        ("left_only", 1, 0, 0),
        ("right_only", 2, 3, 5),
    ],
    "claim_count_distribution": [(0, 1, 0), (1, 1, 0), (3, 1, 0)],
    "claim_amount_log_histogram": [
        (
            bin_no,
            bin_no / 5 - 5,
            bin_no / 5 - 4.8,
            *((1, 0) if bin_no in (0, 23, 29) else (0, None)),
        )
        for bin_no in range(30)
    ],
    "category_distribution": [
        ("3D", 2, 0.4, 1),
        ("U.S. NEWS", 2, 0.4, 2),
        ("u.s. news", 1, 0.2, 3),
    ],
    "monthly_category_shares": [
        (JANUARY, "3D", 1, 3, 1 / 3),
        (JANUARY, "U.S. News", 2, 3, 2 / 3),
        (MARCH, "U.S. News", 1, 1, 1),
    ],
    "cumulative_article_counts": [(JANUARY, 3, 3), (MARCH, 1, 4)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    return side_by_side(
        {
            name: lambda job=JOBS[name]: collect_sorted_rows(job(spark, folder))
            for name in EXPECTED
        }
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize(
    ("name", "warning", "expected"),
    [
        (
            "orphan_claims",
            r"^2 unknown policy id\(s\) carry 3 claim",
            [(8, 1, 0), (9, 2, 5)],
        ),
        ("claim_count_mismatches", "count of 2 policy", [(2, 1, 0), (3, 0, 1)]),
    ],
)
def test_data_quality_jobs_return_violations_and_warn(
    spark, folder, name, warning, expected
):
    with pytest.warns(UserWarning, match=warning):
        assert collect_sorted_rows(JOBS[name](spark, folder)) == expected


def test_backtests_accept_custom_split_sizes_and_alpha(spark, folder):
    trials_df = JOBS["backtest_fixed_model"](
        spark, folder, alpha=0.5, calib_size=99, valid_size=11
    )
    assert collect_sorted_rows(trials_df) == [
        (2, 0, 50, 0),
        (2, 1, 100, 10),
        (2, 2, 150, 10),
    ]
    assert collect_sorted_rows(
        JOBS["calibration_stability"](spark, folder, alpha=0.5, calib_size=150)
    ) == [(11, 0, 0.25, 4, 1, 0.25, 0.5)]
