"""Test threshold, interval, prediction set, encoding and ingestion jobs against hand-calculated results.

All test data is synthetic.
"""

import json
import math
from datetime import datetime

import pytest

from calibrant.plans.catalog import JOBS
from calibrant.plans.motor.ingest import POLICY_CSV
from tests.made_up_tables import write_tables
from tests.support import INF, NAN, assert_same_rows, collect_sorted_rows, side_by_side

DAYS = [datetime(2024, 1, day) for day in (1, 2, 3)]
# The threshold is 91 (rank 91 of the 100 calibration errors), which covers five of the ten validation errors.
TRIAL_ERRORS = [*range(1, 101), *(86.5 + step for step in range(10))]
PROB_FIVE_OF_TEN = math.comb(95, 5) * math.comb(14, 5) / math.comb(110, 10)

# Models 1 and 3 are flagged as non-negative. Model 2 has no calibration rows and is not in the catalog.
FORECASTS = [
    *[(error, 1, "calib", 0, error) for error in range(1, 10)],
    *[(10, 1, "calib", 0, NAN), (11, 1, "train", 2, -1), (12, 1, "train", 2, -1)],
    *[(21, 1, "valid", 10, 18), (22, 1, "valid", 10, 18.5), (23, 1, "valid", 10, NAN)],
    *[
        (31, 1, "live", -20, None),
        (32, 1, "live", NAN, None),
        (41, 2, "valid", 1, 100),
        (42, 2, "live", 5, None),
    ],
    *[(100 + i, 3, "calib", 0, error) for i, error in enumerate(TRIAL_ERRORS)],
    *[(301, 3, "live", -95, None), (302, 3, "valid", -105, 0)],
]
OUTCOMES = [
    (31, 0, 0),
    (31, -50, 1),
    (31, -40, 1),
    (31, NAN, 2),
    (42, 7, 0),
    (42, 7, 0),
    (21, 0, 0),
]
# Maps each alpha to the expected (rank, threshold) for model 1, model 3 and the classifier.
LEVELS = {
    0.01: ((10, INF), (110, 100), (20, 1)),
    0.05: ((10, INF), (106, 96), (19, 9 / 16)),
    0.1: ((9, 9), (100, 93), (18, 8 / 16)),
    0.25: ((8, 8), (84, 84), (15, 5 / 16)),
}
POLICY_LINE_SUFFIX = "A,4,1,30,50,K1,Petrol,1.5,Z1"
POLICY_LINES = [
    f"{prefix},{POLICY_LINE_SUFFIX}"
    for prefix in ("7,0,0.5", '"7",0,.50', "7,1,0.5", "8,0,1", "8,0,x")
]
CATEGORIES = list(enumerate("ABCDEFGHIJKK"))
RECORDS = [
    {
        "category": "CAFÉ LIFE",
        "headline": 17,
        "short_description": "",
        "date": "2024-01-02T00:00:00.0000009",
    },
    {
        "link": "l",
        "category": "D.I.Y. HOME",
        "authors": "w",
        "date": "2023-02-29",
        "extra": 1,
    },
    {
        "category": "CAFÉ LIFE ",
        "headline": " a",
        "short_description": "b",
        "date": "2024-01-03",
    },
]

TABLES = {
    "forecasts": [(*row[:3], None, *row[3:], DAYS[0]) for row in FORECASTS],
    "late_outcomes": [(key, value, DAYS[day]) for key, value, day in OUTCOMES],
    "model_catalog": [
        (1, None, None, True, None),
        (3, None, None, True, None),
        (11, None, None, None, ["a", "b"]),
    ],
    "class_scores": [
        *[
            (-i, 11, "calib", [1 - score / 16, score / 16], 0)
            for i, score in enumerate([*[0] * 10, *range(1, 10)])
        ],
        (20, 11, "calib", [1.0], 0),
        (21, 11, "valid", [0.5, 0.5], 1),
        (22, 11, "valid", [0.4375, 0.5625], 0),
        (23, 11, "valid", [0.25, 0.25], 0),
        (31, 11, "live", [0.125, 0.875], None),
    ],
    "curve_points": [
        (i, "train" if i < 100 else "calib", i % 5, (i % 5) ** 2 + error)
        for i, error in enumerate([0] * 100 + TRIAL_ERRORS)
    ],
    "motor_policies": [
        (1, 0, 1.0, "B", 10, 1, 30, 50, "K2", "Petrol", 1.0, "Z1"),
        (2, 0, 1.0, None, 8, 3, 30, 50, "K10", "Petrol", 3.0, None),
        (3, 0, 1.0, "A", 10, 2, 30, 50, "K2", "petrol", NAN, "Z1"),
    ],
    "motor_claims": [(1, 1, 5.0), (2, 1, 5.0), (3, 2, None)],
    "policy_lines": list(enumerate([POLICY_CSV.header, *POLICY_LINES])),
    "news_articles": [
        (key, None, "h ", name, "d" if key % 2 else None, None, None)
        for key, name in CATEGORIES
    ],
    "article_lines": list(
        enumerate([*map(json.dumps, RECORDS), "", '{"category": "cut off'])
    ),
}

EXPECTED = {
    "regression_thresholds": [
        row
        for alpha, (model_1, model_3, _) in LEVELS.items()
        for row in [
            (1, alpha, 9, 1, *model_1),
            (2, alpha, 0, 0, 1, INF),
            (3, alpha, 110, 0, *model_3),
        ]
    ],
    "interval_coverage": [
        *[
            (1, 0.01, 9, INF, 2, 2, 1),
            (1, 0.05, 9, INF, 2, 2, 1),
            (1, 0.1, 9, 9, 2, 2, 1),
            (1, 0.25, 9, 8, 2, 1, 0.5),
        ],
        *[(2, alpha, 0, INF, 1, 1, 1) for alpha in LEVELS],
        *[
            (3, alpha, 110, qhat, 1, 0, 0)
            for alpha, (_, (_, qhat), _) in LEVELS.items()
        ],
    ],
    "covered_count_vs_law": [
        (1, 9, 2, 1, True, 1.6, 32 / 110, 38 / 110),
        (2, 0, 1, 1, False, None, None, None),
        (3, 110, 1, 0, True, 84 / 111, 27 / 111, 27 / 111),
    ],
    "backtest_vs_law": [(3, 5, 1, 1, PROB_FIVE_OF_TEN)],
    "predicted_vs_observed_totals": [
        (1, "train", 2, 4, -2),
        (1, "valid", 2, 20, 36.5),
        (2, "valid", 1, 1, 100),
        (3, "valid", 1, -105, 0),
    ],
    "prediction_intervals": [
        (21, 1, 10, 18, 2, 18, True),
        (22, 1, 10, 18.5, 2, 18, False),
        (23, 1, 10, None, 2, 18, None),
        (31, 1, -20, None, -28, -12, None),
        (41, 2, 1, 100, -INF, INF, True),
        (42, 2, 5, None, -INF, INF, None),
        (301, 3, -95, None, -179, -11, None),
        (302, 3, -105, 0, -189, -21, False),
    ],
    "nonnegative_intervals": [
        (21, 1, 10, 18, 0, INF, True),
        (22, 1, 10, 18.5, 0, INF, True),
        (23, 1, 10, None, 0, INF, None),
        (31, 1, -20, None, 0, INF, None),
        (301, 3, -95, None, 0, 5, None),
        (302, 3, -105, 0, 0, -5, False),
    ],
    "multi_alpha_intervals": [
        *[
            (31, alpha, 1, -20, 0, upper)
            for alpha, upper in zip(LEVELS, [INF, INF, 0, 0])
        ],
        *[(42, alpha, 2, 5, -INF, INF) for alpha in LEVELS],
        *[(301, alpha, 3, -95, 0, upper) for alpha, upper in zip(LEVELS, [5, 1, 0, 0])],
    ],
    "threshold_table_refresh": [
        (1, 9, 9, 10, 20, "updated"),
        (2, 0, None, 1, INF, "inserted"),
        (3, 110, 93, 110, 93, "unchanged"),
    ],
    "covariate_shift_intervals": [
        (31, 1, None, -20, 0.2, 9, -29, -11),
        (42, 2, None, 5, 2, INF, -INF, INF),
        (301, 3, None, -95, 0.018019, 93, -188, -2),
    ],
    "outcome_outlier_screen": [
        (31, 1, -40, 20, 0.1, 0.1, True),
        (42, 2, 7, 2, 1, 1, False),
    ],
    "classifier_thresholds": [
        (11, alpha, 19, 1, *rank_and_qhat)
        for alpha, (*_, rank_and_qhat) in LEVELS.items()
    ],
    "classifier_accuracy": [(11, "calib", 19, 18, 18 / 19), (11, "valid", 3, 1, 1 / 3)],
    "set_coverage": [
        (11, 0.01, 1, 3, 3, 0, 1, 2),
        (11, 0.05, 9 / 16, 3, 2, 1, 2 / 3, 4 / 3),
        (11, 0.1, 8 / 16, 3, 1, 1, 1 / 3, 1),
        (11, 0.25, 5 / 16, 3, 0, 3, 0, 0),
    ],
    "per_label_thresholds": [(11, 0, "a", 19, 18, 0.5, 0.5), (11, 1, "b", 0, 1, 1, 0)],
    "prediction_set_summary": [
        (21, 11, [0.5, 0.5], "a", ["a", "b"], "b", 2, True),
        (22, 11, [0.438, 0.562], "b", ["a", "b"], "a", 2, True),
        (23, 11, [0.25, 0.25], "a", [], "a", 0, False),
    ],
    "per_label_prediction_sets": [
        (21, 11, [True, True], ["a", "b"]),
        *[(case_id, 11, [False, True], ["b"]) for case_id in (22, 23, 31)],
    ],
    "curve_coverage_trials": [(0, 91, 5)],
    "refit_coverage_study": [(5, 1, 1, PROB_FIVE_OF_TEN)],
    "policy_one_hot": [
        (1, [0, 1, 1, 0, 1, 0]),
        (2, [1, 0, 1, 0, 0, 1]),
        (3, [0, 1, 0, 1, 1, 0]),
    ],
    "policy_standardized": [
        (1, -math.sqrt(1.5), 0, 0, -1),
        (2, math.sqrt(1.5), 0, 0, 1),
        (3, 0, 0, 0, None),
    ],
    "policy_ordinal_codes": [(1, 1, 1), (2, 0, None), (3, 1, 0)],
    "policy_feature_vectors": [
        (1, [0, 1, 1, 1, 0, -1, 0, 0, -1, 1, 0], False),
        (2, [1, 0, 1, 0, 1, 1, 0, 0, 1, 0, None], False),
        (3, [0, 1, 0, 1, 0, 0, 0, 0, None, 1, None], True),
    ],
    "duplicate_policy_keys": [(7, 3, 2)],
    "top_category_articles": [
        (key, name, None, "h  d" if key % 2 else None, min(key, 9))
        for key, name in CATEGORIES
        if key != 9
    ],
    "news_listed_categories_scan": [
        (None, "17", "CAFÉ LIFE", "", None, DAYS[1]),
        ("l", None, "D.I.Y. HOME", None, "w", None),
    ],
    "news_jsonl_load": [
        ("CAFÉ LIFE", DAYS[1], "17 ", 0),
        ("CAFÉ LIFE ", DAYS[2], " a b", 1),
        ("D.I.Y. HOME", None, None, 2),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    return side_by_side(
        {
            name: lambda job=JOBS[name]: collect_sorted_rows(job(spark, folder))
            for name in EXPECTED
        }
    )


@pytest.mark.filterwarnings("ignore:alpha is too small")
@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
