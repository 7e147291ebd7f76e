"""Tests that every deterministic job matches its reference SQL query."""

from functools import partial

import pytest

from calibrant.plans.catalog import JOBS
from calibrant.session import run_concurrently
from tests.support import SQL_STATEMENTS, assert_matches_sql, side_by_side

pytestmark = pytest.mark.filterwarnings("ignore::UserWarning")

SAMPLE_TABLE_JOBS = [
    "interval_coverage",
    "lift_table",
    "backtest_fixed_model",
    "prediction_set_summary",
    "compare_calibrations",
    "curve_coverage_study",
    "motor_csv_load",
    "policy_feature_vectors",
    "news_jsonl_load",
    "stream_outcome_coverage",
    "covariate_shift_intervals",
    "outcome_outlier_screen",
    "exchangeability_audit",
]
LARGE_INPUT_JOBS = [
    "coverage_by_prediction_decile",
    "monthly_recalibration_backtest",
    "calibration_stability",
    "claim_level_rows",
    "policy_claim_history",
    "motor_csv_load",
    "policy_feature_vectors",
    "stream_prediction_intervals",
    "stream_weekly_coverage",
]


def check(spark, folder: str, name: str) -> None:
    try:
        assert_matches_sql(JOBS[name](spark, folder), folder, SQL_STATEMENTS[name])
    except AssertionError as error:
        raise AssertionError(f"{name} differs from its SQL.") from error


@pytest.fixture(scope="module")
def outcomes(spark, made_up_tables):
    return side_by_side(
        {name: partial(check, spark, made_up_tables, name) for name in SQL_STATEMENTS}
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_cases(outcomes, name):
    outcomes[name].result()


def test_jobs_match_sql_on_sample_tables(spark, sample_tables):
    run_concurrently(
        spark,
        [partial(check, spark, sample_tables, name) for name in SAMPLE_TABLE_JOBS],
    )


def test_jobs_match_sql_on_large_input_code_paths(spark, made_up_tables, as_if_huge):
    run_concurrently(
        spark,
        [partial(check, spark, made_up_tables, name) for name in LARGE_INPUT_JOBS],
    )
