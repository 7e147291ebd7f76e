"""Tests for the invariants of jobs with randomised or approximate output."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from calibrant.plans import classifiers, curves, forecasts, motor, news
from calibrant.plans.forecasts.sql import NONNEGATIVE_INTERVALS_SQL
from tests.made_up_tables import CATEGORIES, write_tables
from tests.support import (
    INF,
    assert_quantile_bins,
    assert_same_rows,
    assert_stratified,
    finite,
    group_rows_by,
    quantile_bin,
    run_sql,
    threshold,
)


def group_pairs_by_model(synthetic_data, sample_set: str) -> dict[int, list[tuple]]:
    """Return the finite (id, prediction, observation) rows of a sample set, grouped by model ID."""
    pairs_by_model = {row[1]: [] for row in synthetic_data["forecasts"]}
    for (
        forecast_id,
        model_id,
        row_sample_set,
        _,
        predicted,
        observed,
        _,
    ) in synthetic_data["forecasts"]:
        if row_sample_set == sample_set and finite(predicted) and finite(observed):
            pairs_by_model[model_id].append((forecast_id, predicted, observed))
    return pairs_by_model


def get_sorted_scores(synthetic_data) -> dict[int, list[float]]:
    return {
        model_id: sorted(abs(y - p) for _, p, y in rows)
        for model_id, rows in group_pairs_by_model(synthetic_data, "calib").items()
    }


def test_jittered_thresholds(spark, made_up, made_up_tables):
    scores = get_sorted_scores(made_up)
    rows = forecasts.jittered_thresholds(spark, made_up_tables).collect()
    assert sorted(row.model_id for row in rows) == sorted(scores)
    for row in rows:
        model_scores = scores[row.model_id]
        assert (row.n, row.qhat_plain) == (
            len(model_scores),
            threshold(model_scores, 0.01),
        )
        assert row.qhat_plain <= row.qhat <= row.qhat_plain + 1e-5
        assert (row.n_within_plain, row.n_within) == (
            bisect_right(model_scores, row.qhat_plain),
            min(row.k, row.n),
        )
    assert any(row.n_within < row.n_within_plain for row in rows)


def test_approx_thresholds(spark, made_up, made_up_tables):
    scores = get_sorted_scores(made_up)
    rows = forecasts.approx_thresholds(spark, made_up_tables).collect()
    assert len(rows) == 4 * len(scores)
    for row in rows:
        allowed_thresholds = scores[row.model_id][
            row.k - 1 : row.k + math.ceil(0.002 * row.n)
        ] or [INF]
        assert (
            allowed_thresholds[0] == threshold(scores[row.model_id], row.alpha)
            and row.qhat in allowed_thresholds
        )


def test_approx_lift_table(spark, made_up, made_up_tables):
    bins = group_rows_by(
        forecasts.approx_lift_table(spark, made_up_tables).collect(), "model_id"
    )
    for model_id, rows in group_pairs_by_model(made_up, "valid").items():
        predictions = sorted(p for _, p, _ in rows)
        n = len(rows)
        assert sum(row.n_rows for row in bins[model_id]) == n
        for row in bins[model_id]:
            bin_rows = np.array(
                [(1, p, y) for _, p, y in rows if row.min_pred <= p <= row.max_pred]
            )
            assert row[-3:] == pytest.approx(bin_rows.sum(axis=0))
            assert (
                bisect_right(predictions, row.max_pred)
                >= (row.bin_no + 1) * n / 10 - 0.001 * n - 1
            )
            assert (
                bisect_left(predictions, row.max_pred) + 1
                <= (row.bin_no + 1) * n / 10 + 0.001 * n + 1
            )


def test_shuffled_calibration_batches(spark, made_up, made_up_tables):
    batches = group_rows_by(
        forecasts.shuffled_calibration_batches(spark, made_up_tables).collect(),
        "model_id",
    )
    for model_id, rows in group_pairs_by_model(made_up, "calib").items():
        assert sorted(row.forecast_id for row in batches[model_id]) == [
            row[0] for row in rows
        ]
        expected_sizes = Counter(
            {**dict.fromkeys(range(len(rows) // 100), 100), None: len(rows) % 100}
        )
        assert Counter(row.batch_no for row in batches[model_id]) == expected_sizes
    assert len({row.batch_no for row in sorted(batches[1])[:50]}) > 3


def test_residual_decile_sample(spark, made_up, made_up_tables):
    samples = group_rows_by(
        forecasts.residual_decile_sample(spark, made_up_tables).collect(), "model_id"
    )
    for model_id, rows in group_pairs_by_model(made_up, "valid").items():
        residuals = {
            forecast_id: y - p for forecast_id, p, y in rows if 0 <= p <= 20000
        }
        sorted_residuals = sorted(residuals.values())
        for bin_no in range(10):
            decile = [
                value
                for rank, value in enumerate(sorted_residuals)
                if quantile_bin(rank, len(sorted_residuals), 10) == bin_no
            ]
            sampled_rows = [row for row in samples[model_id] if row.bin_no == bin_no]
            assert len(sampled_rows) == round(len(decile) / 10)
            assert all(
                row.residual == residuals[row.forecast_id] for row in sampled_rows
            )
            assert all(
                decile[0] - 1e-5 <= row.residual <= decile[-1] + 1e-5
                for row in sampled_rows
            )


def test_interval_diagnostic_sample(spark, made_up_tables):
    rows = forecasts.interval_diagnostic_sample(spark, made_up_tables).collect()
    predicate = (
        "model_id = 1 AND y_pred BETWEEN 0 AND 1000 AND y_obs BETWEEN 0 AND 20000"
    )
    expected = run_sql(
        made_up_tables, f"FROM ({NONNEGATIVE_INTERVALS_SQL}) WHERE {predicate}"
    ).fetchall()
    assert_same_rows(
        [(*row[:6], row.coverage_label == "Covered") for row in rows], expected
    )
    assert_quantile_bins([(row.y_obs, row.bin_no) for row in rows], 100)
    for bin_rows in group_rows_by(rows, "bin_no").values():
        assert sum(row.is_sampled for row in bin_rows) == round(len(bin_rows) / 20)


def test_holdout_resplit(spark, made_up, made_up_tables):
    rows = classifiers.holdout_resplit(spark, made_up_tables).collect()
    holdout_ids = [
        case[0]
        for case in made_up["class_scores"]
        if case[2] in ("calib", "valid") and case[4] is not None
    ]
    assert sorted(row.case_id for row in rows) == sorted(holdout_ids)
    for model_rows in group_rows_by(rows, "model_id").values():
        assert_stratified(
            [(row.y_true, row.new_set) for row in model_rows],
            {"calib": len(model_rows) // 5},
        )
    assert len({(row.sample_set, row.new_set) for row in rows}) == 4


def test_claim_amount_quantile_bins(spark, made_up, made_up_tables):
    rows = sorted(motor.claim_amount_quantile_bins(spark, made_up_tables).collect())
    assert [row[:2] for row in rows] == [
        (claim_id, amount)
        for claim_id, _, amount in made_up["motor_claims"]
        if finite(amount)
    ]
    assert_quantile_bins([row[1:] for row in rows], 100)
    tied_amount_bins = [row.bin_no for row in rows if row.claim_amount == 575]
    assert abs(np.corrcoef(tied_amount_bins, range(len(tied_amount_bins)))[0, 1]) < 0.15


def test_policy_stratified_split(spark, made_up, made_up_tables):
    rows = motor.policy_stratified_split(spark, made_up_tables).collect()
    n = len(made_up["motor_policies"])
    assert len({row.policy_id for row in rows}) == len(rows) == n
    assert_quantile_bins([(row.total_loss, row.loss_bin) for row in rows], 10)
    expected_sizes = {
        "train": round(0.3 * n),
        "test": round(0.1 * n),
        "calib": round(0.2 * n),
    }
    assert_stratified([(row.loss_bin, row.split_name) for row in rows], expected_sizes)


def test_stable_policy_split(spark, made_up, made_up_tables, tmp_path):
    rows = motor.stable_policy_split(spark, made_up_tables).collect()
    n = len(made_up["motor_policies"])
    for split_name, fraction in {
        "train": 0.3,
        "test": 0.1,
        "calib": 0.2,
        "valid": 0.4,
    }.items():
        assert abs(
            sum(row.split_name == split_name for row in rows) - fraction * n
        ) < 4 * math.sqrt(n * fraction * (1 - fraction))
    subset_dir = write_tables(
        tmp_path, {"motor_policies": made_up["motor_policies"][::-3]}
    )
    assert set(motor.stable_policy_split(spark, subset_dir).collect()) < set(rows)


def test_article_stratified_split(spark, made_up, made_up_tables):
    rows = news.article_stratified_split(spark, made_up_tables).collect()
    expected_ids = [
        row[0]
        for row in made_up["news_articles"]
        if row[3] in CATEGORIES and None not in (row[2], row[4])
    ]
    assert sorted(row.article_id for row in rows) == expected_ids
    n = len(expected_ids)
    expected_sizes = {
        "train": 4 * n // 10,
        "test": n // 10,
        "calib": n // 10,
        "valid": 3 * n // 10,
    }
    assert_stratified([(row.category, row.split_name) for row in rows], expected_sizes)


def test_polynomial_fit(spark, made_up, made_up_tables):
    train, valid = (
        np.array(
            [
                row[2:]
                for row in made_up["curve_points"]
                if row[1] == sample_set and all(map(finite, row[2:]))
            ]
        ).T
        for sample_set in ("train", "valid")
    )
    expected = []
    for degree in (1, 2, 3):
        polynomial = np.polynomial.Polynomial.fit(*train, degree).convert()
        rmse = math.sqrt(np.mean((polynomial(valid[0]) - valid[1]) ** 2))
        expected += [
            (degree, power, coefficient, train.shape[1], rmse)
            for power, coefficient in enumerate(polynomial.coef)
        ]
    assert_same_rows(curves.polynomial_fit(spark, made_up_tables).collect(), expected)


def test_curve_jobs_return_no_rows_when_quadratic_fit_is_underdetermined(
    spark, tmp_path
):
    points = [
        (i, sample_set, float(i % 2), 1.0)
        for i, sample_set in enumerate(["train", "calib", "valid"] * 100)
    ]
    data_dir = write_tables(tmp_path, {"curve_points": points})
    for job in (
        curves.curve_conformal_intervals,
        curves.prediction_band_grid,
        curves.curve_coverage_study,
    ):
        assert job(spark, data_dir).isEmpty()
    assert {
        row.poly_degree for row in curves.polynomial_fit(spark, data_dir).collect()
    } == {1}
