"""Tests for adaptive conformal levels and classical intervals against in-memory reference implementations."""

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pytest

from calibrant.models.classical import t_critical_value
from calibrant.plans import ALPHAS, curves, forecasts
from tests.made_up_tables import write_tables
from tests.support import INF, assert_same_rows, finite, collect_sorted_rows, threshold


def reference_adaptive_levels(rows: list[tuple]) -> list[tuple]:
    finite_rows = [
        (
            model_id,
            sample_set,
            timestamp.date() - timedelta(timestamp.weekday()),
            predicted,
            observed,
        )
        for _, model_id, sample_set, _, predicted, observed, timestamp in rows
        if finite(predicted) and finite(observed)
    ]
    result, alpha_by_model = [], {}
    for model_id, week in sorted(
        {(row[0], row[2]) for row in finite_rows if row[1] == "valid"}
    ):
        alpha = alpha_by_model.get(model_id, Fraction(1, 10))
        scores = sorted(
            abs(y - p)
            for *group_key, row_week, p, y in finite_rows
            if group_key == [model_id, "calib"] and row_week < week
        )
        rank = max(1, math.ceil((len(scores) + 1) * (1 - alpha)))
        qhat = scores[rank - 1] if rank <= len(scores) else INF
        is_covered = [
            p - qhat <= y <= p + qhat
            for *group_key, p, y in finite_rows
            if group_key == [model_id, "valid", week]
        ]
        result.append(
            (
                model_id,
                week,
                float(alpha),
                len(scores),
                qhat,
                len(is_covered),
                sum(is_covered),
                sum(is_covered) / len(is_covered),
            )
        )
        if scores:
            next_alpha = (
                alpha
                + (Fraction(sum(is_covered), len(is_covered)) - Fraction(9, 10)) / 5
            )
            alpha_by_model[model_id] = Fraction(math.floor(next_alpha * 10**6), 10**6)
    return result


def test_adaptive_levels_match_reference_without_clipping_to_unit_interval(
    spark, made_up, tmp_path
):
    rng = random.Random(3)
    start = datetime(2023, 1, 2)
    # With multiples of 0.1, floating-point rounding puts many rows just inside or outside an interval
    # whose half-width equals their absolute error.
    boundary_rows = [
        (
            0,
            6,
            rng.choice(["calib", "valid"]),
            None,
            rng.randrange(9) / 10,
            rng.randrange(9) / 10,
            timestamp,
        )
        for timestamp in (start + timedelta(hours=4 * step) for step in range(1500))
    ]
    single_outlier_rows = [
        (0, 7, sample_set, None, 0.0, float(week == 20), start + timedelta(weeks=week))
        for week in range(90)
        for sample_set in ["calib", "valid"][: 1 + (week >= 20)]
    ]
    rows = made_up["forecasts"] + boundary_rows + single_outlier_rows
    expected = reference_adaptive_levels(rows)
    assert (
        collect_sorted_rows(
            forecasts.adaptive_level_backtest(
                spark, write_tables(tmp_path, {"forecasts": rows})
            )
        )
        == expected
    )
    assert min(row[2] for row in expected) < 0 and max(row[2] for row in expected) > 1


def test_t_critical_values_match_closed_forms_and_tables():
    assert t_critical_value(0.01, 1) == pytest.approx(
        math.tan(0.495 * math.pi), rel=1e-11
    )
    assert t_critical_value(0.1, 2) == pytest.approx(
        0.9 * math.sqrt(2 / 0.19), rel=1e-11
    )
    assert t_critical_value(0.05, 10) == pytest.approx(2.228139, abs=1e-6)
    assert t_critical_value(0.05, 10**12) == pytest.approx(
        NormalDist().inv_cdf(0.975), rel=1e-10
    )


def test_conformal_vs_classical_matches_reference(spark, made_up, made_up_tables):
    train, calib, valid = (
        np.array(
            [
                row[2:]
                for row in made_up["curve_points"]
                if row[1] == sample_set and all(map(finite, row[2:]))
            ]
        ).T
        for sample_set in ("train", "calib", "valid")
    )
    expected = []
    for degree in (1, 2, 3):
        coefficients, dof = np.polyfit(*train, degree), train.shape[1] - degree - 1
        train_errors, calib_errors, valid_errors = (
            np.abs(y - np.polyval(coefficients, x)) for x, y in (train, calib, valid)
        )
        train_design = np.vander(train[0], degree + 1)
        valid_design = np.vander(valid[0], degree + 1)
        leverage = (
            valid_design @ np.linalg.inv(train_design.T @ train_design) * valid_design
        ).sum(axis=1)
        for alpha in ALPHAS:
            classical_half_width = t_critical_value(alpha, dof) * np.sqrt(
                (1 + leverage) * (train_errors**2).sum() / dof
            )
            for method, half_width in (
                ("conformal", threshold(list(calib_errors), alpha)),
                ("classical", classical_half_width),
            ):
                is_covered = valid_errors <= half_width
                expected.append(
                    (
                        degree,
                        alpha,
                        method,
                        len(is_covered),
                        np.mean(half_width),
                        is_covered.sum(),
                        is_covered.mean(),
                    )
                )
    assert_same_rows(
        collect_sorted_rows(curves.conformal_vs_classical(spark, made_up_tables)),
        expected,
    )


@pytest.mark.parametrize(
    "job", [curves.conformal_vs_classical, forecasts.adaptive_level_backtest]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).isEmpty()
