"""Tests for conformal thresholds, intervals and prediction sets against hand-computed examples."""

import math
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import explode, lit

from calibrant.functions import conformal
from calibrant.models.conformal import ConformalRegressor
from calibrant.operators.calibration import (
    Calibration,
    calibrate,
    calibrate_approximately,
    calibrate_classifier,
)
from calibrant.operators.coverage import aggregate_coverage, set_quality
from calibrant.operators.prediction import (
    summarize_sets,
    with_intervals,
    with_label_thresholds,
    with_sets,
)
from tests.support import INF, NAN, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def half_width_two(table):
    return calibrate(table("score double", [(2.0,)]), "score", 0.5)


def test_threshold_is_order_statistic_not_percentile(spark):
    calibration = calibrate(spark.range(1, 10), "id", [0.05, 0.1, 0.25, 0.5, 0.7])
    expected = [
        (0.05, 10, INF),
        (0.1, 9, 9.0),
        (0.25, 8, 8.0),
        (0.5, 5, 5.0),
        (0.7, 3, 3.0),
    ]
    assert collect_sorted_rows(calibration.table, "alpha", "k", "qhat") == expected
    assert (
        collect_sorted_rows(
            calibration.attach(spark.range(1), ["k", "qhat"]), "alpha", "k", "qhat"
        )
        == expected
    )
    assert [conformal.threshold_rank(9, alpha) for alpha, _, _ in expected] == [
        10,
        9,
        8,
        5,
        3,
    ]


def test_calibration_counts_ties_skips_missing_scores_and_falls_back_for_unseen_groups(
    table,
):
    scores = table(
        "g string, score double",
        [(None, score) for score in (1.0, 1.0, 1.0, 2.0, None, NAN)],
    )
    groups = table("g string", [(None,), ("new",)])
    result = calibrate(scores, "score", 0.5, ["g"]).attach(
        groups, ["n", "n_skipped", "k", "qhat"]
    )
    assert collect_sorted_rows(result) == [(None, 4, 2, 3, 1.0), ("new", 0, 0, 1, INF)]


def test_threshold_rank_is_exact_for_large_counts(table):
    ranks = table("n bigint", [(10**15 - 1,)]).select(
        conformal.threshold_rank_column("n", 0.7)
    )
    assert ranks.first()[0] == 3 * 10**14


@pytest.mark.parametrize("alphas", [0, 1, -0.1, NAN, [0.1, 1.5], []])
def test_alpha_must_lie_strictly_between_zero_and_one(spark, alphas):
    with pytest.raises(ValueError, match="alpha"):
        calibrate(spark.range(3), "id", alphas)


def test_saved_calibration_is_reused(spark, half_width_two, tmp_path):
    folder = str(tmp_path / "calibration")
    assert Calibration.stored(spark, folder, lambda: half_width_two).qhat == 2.0
    reused = Calibration.stored(spark, folder, pytest.fail)
    assert (reused.qhat, reused.alphas, reused.fallback) == (2.0, (0.5,), INF)


def test_approximate_thresholds_are_conservative_with_bounded_error(spark):
    sizes = [
        1,
        3,
        99,
        100,
        499,
        500,
        501,
        1999,
        2000,
        2001,
        4001,
        7999,
        12_001,
        30_011,
        200_003,
    ]
    groups = spark.range(1).select(explode(lit(sizes)).alias("size"))
    scores = groups.selectExpr(
        "size", "explode(sequence(1, size)) AS score"
    ).repartition(7)
    for row in calibrate_approximately(
        scores, "score", [0.001, 0.01, 0.25, 0.9], ["size"]
    ).table.collect():
        assert (row.n, row.k) == (
            row.size,
            conformal.threshold_rank(row.size, row.alpha),
        )
        assert (
            row.qhat == INF
            if row.k > row.n
            else row.k <= row.qhat <= row.k + math.ceil(0.002 * row.n)
        )


@pytest.mark.parametrize(
    ("options", "near_zero", "far_below"),
    [
        ({}, (-1.0, 3.0, True), (-7.0, -3.0, False)),
        ({"nonnegative": True}, (0.0, 3.0, True), (0.0, -3.0, False)),
        ({"nonnegative": True, "clip_upper": True}, (0.0, 3.0, True), (0.0, 0.0, True)),
    ],
)
def test_interval_bounds(table, half_width_two, options, near_zero, far_below):
    df = table(
        "id int, y_pred double, y_obs double",
        [(0, 1.0, 3.0), (1, -5.0, 0.0), (2, NAN, 1.0), (3, 9.0, NAN)],
    )
    intervals = with_intervals(df, half_width_two, **options)
    bounds = [
        row[1:]
        for row in collect_sorted_rows(intervals, "id", "lb", "ub", "is_covered")
    ]
    assert bounds == [near_zero, far_below, (None, None, None), (7.0, 11.0, None)]


def test_applying_thresholds_does_not_shuffle(spark, half_width_two):
    df = spark.range(99).selectExpr(
        "id % 3 AS g", "double(id) AS y_pred", "double(id) AS y_obs"
    )
    for calibration in (half_width_two, calibrate(df, "y_pred", [0.1, 0.5], ["g"])):
        plan = get_physical_plan(with_intervals(df, calibration))
        assert not any(
            operator in plan
            for operator in ("hashpartitioning", "NestedLoop", "Cartesian", "Python")
        )


def test_prediction_sets_with_shared_and_per_label_thresholds(table):
    true_probs = [
        (0, 0.875),
        (0, 0.75),
        (0, 0.625),
        (1, 0.5),
        (1, 0.375),
        (1, 0.25),
        (2, 0.125),
    ]
    calib = table(
        "y_true int, probs array<double>", [(label, [p] * 3) for label, p in true_probs]
    )
    valid = table(
        "id int, probs array<double>, y_true int",
        [
            (0, [0.625, 0.25, 0.125], 0),
            (1, [0.5, 0.125, 0.375], 1),
            (2, [0.125, 0.75, 0.125], 2),
            (3, [0.375, 0.375, 0.25], 1),
            (4, [0.875, 0.0625, 0.0625], 0),
        ],
    )
    label_names = lit(["A", "B", "C"])
    marginal_sets = summarize_sets(
        calibrate_classifier(calib, 0.25).attach(valid),
        conformal.set_mask(),
        label_names,
    )
    summary = collect_sorted_rows(
        marginal_sets, "id", "pred_label", "pred_set", "rounded_probs"
    )
    assert [f"{pred}:{''.join(labels)}" for _, pred, labels, _ in summary] == [
        "A:AB",
        "A:AC",
        "B:B",
        "A:ABC",
        "A:A",
    ]
    assert summary[4][3] == [0.875, 0.062, 0.062]
    assert collect_sorted_rows(
        set_quality(marginal_sets), "coverage", "avg_set_size", "accuracy"
    ) == [(0.6, 1.8, 0.4)]

    thresholds = with_label_thresholds(
        valid, calibrate_classifier(calib, 0.25, ["y_true"])
    )
    per_label_sets = with_sets(thresholds, conformal.per_label_mask(), label="y_true")
    assert per_label_sets.first().qhats == [0.375, 0.75, 1.0]
    assert [
        codes for _, codes in collect_sorted_rows(per_label_sets, "id", "pred_set")
    ] == [[0, 1, 2], [2], [1, 2], [1, 2], [0, 2]]


def test_prediction_set_includes_score_at_threshold_and_can_be_empty(table):
    df = table(
        "probs array<double>, qhat double", [([0.3, 0.2], 1 - 0.3), ([0.3, 0.2], 0.25)]
    )
    assert collect_sorted_rows(
        with_sets(df, conformal.set_mask()), "pred_set", "pred_set_size"
    ) == [([], 0), ([0], 1)]


def test_misspecified_spark_ml_model_achieves_nominal_coverage(table):
    rng = random.Random(3)
    points = [
        (i % 3, x, x * x + rng.gauss(0, 1))
        for i in range(6000)
        for x in [rng.uniform(-3, 3)]
    ]
    train, calib, valid = (
        table("part int, x double, y_obs double", points).filter(f"part = {i}")
        for i in range(3)
    )
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    misspecified_model = Pipeline(
        stages=[assembler, LinearRegression(labelCol="y_obs")]
    )
    regressor = ConformalRegressor.fit(
        misspecified_model.fit, train, calib, 0.1, predicted="prediction"
    )
    assert aggregate_coverage(
        regressor.transform(valid, "y_obs")
    ).first().coverage == pytest.approx(0.9, abs=0.03)
