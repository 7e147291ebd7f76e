"""Tests for model selection metrics: deviance, interval scores and prediction set metrics."""

import statistics

import numpy as np
import pytest
from calibrant.models.boosting import BoostingSettings
from calibrant.models.evaluators import (
    DevianceEvaluator,
    IntervalEvaluator,
    SetEvaluator,
)
from calibrant.models.losses import GAMMA, POISSON
from calibrant.operators.sharpness import interval_scores
from calibrant.plans import forecasts
from calibrant.plans.forecasts.sql import INTERVAL_SCORE_AUDIT_SQL
from tests.support import INF, NAN, assert_matches_sql, collect_sorted_rows, threshold

FAST_BOOSTING = BoostingSettings(max_rounds=3, learning_rate=0.6, max_leaves=3)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 1800, 1, 2).selectExpr(
        "id",
        "array('train', 'calib', 'valid')[int(id % 3)] AS split_name",
        "IF(id % 2 = 0, 'red', 'blue') AS colour",
        "id % 7 AS x",
        "0.5d AS exposure",
        "IF(id % 2 = 0, 10, 1) * (1 + pmod(xxhash64(id), 10000) / 10000) AS label",
    )


@pytest.mark.parametrize(
    "name, loss, observed",
    [("poisson", POISSON, [0, 1, 4]), ("gamma", GAMMA, [0.2, 1, 40])],
)
def test_deviance_evaluator_matches_boosting_loss(table, name, loss, observed):
    valid_rows = [(y, 1.5, exposure) for y, exposure in zip(observed, [0.5, 1, 2])]
    invalid_rows = [
        (None, 1, 1),
        (NAN, 1, 1),
        (-1, 1, 1),
        (1, 0, 1),
        (1, INF, 1),
        (1, 1, 0),
        (1, 1, None),
    ]
    predictions_df = table(
        "label double, prediction double, years double", valid_rows + invalid_rows
    )
    evaluator = DevianceEvaluator(loss=name, exposureCol="years")
    expected = loss.deviance(np.array(observed, float), np.array([0.75, 1.5, 3])).mean()
    assert (
        evaluator.evaluate(predictions_df) == pytest.approx(expected)
        and evaluator.evaluate(predictions_df.limit(0)) == INF
    )


def test_interval_scores_match_hand_computed_values(table, tmp_path):
    valid_rows = [
        ("a", 0, 2, 2),
        ("a", 0, 2, -1),
        ("a", 1, 5, 8),
        ("a", 3, 3, 3),
        ("b", -INF, INF, 0),
    ]
    invalid_rows = [
        ("a", None, 2, 9),
        ("a", NAN, 2, 9),
        ("a", 0, 2, NAN),
        ("a", 0, 2, INF),
        ("c", 0, 2, None),
    ]
    intervals_df = table(
        "model string, lb double, ub double, y_obs double", valid_rows + invalid_rows
    )
    expected = [
        ("a", 4, 2, 0.5, 2, 1, 3, 6),
        ("b", 1, 1, 1, INF, 0, 0, INF),
        ("c", 0, 0, *[None] * 5),
    ]
    assert (
        collect_sorted_rows(interval_scores(intervals_df, 0.5, ["model"])) == expected
    )
    IntervalEvaluator(alpha=0.5, labelCol="y_obs").save(str(tmp_path / "evaluator"))
    evaluator = IntervalEvaluator.load(str(tmp_path / "evaluator"))
    model_a_df = intervals_df.filter("model = 'a'")
    assert evaluator.evaluate(model_a_df) == 6 and not evaluator.isLargerBetter()
    assert (
        evaluator.setParams(metricName="coverage").evaluate(model_a_df) == 0.5
        and evaluator.isLargerBetter()
    )
    with pytest.raises(ValueError, match="intervalScore, width, coverage"):
        evaluator.evaluate(model_a_df, {evaluator.metricName: "rmse"})


def test_set_metrics_match_hand_computed_values(table):
    set_rows = [(0, [0]), (0, [0, 1, 2]), (1, [0, 1]), (1, []), (None, [0]), (1, None)]
    sets_df = table("label double, pred_set array<int>", set_rows)
    expected = {"size": 1.5, "coverage": 0.75, "worstLabelCoverage": 0.5}
    assert {
        metric: SetEvaluator(metricName=metric).evaluate(sets_df) for metric in expected
    } == expected
    assert [
        SetEvaluator(metricName=metric).evaluate(sets_df.limit(0))
        for metric in expected
    ] == [INF, -INF, -INF]


def test_interval_score_audit_accepts_single_alpha(spark, made_up_tables):
    audit_df = forecasts.interval_score_audit(spark, made_up_tables, 0.1)
    assert_matches_sql(
        audit_df, made_up_tables, f"FROM ({INTERVAL_SCORE_AUDIT_SQL}) WHERE alpha = 0.1"
    )
