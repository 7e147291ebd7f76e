"""Test sparse encodings against dense encodings, and tariff fitting against a dense reference solver."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from calibrant.models import tariff
from calibrant.models.encoding import FeatureSpec, OneHotEncoding, TabularEncoding
from calibrant.models.tariff import fit_tariff
from calibrant.plans import motor
from tests.made_up_tables import write_tables
from tests.support import INF, NAN, get_physical_plan, collect_sorted_rows


def reference_rates(
    levels: list[tuple], counts: np.ndarray, exposures: np.ndarray, penalty: float
) -> np.ndarray:
    """Return L2-regularized Poisson rates, fitted with damped Newton steps on a dense one-hot design matrix."""
    columns = [
        [value == level for value in factor]
        for factor in zip(*levels)
        for level in set(factor)
    ]
    design = np.array([np.ones(len(levels)), *columns]).T
    weights = np.zeros(design.shape[1])
    ridge = 2 * penalty * (np.arange(design.shape[1]) > 0)
    while True:
        mean = exposures * np.exp(design @ weights)
        step = np.linalg.solve(
            design.T * mean @ design + np.diag(ridge),
            design.T @ (mean - counts) + ridge * weights,
        )
        weights -= step / max(1, abs(step).max())
        if abs(step).max() < 1e-9:
            return np.exp(design @ weights)


def test_sparse_features_match_dense_features(table):
    schema = "id int, colour string, shape int, x double, size int"
    train_rows = [(0, "K2", 1, 0.1, 10), (1, "K10", 2, 1e-9, 8), (2, None, 1, INF, 8)]
    encoding = TabularEncoding.fit(
        table(schema, train_rows), FeatureSpec(("colour", "shape"), ("x",), ("size",))
    )
    df = table(schema, [*train_rows, (3, "new", None, -1e300, 9)])
    sparse_df = encoding.transform(df, sparse=True)
    assert "Python" not in get_physical_plan(sparse_df) and sparse_df.columns == [
        *df.columns,
        "features",
        "has_unseen",
    ]
    for sparse_row, dense_row in zip(
        sorted(sparse_df.collect()),
        sorted(encoding.transform(df).collect()),
        strict=True,
    ):
        np.testing.assert_array_equal(
            sparse_row.features.toArray(), np.array(dense_row.features, float)
        )
        assert (
            sparse_row.has_unseen == dense_row.has_unseen
            and len(sparse_row.features.indices) <= 4
        )


def test_sparse_one_hot_vectors_work_with_spark_ml_at_100_000_levels(spark):
    df = spark.range(100_000).selectExpr(
        "string(id) AS code", "double(id % 2) AS label"
    )
    encoded_df = OneHotEncoding.fit(df, ["code"]).transform(df, "features", sparse=True)
    model = NaiveBayes().fit(encoded_df)
    assert (
        model.numFeatures == 100_000
        and model.transform(encoded_df).filter("prediction != label").isEmpty()
    )


@pytest.mark.parametrize("joint_levels", [1000, 3])
def test_tariff_matches_reference_regardless_of_max_joint_levels(
    table, monkeypatch, joint_levels
):
    monkeypatch.setattr(tariff, "MAX_JOINT_LEVELS", joint_levels)
    rng = np.random.default_rng(2)
    cells = np.where(np.arange(300) % 3, rng.integers(150, size=300), 0).tolist()
    levels = [([None, "a"][key % 2], cell // 3, cell) for key, cell in enumerate(cells)]
    exposures = rng.uniform(0.1, 1, 300)
    counts = rng.poisson(0.1, 300)
    counts[0] = 400
    rows = [
        (key, *row_levels, int(counts[key]), exposures[key])
        for key, row_levels in enumerate(levels)
    ]
    invalid_rows = [(300, "new", 0, 0, NAN, 1.0), (301, "a", 999, 999, 5, 0.0)]
    df = table(
        "id int, kind string, zone int, cell int, count double, exposure double",
        rows + invalid_rows,
    )
    model = fit_tariff(df, ["kind", "zone", "cell"], "count", "exposure", penalty=5.0)
    actual = collect_sorted_rows(model.transform(df), "id", "pred_rate", "cell_factor")
    assert model.converged and actual[-1][2] == 1
    assert [row[1] for row in actual[:300]] == pytest.approx(
        reference_rates(levels, counts, exposures, 5.0), rel=1e-5
    )


@pytest.mark.parametrize("n_policies", [0, 20])
def test_tariff_cell_rates_are_empty_without_claims(
    spark, made_up, tmp_path, n_policies
):
    folder = write_tables(
        tmp_path, {"motor_policies": made_up["motor_policies"][:n_policies]}
    )
    assert motor.tariff_cell_rates(spark, folder).collect() == []


def test_only_skewed_cells_span_multiple_partitions(spark):
    cell_expr = "IF(id < 2000, id % 100, -1) AS cell"
    risks_df = spark.range(6000).selectExpr(
        "id div 100 AS age", cell_expr, "1d AS _observed", "1d AS _exposure"
    )
    df = tariff._TariffProblem(
        risks_df, OneHotEncoding.fit(risks_df, ["age", "cell"]), 10.0
    ).rows
    task_counts_df = (
        df.selectExpr("_slot1", "spark_partition_id() AS task")
        .distinct()
        .groupBy("_slot1")
        .count()
    )
    n_tasks = [count for _, count in task_counts_df.collect()]
    assert (
        len(n_tasks) == 101
        and max(n_tasks) > 1
        and sum(n_tasks) < 101 + df.rdd.getNumPartitions()
    )
