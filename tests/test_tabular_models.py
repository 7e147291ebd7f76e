"""Tests for feature encoding, gradient boosting and linear models."""

import math
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from calibrant.models import boosting, row_blocks, tree_scans, trees
from calibrant.models.boosting import BoostedModel, BoostingSettings, fit_boosted_models
from calibrant.models.encoding import FeatureSpec, OneHotEncoding, TabularEncoding
from calibrant.models.feature_bins import fit_bins
from calibrant.models.log_linear import fit_log_linear
from calibrant.models.losses import GAMMA, POISSON
from calibrant.models.polynomial import fit_polynomials
from calibrant.models.quantiles import QuantileModel
from tests.support import INF, NAN, collect_sorted_rows

SPEC = FeatureSpec(unordered=("colour",), numeric=("x",), ordinal=("grade",))
SCHEMA = "id int, colour string, x double, grade string, exposure double, count double, amount double"
FAST_BOOSTING = BoostingSettings(max_rounds=6, learning_rate=0.5, max_leaves=8)


@pytest.fixture(scope="module")
def planted():
    """Generate rows with a base mean of 1, tripled when colour is red and doubled when x is null or above 0.5."""
    rng, rows = np.random.default_rng(5), []
    for key in range(1500):
        colour = [None, "red", "blue"][key % 3]
        x = None if key % 10 == 0 else rng.random()
        mean = (3 if colour == "red" else 1) * (2 if x is None or x > 0.5 else 1)
        exposure = rng.uniform(0.5, 2)
        rows.append(
            (
                key,
                colour,
                x,
                "AB"[key % 2],
                exposure,
                rng.poisson(mean * exposure),
                rng.gamma(5, mean / 5),
            )
        )
    return rows


def test_reloaded_encoding_transforms_features_and_flags_unseen_levels(
    spark, table, tmp_path
):
    spec = FeatureSpec(("colour",), ("x", "flat"), ("size",))
    schema = "id int, colour string, x double, flat double, size int"
    train_df = table(
        schema, [(0, "K2", 1, 0.1, 10), (1, "K10", 3, 0.1, 8), (2, None, INF, 0.1, 8)]
    )
    TabularEncoding.fit(train_df, spec).save(spark, str(tmp_path / "encoding"))
    encoding = TabularEncoding.load(spark, str(tmp_path / "encoding"))
    assert encoding.feature_names == [
        "colour=K10",
        "colour=K2",
        "colour is null",
        "x",
        "flat",
        "size",
    ]
    assert collect_sorted_rows(encoding.ordinal.codes("size")) == [(8, 0), (10, 1)]
    known_level_rows = [(0, "K2", 4, 0.1, 10), (1, None, NAN, 0.1, None)]
    df = table(
        schema, [*known_level_rows, (2, "new", 2, 0.1, 8), (3, "K10", 1, 0.1, 9)]
    )
    assert collect_sorted_rows(
        encoding.transform(df), "id", "features", "has_unseen"
    ) == [
        (0, [0, 1, 0, 2, 0, 1], False),
        (1, [0, 0, 1, None, 0, None], False),
        (2, [0, 0, 0, 0, 0, 0], True),
        (3, [1, 0, 0, -1, 0, None], True),
    ]
    assert len(encoding.transform(df.filter("id < 2"), strict=True).collect()) == 2
    with pytest.raises(PySparkException, match="not seen in fitting"):
        encoding.transform(df, strict=True).collect()


def test_one_hot_encoding_handles_high_cardinality_without_broadcast(spark, as_if_huge):
    df = spark.range(120_000).selectExpr(
        "id", "IF(id = 7, NULL, lpad(id, 6, '0')) AS code", "string(id % 2) AS odd"
    )
    encoding = OneHotEncoding.fit(df, ["code", "odd"])
    encoded = dict(
        collect_sorted_rows(
            encoding.transform(df.filter("id IN (7, 8)")), "id", "indicators"
        )
    )
    assert [np.flatnonzero(encoded[key]).tolist() for key in (7, 8)] == [
        [119_999, 120_001],
        [7, 120_000],
    ]
    last = [(119_999, "code", None), (120_000, "odd", "0"), (120_001, "odd", "1")]
    assert (
        collect_sorted_rows(encoding.positions().filter("position >= 119999")) == last
        and len(encoded[7]) == 120_002
    )


@pytest.mark.parametrize("n_leaves", [63, 100])
def test_bitmask_prediction_matches_tree_traversal(n_leaves):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 5, 300, 340])
    bins = rng.integers(offsets[:-1, None], offsets[1:, None], (3, 500))
    splits = []
    leaves = np.zeros(500, int)
    for new_leaf in range(1, n_leaves):
        leaf = int(rng.choice(leaves))
        feature = int(rng.integers(3))
        first_bin, last_bin = sorted(
            rng.integers(*offsets[feature : feature + 2], 2).tolist()
        )
        splits.append(
            (
                leaf,
                feature,
                first_bin,
                last_bin,
                int(rng.choice([-1, offsets[feature]])),
            )
        )
        leaves[
            (leaves == leaf)
            & np.isin(bins[feature], [*range(first_bin, last_bin + 1), splits[-1][-1]])
        ] = new_leaf
    tree = trees.Tree(splits, list(range(n_leaves)))
    assert (
        trees.predict([trees.build_leaf_bitmasks(tree, offsets)], [tree.values], bins)
        == leaves
    ).all()


def test_fit_bins_creates_255_quantile_bins_or_one_per_distinct_value(spark):
    df = spark.range(2550).selectExpr(
        "id AS many", "IF(id < 200, id, 0) AS few", "string(id % 300) AS word"
    )
    many, few, word = fit_bins(
        df, FeatureSpec(numeric=("many", "few"), ordinal=("word",))
    ).features
    assert (
        many.marks == list(range(9, 2550, 10))
        and few.marks == list(range(200))
        and len(word.marks) == 255
    )


@pytest.mark.parametrize(
    ("loss", "observed", "exposure"),
    [(POISSON, "count", "exposure"), (GAMMA, "amount", None)],
)
def test_boosting_recovers_true_means(
    spark, table, planted, tmp_path, loss, observed, exposure
):
    invalid_rows = [
        (-1, "red", 0.1, "A", 0.0, 500.0, -1.0),
        (-2, "red", 0.1, "A", 1.0, NAN, INF),
    ]
    train_df = table(SCHEMA, planted + invalid_rows)
    one_leaf_per_mean = BoostingSettings(max_leaves=4)
    [model] = fit_boosted_models(
        train_df,
        SPEC,
        loss,
        observed,
        exposure,
        [one_leaf_per_mean],
        validation_key="id",
    )
    cases = [
        (0, "blue", 0.2),
        (1, "blue", 0.8),
        (2, "red", 0.2),
        (3, "red", NAN),
        (4, "unseen", -1e9),
    ]
    test_df = table(
        "id int, colour string, x double, grade string",
        [(*case, "Z") for case in cases],
    )
    predictions = collect_sorted_rows(model.transform(test_df), "id", "y_pred")
    assert [mean for _, mean in predictions] == pytest.approx([1, 2, 3, 6, 1], rel=0.25)
    deviances = [step.train_deviance for step in model.history]
    assert deviances == sorted(deviances, reverse=True)
    model.save(spark, str(tmp_path / "model.json"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model.json"))
    assert collect_sorted_rows(loaded.transform(test_df), "id", "y_pred") == predictions


def test_boosting_is_independent_of_data_layout_and_other_candidates(
    table, planted, request, monkeypatch
):
    [baseline] = fit_boosted_models(
        table(SCHEMA, planted), SPEC, POISSON, "count", "exposure", [FAST_BOOSTING]
    )
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(row_blocks, "SCANS_PER_CHECKPOINT", 5)
    candidates = [replace(FAST_BOOSTING, max_rounds=2), FAST_BOOSTING]
    _, distributed = fit_boosted_models(
        table(SCHEMA, planted[::-1]), SPEC, POISSON, "count", "exposure", candidates
    )
    assert [tree.splits for tree in distributed.trees] == [
        tree.splits for tree in baseline.trees
    ]
    assert distributed.trees[-1].values == pytest.approx(baseline.trees[-1].values)


def reference_boosting(
    split_masks: list[np.ndarray], count: np.ndarray, exposure: np.ndarray, settings
) -> np.ndarray:
    """Return per-row rates from naive Poisson boosting, using ``split_masks`` as the candidate splits."""
    rate = np.full(len(count), count.sum() / exposure.sum())

    def compute_newton_step(mask):
        return (count - rate * exposure)[mask].sum() / (
            (rate * exposure)[mask].sum() + settings.l2_penalty
        )

    def score_leaf(mask):
        return compute_newton_step(mask) * (count - rate * exposure)[mask].sum()

    def find_best_split(mask):
        splits = [(mask & split_mask, mask & ~split_mask) for split_mask in split_masks]
        valid_splits = [
            pair for pair in splits if min(map(np.sum, pair)) >= settings.min_leaf_rows
        ]
        best_split = max(
            valid_splits, key=lambda pair: sum(map(score_leaf, pair)), default=[mask]
        )
        return sum(map(score_leaf, best_split)) - score_leaf(mask), mask, best_split

    for _ in range(settings.max_rounds):
        leaves = [find_best_split(np.ones(len(count), bool))]
        while len(leaves) < settings.max_leaves and leaves[-1][0] > 0:
            leaves = sorted(
                [*leaves[:-1], *map(find_best_split, leaves[-1][2])],
                key=lambda leaf: leaf[0],
            )
        for _, mask, _ in leaves:
            rate[mask] *= math.exp(settings.learning_rate * compute_newton_step(mask))
    return rate


def test_boosting_matches_reference_across_learning_rates(table, planted):
    rows = [
        (key, colour, x and round(x, 1), *rest) for key, colour, x, *rest in planted
    ]
    _, colour, x, grade, exposure, count, _ = map(np.array, zip(*rows))
    x = x.astype(float)
    split_masks = [colour == level for level in (None, "red", "blue")] + [grade == "B"]
    split_masks += [
        mask
        for threshold in np.arange(-1, 11) / 10
        for mask in (x > threshold, x <= threshold)
    ]
    low_rate_settings = BoostingSettings(
        12, 0.001, l2_penalty=5.0, max_leaves=7, min_leaf_rows=100
    )
    candidates = [
        low_rate_settings,
        BoostingSettings(4, 0.3, max_leaves=20, min_leaf_rows=15),
    ]
    models = fit_boosted_models(
        table(SCHEMA, rows), SPEC, POISSON, "count", "exposure", candidates
    )
    for settings, model in zip(candidates, models):
        assert [len(tree.values) for tree in model.trees] == [
            settings.max_leaves
        ] * settings.max_rounds
        rates = [
            rate
            for _, rate in collect_sorted_rows(
                model.transform(table(SCHEMA, rows)), "id", "y_pred"
            )
        ]
        assert rates == pytest.approx(
            reference_boosting(split_masks, count, exposure, settings), rel=1e-6
        )


def test_single_tree_isolates_rare_levels_without_depth_limit(table):
    counts = {f"zone {i}": (1, 30) for i in range(300)} | {
        f"rare {n}": (2 * n, 20) for n in range(9)
    }
    df = table(
        "zone string, count int",
        [(zone, count) for zone, (count, n) in counts.items() for _ in range(n)],
    )
    [model] = fit_boosted_models(
        df, FeatureSpec(("zone",)), POISSON, "count", None, [BoostingSettings(1)]
    )
    rates = dict(
        model.transform(table("zone string", zip([*counts, "unseen"]))).collect()
    )
    rare = [rates[f"rare {n}"] for n in range(9)]
    assert (
        rare == sorted(set(rare))
        and rare[0] < rates["zone 299"] == rates["unseen"] < rare[1]
    )


@pytest.mark.parametrize("subtree_rows", [0, 700])
def test_boosting_matches_reference_when_levels_span_multiple_bin_ranges(
    table, monkeypatch, subtree_rows
):
    monkeypatch.setattr(boosting, "SUBTREE_ROWS", subtree_rows)
    monkeypatch.setattr(tree_scans, "BINS_PER_RANGE", 70)
    rng = np.random.default_rng(8)
    zone = rng.integers(300, size=2000)
    x = rng.integers(100, size=2000)
    exposure = rng.uniform(0.5, 2, 2000)
    count = rng.poisson(exposure * np.where(zone % 60 == 0, 6, 1) * (1 + x // 34))
    columns = [column.tolist() for column in (zone, x, exposure, count)]
    df = table(
        "id int, zone int, x int, exposure double, count int",
        zip(range(2000), *columns),
    )
    settings = BoostingSettings(2, 0.2, max_leaves=8, min_leaf_rows=5)
    [model] = fit_boosted_models(
        df, FeatureSpec(("zone",), ("x",)), POISSON, "count", "exposure", [settings]
    )
    split_masks = [zone == level for level in range(300)] + [
        x > threshold for threshold in range(100)
    ]
    rates = [
        rate for _, rate in collect_sorted_rows(model.transform(df), "id", "y_pred")
    ]
    assert rates == pytest.approx(
        reference_boosting(split_masks, count, exposure, settings), rel=1e-6
    )
    assert 0 < len(model.features[0].marks) < 14


def test_only_selected_splits_and_their_levels_are_collected_to_driver(
    spark, monkeypatch
):
    result_sizes = []
    original_scan = row_blocks.RowBlocks.scan

    def scan_and_record_size(*args):
        results = original_scan(*args)
        result_sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(row_blocks.RowBlocks, "scan", scan_and_record_size)
    count_expr = "CASE id div 2 WHEN 7 THEN 9 WHEN 99999 THEN 30 ELSE 1 END AS count"
    df = spark.range(200_000).selectExpr("id div 2 AS zone", count_expr)
    settings = BoostingSettings(1, 0.1, 0, 3, 2)
    [model] = fit_boosted_models(
        df, FeatureSpec(("zone",)), POISSON, "count", None, [settings]
    )
    assert model.features[0].marks == ["7", "99999"] and max(result_sizes) < 1000


def test_cache_eviction_between_scans_does_not_change_trees(
    table, planted, monkeypatch
):
    fit_args = (
        table(SCHEMA, planted),
        SPEC,
        GAMMA,
        "amount",
        None,
        [replace(FAST_BOOSTING, max_rounds=3)],
    )
    [baseline], original_scan = fit_boosted_models(*fit_args), row_blocks.RowBlocks.scan

    def evict_and_scan(blocks, *steps):
        blocks.close()
        return original_scan(blocks, *steps)

    monkeypatch.setattr(row_blocks.RowBlocks, "scan", evict_and_scan)
    monkeypatch.setattr(row_blocks, "SCANS_PER_CHECKPOINT", 4)
    assert fit_boosted_models(*fit_args)[0].trees == baseline.trees


def test_each_candidate_uses_its_own_validation_fraction(table, planted):
    candidates = [
        BoostingSettings(8, 1.0, patience=1, held_out_share=fraction)
        for fraction in (0.3, 0.0)
    ]
    stopped, full = fit_boosted_models(
        table(SCHEMA, planted), SPEC, GAMMA, "amount", None, candidates, None, "id"
    )
    assert len(stopped.trees) < len(full.trees) == 8
    assert (
        stopped.history[0].held_out_deviance > 0
        and full.history[0].held_out_deviance is None
    )


def test_boosting_handles_empty_input_zero_counts_and_extreme_outlier(table, planted):
    zero_counts = [(*row[:5], 0, 1) for row in planted]
    with_outlier = [*planted, (-1, "red", 0.1, "A", 1e-3, 1e9, 1)]
    for rows in ([], zero_counts, with_outlier):
        [model] = fit_boosted_models(
            table(SCHEMA, rows), SPEC, POISSON, "count", "exposure", [FAST_BOOSTING]
        )
        assert all(
            0 < row.y_pred < INF
            for row in model.transform(table(SCHEMA, planted)).collect()
        )


def test_quantile_model_captures_different_variances_with_equal_means(
    spark, table, tmp_path
):
    rng = np.random.default_rng(4)
    shapes = {"narrow": 30, "wide": 2}
    amounts = {
        kind: rng.gamma(shape, 100 / shape, 1500) for kind, shape in shapes.items()
    }
    df = table(
        "kind string, amount double",
        [(kind, amount) for kind in amounts for amount in amounts[kind]],
    )
    settings = BoostingSettings(1), BoostingSettings(16, 0.2)
    QuantileModel.fit(
        df, FeatureSpec(("kind",)), "amount", (0.1, 0.9), None, *settings
    ).save(spark, str(tmp_path))
    for kind, *actual in (
        QuantileModel.load(spark, str(tmp_path))
        .transform(df.select("kind").distinct())
        .collect()
    ):
        assert actual == pytest.approx(np.quantile(amounts[kind], [0.1, 0.9]), rel=0.03)


@pytest.mark.parametrize(
    ("loss", "family", "observed"),
    [(POISSON, "poisson", "count"), (GAMMA, "gamma", "amount")],
)
def test_log_linear_fit_matches_spark_ml(table, planted, loss, family, observed):
    df = table(SCHEMA, planted).dropna(subset="x")
    model = fit_log_linear(df, ["x", "id"], loss, observed)
    features_df = VectorAssembler(
        inputCols=["x", "id"], outputCol="features"
    ).transform(df)
    glm = GeneralizedLinearRegression(
        family=family, link="log", labelCol=observed, tol=1e-10
    ).fit(features_df)
    assert model.converged
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        [glm.intercept, *glm.coefficients]
    )


def test_log_linear_fit_handles_collinear_features_and_reports_non_convergence(table):
    df = table("x int, y int", [(0, 1), (0, 3), (1, 0), (1, 4_000_000)])
    df = df.selectExpr("*", "x * 1e9 AS twin", "7 AS flat")
    model = fit_log_linear(df, ["x", "twin", "flat"], POISSON, "y")
    assert [
        row[0] for row in collect_sorted_rows(model.transform(df), "y_pred")
    ] == pytest.approx([2, 2, 2e6, 2e6])
    assert not fit_log_linear(df.filter("y < 9"), ["x"], POISSON, "y").converged
    assert not fit_log_linear(df.filter("y = 0"), ["x"], POISSON, "y").converged


def test_polynomial_fit_requires_enough_distinct_inputs_and_is_numerically_stable(
    table,
):
    points = [(1e6 + x, 2.0 - x + 3 * x * x) for x in (0.0, 1.0, 2.0)] * 3 + [
        (NAN, 1.0),
        (5.0, None),
    ]
    models = fit_polynomials(table("x double, y double", points), [1, 2, 3])
    assert list(models) == [1, 2]
    assert models[2].transform(
        table("x double", [(1e6 + 4,)])
    ).first().y_pred == pytest.approx(46)
    assert fit_polynomials(table("x double, y double", []), [1]) == {}
