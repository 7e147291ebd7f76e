"""Tests for gradient boosting on datasets with many rows and few histogram bins."""

from dataclasses import replace

import numpy as np
import pytest

from calibrant.models import boosting, leaf_scans, row_blocks
from calibrant.models.boosting import BoostingSettings, fit_boosted_models
from calibrant.models.encoding import FeatureSpec
from calibrant.models.losses import GAMMA, POISSON, Pinball

SPEC = FeatureSpec(unordered=("zone",), numeric=("x", "age"))
FAST_BOOSTING = BoostingSettings(
    max_rounds=3, learning_rate=0.5, max_leaves=9, min_leaf_rows=10
)


@pytest.fixture(scope="module")
def risks(table):
    """Return training data with nulls, a feature that fills all its bins, and a mean that depends on every feature."""
    rng, rows = np.random.default_rng(3), []
    for row_id in range(2000):
        zone = [None, "a", "b", "c"][row_id % 4]
        x = rng.random() if row_id % 9 else None
        age = int(rng.integers(6))
        mean = (
            (3 if zone == "a" else 1) * (2 if x is None or x > 0.6 else 1) * (1 + age)
        )
        rows.append((row_id, zone, x, age, rng.poisson(mean), rng.gamma(4, mean)))
    return table(
        "id int, zone string, x double, age int, count double, amount double", rows
    )


@pytest.fixture
def scans(monkeypatch) -> list[bool]:
    """Force the large-input code path and record whether each scan re-cached the row blocks."""
    recache_flags = []
    original_scan = row_blocks.RowBlocks.scan

    def scan_spy(blocks, *args):
        previous_cache = blocks._cached
        results = original_scan(blocks, *args)
        recache_flags.append(blocks._cached is not previous_cache)
        return results

    monkeypatch.setattr(boosting, "SUBTREE_ROWS", 100)
    monkeypatch.setattr(row_blocks.RowBlocks, "scan", scan_spy)
    return recache_flags


@pytest.mark.parametrize(
    ("loss", "observed"),
    [(POISSON, "count"), (GAMMA, "amount"), (Pinball(0.9), "amount")],
)
def test_both_scan_strategies_produce_identical_models(
    risks, scans, monkeypatch, loss, observed
):
    fit_args = (
        risks,
        SPEC,
        loss,
        observed,
        None,
        [FAST_BOOSTING, replace(FAST_BOOSTING, max_rounds=2, max_leaves=3)],
        None,
        "id",
    )
    models = fit_boosted_models(*fit_args)
    assert sum(scans) == FAST_BOOSTING.max_rounds + 1 < len(scans)
    monkeypatch.setattr(leaf_scans, "MAX_SUM_BYTES", 0)
    monkeypatch.setattr(boosting, "SUBTREE_ROWS", 700)
    for model, fallback_model in zip(models, fit_boosted_models(*fit_args)):
        assert (model.trees, model.features, model.baseline) == (
            fallback_model.trees,
            fallback_model.features,
            fallback_model.baseline,
        )
        for metrics, fallback_metrics in zip(
            model.history, fallback_model.history, strict=True
        ):
            assert vars(metrics) == pytest.approx(vars(fallback_metrics), rel=1e-12)


def test_tree_with_same_splits_as_previous_tree_needs_one_scan(risks, scans):
    low_rate_settings = replace(FAST_BOOSTING, max_rounds=6, learning_rate=1e-6)
    [model] = fit_boosted_models(
        risks, SPEC, GAMMA, "amount", None, [low_rate_settings]
    )
    assert [len(tree.values) for tree in model.trees] == [9] * 6
    assert sum(scans) == 7 and all(scans[-6:])


def test_speculative_splits_reduce_scans_without_changing_trees(
    risks, scans, monkeypatch
):
    fit_args = (
        risks,
        SPEC,
        GAMMA,
        "amount",
        None,
        [BoostingSettings(12, 0.03, max_leaves=14, min_leaf_rows=30)],
    )
    [speculative_model], n_scans = fit_boosted_models(*fit_args), len(scans)
    monkeypatch.setattr(leaf_scans._TreeState, "_guess", lambda *_: None)
    assert fit_boosted_models(*fit_args)[0].trees == speculative_model.trees
    assert n_scans < len(scans) - n_scans


def test_executor_side_aggregation_and_cache_loss_do_not_change_trees(
    risks, scans, monkeypatch
):
    fit_args = (
        risks,
        SPEC,
        POISSON,
        "count",
        None,
        [replace(FAST_BOOSTING, max_rounds=2, max_leaves=3)],
    )
    [reference_model], original_scan = (
        fit_boosted_models(*fit_args),
        row_blocks.RowBlocks.scan,
    )

    def scan_after_cache_loss(blocks, *args):
        blocks.close()
        return original_scan(blocks, *args)

    monkeypatch.setattr(row_blocks.RowBlocks, "scan", scan_after_cache_loss)
    monkeypatch.setattr(row_blocks, "DRIVER_BYTES", 0)
    monkeypatch.setattr(row_blocks, "FAN_IN", 2)
    monkeypatch.setattr(row_blocks, "MAX_PARTITION_ROWS", 700)
    assert fit_boosted_models(*fit_args)[0].trees == reference_model.trees
    monkeypatch.setattr(leaf_scans, "MAX_SUM_BYTES", 0)
    assert fit_boosted_models(*fit_args)[0].trees == reference_model.trees


@pytest.fixture(scope="module")
def zones(table):
    """Return every combination of four binary features across twelve zones, eight of which have a distinct mean."""
    rows = [
        (f"z{i % 12}", *(i // 12 >> bit & 1 for bit in range(4))) for i in range(960)
    ]
    rows = [
        (*row, 1.0 + max(0, 8 - int(row[0][1:])) ** 2 + 0.1 * sum(row[1:]))
        for row in rows
    ]
    return table("zone string, a int, b int, c int, d int, amount double", rows)


def test_unseen_split_chain_needs_one_extra_scan(zones, scans, monkeypatch):
    spec = FeatureSpec(unordered=("zone",), numeric=("a", "b", "c", "d"))
    settings = BoostingSettings(1, max_leaves=7)
    [model] = fit_boosted_models(zones, spec, POISSON, "amount", None, [settings])
    assert len(model.trees[0].values) == 7 and scans == [True, False, True]
    monkeypatch.setattr(leaf_scans, "MAX_SUM_BYTES", 0)
    assert (
        fit_boosted_models(zones, spec, POISSON, "amount", None, [settings])[0].trees
        == model.trees
    )


def test_row_fetching_respects_limits_and_reduces_scans_without_changing_trees(
    risks, scans, monkeypatch
):
    fit_args = (
        risks,
        SPEC,
        GAMMA,
        "amount",
        None,
        [BoostingSettings(1, max_leaves=31, min_leaf_rows=5)],
    )
    fetched_row_counts = []
    original_learn = leaf_scans._TreeState.learn

    def learn_spy(tree, plan, sums, rows):
        fetched_row_counts.append(
            sum(cells.shape[1] for block in rows for cells, _ in block)
        )
        original_learn(tree, plan, sums, rows)

    monkeypatch.setattr(leaf_scans._TreeState, "learn", learn_spy)
    monkeypatch.setattr(leaf_scans, "SCAN_BYTES", 0)
    monkeypatch.setattr(boosting, "SUBTREE_ROWS", 1000)
    monkeypatch.setattr(leaf_scans, "FETCHED_ROWS", 900)
    [model_with_fetching], n_scans = fit_boosted_models(*fit_args), len(scans)
    assert 0 < max(fetched_row_counts) <= 900 and sum(fetched_row_counts) <= 1000
    monkeypatch.setattr(leaf_scans, "FETCHED_ROWS", 0)
    assert fit_boosted_models(*fit_args)[0].trees == model_with_fetching.trees
    assert n_scans < len(scans) - n_scans
