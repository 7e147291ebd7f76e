"""Tests for batch scoring with tree ensembles."""

import numpy as np
import pyarrow as pa
import pytest

from calibrant.models import trees
from calibrant.models.feature_bins import BinnedFeature


@pytest.mark.parametrize(
    ("sizes", "n_bytes"), [([1, 31], 4), ([31, 32, 63], 8), ([2, 64, 300], 8)]
)
def test_batched_ensemble_prediction_matches_tree_traversal(
    monkeypatch, sizes, n_bytes
):
    monkeypatch.setattr(trees, "_TREES_AT_ONCE", 4)
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 64)
    rng = np.random.default_rng(5)
    offsets = np.array([0, 20, 40, 60])
    bins = rng.integers(20, size=(3, 150)) + offsets[:-1, None]
    expected = np.zeros(150)
    forest = []
    for n_leaves in sizes * 3:
        leaves, splits = np.zeros(150, int), []
        for new_leaf in range(1, n_leaves):
            leaf = int(rng.choice(leaves))
            feature = int(rng.integers(3))
            first_bin = 20 * feature + int(rng.integers(1, 20))
            last_bin = 20 * feature + 19
            leaves[(leaves == leaf) & (bins[feature] >= first_bin)] = new_leaf
            splits.append((leaf, feature, first_bin, last_bin, -1))
        forest.append(trees.Tree(splits, rng.normal(size=n_leaves).tolist()))
        expected += np.take(forest[-1].values, leaves)
    bitmask_tables = [trees.build_leaf_bitmasks(tree, offsets) for tree in forest]
    assert max(bitmasks.itemsize for bitmasks in bitmask_tables) == n_bytes
    assert (
        trees.predict(bitmask_tables, [tree.values for tree in forest], bins)
        == expected
    ).all()


def test_ordinal_string_binning_handles_duplicates_nulls_and_empty_input():
    values = pa.array(["unused", "D", None, "", "B", "C", "Z", "D", None]).slice(1)
    assert BinnedFeature("area", True, True, ["B", "D"]).bins(values).tolist() == [
        2,
        0,
        1,
        1,
        2,
        2,
        2,
        0,
    ]
    assert BinnedFeature("area", True, True, []).bins(values).tolist() == [0] * 8
    assert (
        BinnedFeature("area", True, True, ["B"]).bins(values.slice(0, 0)).tolist() == []
    )
