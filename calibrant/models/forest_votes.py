"""Vectorised scoring of Spark ML random forests on sparse rows of small non-negative integers.

Spark's built-in scoring deserialises the whole forest in every task and searches a row's entries at every node. Here
the nodes are stored in a few arrays that are broadcast once, and each step moves a batch of rows down one level in
all trees. Votes are summed in the same order as in Spark, so the floating-point results are identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from calibrant.session import run_concurrently

# This batch size keeps the intermediate arrays within the CPU cache.
_ROWS_AT_ONCE = 512
_MAX_THRESHOLD = np.iinfo(np.uint8).max


@dataclass(frozen=True)
class FlatForest:
    """A random forest stored as flat arrays, with nodes indexed consecutively across all trees.

    Attributes:
        roots: The index of each tree's root node.
        features: The feature that each node splits on.
        thresholds: The largest value that each node sends to its left child.
        children: Interleaved left and right child indices. A leaf points to itself.
        leaves: Each leaf's row index in ``shares``.
        shares: Each leaf's class probabilities, which are added to the per-label votes.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    shares: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> FlatForest:
        """Load a saved ``RandomForestClassificationModel`` that was trained on continuous features."""
        nodes = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*")
        nodes = nodes.selectExpr(
            "treeID",
            "id",
            "IF(leftChild < 0, id, leftChild) AS left",
            "IF(leftChild < 0, id, rightChild) AS right",
            "greatest(split.featureIndex, 0) AS feature",
            f"IF(leftChild < 0, {_MAX_THRESHOLD}, int(split.leftCategoriesOrThreshold[0])) AS threshold",
            "IF(leftChild < 0, impurityStats, NULL) AS weights",
        )
        nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, left, right, features, thresholds = (
            column.to_numpy() for column in nodes.columns[:6]
        )
        roots = np.flatnonzero(node_ids == 0)
        is_leaf = left == node_ids
        children = (np.stack([left, right], axis=1) + roots[tree_ids, None]).ravel()
        weights = (
            nodes["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(is_leaf.sum(), -1)
        )
        totals = weights.cumsum(axis=1)[:, -1:]
        probs = weights / np.where(totals == 0, 1, totals)
        return cls(
            roots,
            features.astype(np.intp),
            thresholds.astype(np.uint8),
            children,
            is_leaf.cumsum() - 1,
            probs,
        )

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Return votes with shape (rows, labels) for ``values`` with shape (features, rows)."""
        n_rows = values.shape[1]
        rows, nodes = np.arange(n_rows), self.roots[:, None].repeat(n_rows, axis=1)
        while (thresholds := self.thresholds.take(nodes)).min() < _MAX_THRESHOLD:
            goes_right = (
                values.take(self.features.take(nodes) * n_rows + rows) > thresholds
            )
            nodes = self.children.take(2 * nodes + goes_right)
        return sum(
            self.shares.take(leaves, axis=0) for leaves in self.leaves.take(nodes)
        )


def read_forests(spark: SparkSession, paths: Sequence[str]) -> list[FlatForest]:
    """Load the forests saved at ``paths`` concurrently."""
    return run_concurrently(
        spark, [partial(FlatForest.read, spark, path) for path in paths]
    )


def sum_votes(
    forests: Sequence[FlatForest],
    n_features: int,
    n_labels: int,
    indices: pa.ListArray,
    values: pa.ListArray,
) -> pa.ListArray:
    """Sum the votes of all forests for each sparse row. Entries with an index of ``n_features`` or more are ignored."""
    sizes = indices.value_lengths().fill_null(0).to_numpy()
    rows, features = np.arange(len(sizes)).repeat(sizes), indices.flatten().to_numpy()
    rows, features, values = (
        array[features < n_features]
        for array in (rows, features, values.flatten().to_numpy())
    )
    votes = np.zeros((len(sizes), n_labels))
    for start in range(0, len(sizes), _ROWS_AT_ONCE):
        batch = votes[start : start + _ROWS_AT_ONCE]
        entries = slice(*rows.searchsorted([start, start + _ROWS_AT_ONCE]))
        dense = np.zeros((n_features, len(batch)), np.uint8)
        dense[features[entries], rows[entries] - start] = values[entries]
        for forest in forests:
            batch += forest.votes(dense)[:, :n_labels]
    return pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1, dtype=np.int32) * n_labels, votes.ravel()
    )
