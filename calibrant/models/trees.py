"""Best-first growth and prediction for regression trees over binned features.

Bins are indexed globally across features: feature ``f`` uses the indices from ``offsets[f]`` up to
``offsets[f + 1]``. Rows are stored as an array of these indices with shape (features, rows). During growth, the
root is node 1, and splitting node ``n`` creates the left child ``2n`` and the right child ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from calibrant.models.histograms import (
    SplitCandidate,
    Histogram,
    Split,
    SplitRule,
    subtract_histogram,
    summed,
)

ROOT = 1
# A bin lookup costs about the same for one tree as for many, so trees are evaluated in batches. Row batches are
# small enough for the intermediate arrays to fit in the CPU cache.
_TREES_AT_ONCE = 50
_ROWS_AT_ONCE = 2048


class Tree(NamedTuple):
    """A fitted tree. Each split is a leaf index followed by ``Split`` fields, and moves rows to a new leaf."""

    splits: list[Sequence[int]]
    values: list[float]


def split_mask(bins: np.ndarray, first: int, last: int, missing: int) -> np.ndarray:
    """Return a mask of the feature's bins that the split sends to the right child."""
    mask = bins == first if first == last else (bins >= first) & (bins <= last)
    return mask if missing < 0 else mask | (bins == missing)


def build_leaf_bitmasks(tree: Tree, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmask of reachable leaves per bin. ANDing a row's masks gives its leaf (Lucchese et al., 2015)."""
    n_leaves = len(tree.values)
    bitmasks = np.ones(
        offsets[-1],
        np.int32 if n_leaves < 32 else np.int64 if n_leaves < 64 else object,
    )
    for new_leaf, (old_leaf, feature, *condition) in enumerate(tree.splits, 1):
        feature_bins = np.arange(offsets[feature], offsets[feature + 1])
        goes_right = split_mask(feature_bins, *condition)
        bitmasks |= (bitmasks >> old_leaf & 1) << new_leaf
        bitmasks[feature_bins[goes_right]] &= ~(1 << old_leaf)
        bitmasks[feature_bins[~goes_right]] &= ~(1 << new_leaf)
    return bitmasks


def predict(
    tables: Sequence[np.ndarray], values: Sequence[list[float]], bins: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across trees, given each tree's bitmask table and leaf values."""
    total = np.zeros(bins.shape[1])
    for tree_start in range(0, len(tables), _TREES_AT_ONCE):
        bitmasks = np.stack(tables[tree_start : tree_start + _TREES_AT_ONCE], axis=1)
        leaves = np.empty(
            (bitmasks.shape[1], len(total)),
            np.intp if bitmasks.dtype == object else np.uint8,
        )
        for row_start in range(0, len(total), _ROWS_AT_ONCE):
            rows = slice(row_start, row_start + _ROWS_AT_ONCE)
            reachable = bitmasks.take(bins[0, rows], axis=0)
            for column in bins[1:, rows]:
                reachable &= bitmasks.take(column, axis=0)
            leaves[:, rows] = np.bitwise_count(reachable - 1).T
        for leaf_indices, leaf_values in zip(
            leaves, values[tree_start : tree_start + _TREES_AT_ONCE]
        ):
            total += np.take(leaf_values, leaf_indices)
    return total


def grow_best_first(
    root: int, gain_fn: Callable[[int], float], max_leaves: int
) -> tuple[list[int], list[tuple[int, int]]]:
    """Split the highest-gain leaf (the first on ties) until no gain is positive or ``max_leaves`` is reached.

    Returns the leaf node IDs, and the leaf index and node ID of each split.
    """
    leaves = [root]
    gains = [gain_fn(root)]
    splits = []
    while len(leaves) < max_leaves and max(gains) > 0:
        leaf = gains.index(max(gains))
        splits.append((leaf, leaves[leaf]))
        leaves[leaf] *= 2
        leaves.append(leaves[leaf] + 1)
        if len(leaves) < max_leaves:
            gains[leaf] = gain_fn(leaves[leaf])
            gains.append(gain_fn(leaves[-1]))
    return leaves, splits


def compact_bins(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows as ``(cells, bins)``, where ``cells`` indexes into the distinct ``bins``."""
    if rows.max(initial=0) > rows.size:
        bins, cells = np.unique(rows, return_inverse=True)
    else:
        occupied = np.bincount(rows.ravel()) > 0
        bins = np.flatnonzero(occupied)
        cells = (occupied.cumsum() - 1)[rows]
    return cells.reshape(rows.shape).astype(np.min_scalar_type(len(bins))), bins.astype(
        np.int64
    )


@dataclass
class NodeRows:
    """Row state during tree growth: the row indices (``members``) of each open node and the cached ``histograms``.

    Training rows come first. Held-out rows are routed through splits but have no gradient and are not aggregated.
    """

    cells: np.ndarray
    bins: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    members: dict[int, np.ndarray]
    histograms: dict[int, Histogram]

    def split(self, node: int, split: Split, with_histograms: bool) -> None:
        """Partition the node's rows between its children. The larger child's histogram is derived by subtraction."""
        rows = self.members.pop(node)
        parent_histogram = self.histograms.pop(node, None)
        goes_right = split_mask(self.bins, *split[1:]).take(
            self.cells[split[0]].take(rows)
        )
        self.members |= {2 * node: rows[~goes_right], 2 * node + 1: rows[goes_right]}
        if with_histograms and parent_histogram:
            smaller_child = 2 * node + int(2 * np.count_nonzero(goes_right) < len(rows))
            self.histograms[smaller_child ^ 1] = subtract_histogram(
                parent_histogram, self.histogram(smaller_child)
            )

    def examples(self, node: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cells, gradients and curvatures of the node's training rows."""
        rows = self.members[node]
        rows = rows[: rows.searchsorted(len(self.gradient))]
        return (
            self.cells.take(rows, axis=1),
            self.gradient.take(rows),
            self.curvature.take(rows),
        )

    def histogram(self, node: int) -> Histogram:
        """Return the node's histogram, computing and caching it if needed."""
        if node not in self.histograms:
            cells, gradient, curvature = self.examples(node)
            self.histograms[node] = summed(cells, self.bins, gradient, curvature)
        return self.histograms[node]

    def subtree(
        self, root: int, rule: SplitRule, max_leaves: int
    ) -> dict[int, SplitCandidate | None]:
        """Grow a subtree locally and return each evaluated node's best split. Requires all rows of ``root``."""
        candidates = {}

        def compute_gain(node: int) -> float:
            if node not in self.members:
                self.split(node // 2, candidates[node // 2][1], with_histograms=True)
            candidates[node] = None
            if len(self.members[node]) >= 2 * rule.min_leaf_rows:
                candidates[node] = rule.best(
                    self.histogram(node), rule.totals(self.histogram(node))
                )
            return candidates[node][0] if candidates[node] else 0.0

        grow_best_first(root, compute_gain, max_leaves)
        return candidates
