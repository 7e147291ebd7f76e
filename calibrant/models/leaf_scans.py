"""Shuffle-free boosting scans for data with many rows and few bins. Row blocks are updated only once per round.

A scan divides the rows into groups, called parts, and builds a histogram for each. The histograms are small
regardless of the row count, so the driver merges them and selects the splits. Launching a scan costs more than
aggregating extra parts, so the rows are also divided speculatively by the splits that are likely to come next. A tree
can then grow without another scan as long as no split divides a part, whatever order the splits are selected in. Each
round starts with the previous tree's leaves as its parts.

Speculation only affects which histograms are built. The sums are exact, so the trees match those produced by
:mod:`~calibrant.models.tree_scans`.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calibrant.models import tree_scans
from calibrant.models.feature_bins import Binning
from calibrant.models.histograms import SplitCandidate, Histogram, Split, SplitRule
from calibrant.models.losses import Loss
from calibrant.models.row_blocks import BLOCK_ROWS, Block, RowBlocks
from calibrant.models.tree_scans import (
    GRADIENT_UNIT,
    ScanResult,
    ScanRequest,
    quantize_derivatives,
    unpack_batch,
)
from calibrant.models.trees import ROOT, NodeRows, split_mask

MAX_SUM_BYTES = 8 * 2**20
# Speculative splits may grow the histograms that a task returns up to this total size across all models.
SCAN_BYTES = 2**20
# Splits of small nodes are hard to predict, so a scan may collect their rows instead, up to this many per model.
FETCHED_ROWS = 50_000

_MIN_SPECULATIVE_SPLITS = 8
_BYTES_PER_BIN = 24


def histograms_fit_in_memory(binning: Binning, n_leaves: int) -> bool:
    """Return whether histograms for ``n_leaves`` leaves, counted across all models, are small enough for leaf scans."""
    n_bins = binning.offsets[-1]
    return (
        n_bins <= tree_scans.BINS_PER_RANGE
        and n_bins * n_leaves * _BYTES_PER_BIN <= MAX_SUM_BYTES
    )


class LeafScans:
    """Runs scans over the cached rows shared by a set of boosted models, with one model per entry in ``rules``."""

    def __init__(
        self,
        examples: DataFrame,
        n_rows: int,
        binning: Binning,
        loss: Loss,
        rules: list[SplitRule],
        baseline: float,
    ):
        """Bin rows that have ``_observed``, ``_exposure`` and ``_is_train``, and start predictions at ``baseline``."""
        features = binning.features
        offsets = binning.offsets

        def to_block(batch: pa.RecordBatch) -> Block:
            observed, exposure, n_train, bins = unpack_batch(batch, features)
            cells = [
                column.astype(np.min_scalar_type(size - 1))
                for column, size in zip(bins, np.diff(offsets))
            ]
            means = dict.fromkeys(range(len(rules)), exposure * baseline)
            return {
                "cells": cells,
                "observed": observed,
                "n_train": n_train,
                "means": means,
            }

        self._trees = [_TreeState(rule) for rule in rules]
        self._offsets = offsets.tolist()
        input_df = binning.inputs(examples, "_observed", "_exposure", "_is_train")
        # These scans are so short that task overhead would dominate on smaller partitions.
        min_partition_rows = math.ceil(BLOCK_ROWS / (1 + len(rules)))
        self._blocks = RowBlocks(
            input_df,
            n_rows,
            to_block,
            _Scanner(loss, self._offsets),
            min_partition_rows,
        )

    def serve(self, requests: list[ScanRequest]) -> list[ScanResult]:
        """Process a subset of the requests using at most one scan. All models start their next round together."""
        growing = [
            self._trees[request.slot].pressing(request)
            for request in requests
            if not request.values
        ]
        if results := self._from_known_sums(growing):
            return results
        trees = [self._trees[request.slot] for request in growing or requests]
        if growing:
            max_parts = SCAN_BYTES // (len(trees) * self._offsets[-1] * _BYTES_PER_BIN)
            plans = [
                tree.plan(request, max_parts) for tree, request in zip(trees, growing)
            ]
            for tree, plan, (sums, _, rows) in zip(
                trees, plans, self._scan(growing, plans)
            ):
                tree.learn(plan, sums, rows)
            return self._from_known_sums(growing)
        plans = [tree.finish(request) for tree, request in zip(trees, requests)]
        for tree, request, (sums, metrics, _) in zip(
            trees, requests, self._scan(requests, plans)
        ):
            totals = tree.begin_next(sums)
            results.append(
                ScanResult(request.slot, tree.choose([ROOT]), totals, metrics.tolist())
            )
        return results

    def close(self) -> None:
        """Release the cached row blocks."""
        self._blocks.close()

    def _from_known_sums(self, requests: list[ScanRequest]) -> list[ScanResult]:
        candidates_by_slot = {
            request.slot: self._trees[request.slot].choose(request.nodes)
            for request in requests
        }
        return [
            ScanResult(slot, candidates, [], [])
            for slot, candidates in candidates_by_slot.items()
            if candidates
        ]

    def _scan(self, requests: list[ScanRequest], plans: list[_ScanPlan]) -> list[tuple]:
        task_requests = [
            tuple(plan.order(request, self._offsets))
            for request, plan in zip(requests, plans)
        ]
        n_bytes = (
            sum(len(plan.summed) for plan in plans) * self._offsets[-1] * _BYTES_PER_BIN
        )
        results = dict(
            self._blocks.scan(
                task_requests, len(task_requests), bool(requests[0].values), n_bytes
            )
        )
        return [results[index] for index in range(len(task_requests))]


class _ScanRequest(NamedTuple):
    """The executor-side scan request for one model.

    Attributes:
        slot: The model index.
        splits: As in :class:`~calibrant.models.trees.Tree`, but with bin indices starting at 0 for each feature.
        leaves: The leaves to build histograms for.
        factors: If the tree is complete, the multiplier that each of those leaves applies to the predicted mean.
        fetched: The leaves whose rows are collected to the driver.
    """

    slot: int
    splits: list[tuple[int, ...]]
    leaves: list[int]
    factors: list[float]
    fetched: list[int]


class _ScanPlan(NamedTuple):
    """A plan for dividing one model's rows into parts, which are the leaves defined by ``splits``.

    Attributes:
        splits: The selected splits and the speculative splits below them, keyed by node.
        summed: The parts to build histograms for.
        rests: For each parent of a requested node, the part whose histogram is derived by subtraction instead.
        fetched: The nodes whose rows are collected to the driver.
    """

    splits: dict[int, Split]
    summed: list[int]
    rests: dict[int, int]
    fetched: list[int]

    def order(self, request: ScanRequest, offsets: list[int]) -> _ScanRequest:
        """Convert the plan to an executor-side request."""
        leaves, splits = {ROOT: 0}, []
        for node, (feature, *bins) in sorted(self.splits.items()):
            splits.append(
                (
                    leaves[node],
                    feature,
                    *(max(global_bin - offsets[feature], -1) for global_bin in bins),
                )
            )
            leaves |= {2 * node: leaves[node], 2 * node + 1: len(splits)}
        factors = (
            [math.exp(request.values[part]) for part in self.summed]
            if request.values
            else []
        )
        summed, fetched = (
            [leaves[node] for node in nodes] for nodes in (self.summed, self.fetched)
        )
        return _ScanRequest(request.slot, splits, summed, factors, fetched)


class _Region(NamedTuple):
    """The rows of ``parts`` that fall in the ``allowed`` bins of every feature, with an estimated row count."""

    parts: np.ndarray
    allowed: np.ndarray
    n_rows: float


@dataclass
class _TreeState:
    """Driver-side state of the tree that one model is growing.

    Attributes:
        rule: The rule used to select splits.
        choices: The best split candidate of each evaluated node.
        parts: For the deepest known nodes, the cached histograms of their parts, with shape (parts, 3, bins).
        rows: For collected nodes and their descendants, the rows, which replace the entries in ``parts``.
        n_spare: The remaining budget of rows to collect for this tree. At least half of all rows stay on the executors.
        shape: The (node, split feature) pairs of the previous tree's internal nodes.
        is_steady: Whether the last two trees had mostly the same structure, which makes deep speculation reliable.
        least_gain: The gain below which a split is unlikely to be included, estimated from the previous tree.
    """

    rule: SplitRule
    choices: dict[int, SplitCandidate | None] = field(default_factory=dict)
    parts: dict[int, np.ndarray] = field(default_factory=dict)
    rows: dict[int, NodeRows] = field(default_factory=dict)
    n_spare: float = 0
    shape: set[tuple[int, int]] = field(default_factory=set)
    is_steady: bool = False
    least_gain: float = 0.0

    def pressing(self, request: ScanRequest) -> ScanRequest:
        """Return the request without the children of low-gain splits, deferring them until no other nodes remain."""
        nodes = [
            node
            for node in request.nodes
            if self.choices[node // 2][0] >= self.least_gain
        ] or request.nodes
        return request._replace(
            nodes=nodes,
            subtrees={n: limit for n, limit in request.subtrees.items() if n in nodes},
        )

    def choose(self, nodes: Iterable[int]) -> dict[int, SplitCandidate | None]:
        """Find and record the best split of each node that can be evaluated without a scan."""
        candidates = {}
        for node in nodes:
            self._divide(node // 2)
            if node in self.rows or node in self.parts:
                histogram = (
                    self.rows[node].histogram(node)
                    if node in self.rows
                    else _to_sparse_histogram(self.parts[node].sum(0))
                )
                candidates[node] = self.rule.best(
                    histogram, self.rule.totals(histogram)
                )
        self.choices |= candidates
        return candidates

    def plan(self, request: ScanRequest, max_parts: int) -> _ScanPlan:
        """Plan a scan for the requested nodes and, speculatively, as many descendants as ``max_parts`` allows."""
        splits = {node: self.choices[node][1] for node in _ancestors(request.nodes)}
        parents = sorted({node // 2 for node in request.nodes})
        regions = {}
        for node in parents:
            parts, (_, split, left, right) = self.parts[node], self.choices[node]
            regions[node] = _Region(parts, parts[:, 2].any(axis=0), left[2] + right[2])
            self._cut(regions, node, split, right[2] / regions[node].n_rows)
        by_size = sorted((regions[node].n_rows, node) for node in request.subtrees)
        totals = accumulate(n_rows for n_rows, _ in by_size)
        fetched = [
            node
            for (_, node), total in zip(by_size, totals)
            if total <= min(FETCHED_ROWS, self.n_spare)
        ]
        self.n_spare -= sum(regions[node].n_rows for node in fetched)
        splits |= self._look_ahead(
            regions, [node for node in request.nodes if node not in fetched], max_parts
        )
        derived = {
            _find_ancestor_or_self(parents, part): part
            for part in sorted(regions, key=lambda part: regions[part].n_rows)
        }
        return _ScanPlan(
            splits,
            [part for part in regions if part not in derived.values()],
            derived,
            fetched,
        )

    def learn(self, plan: _ScanPlan, sums: np.ndarray, rows: list[list[tuple]]) -> None:
        """Cache the histograms returned by the scan for ``plan``, and the rows collected from each block."""
        for node in plan.rests:
            node_sums = sums[
                [
                    _find_ancestor_or_self(plan.rests, part) == node
                    for part in plan.summed
                ]
            ]
            self.parts[node] = np.concatenate(
                [node_sums, [self.parts[node].sum(0) - node_sums.sum(0)]]
            )
            self._divide(node)
        for node, chunks in zip(plan.fetched, zip(*rows)):
            cells, derivatives = (
                np.concatenate(arrays, axis=1) for arrays in zip(*chunks)
            )
            bins = np.arange(self.rule.offsets[-1])
            row_indices = {node: np.arange(cells.shape[1])}
            histograms = {node: _to_sparse_histogram(self.parts.pop(node).sum(0))}
            self.rows[node] = NodeRows(
                cells + self.rule.offsets[:-1, None],
                bins,
                *derivatives,
                row_indices,
                histograms,
            )

    def finish(self, request: ScanRequest) -> _ScanPlan:
        """Record the completed tree's structure, and plan a scan that uses its leaves as the next tree's parts."""
        splits = {node: self.choices[node][1] for node in _ancestors(request.values)}
        shape = {(node, split[0]) for node, split in splits.items()}
        self.shape, self.is_steady = shape, 2 * len(shape & self.shape) > len(shape)
        self.least_gain = (
            min((self.choices[node][0] for node in splits), default=0.0) * 0.75
        )
        return _ScanPlan(splits, list(request.values), {}, [])

    def begin_next(self, sums: np.ndarray) -> list[float]:
        """Start a tree from histograms covering all rows. Return the root's gradient, Hessian and row count totals."""
        totals = sums[:, :, : self.rule.offsets[1]].sum(axis=(0, 2)).tolist()
        self.choices, self.parts, self.rows, self.n_spare = (
            {},
            {ROOT: sums},
            {},
            totals[2] / 2,
        )
        return totals

    def _divide(self, node: int) -> None:
        """Move the node's cached rows or histograms to its children, unless its split divides a part."""
        if node in self.rows:
            rows = self.rows.pop(node)
            rows.split(node, self.choices[node][1], with_histograms=True)
            self.rows |= {2 * node: rows, 2 * node + 1: rows}
        elif node in self.parts:
            parts, (feature_bins, goes_right) = self.parts[node], self._bins_of(
                self.choices[node][1]
            )
            in_left, in_right = (
                parts[:, 2, feature_bins][:, mask].any(axis=1)
                for mask in (~goes_right, goes_right)
            )
            if not (in_left & in_right).any():
                del self.parts[node]
                self.parts |= {2 * node: parts[in_left], 2 * node + 1: parts[in_right]}

    def _look_ahead(
        self, regions: dict[int, _Region], nodes: list[int], max_parts: int
    ) -> dict[int, Split]:
        """Speculatively split the regions of ``nodes``, highest estimated gain first, and return the splits by node."""
        splits = {}
        speculative = []
        heap = []
        frontier = nodes
        while len(regions) < max_parts and (
            self.is_steady or len(speculative) < _MIN_SPECULATIVE_SPLITS
        ):
            for node in frontier:
                if candidate := self._guess(regions[node]):
                    heapq.heappush(
                        heap,
                        (
                            -candidate[0],
                            node,
                            candidate[1],
                            candidate[3][2] / regions[node].n_rows,
                        ),
                    )
            if not heap:
                break
            _, node, splits[node], right_fraction = heapq.heappop(heap)
            speculative.append(
                (_find_ancestor_or_self(nodes, node), splits[node], right_fraction)
            )
            self._cut(regions, node, splits[node], right_fraction)
            frontier = (
                [2 * node, 2 * node + 1]
                if self.is_steady
                else [2 * node + (right_fraction > 0.5)]
            )
        # A speculative split applied to all rows of its requested node stays usable if the split order changes.
        for ancestor, split, right_fraction in speculative:
            feature_bins, goes_right = self._bins_of(split)
            subtree = [
                part for part in regions if _find_ancestor_or_self([ancestor], part)
            ]
            allowed = np.array(
                [regions[part].allowed[feature_bins] for part in subtree]
            )
            to_split = list(
                compress(
                    subtree,
                    (allowed & goes_right).any(axis=1)
                    & (allowed & ~goes_right).any(axis=1),
                )
            )
            if len(regions) + len(to_split) <= max_parts:
                for part in to_split:
                    splits[part] = split
                    self._cut(regions, part, split, right_fraction)
        return splits

    def _guess(self, region: _Region) -> SplitCandidate | None:
        """Estimate the region's best split, assuming that features are independent within each part."""
        starts = self.rule.offsets[:-1]
        sizes = np.diff(self.rule.offsets)
        allowed_counts = np.add.reduceat(
            region.parts[:, 2] * region.allowed, starts, axis=1
        )
        overlaps_region = allowed_counts.all(axis=1)
        parts = region.parts[overlaps_region]
        selectivity = allowed_counts[overlaps_region] / parts[:, 2, : sizes[0]].sum(
            axis=1, keepdims=True
        )
        weights = (selectivity.prod(axis=1, keepdims=True) / selectivity).repeat(
            sizes, axis=1
        )
        sums = np.einsum("pb,pmb->mb", weights, parts) * region.allowed
        # Each feature gives a different estimate of the total gradient, so centre each one to avoid spurious gain.
        gradient, hessian = np.add.reduceat(sums[:2], starts, axis=1)
        sums[0] -= sums[1] * (gradient / np.maximum(hessian, GRADIENT_UNIT)).repeat(
            sizes
        )
        histogram = _to_sparse_histogram(sums)
        candidate = self.rule.best(histogram, self.rule.totals(histogram))
        return candidate if candidate and candidate[0] > self.least_gain else None

    def _cut(
        self,
        regions: dict[int, _Region],
        node: int,
        split: Split,
        right_fraction: float,
    ) -> None:
        (parts, allowed, n_rows), (feature_bins, goes_right) = regions.pop(
            node
        ), self._bins_of(split)
        clipped = min(max(right_fraction, 1e-9), 1 - 1e-9)
        for child, mask, fraction in (
            (2 * node, ~goes_right, 1 - clipped),
            (2 * node + 1, goes_right, clipped),
        ):
            regions[child] = _Region(parts, allowed.copy(), n_rows * fraction)
            regions[child].allowed[feature_bins] &= mask

    def _bins_of(self, split: Split) -> tuple[slice, np.ndarray]:
        """Return the slice of bins for the split's feature, and a mask of those sent to the right child."""
        start, end = self.rule.offsets[split[0] : split[0] + 2].tolist()
        return slice(start, end), split_mask(np.arange(start, end), *split[1:])


@dataclass(frozen=True)
class _Scanner:
    """Per-block scan logic. Requests are plain tuples, keyed by index. Histograms have shape (leaves, 3, bins)."""

    loss: Loss
    offsets: list[int]

    def advance(self, requests: list[tuple], block: Block) -> Block:
        means = {}
        for request in map(_ScanRequest._make, requests):
            factors = np.take(request.factors, np.argsort(request.leaves))
            means[request.slot] = block["means"][request.slot] * factors.take(
                _assign_leaves(block["cells"], request.splits)
            )
        return block | {"means": means}

    def pieces(
        self, requests: list[tuple], block: Block
    ) -> Iterator[tuple[int, tuple]]:
        return enumerate(
            self._piece(request, block) for request in map(_ScanRequest._make, requests)
        )

    def merge(self, one: tuple, other: tuple) -> tuple:
        return tuple(a + b for a, b in zip(one, other))

    def finish(self, requests: list[tuple], key: int, piece: tuple) -> tuple:
        return key, piece

    def _piece(
        self, order: _ScanRequest, block: Block
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Return a block's requested histograms, its metrics if a round is starting, and the rows to collect."""
        observed = block["observed"]
        mean = block["means"][order.slot]
        n_train = block["n_train"]
        cells = [column[:n_train] for column in block["cells"]]
        leaves = _assign_leaves(cells, order.splits)
        output_indices = np.zeros(len(order.splits) + 1, np.intp)
        output_indices[order.leaves] = range(len(order.leaves))
        fetched = []
        for leaf in order.fetched:
            rows = np.flatnonzero(leaves == leaf)
            leaf_derivatives = quantize_derivatives(
                self.loss, observed.take(rows), mean.take(rows)
            )
            fetched.append(
                (np.array([column.take(rows) for column in cells]), leaf_derivatives)
            )
        if order.factors:
            deviance = self.loss.deviance(observed, mean)
            derivatives = quantize_derivatives(self.loss, observed, mean)
            metrics = np.array(
                [
                    deviance[:n_train].sum(),
                    deviance[n_train:].sum(),
                    *derivatives.sum(axis=1),
                ]
            )
            derivatives = derivatives[:, :n_train]
        else:
            is_requested = np.zeros(len(output_indices), bool)
            is_requested[order.leaves] = True
            rows = np.flatnonzero(is_requested.take(leaves))
            cells, leaves = [column.take(rows) for column in cells], leaves.take(rows)
            metrics = np.zeros(0)
            derivatives = quantize_derivatives(
                self.loss, observed.take(rows), mean.take(rows)
            )
        output_indices = output_indices.take(leaves)
        n_leaves = len(order.leaves)
        sums = np.empty((n_leaves, 3, self.offsets[-1]))
        for column, (start, end) in zip(cells, pairwise(self.offsets)):
            flat = output_indices * (end - start) + column
            for stat, weights in enumerate([*derivatives, None]):
                sums[:, stat, start:end] = np.bincount(
                    flat, weights, n_leaves * (end - start)
                ).reshape(n_leaves, -1)
        return sums, metrics, [fetched]


def _to_sparse_histogram(sums: np.ndarray) -> Histogram:
    bins = np.flatnonzero(sums[2])
    return bins, sums.take(bins, axis=1)


def _find_ancestor_or_self(nodes: Container[int], node: int) -> int:
    """Return ``node`` if it is in ``nodes``, otherwise its nearest ancestor in ``nodes``, or 0 if there is none."""
    while node and node not in nodes:
        node //= 2
    return node


def _ancestors(nodes: Iterable[int]) -> list[int]:
    """Return all ancestors of ``nodes``, with parents before their children."""
    return sorted(
        {node >> height for node in nodes for height in range(1, node.bit_length())}
    )


def _assign_leaves(
    cells: list[np.ndarray], splits: list[tuple[int, ...]]
) -> np.ndarray:
    """Return the leaf index of each row, given one array of bin indices per feature in ``cells``."""
    leaves = np.zeros(len(cells[0]), np.min_scalar_type(len(splits)))
    masks = {
        split: split_mask(cells[split[0]], *split[1:])
        for split in {split[1:] for split in splits}
    }
    for new_leaf, split in enumerate(splits, 1):
        leaves += ((leaves == split[0]) & masks[split[1:]]).view(
            np.uint8
        ) * leaves.dtype.type(new_leaf - split[0])
    return leaves
