"""Distributed split finding for boosted trees: each scan applies the latest splits and finds the next ones.

Each block caches its rows' means, gradients and node assignments between scans, so gradients are computed once per
round and each split is applied to a row once. Blocks emit a sparse histogram per requested node, partitioned by bin
range. These are summed by node and range, and each reduce task selects its best split. For a small node, blocks
emit the rows instead, and a single task grows the entire subtree (Panda et al., 2009).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calibrant.models.feature_bins import BinnedFeature, Binning
from calibrant.models.histograms import SplitCandidate, Split, SplitRule, added
from calibrant.models.losses import Loss
from calibrant.models.row_blocks import Block, RowBlocks
from calibrant.models.trees import ROOT, NodeRows, compact_bins

BINS_PER_RANGE = 2**16
# Sums of multiples of this unit are exact, so the fit does not depend on row order.
GRADIENT_UNIT = 2.0**-24


class ScanRequest(NamedTuple):
    """The work to perform for one model during a scan.

    Attributes:
        slot: The model index.
        splits: Pending splits to apply, keyed by node, parents first.
        values: Each leaf's log-mean increment if a tree is complete. When non-empty, starts a new boosting round.
        nodes: The nodes to find the best split for.
        subtrees: The subset of ``nodes`` to grow fully in a single task, mapped to their maximum leaf counts.
    """

    slot: int
    splits: dict[int, Split]
    values: dict[int, float]
    nodes: list[int]
    subtrees: dict[int, int]


class ScanResult(NamedTuple):
    """One task's split candidates for a model, and the three ``totals`` of the node it aggregated.

    One result in each round's first scan includes ``progress``: the training deviance, the held-out deviance, and
    the gradient and curvature summed over all rows.
    """

    slot: int
    choices: dict[int, SplitCandidate | None]
    totals: list[float]
    progress: list[float]


def unpack_batch(
    batch: pa.RecordBatch, features: list[BinnedFeature]
) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Return the observations, exposures, training row count and zero-based bins, with training rows first."""
    batch = batch.sort_by([("_is_train", "descending")])
    observed, exposure, is_train = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns[:3]
    )
    bins = [
        feature.bins(column) if feature.ordered else column
        for feature, column in zip(features, batch.columns[3:])
    ]
    return observed, exposure, int(is_train.sum()), np.array(bins)


def quantize_derivatives(
    loss: Loss, observed: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Return the gradients and curvatures, rounded to multiples of ``GRADIENT_UNIT``."""
    return (
        np.rint(np.divide(loss.derivatives(observed, mean), GRADIENT_UNIT))
        * GRADIENT_UNIT
    )


class TreeScans:
    """Cached rows shared by several boosted models, one per entry in ``rules``."""

    def __init__(
        self,
        examples: DataFrame,
        n_rows: int,
        binning: Binning,
        loss: Loss,
        rules: list[SplitRule],
        baseline: float,
    ):
        """Bin the features and initialize from ``baseline``. Requires ``_observed``, ``_exposure`` and ``_is_train``."""
        features = binning.features
        offsets = binning.offsets

        def to_block(batch: pa.RecordBatch) -> Block:
            observed, exposure, n_train, feature_bins = unpack_batch(batch, features)
            cells, bins = compact_bins(feature_bins + offsets[:-1, None])
            models = dict.fromkeys(range(len(rules)), {"mean": exposure * baseline})
            return {
                "cells": cells,
                "bins": bins,
                "observed": observed,
                "n_train": n_train,
                "models": models,
            }

        self._ranges = rules[0].ranges(BINS_PER_RANGE)
        inputs = binning.inputs(examples, "_observed", "_exposure", "_is_train")
        self._blocks = RowBlocks(
            inputs, n_rows, to_block, _Scanner(loss, rules, self._ranges)
        )

    def serve(self, requests: list[ScanRequest]) -> list[ScanResult]:
        """Run one scan for all active models. Cached state is dropped for models without a request."""
        n_keys = sum(len(request.nodes) for request in requests) * (
            len(self._ranges) - 1
        )
        return [
            ScanResult(*fields)
            for fields in self._blocks.scan([*map(tuple, requests)], n_keys)
        ]

    def close(self) -> None:
        """Release the cached blocks."""
        self._blocks.close()


@dataclass(frozen=True)
class _Scanner:
    """Map and reduce steps of a scan. Requests are plain tuples; each key identifies a node and a bin range."""

    loss: Loss
    rules: list[SplitRule]
    ranges: np.ndarray

    def advance(self, raw_requests: list[tuple], block: Block) -> Block:
        requests = map(ScanRequest._make, raw_requests)
        return block | {
            "models": {
                request.slot: self._advanced(block, request) for request in requests
            }
        }

    def pieces(
        self, raw_requests: list[tuple], block: Block
    ) -> Iterator[tuple[int, dict]]:
        node_requests = _requested_nodes(raw_requests)
        for request_idx, (request, node) in enumerate(node_requests):
            for range_idx, piece in enumerate(self._of_node(block, request, node)):
                yield request_idx + range_idx * len(node_requests), piece

    def merge(self, one: dict, other: dict) -> dict:
        return {
            name: (added if name == "histogram" else operator.add)(
                one[name], other[name]
            )
            for name in one
        }

    def finish(self, raw_requests: list[tuple], key: int, piece: dict) -> tuple:
        node_requests = _requested_nodes(raw_requests)
        request, node = node_requests[key % len(node_requests)]
        rule = self.rules[request.slot]
        if "histogram" in piece:
            candidates = {node: rule.best(piece["histogram"], piece["totals"])}
        else:
            bins, gradient, curvature = (
                np.concatenate(parts, axis=-1) for parts in zip(*piece["rows"])
            )
            rows = NodeRows(
                *compact_bins(bins),
                gradient,
                curvature,
                {node: np.arange(len(gradient))},
                {},
            )
            candidates = rows.subtree(node, rule, request.subtrees[node])
        return (
            request.slot,
            candidates,
            *(
                np.asarray(piece.get(name, [])).tolist()
                for name in ("totals", "progress")
            ),
        )

    def _advanced(self, block: Block, request: ScanRequest) -> dict:
        """Return a model's block state after applying pending splits and computing the requested histograms."""
        model = block["models"][request.slot]
        histogram_nodes = set(request.nodes) - request.subtrees.keys()
        mean, progress = model["mean"], None
        if "rows" in model:
            rows = NodeRows(block["cells"], block["bins"], *model["rows"])
            for node, split in request.splits.items():
                rows.split(
                    node,
                    split,
                    with_histograms=not histogram_nodes.isdisjoint(
                        [2 * node, 2 * node + 1]
                    ),
                )
            mean = (
                _apply_leaf_values(mean, rows.members, request.values)
                if request.values
                else mean
            )
        if request.values:
            observed = block["observed"]
            n_train = block["n_train"]
            deviance = self.loss.deviance(observed, mean)
            derivatives = quantize_derivatives(self.loss, observed, mean)
            progress = np.array(
                [
                    deviance[:n_train].sum(),
                    deviance[n_train:].sum(),
                    *derivatives.sum(axis=1),
                ]
            )
            root_members = {ROOT: np.arange(len(mean), dtype=np.int32)}
            rows = NodeRows(
                block["cells"],
                block["bins"],
                *derivatives[:, :n_train],
                root_members,
                {},
            )
        for node in histogram_nodes:
            rows.histogram(node)
        row_state = rows.gradient, rows.curvature, rows.members, rows.histograms
        return {"mean": mean, "progress": progress, "rows": row_state}

    def _of_node(self, block: Block, request: ScanRequest, node: int) -> list[dict]:
        """Return the block's partial results for a node: its rows, or one histogram slice per bin range."""
        model = block["models"][request.slot]
        rows = NodeRows(block["cells"], block["bins"], *model["rows"])
        if node in request.subtrees:
            cells, *derivatives = rows.examples(node)
            bins = rows.bins.astype(np.min_scalar_type(-self.ranges[-1]))[cells]
            return [{"rows": [(bins, *derivatives)]}] if cells.size else []
        bins, sums = histogram = rows.histogram(node)
        totals = self.rules[request.slot].totals(histogram)
        bounds = pairwise(np.searchsorted(bins, self.ranges))
        pieces = [
            {"totals": totals, "histogram": (bins[start:end], sums[:, start:end])}
            for start, end in bounds
        ]
        if request.values:
            pieces[0]["progress"] = model["progress"]
        return pieces


def _requested_nodes(raw_requests: list[tuple]) -> list[tuple[ScanRequest, int]]:
    return [
        (request, node)
        for request in map(ScanRequest._make, raw_requests)
        for node in request.nodes
    ]


def _apply_leaf_values(
    mean: np.ndarray, members: dict[int, np.ndarray], values: dict[int, float]
) -> np.ndarray:
    mean = mean.copy()
    for node, rows in members.items():
        # An applied split may since have been displaced by higher-gain splits, so walk up to the actual leaf.
        while node not in values:
            node //= 2
        mean[rows] *= math.exp(values[node])
    return mean
