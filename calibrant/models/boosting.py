"""Gradient-boosted trees with Poisson, gamma and quantile loss, which Spark ML's boosting does not support.

Rows are binned once and then stay in their partitions. Each round grows a new tree, best-first, in at most one
:mod:`scan <calibrant.models.tree_scans>` per level. Executors choose the splits and the driver only orders them,
so driver memory scales with tree size rather than the number of rows or levels. Models with different settings
share the same scans. Large datasets with few bins use the cheaper scans in
:mod:`~calibrant.models.leaf_scans`, for which the driver also holds one round's histograms.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from calibrant.functions.numeric import is_finite, is_finite_positive
from calibrant.functions.randomness import Key, uniform
from calibrant.models.encoding import FeatureSpec
from calibrant.models.feature_bins import (
    BinnedFeature,
    Binning,
    bin_matrix,
    bin_offsets,
    fit_bins,
)
from calibrant.models.histograms import SplitCandidate, SplitRule
from calibrant.models.leaf_scans import LeafScans, histograms_fit_in_memory
from calibrant.models.losses import Loss
from calibrant.models.tree_scans import (
    GRADIENT_UNIT,
    ScanResult,
    ScanRequest,
    TreeScans,
)
from calibrant.models.trees import (
    ROOT,
    Tree,
    grow_best_first,
    build_leaf_bitmasks,
    predict,
)
from calibrant.sources.outputs import read_json, write_json

# A non-root node with at most this many rows has its subtree built in one task, avoiding further table scans.
SUBTREE_ROWS = 50_000

_SMALLEST_RATE = 1e-9


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        max_rounds: Maximum number of boosting rounds. Each round adds one tree.
        learning_rate: Shrinkage factor applied to each leaf's Newton step.
        l2_penalty: L2 regularization strength. Shrinks the values of leaves with little supporting data.
        max_leaves: Maximum number of leaves per tree. Depth is not limited.
        min_leaf_rows: Minimum number of training rows per leaf.
        patience: With held-out rows, stop early after this many rounds without improvement in their deviance.
        held_out_share: Fraction of training keys to hold out when no held-out set is given. If 0, all rows are
            used for training and early stopping is disabled.
    """

    max_rounds: int = 100
    learning_rate: float = 0.1
    l2_penalty: float = 0.0
    max_leaves: int = 31
    min_leaf_rows: int = 20
    patience: int = 10
    held_out_share: float = 0.1

    def __post_init__(self) -> None:
        if not (
            0 < self.learning_rate <= 1
            and 0 <= self.held_out_share < 1
            and min(self.max_leaves, self.min_leaf_rows, self.patience) >= 1
            and min(self.max_rounds, self.l2_penalty) >= 0
        ):
            raise ValueError(f"Boosting settings out of range: {self}.")


@dataclass(frozen=True)
class RoundMetrics:
    """The mean deviances after a boosting round; round 0 is the constant model."""

    round_no: int
    train_deviance: float
    held_out_deviance: float | None


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble with the feature bins needed to score raw rows. ``history`` holds per-round metrics."""

    features: list[BinnedFeature]
    baseline: float
    trees: list[Tree]
    history: list[RoundMetrics]

    def transform(self, rows: DataFrame, output: str = "y_pred") -> DataFrame:
        """Add the predicted mean per unit of exposure, which is positive for any input."""
        features = self.features
        baseline = self.baseline
        leaf_values = [tree.values for tree in self.trees]
        bitmasks = [
            build_leaf_bitmasks(tree, bin_offsets(features)) for tree in self.trees
        ]

        def predict_mean(*columns: pa.Array) -> pa.Array:
            return pa.array(
                baseline
                * np.exp(predict(bitmasks, leaf_values, bin_matrix(features, columns)))
            )

        return rows.withColumn(
            output,
            arrow_udf(predict_mean, "double")(
                *[feature.value() for feature in features]
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a model written by :meth:`save`."""
        payload = read_json(spark, path)
        features = [BinnedFeature(**feature) for feature in payload["features"]]
        trees = [Tree(*tree) for tree in payload["trees"]]
        return cls(
            features,
            payload["baseline"],
            trees,
            [RoundMetrics(**metrics) for metrics in payload["history"]],
        )


def fit_boosted_models(
    train: DataFrame,
    spec: FeatureSpec,
    loss: Loss,
    observed: str,
    exposure: str | None = None,
    candidates: Sequence[BoostingSettings] = (BoostingSettings(),),
    held_out: DataFrame | None = None,
    validation_key: Key | None = None,
    baseline: float | None = None,
) -> list[BoostedModel]:
    """Fit one model per candidate, modelling the mean of ``observed`` as ``exposure`` times the prediction.

    Boosting starts from ``baseline``, by default the mean per unit of exposure. Rows outside the loss's domain or
    without a finite positive exposure are dropped. The inputs are scanned several times, so they should be
    materialized. All rounds are run unless early stopping is enabled in one of two ways:

    * ``held_out`` rows are used only for validation, and each model is truncated to its best round on them;
    * otherwise, with ``validation_key``, a candidate's ``held_out_share`` of that column's values in ``train`` is
      held out. The model keeps all completed rounds, and its baseline is then refitted on all of ``train``.
    """

    def fit_group(
        group: Sequence[BoostingSettings], fraction: float | None
    ) -> list[BoostedModel]:
        is_train = (
            lit(True)
            if fraction is None
            else uniform(validation_key, 0, "early stopping") >= fraction
        )
        examples = _prepare_examples(train, spec, loss, observed, exposure, is_train)
        if held_out is not None:
            examples = examples.unionByName(
                _prepare_examples(held_out, spec, loss, observed, exposure, lit(False))
            )
        n_train, n_held_out, mean_rate = examples.selectExpr(
            "count_if(_is_train)",
            "count_if(NOT _is_train)",
            "sum(_observed) FILTER (WHERE _is_train) / sum(_exposure) FILTER (WHERE _is_train)",
        ).first()
        if fraction and n_held_out and not mean_rate:
            return fit_group(group, None)
        # Round for reproducibility: the last digits of a floating-point sum depend on row order.
        base_rate = baseline or max(float(f"{mean_rate or 0:.11g}"), _SMALLEST_RATE)
        binning = fit_bins(
            examples.filter("_is_train"),
            spec,
            min(settings.min_leaf_rows for settings in group),
        )
        runs = [
            _BoostingRun(slot, settings, loss, binning, n_train, n_held_out)
            for slot, settings in enumerate(group)
        ]
        if n_train:
            rules = [run.rule for run in runs]
            n_leaves = sum(settings.max_leaves for settings in group)
            scan_cls = (
                LeafScans
                if n_train > SUBTREE_ROWS
                and histograms_fit_in_memory(binning, n_leaves)
                else TreeScans
            )
            with closing(
                scan_cls(
                    examples, n_train + n_held_out, binning, loss, rules, base_rate
                )
            ) as scans:
                _boost(scans, runs)
        return [
            run.model(base_rate, binning, is_rebalanced=fraction is not None)
            for run in runs
        ]

    if held_out is not None or validation_key is None:
        return fit_group(candidates, None)
    models = {}
    for fraction in sorted({settings.held_out_share for settings in candidates}):
        group = [
            settings for settings in candidates if settings.held_out_share == fraction
        ]
        models.update(zip(group, fit_group(group, fraction)))
    return [models[settings] for settings in candidates]


def _prepare_examples(
    rows: DataFrame,
    spec: FeatureSpec,
    loss: Loss,
    observed: str,
    exposure: str | None,
    is_train: Column,
) -> DataFrame:
    weight = lit(1.0) if exposure is None else col(exposure).cast("double")
    rows = rows.select(*spec.names, col(observed).cast("double"), weight, is_train)
    rows = rows.toDF(*spec.names, "_observed", "_exposure", "_is_train")
    in_range = expr("_observed >= 0" if loss.allows_zero else "_observed > 0")
    return rows.filter(
        is_finite("_observed") & in_range & is_finite_positive("_exposure")
    )


def _boost(scans: TreeScans | LeafScans, runs: list[_BoostingRun]) -> None:
    pending_requests: dict[int, ScanRequest] = {}
    while active_runs := [run for run in runs if not run.finished]:
        pending_requests = {
            run.slot: pending_requests.get(run.slot) or run.request()
            for run in active_runs
        }
        for result in scans.serve(list(pending_requests.values())):
            runs[result.slot].take(result)
            pending_requests.pop(result.slot, None)


class _BoostingRun:
    """Builds one model's trees from the splits found by each scan, and handles early stopping.

    ``balance`` is the scale factor on the predicted means that best fits the training and held-out rows combined.
    """

    def __init__(
        self,
        slot: int,
        settings: BoostingSettings,
        loss: Loss,
        binning: Binning,
        n_train: int,
        n_held_out: int,
    ):
        self.slot = slot
        self.settings = settings
        self.loss = loss
        self.n_train = n_train
        self.n_held_out = n_held_out
        is_ordered = np.array([feature.ordered for feature in binning.features])
        self.rule = SplitRule(
            binning.offsets, is_ordered, settings.min_leaf_rows, settings.l2_penalty
        )
        self.trees: list[Tree] = []
        self.history: list[RoundMetrics] = []
        self.balance = 1.0
        self.finished = False
        # Current tree state: each node's best split, and the nodes whose splits are already applied to the blocks.
        self._choices: dict[int, SplitCandidate | None] = {}
        self._root_sums: list[float] = []
        self._applied: set[int] = set()

    def request(self) -> ScanRequest:
        """Build the next scan request: keep growing the current tree or, if it is complete, start the next one."""
        if not self._choices:
            return ScanRequest(self.slot, {}, {ROOT: 0.0}, [ROOT], {})
        pending_nodes = []

        def get_gain(node: int) -> float:
            if (
                node not in self._choices
                and self._sums(node)[2] >= 2 * self.settings.min_leaf_rows
            ):
                pending_nodes.append(node)
            return self._choices[node][0] if self._choices.get(node) else 0.0

        leaves, splits = grow_best_first(ROOT, get_gain, self.settings.max_leaves)
        new_splits = {
            node: self._choices[node][1]
            for _, node in splits
            if node not in self._applied
        }
        if pending_nodes:
            self._applied.update(new_splits)
            small_nodes = [
                node for node in pending_nodes if self._sums(node)[2] <= SUBTREE_ROWS
            ]
            leaf_budgets = {
                node: self.settings.max_leaves + 1 - node.bit_length()
                for node in small_nodes
            }
            return ScanRequest(self.slot, new_splits, {}, pending_nodes, leaf_budgets)
        leaf_values = self._leaf_values(
            *np.array([self._sums(leaf)[:2] for leaf in leaves]).T
        ).tolist()
        self.trees.append(
            Tree(
                [(leaf, *self._choices[node][1]) for leaf, node in splits], leaf_values
            )
        )
        self._choices, self._applied = {}, set()
        return ScanRequest(
            self.slot, new_splits, dict(zip(leaves, leaf_values)), [ROOT], {}
        )

    def take(self, result: ScanResult) -> None:
        """Merge a scan result, keeping each node's highest-gain split across bin ranges (the first on ties)."""
        for node, candidate in result.choices.items():
            candidates = filter(None, [candidate, self._choices.get(node)])
            self._choices[node] = min(
                candidates, key=lambda split: (-split[0], split[1]), default=None
            )
        if result.progress:
            self._root_sums = result.totals
            self._record(*result.progress)

    def model(
        self, baseline: float, binning: Binning, is_rebalanced: bool
    ) -> BoostedModel:
        features, trees = binning.for_scoring(
            self.trees if is_rebalanced else self.trees[: self._best_round()]
        )
        final_baseline = (
            max(baseline * self.balance, _SMALLEST_RATE) if is_rebalanced else baseline
        )
        return BoostedModel(features, final_baseline, trees, self.history)

    def _sums(self, node: int) -> list[float]:
        return (
            self._root_sums if node == ROOT else self._choices[node // 2][2 + node % 2]
        )

    def _best_round(self) -> int:
        if not self.n_held_out or not self.history:
            return len(self.trees)
        return min(self.history, key=lambda metrics: metrics.held_out_deviance).round_no

    def _record(
        self,
        train_deviance: float,
        held_out_deviance: float,
        gradient: float,
        hessian: float,
    ) -> None:
        n_rounds = len(self.trees)
        growth = self.loss.growth
        mean_held_out_deviance = (
            held_out_deviance / self.n_held_out if self.n_held_out else None
        )
        self.history.append(
            RoundMetrics(
                n_rounds, train_deviance / self.n_train, mean_held_out_deviance
            )
        )
        self.balance = (1 - growth * gradient / hessian) ** growth if hessian else 1.0
        self.finished = n_rounds >= min(
            self.settings.max_rounds, self._best_round() + self.settings.patience
        )

    def _leaf_values(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        growth = self.loss.growth
        learning_rate = self.settings.learning_rate
        newton_step = -gradient / np.maximum(
            hessian + self.settings.l2_penalty, GRADIENT_UNIT
        )
        if not growth:
            return learning_rate * newton_step
        # The Newton step overshoots for extreme leaves, so clip it at the leaf's exact optimum.
        return growth * np.minimum(
            learning_rate * growth * newton_step,
            np.log1p(np.maximum(growth * newton_step, 0)),
        )
