"""A multiplicative tariff: Poisson regression with a ridge-penalised coefficient for every level of every factor.

There may be far too many levels to solve for on one machine. However, two levels of the same factor never share a
row, so a Newton step can eliminate each one independently, using sums that Spark aggregates by level. The remaining
system (the Schur complement) is small: it covers the intercept and the highest-volume levels of the other factors,
called the *joint* coefficients. All other coefficients, called *outer*, stay in distributed tables. If several
factors have outer levels, they are updated in round-robin order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    desc,
    exp,
    explode,
    expr,
    get,
    lit,
    struct,
    zip_with,
)

from calibrant.functions.arrays import constant_array, indicator_vector
from calibrant.functions.numeric import is_finite, is_finite_positive
from calibrant.models.encoding import OneHotEncoding, level_pairs, with_level_values
from calibrant.operators.joins import Lookup, null_safe_join
from calibrant.session import materialize, create_small_dataframe
from calibrant.sources.outputs import read_json, write_json

MAX_JOINT_LEVELS = 1000
MAX_STEPS = 200
TOLERANCE = 1e-5

_MAX_STEP_SIZE = 4.0
_OUTER_ROW_BYTES = 24


@dataclass(frozen=True)
class Tariff:
    """A fitted tariff whose log rate is the ``intercept`` plus one coefficient per factor.

    Attributes:
        factors: The categorical columns. Strings are compared exactly, and null is its own level.
        coefficients: A lookup table with the ``position``, ``column``, ``level`` and ``coefficient`` of each level.
        n_levels: The number of rows in that table.
        n_steps: The number of Newton steps taken.
        converged: Whether the last step for every factor changed no coefficient by more than ``TOLERANCE``.
    """

    factors: Sequence[str]
    coefficients: Lookup
    intercept: float
    n_levels: int
    n_steps: int
    converged: bool

    def transform(self, rows: DataFrame, output: str = "pred_rate") -> DataFrame:
        """Add the predicted rate, each factor's multiplier ``<column>_factor``, and the sparse ``indicators`` vector.

        Unseen levels get a multiplier of 1 and no indicator.
        """
        entry_cols = {name: f"_entry{index}" for index, name in enumerate(self.factors)}
        rows = with_level_values(
            rows, self.coefficients, struct("position", "coefficient"), entry_cols
        )
        log_multipliers = {
            name: expr(f"coalesce({entry}.coefficient, 0)")
            for name, entry in entry_cols.items()
        }
        active_indices = array_compact(
            array(*[f"{entry}.position" for entry in entry_cols.values()])
        )
        columns = {
            f"{name}_factor": exp(log_multiplier)
            for name, log_multiplier in log_multipliers.items()
        }
        columns[output] = exp(sum(log_multipliers.values(), lit(self.intercept)))
        columns["indicators"] = indicator_vector(self.n_levels, active_indices)
        return rows.withColumns(columns).drop(*entry_cols.values())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the tariff to a new folder, with the coefficient table in the ``coefficients`` subfolder."""
        self.coefficients.table.write.parquet(f"{folder}/coefficients")
        metadata = {
            name: value for name, value in vars(self).items() if name != "coefficients"
        }
        write_json(spark, f"{folder}/tariff.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Tariff:
        """Load a tariff written by :meth:`save`."""
        coefficients = Lookup(spark.read.parquet(f"{folder}/coefficients"))
        return cls(
            coefficients=coefficients, **read_json(spark, f"{folder}/tariff.json")
        )


def fit_tariff(
    rows: DataFrame,
    factors: Sequence[str],
    observed: str,
    exposure: str,
    penalty: float,
) -> Tariff:
    """Minimise the Poisson loss plus ``penalty`` times the sum of squared coefficients, excluding the intercept.

    Only rows with a finite non-negative count and a finite positive exposure are used. If no events were observed,
    there is no optimum, and the result is an unconverged tariff with a rate of 0.
    """
    if not penalty > 0:
        raise ValueError(
            f"Only a positive penalty makes the coefficients unique, not {penalty}."
        )
    valid_df = rows.filter(
        is_finite(observed) & (col(observed) >= 0) & is_finite_positive(exposure)
    )
    agg_exprs = F.sum(col(observed).cast("double")).alias("_observed"), F.sum(
        exposure
    ).alias("_exposure")
    risks_df = materialize(valid_df.groupBy(*factors).agg(*agg_exprs))
    encoding = OneHotEncoding.fit(risks_df, factors)
    rate = risks_df.selectExpr("sum(_observed) / sum(_exposure)").first()[0]
    if not rate:
        zero_coefs = Lookup(encoding.positions().withColumn("coefficient", lit(0.0)))
        return Tariff(list(factors), zero_coefs, -math.inf, encoding.size, 0, False)

    problem = _TariffProblem(risks_df, encoding, 2 * penalty)
    coefs = _Coefficients(np.eye(1, problem.n_joint)[0] * math.log(rate), {}, {})
    deltas = []
    previous = None
    step_size = 1.0
    for factor in islice(cycle(problem.outer_factors), MAX_STEPS):
        step = problem.newton_step(coefs, factor)
        while (
            previous
            and step.objective > previous.objective + 1e-10 * abs(previous.objective)
            and step_size > 1e-9
        ):
            step_size /= 4
            step = problem.newton_step(previous.taken(step_size), factor)
        step_size = _MAX_STEP_SIZE / max(step.longest, _MAX_STEP_SIZE)
        previous, coefs = step, step.taken(step_size)
        deltas.append(step.longest)
        recent_deltas = deltas[-len(problem.outer_factors) :]
        if (
            converged := len(recent_deltas) == len(problem.outer_factors)
            and max(recent_deltas) < TOLERANCE
        ):
            break
    return Tariff(
        list(factors),
        problem.table(coefs),
        float(coefs.joint[0]),
        encoding.size,
        len(deltas),
        converged,
    )


@dataclass(frozen=True)
class _Coefficients:
    """The intercept and joint coefficients, plus each factor's outer ``slot, coefficient`` table and sum of squares."""

    joint: np.ndarray
    outer: dict[int, Lookup]
    squares: dict[int, float]


@dataclass(frozen=True)
class _NewtonStep:
    """A Newton step from ``origin``, where the penalised loss is ``objective``.

    ``outer`` holds the ``slot``, ``coefficient`` and update (``move``) of one factor's levels, and ``squares`` is the
    sum of their squared coefficients as a polynomial in the step size. ``longest`` is the largest absolute update to
    any coefficient.
    """

    origin: _Coefficients
    objective: float
    joint: np.ndarray
    factor: int
    outer: Lookup
    squares: list[float]
    longest: float

    def taken(self, step_size: float) -> _Coefficients:
        updated_df = self.outer.table.select(
            "slot", (col("coefficient") + step_size * col("move")).alias("coefficient")
        )
        return _Coefficients(
            self.origin.joint + step_size * self.joint,
            self.origin.outer
            | {self.factor: Lookup(updated_df, self.outer.size_bytes)},
            self.origin.squares
            | {self.factor: float(np.polyval(self.squares, step_size))},
        )


class _TariffProblem:
    """Training rows with a ``slot`` per level: positive if joint, negative if outer. Slot 0 is the intercept."""

    def __init__(
        self, risks_df: DataFrame, encoding: OneHotEncoding, l2_strength: float
    ):
        factors = list(encoding.sizes)
        largest_factor = max(encoding.sizes, key=encoding.sizes.get)
        totals_df = (
            risks_df.select(level_pairs(factors), "_observed", "_exposure")
            .groupBy("column", "level")
            .sum()
        )
        sort_keys = desc("sum(_observed)"), desc("sum(_exposure)"), "column", "level"
        top_levels = (
            totals_df.filter(col("column") != largest_factor)
            .orderBy(*sort_keys)
            .limit(MAX_JOINT_LEVELS)
            .collect()
        )
        joint_slots = [
            (row["column"], row["level"], slot)
            for slot, row in enumerate(top_levels, 1)
        ]
        joint_df = create_small_dataframe(
            risks_df.sparkSession, joint_slots, "column string, level string, slot int"
        )
        slots_df = null_safe_join(
            encoding.positions(), broadcast(joint_df), ["column", "level"], "left"
        )
        self.slots = Lookup(
            materialize(
                slots_df.withColumn("slot", expr("coalesce(slot, -1 - position)"))
            )
        )

        slot_cols = {name: f"_slot{index}" for index, name in enumerate(factors)}
        joint_slots_expr = f"filter(array(0, {', '.join(slot_cols.values())}), slot -> slot >= 0) AS joint"
        df = with_level_values(risks_df, self.slots, col("slot"), slot_cols)
        df = df.selectExpr(
            "_observed", "_exposure", joint_slots_expr, *slot_cols.values()
        )
        # Fix the partition count, or Spark would coalesce partitions that look small before their pairs are exploded.
        n_partitions = int(
            risks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Cluster rows by the highest-cardinality factor so every step can aggregate its levels before the shuffle.
        # The other slots let a range boundary fall within a level, so a skewed level is still split across tasks.
        sort_keys = [
            slot_cols[largest_factor],
            *(slot for name, slot in slot_cols.items() if name != largest_factor),
        ]
        self.rows = materialize(
            df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
                slot_cols[largest_factor]
            )
        )
        joint_counts = Counter(row["column"] for row in top_levels)
        self.outer_factors = [
            index
            for index, name in enumerate(factors)
            if encoding.sizes[name] > joint_counts[name]
        ]
        self.n_joint = len(top_levels) + 1
        self.stiffness = l2_strength

    def newton_step(self, coefs: _Coefficients, factor: int) -> _NewtonStep:
        """Compute the Newton step for the joint coefficients and one factor's outer coefficients."""
        scored_df = self._scored(coefs, factor)
        levels_df = materialize(self._outer_levels(scored_df))
        # Each row and each eliminated level adds a multiple of the outer product of its entries to the system.
        indicators_expr = "transform(joint, slot -> struct(slot, 1d AS value))"
        terms_df = scored_df.selectExpr(
            indicators_expr, "mean", "mean - _observed", "loss"
        ).union(
            levels_df.selectExpr(
                "entries", "-1 / curvature", "-gradient / curvature", "0d"
            )
        )
        hessian, gradient, loss = self._system(
            terms_df.toDF("entries", "curvature", "gradient", "loss")
        )
        ridge = self.stiffness * (np.arange(self.n_joint) > 0)
        joint_step = -np.linalg.solve(
            hessian + np.diag(ridge), gradient + ridge * coefs.joint
        )
        objective = (
            loss
            + (ridge @ coefs.joint**2 + self.stiffness * sum(coefs.squares.values()))
            / 2
        )

        cross_term = _weighted_sum(
            col("entries.slot"), joint_step, col("entries.value")
        )
        outer_df = levels_df.select(
            "slot",
            "coefficient",
            (-(col("gradient") + cross_term) / col("curvature")).alias("move"),
        )
        n_levels, max_delta, *l2_poly = outer_df.selectExpr(
            "count(*)",
            "max(abs(move))",
            "sum(move * move)",
            "2 * sum(move * coefficient)",
            "sum(pow(coefficient, 2))",
        ).first()
        outer_step = Lookup(outer_df, n_levels * _OUTER_ROW_BYTES)
        return _NewtonStep(
            coefs,
            objective,
            joint_step,
            factor,
            outer_step,
            l2_poly,
            max(max_delta, float(abs(joint_step).max())),
        )

    def table(self, coefs: _Coefficients) -> Lookup:
        """Build the coefficient lookup table for all levels."""
        joint_df = create_small_dataframe(
            self.rows.sparkSession,
            enumerate(coefs.joint.tolist()),
            "slot int, coefficient double",
        )
        coefs_df = reduce(
            DataFrame.union, [lookup.table for lookup in coefs.outer.values()], joint_df
        )
        levels_df = self.slots.table.join(coefs_df, "slot", "left").fillna(
            {"coefficient": 0.0}
        )
        return Lookup(
            materialize(levels_df.select("position", "column", "level", "coefficient"))
        )

    def _scored(self, coefs: _Coefficients, factor: int) -> DataFrame:
        """Return each row's ``mean`` and ``loss``, with its ``slot`` and outer ``coefficient`` for ``factor``."""
        df, outer_coefs = self.rows, {}
        for index, lookup in coefs.outer.items():
            renamed_lookup = Lookup(
                lookup.table.toDF(f"_slot{index}", f"_outer{index}"), lookup.size_bytes
            )
            df = renamed_lookup.attach(df, [f"_slot{index}"], "left", self.rows)
            outer_coefs[index] = expr(f"coalesce(_outer{index}, 0)")
        log_rate = sum(outer_coefs.values(), _weighted_sum(col("joint"), coefs.joint))
        return df.withColumns(
            {"log_rate": log_rate, "coefficient": outer_coefs.get(factor, lit(0.0))}
        ).selectExpr(
            f"_slot{factor} AS slot",
            "coefficient",
            "joint",
            "_observed",
            "_exposure * exp(log_rate) AS mean",
            "_exposure * exp(log_rate) - _observed * log_rate AS loss",
        )

    def _outer_levels(self, scored_df: DataFrame) -> DataFrame:
        """Aggregate each outer level's ``gradient``, ``curvature`` and Hessian ``entries`` with the joint slots."""
        pairs_df = scored_df.filter("slot < 0").withColumn("other", explode("joint"))
        sums_df = pairs_df.groupBy("slot", "coefficient", "other").agg(
            F.sum("mean"), F.sum("_observed")
        )
        penalty_gradient = col("coefficient") * self.stiffness
        return (
            sums_df.toDF("slot", "coefficient", "other", "mean", "observed")
            .groupBy("slot", "coefficient")
            .agg(
                expr("collect_list(struct(other AS slot, mean AS value)) AS entries"),
                (
                    expr("sum(mean - observed) FILTER (WHERE other = 0)")
                    + penalty_gradient
                ).alias("gradient"),
                (expr("sum(mean) FILTER (WHERE other = 0)") + self.stiffness).alias(
                    "curvature"
                ),
            )
        )

    def _system(self, terms_df: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
        """Sum the terms into the Hessian, gradient and loss. Each term's entries must include the intercept."""
        pairs_df = terms_df.withColumn("one", explode("entries")).withColumn(
            "other", explode("entries")
        )
        sums_df = (
            pairs_df.filter("other.slot <= one.slot")
            .groupBy(expr(f"one.slot * {self.n_joint} + other.slot"))
            .agg(
                *map(
                    expr,
                    [
                        "sum(curvature * one.value * other.value)",
                        "sum(gradient * one.value)",
                        "sum(loss)",
                    ],
                )
            )
        )
        flat_indices, *values = (
            column.to_numpy() for column in sums_df.toArrow().columns
        )
        lower_triangles = np.zeros((3, self.n_joint**2))
        lower_triangles[:, flat_indices] = values
        hessian, gradient, loss = lower_triangles.reshape(3, self.n_joint, self.n_joint)
        return hessian + np.tril(hessian, -1).T, gradient[:, 0], float(loss[0, 0])


def _weighted_sum(
    slots: Column, values_by_slot: np.ndarray, weights: Column | None = None
) -> Column:
    values = constant_array(values_by_slot.tolist(), "double")
    terms = F.transform(slots, lambda slot: get(values, slot))
    terms = (
        terms
        if weights is None
        else zip_with(terms, weights, lambda term, weight: term * weight)
    )
    return aggregate(terms, lit(0.0), lambda total, term: total + term)
