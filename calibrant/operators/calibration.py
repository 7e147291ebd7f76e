"""Compute conformal thresholds from the nonconformity scores of a calibration set.

The threshold ``qhat`` is the k-th smallest of n scores, with ``k = ceil((n + 1)(1 - alpha))``. It
is never interpolated, so a new exchangeable row scores at most ``qhat`` with probability at least
``1 - alpha``. When ``k > n`` there are too few scores for that alpha, and the threshold falls back
to a value that gives full coverage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    nanvl,
    percentile_approx,
    struct,
    when,
)

from calibrant.functions.arrays import constant_array
from calibrant.functions.conformal import (
    absolute_error,
    validate_alpha,
    label_score,
    threshold_rank_column,
)
from calibrant.functions.numeric import ColumnOrName, column, is_finite
from calibrant.functions.randomness import Key, tie_break_noise
from calibrant.operators.joins import Lookup
from calibrant.operators.selection import order_statistics
from calibrant.session import materialize
from calibrant.sources.outputs import write_if_absent, read_json, write_json

Alphas = float | Sequence[float]

THRESHOLD_FIELDS = ("alpha", "n", "n_skipped", "k", "qhat")
LARGEST_LABEL_SCORE = 1.0


@dataclass(frozen=True)
class Calibration:
    """Conformal thresholds per group and alpha.

    Attributes:
        thresholds: Lookup table with the ``by`` columns and ``alpha, n, n_skipped, k, qhat``.
        by: The grouping columns.
        alphas: The calibrated miscoverage rates.
        fallback: The threshold used for groups with too few scores or none at all.
    """

    thresholds: Lookup
    by: tuple[str, ...]
    alphas: tuple[float, ...]
    fallback: float

    @property
    def table(self) -> DataFrame:
        """The threshold table, with one row per calibrated group and alpha."""
        return self.thresholds.table

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a threshold after :meth:`attach`."""
        return [*self.by, "alpha"] if len(self.alphas) > 1 else list(self.by)

    @cached_property
    def qhat(self) -> float:
        """The threshold of an ungrouped calibration with a single alpha."""
        if self.by or len(self.alphas) > 1:
            raise ValueError(
                "This calibration holds several thresholds; read its table or attach it."
            )
        return self.table.first()["qhat"]

    def attach(self, rows: DataFrame, fields: Sequence[str] = ("qhat",)) -> DataFrame:
        """Join each group's threshold ``fields`` to a batch or streaming DataFrame.

        With multiple alphas, each row is repeated per alpha and always includes ``alpha``. Groups
        not seen during calibration are treated as having no scores.
        """
        multi_alpha = len(self.alphas) > 1
        fields = list(dict.fromkeys(["alpha", *fields] if multi_alpha else fields))
        rows = rows.withColumn(
            "_alpha",
            explode(lit(list(self.alphas))) if multi_alpha else lit(self.alphas[0]),
        )
        join_keys = [*self.by, "_alpha"] if multi_alpha else self.by
        entries = self.table.withColumn("_alpha", col("alpha")).select(
            *join_keys, struct(*fields).alias("_entry")
        )
        defaults = {
            "alpha": col("_alpha"),
            "n": 0,
            "n_skipped": 0,
            "k": 1,
            "qhat": self.fallback,
        }
        return (
            Lookup(entries, self.thresholds.size_bytes)
            .attach(rows, join_keys, "left")
            .withColumns(
                {
                    name: coalesce(f"_entry.{name}", lit(defaults[name]))
                    for name in fields
                }
            )
            .drop("_alpha", "_entry")
        )

    def save(self, folder: str) -> None:
        """Write the thresholds and their metadata to a new folder."""
        self.table.write.parquet(f"{folder}/table")
        metadata = {
            "by": self.by,
            "alphas": self.alphas,
            "fallback": repr(self.fallback),
        }
        metadata |= {
            "schema": self.table.schema.toDDL(),
            "size_bytes": self.thresholds.size_bytes,
        }
        write_json(self.table.sparkSession, f"{folder}/calibration.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Calibration:
        """Load a calibration written by :meth:`save`."""
        metadata = read_json(spark, f"{folder}/calibration.json")
        thresholds = Lookup(
            spark.read.schema(metadata["schema"]).parquet(f"{folder}/table"),
            metadata["size_bytes"],
        )
        return cls(
            thresholds,
            tuple(metadata["by"]),
            tuple(metadata["alphas"]),
            float(metadata["fallback"]),
        )

    @classmethod
    def stored(
        cls, spark: SparkSession, folder: str, build: Callable[[], Calibration]
    ) -> Calibration:
        """Load the calibration from ``folder``, building and saving it first if no complete output exists."""
        write_if_absent(spark, folder, lambda staging_path: build().save(staging_path))
        return cls.load(spark, folder)


def calibrate(
    rows: DataFrame,
    score: ColumnOrName,
    alphas: Alphas,
    by: Sequence[str] = (),
    fallback: float = math.inf,
    pools: DataFrame | None = None,
) -> Calibration:
    """Compute exact thresholds for any score, sharing a few scans across all groups and alphas.

    Null and NaN scores are excluded from ``n`` and counted in ``n_skipped``. ``pools`` defines
    overlapping groups, as in :func:`~calibrant.operators.selection.order_statistics`.
    """
    levels = _normalize_alphas(alphas)

    def add_threshold_ranks(groups: DataFrame) -> DataFrame:
        target_ranks = [
            struct(lit(a).alias("alpha"), threshold_rank_column("n", a).alias("rank"))
            for a in levels
        ]
        return groups.select("*", inline(array(*target_ranks)))

    def to_threshold_table(order_stats: DataFrame) -> DataFrame:
        filled = order_stats.withColumn("qhat", coalesce("_score", lit(fallback)))
        return filled.withColumnsRenamed(
            {"n_missing": "n_skipped", "rank": "k"}
        ).select(*by, *THRESHOLD_FIELDS)

    scores = rows.withColumn("_score", column(score).cast("double"))
    thresholds = order_statistics(
        scores, ["_score"], add_threshold_ranks, by, pools
    ).condense(to_threshold_table)
    return Calibration(thresholds, tuple(by), levels, fallback)


def calibrate_regressor(
    rows: DataFrame,
    alphas: Alphas,
    by: Sequence[str] = (),
    predicted: str = "y_pred",
    observed: str = "y_obs",
) -> Calibration:
    """Calibrate interval half-widths from absolute errors. Groups with too few scores get infinity."""
    return calibrate(rows, absolute_error(predicted, observed), alphas, by)


def calibrate_quantiles(
    rows: DataFrame,
    alphas: Alphas,
    by: Sequence[str] = (),
    low: str = "pred_low",
    high: str = "pred_high",
    observed: str = "y_obs",
) -> Calibration:
    """Calibrate the margin added to both interval bounds; a negative one narrows them (CQR, Romano et al., 2019)."""
    cqr_score = greatest(col(low) - col(observed), col(observed) - col(high))
    return calibrate(
        rows,
        when(is_finite(low) & is_finite(high) & is_finite(observed), cqr_score),
        alphas,
        by,
    )


def jittered_error(
    key: Key, seed: int, predicted: str = "y_pred", observed: str = "y_obs"
) -> Column:
    """Return the absolute error plus tie-breaking noise, for discrete targets such as counts and fixed amounts."""
    return absolute_error(predicted, observed) + tie_break_noise(key, seed)


def calibrate_classifier(
    rows: DataFrame,
    alphas: Alphas,
    by: Sequence[str] = (),
    probs: str = "probs",
    label: str = "y_true",
) -> Calibration:
    """Calibrate prediction set thresholds. Groups with too few rows get 1, which includes every label.

    Include ``label`` in ``by`` for class-conditional calibration.
    """
    return calibrate(rows, label_score(probs, label), alphas, by, LARGEST_LABEL_SCORE)


def calibrate_approximately(
    rows: DataFrame,
    score: ColumnOrName,
    alphas: Alphas,
    by: Sequence[str] = (),
    fallback: float = math.inf,
    rank_error: float = 0.002,
) -> Calibration:
    """Compute conservative thresholds from a fixed-accuracy quantile sketch.

    ``qhat`` is a score whose rank is between k and ``k + ceil(rank_error * n)``, so the coverage
    guarantee holds. The sketch's quantiles must be specified before n, and hence k, is known. It is
    therefore queried on a fine grid, and each threshold is the first grid point guaranteed to have rank >= k.
    """
    levels = _normalize_alphas(alphas)
    if not 0 < rank_error < 1:
        raise ValueError(
            f"rank_error must lie strictly between 0 and 1, not {rank_error}."
        )
    # Grid point i is within floor(n / steps) ranks of rank ceil(n * i / steps). The sketch accuracy is finer
    # than the grid because the sketch rounds its error up. The error in both directions plus one grid
    # step uses three quarters of the rank_error budget.
    steps = math.ceil(4 / rank_error)
    grid = constant_array((i / steps for i in range(steps + 1)), "double")
    scores = rows.select(
        *by, nanvl(column(score).cast("double"), lit(None)).alias("_score")
    )
    sketches = scores.groupBy(*by).agg(
        count("_score").alias("n"),
        expr("count(*) - count(_score) AS n_skipped"),
        percentile_approx("_score", grid, 4 * steps).alias("_grid"),
    )
    target_ranks = [
        struct(lit(a).alias("alpha"), threshold_rank_column("n", a).alias("k"))
        for a in levels
    ]
    grid_index = (
        f"least(int(ceil((k - 0.999d + n div {steps}) / n * {steps})), {steps})"
    )
    table = sketches.select("*", inline(array(*target_ranks))).withColumn(
        "qhat", coalesce(expr(f"IF(k <= n, _grid[{grid_index}], NULL)"), lit(fallback))
    )
    return Calibration(
        Lookup(materialize(table.select(*by, *THRESHOLD_FIELDS))),
        tuple(by),
        levels,
        fallback,
    )


def _normalize_alphas(alphas: Alphas) -> tuple[float, ...]:
    levels = (
        tuple(dict.fromkeys(map(float, alphas)))
        if isinstance(alphas, Sequence)
        else (float(alphas),)
    )
    if not levels:
        raise ValueError("At least one alpha is needed.")
    for alpha in levels:
        validate_alpha(alpha)
    return levels
