"""Detect drift in the score distribution, which every coverage guarantee assumes is stable."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    spark_partition_id,
    when,
)

from calibrant.functions.conformal import validate_alpha
from calibrant.functions.numeric import ColumnOrName, column
from calibrant.operators.joins import lookup_join
from calibrant.session import materialize


def drift_by_period(
    rows: DataFrame,
    score: ColumnOrName,
    period: str,
    by: Sequence[str] = (),
    significance: float = 0.01,
) -> DataFrame:
    """Run an exact two-sample Kolmogorov-Smirnov test of each period's scores against all earlier periods.

    The gap at a score is the empirical CDF of the earlier scores minus that of the period. Every period but a group's
    first gets ``n_period``, ``n_earlier``, ``max_gap`` (the largest absolute gap), ``growth_gap`` (the largest gap
    towards higher scores), the asymptotic ``critical_gap`` and ``has_drift``. Null and NaN scores are excluded.

    Scores are range-partitioned once for all periods. Each partition needs only the counts of the preceding
    partitions to compute its largest gaps, so this scales to groups of any size.
    """
    validate_alpha(significance)
    scores = rows.select(
        *by, col(period).alias("_period"), column(score).cast("double").alias("_score")
    )
    counts = (
        scores.dropna(subset=["_period", "_score"])
        .groupBy(scores.columns)
        .agg(count("*").alias("_rows"))
    )
    partitioned = materialize(
        counts.repartitionByRange(*by, "_score").withColumn(
            "_block", spark_partition_id()
        )
    )
    partition_sizes = materialize(
        partitioned.groupBy(*by, "_block", "_period").agg(F.sum("_rows").alias("_rows"))
    )

    samples = {
        "period": col("_period") == col(period),
        "earlier": col("_period") < col(period),
    }
    count_aggs = {
        name: F.sum(when(in_sample, col("_rows")).otherwise(0))
        for name, in_sample in samples.items()
    }
    periods = materialize(
        partition_sizes.groupBy(*by).agg(collect_set("_period").alias("_periods"))
    )
    grid = lookup_join(partition_sizes, periods, by).withColumn(
        period, explode("_periods")
    )
    offsets = grid.groupBy(*by, period, "_block").agg(
        *[agg.alias(f"_in_{name}") for name, agg in count_aggs.items()]
    )
    period_window = Window.partitionBy(*by, period)
    for name in samples:
        total = F.sum(f"_in_{name}")
        preceding_count = total.over(period_window.orderBy("_block")) - col(
            f"_in_{name}"
        )
        offsets = offsets.withColumns(
            {f"_{name}_below": preceding_count, f"n_{name}": total.over(period_window)}
        )

    # Order by score only, so the default range frame includes all tied scores.
    cdf_window = Window.partitionBy(*by, "_block", period).orderBy("_score")
    cdf = {
        name: (col(f"_{name}_below") + count_aggs[name].over(cdf_window))
        / col(f"n_{name}")
        for name in samples
    }
    joined = lookup_join(
        partitioned.repartition(*by, "_block"),
        materialize(offsets.filter("n_earlier > 0")),
        [*by, "_block"],
    )
    gaps = joined.filter(col("_period") <= col(period)).withColumn(
        "_gap", cdf["earlier"] - cdf["period"]
    )
    # Round to three decimals to match published Kolmogorov-Smirnov tables.
    ks_coefficient = round(math.sqrt(math.log(2 / significance) / 2), 3)
    return (
        gaps.groupBy(*by, period, "n_period", "n_earlier")
        .agg(expr("max(abs(_gap)) AS max_gap"), expr("max(_gap) AS growth_gap"))
        .withColumn(
            "critical_gap", ks_coefficient * expr("sqrt(1 / n_period + 1 / n_earlier)")
        )
        .withColumn("has_drift", expr("max_gap > critical_gap"))
    )
