"""Row numbers, running totals and running minima over groups of any size.

A window function processes each group in a single task. These operators range-partition on both the
group and sort keys, so a large group spans many partitions. Each partition is processed independently
and then offset by the aggregates of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from calibrant.functions.numeric import ColumnOrName
from calibrant.operators.joins import lookup_join
from calibrant.session import materialize


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``row_index`` within its group, and the ``group_size``.

    ``order`` should be unique within a group; otherwise ties are numbered arbitrarily.
    """
    partitioned = materialize(
        _partition_by_range(rows, order, by)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = partitioned.groupBy(*by, "_block").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offsets = stats.select(
        *by,
        "_block",
        (_sum_preceding_blocks("_rows", by) - col("_first")).alias("_shift"),
        _sum_all_blocks("_rows", by).alias("group_size"),
    )
    return (
        lookup_join(partitioned, materialize(offsets), [*by, "_block"])
        .withColumn("row_index", expr("_serial + _shift"))
        .drop("_block", "_serial", "_shift")
    )


def batch_number(size: int) -> Column:
    """Return each row's batch number, or null in an incomplete last batch. Requires :func:`number_rows` output."""
    if size < 1:
        raise ValueError(f"A batch needs at least one row, not {size}.")
    return expr(
        f"IF(row_index div {size} < group_size div {size}, row_index div {size}, NULL)"
    )


def assign_batches(
    rows: DataFrame, order: Sequence[ColumnOrName], size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Split each ordered group into disjoint batches, adding 0-based ``batch_no`` and ``batch_pos``."""
    columns = {"batch_no": batch_number(size), "batch_pos": col("row_index") % size}
    return (
        number_rows(rows, order, by)
        .withColumns(columns)
        .drop("row_index", "group_size")
    )


def running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<m>`` and the group total ``total_<m>`` for each measure."""
    partitioned = materialize(
        _partition_by_range(rows, order, by).withColumn("_block", spark_partition_id())
    )
    sums = partitioned.groupBy(*by, "_block").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets = sums.select(
        *by,
        "_block",
        *[
            _sum_preceding_blocks(name, by).alias(f"running_{name}")
            for name in measures
        ],
        *[_sum_all_blocks(name, by).alias(f"total_{name}") for name in measures],
    )
    window = (
        Window.partitionBy(*by, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(window)
        for name in measures
    }
    return (
        lookup_join(partitioned, materialize(offsets), [*by, "_block"])
        .withColumns(running_sums)
        .drop("_block")
    )


def running_minima(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative minimum ``least_<m>`` for each measure, ignoring nulls."""
    partitioned = materialize(
        _partition_by_range(rows, order, by).withColumn("_block", spark_partition_id())
    )
    mins = partitioned.groupBy(*by, "_block").agg(
        *[F.min(name).alias(name) for name in measures]
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_mins = mins.select(
        *by,
        "_block",
        *[F.min(name).over(preceding).alias(f"least_{name}") for name in measures],
    )
    window = (
        Window.partitionBy(*by, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_mins = {
        f"least_{name}": least(f"least_{name}", F.min(name).over(window))
        for name in measures
    }
    return (
        lookup_join(partitioned, materialize(prior_mins), [*by, "_block"])
        .withColumns(running_mins)
        .drop("_block")
    )


def _partition_by_range(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows. Boundaries are sampled, so materialize the result before reading it twice."""
    return rows.repartitionByRange(*by, *order)


def _sum_preceding_blocks(measure: str, by: Sequence[str]) -> Column:
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(measure).over(preceding), lit(0))


def _sum_all_blocks(measure: str, by: Sequence[str]) -> Column:
    return F.sum(measure).over(Window.partitionBy(*by))
