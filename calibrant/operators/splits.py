"""Reproducible random splits and samples with exact sizes.

Rows are ordered by a hash of their unique key, so a split with given sizes is defined by a few hash
cutoffs. These are found by exact selection and compared with each row's hash, without a global sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    desc,
    expr,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from calibrant.functions.numeric import as_written, exact_share
from calibrant.functions.randomness import Key, shuffle_key, uniform
from calibrant.operators.binning import jittered_quantile_bins
from calibrant.operators.selection import order_statistics

SizeRule = Callable[[Column], Column]


def part(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows whose ``split_name`` is in ``split_names``."""
    return df.filter(col("split_name").isin(*split_names))


def split_by_size_rules(
    df: DataFrame,
    key: Key,
    size_rules: Mapping[str, SizeRule],
    default_split: str,
    seed: int,
    stratify: Sequence[str] = (),
    by: Sequence[str] = (),
    output: str = "split_name",
) -> DataFrame:
    """Sample disjoint splits sequentially within each group and assign the remaining rows to ``default_split``.

    ``size_rules`` maps each split to its size as a function of the group's row count. For each split, a
    stratum gets the floor of its proportional share of the unassigned rows, and any shortfall is allocated
    by the largest remainder method. Splits written to different ``output`` columns are independent.
    Strata may be of any size, but a group's quotas are computed in a single task, with one row per stratum.
    """
    strata_cols = [*by, *stratify]
    cutoff_cols = [f"_cut{i}" for i in range(len(size_rules))]
    hashed_df = df.withColumn("_ticket", shuffle_key(key, seed, f"draw of {output}"))

    def add_cutoff_ranks(stratum_counts: DataFrame) -> DataFrame:
        allocations = _allocate_to_strata(
            stratum_counts, list(size_rules.values()), stratify, by
        )
        return allocations.select("*", posexplode("_ends").alias("_part", "rank")).drop(
            "_ends"
        )

    def pivot_cutoffs(cutoffs_df: DataFrame) -> DataFrame:
        agg_exprs = [
            f"max(IF(_part = {i}, _ticket, NULL)) AS {cutoff}"
            for i, cutoff in enumerate(cutoff_cols)
        ]
        return cutoffs_df.groupBy(*strata_cols).agg(*map(expr, agg_exprs))

    cutoffs = order_statistics(
        hashed_df, ["_ticket"], add_cutoff_ranks, strata_cols, hashed=True
    )
    lookup = cutoffs.condense(pivot_cutoffs)
    branches = [
        when(expr(f"_ticket <= {cutoff}"), name)
        for cutoff, name in zip(cutoff_cols, size_rules)
    ]
    assigned = lookup.attach(hashed_df, strata_cols).withColumn(
        output, coalesce(*branches, lit(default_split))
    )
    return assigned.drop("_ticket", *cutoff_cols)


def split_by_counts(
    df: DataFrame,
    key: Key,
    counts: Mapping[str, int],
    seed: int,
    stratify: Sequence[str] = (),
    default_split: str = "rest",
    output: str = "split_name",
) -> DataFrame:
    """Apply :func:`split_by_size_rules` with fixed row counts, which must sum to less than the total row count."""
    if min(counts.values()) < 0:
        raise ValueError(f"Sizes cannot be negative: {dict(counts)}.")
    requested = sum(counts.values())
    available = df.count()
    if requested >= available:
        raise ValueError(
            f"The sizes add up to {requested:,}, which is not below the {available:,} rows."
        )
    size_rules = {
        name: lambda _, count=count: lit(count) for name, count in counts.items()
    }
    return split_by_size_rules(
        df, key, size_rules, default_split, seed, stratify, output=output
    )


def split_by_fractions(
    df: DataFrame,
    key: Key,
    fractions: Mapping[str, float],
    seed: int,
    stratify: Sequence[str] = (),
    by: Sequence[str] = (),
    default_split: str = "valid",
    rounding: Callable[[Column], Column] = bround,
    output: str = "split_name",
) -> DataFrame:
    """Apply :func:`split_by_size_rules` with sizes as fractions of each group, rounded half to even by default."""
    _check_fractions(fractions)
    size_rules = {
        name: lambda n, frac=frac: rounding(exact_share(n, frac))
        for name, frac in fractions.items()
    }
    return split_by_size_rules(
        df, key, size_rules, default_split, seed, stratify, by, output
    )


def resplit_calibration(
    holdout: DataFrame,
    key: Key,
    fraction: float,
    seed: int,
    stratify: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Re-split pooled holdout rows: ``new_set`` is calib for ``fraction`` of them, rounded down, otherwise valid."""
    return split_by_fractions(
        holdout,
        key,
        {"calib": fraction},
        seed,
        stratify,
        by,
        rounding=floor,
        output="new_set",
    )


def stable_split(
    df: DataFrame,
    key: Key,
    fractions: Mapping[str, float],
    seed: int,
    default_split: str = "valid",
) -> DataFrame:
    """Add a ``split_name`` derived from the row's key, independently of other rows.

    Split sizes are approximate, but adding rows never reassigns existing ones and no counting is needed.
    """
    _check_fractions(fractions)
    random_value = uniform(key, seed, "stable split")
    branches = [
        when(random_value < cutoff, name)
        for name, cutoff in zip(fractions, accumulate(fractions.values()))
    ]
    return df.withColumn("split_name", coalesce(*branches, lit(default_split)))


def sample_by_quantile(
    df: DataFrame,
    key: Key,
    value: str,
    fraction: float,
    seed: int | None,
    n_bins: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``bin_no`` and ``is_sampled``, which is true for exactly ``fraction`` of each quantile bin of ``value``.

    The sample preserves the shape of the distribution, including the tails, so it is suitable for plotting.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sampling fraction lies between 0 and 1, not {fraction}.")
    if seed is None:
        raise ValueError(
            "A sampling fraction needs a seed, so that the sample can be repeated."
        )
    binned = jittered_quantile_bins(df, value, n_bins, key, seed, by)
    size_rules = {"drawn": lambda n: bround(exact_share(n, fraction))}
    assigned = split_by_size_rules(
        binned, key, size_rules, "left", seed, by=[*by, "bin_no"], output="is_sampled"
    )
    return assigned.withColumn("is_sampled", col("is_sampled") == "drawn")


def _check_fractions(fractions: Mapping[str, float]) -> None:
    if min(fractions.values()) < 0 or not sum(map(as_written, fractions.values())) < 1:
        raise ValueError(
            f"Fractions cannot be negative and must add up to less than 1: {dict(fractions)}."
        )


def _allocate_to_strata(
    strata: DataFrame,
    size_rules: Sequence[SizeRule],
    stratify: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add ``_ends`` to each stratum's row: the cumulative number of its ``n`` rows assigned after each split."""
    group_window = Window.partitionBy(*by)
    strata = strata.withColumns(
        {
            "_total": F.sum("n").over(group_window) if stratify else col("n"),
            "_undrawn": col("n"),
            "_ends": array().cast("array<long>"),
        }
    ).withColumn("_pool", col("_total"))
    # Use decimals because the product of two row counts can overflow 64 bits.
    product = "CAST(_undrawn AS decimal(19, 0)) * CAST(_draw AS decimal(18, 0))"
    quota_cols = {
        "_quota": expr(f"{product} div greatest(_pool, 1)"),
        "_remainder": expr(f"{product} % greatest(_pool, 1)"),
    }
    remainder_window = group_window.orderBy(desc("_remainder"), *stratify)
    allocated = F.sum("_quota").over(
        remainder_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    final_quota = col("_quota") + (
        row_number().over(remainder_window) <= col("_draw") - allocated
    ).cast("long")
    state_updates = {
        "_undrawn": expr("_undrawn - _quota"),
        "_pool": expr("_pool - _draw"),
        "_ends": expr("concat(_ends, array(n - _undrawn + _quota))"),
    }
    for rule in size_rules:
        strata = strata.withColumn(
            "_draw", least(rule(col("_total")).cast("long"), "_pool")
        ).withColumns(quota_cols)
        if stratify:
            strata = strata.withColumn("_quota", final_quota)
        strata = strata.withColumns(state_updates)
    return strata.drop("_total", "_undrawn", "_pool", "_draw", "_quota", "_remainder")
