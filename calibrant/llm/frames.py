"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    regexp_count,
    transform,
)

from calibrant.functions.numeric import ColumnOrName
from calibrant.operators.joins import Lookup


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression at every reference, and for every element inside an array function.
    Binding it to a lambda variable prevents both.
    """
    return get(transform(array(value), lambda x: body(x)), 0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bottom_k_sample(df: DataFrame, n_rows: int, k: int) -> DataFrame:
    """Return the ``k`` of ``n_rows`` rows with the lowest ``ticket``, a 64-bit hash.

    Rows are prefiltered by a hash threshold so that only likely candidates are sorted.
    """
    prefilter_fraction = (1.2 * k + 100) / max(n_rows, 1)
    return (
        df.filter(col("ticket") <= 2.0**64 * (prefilter_fraction - 0.5))
        .orderBy("ticket")
        .limit(k)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size allows. Use for unskewed join keys."""
    return broadcast(df) if Lookup(df).is_small else df


def with_lookup(
    df: DataFrame, name: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Set column ``name`` to the matching ``value`` from a materialized ``(key, value)`` table, or null if unmatched.

    The lookup table is broadcast if it is small; otherwise hot keys are salted. The columns of ``df``
    use positional aliases during the join, so they may have any names.
    """
    aliases = [f"column_{position}" for position in range(len(df.columns))]
    joined = Lookup(lookup_df).attach(
        df.select("*", join_key).toDF(*aliases, "key"), ["key"], "left"
    )
    restored_cols = [
        col(alias).alias(column)
        for alias, column in zip(aliases, df.columns)
        if column.lower() != name.lower()
    ]
    return joined.select(*restored_cols, col("value").alias(name))
