"""Broadcast and salted lookup joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from calibrant.session import materialize

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000
MAX_SALTS = 4096
MAX_SALTED_KEYS = 10_000
STREAM_SALTS = 32


def estimate_size_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``table`` from its values."""
    size_terms = [f"{8 * (len(table.columns) + 1)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_terms.append(
                f"coalesce(2L * octet_length(to_json(`{field.name}`)), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_terms)}), 0)")


class Lookup:
    """A lookup table that uses a broadcast join if it is small and a salted join otherwise.

    Estimating the size scans the table once, so it should be stored or materialized. Pass
    ``size_bytes`` to skip the scan when an upper bound is already known.
    """

    def __init__(self, table: DataFrame, size_bytes: int | None = None):
        self.table = table
        self.size_bytes = (
            table.agg(estimate_size_bytes(table)).first()[0]
            if size_bytes is None
            else size_bytes
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def condense(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Materialize the transformed table. The size estimate is reused, so ``transform`` must not enlarge it."""
        return Lookup(materialize(transform(self.table)), self.size_bytes)

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to ``rows``. Without join keys, the table must have at most one row.

        ``keys`` is passed to :func:`salted_join` when that strategy is used.
        """
        if not on:
            scalar_row = self.table.select(struct("*")).scalar()
            return (
                rows.withColumn("_only_row", scalar_row)
                .select("*", "_only_row.*")
                .drop("_only_row")
            )
        if self.is_small:
            return null_safe_join(rows, broadcast(self.table), on, how)
        if rows.isStreaming:
            # Hot keys in a stream cannot be detected in advance, so every key gets a fixed number of salts.
            replicated = self.table.withColumn(
                "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
            )
            salted = rows.withColumn(
                "_salt", pmod(xxhash64(*on, *_numeric_columns(rows)), lit(STREAM_SALTS))
            )
            return null_safe_join(salted, replicated, [*on, "_salt"], how).drop("_salt")
        return salted_join(rows, self.table, on, how, keys)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows``, choosing the strategy from its estimated size; see :class:`Lookup`."""
    return Lookup(table, None if on else 0).attach(rows, on, how)


def null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`null_safe_join` of two large inputs, salting the keys that are skewed in ``rows``.

    The rows of each hot key are distributed across several tasks, and only the matching rows of
    ``table`` are replicated. Other keys are joined unsalted, and the result does not depend on
    which keys are salted. Hot keys are detected by scanning the join keys of ``rows``. Pass ``keys``
    if it is a cheaper source of the same keys, such as the input to a chain of joins.
    """
    hot_keys = (
        (rows if keys is None else keys)
        .groupBy(*on)
        .agg(expr(f"ceil(count(*) / {ROWS_PER_SALT})").alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = expr(f"least(coalesce(_salts, 1), {MAX_SALTS})")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, broadcast(hot_keys), on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Hashing the partition id spreads out identical rows and, unlike a random salt, is stable across task retries.
    salted = add_salt(
        rows, pmod(xxhash64(spark_partition_id(), *_numeric_columns(rows)), n_salts)
    )
    replicated = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def _numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
