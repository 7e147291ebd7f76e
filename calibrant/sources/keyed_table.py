"""Upserts into plain Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct
from pyspark.sql.types import IntegralType

from calibrant.operators.joins import null_safe_join
from calibrant.session import materialize, create_small_dataframe
from calibrant.sources.outputs import list_names, write_if_absent

VERSIONS_PER_SNAPSHOT = 16
MAX_KEY_RANGES = 64


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each upsert writes only its own rows to a new version folder, and reads resolve the latest row
    for each key. Periodic full snapshots limit the number of folders a read must merge. Commits are
    atomic and idempotent: an interrupted write leaves the previous version readable, and a replayed
    write is a no-op. Folders older than the last two snapshots are no longer read.

    Attributes:
        folder: Root folder containing the versions.
        key: Primary key columns.
        schema: Full table schema as a DDL string.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: str

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("A keyed table needs at least one key column.")

    def next_version(self) -> int:
        """Return the next version number, starting from 0."""
        return max(self._versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        paths = self._since_snapshot(before)
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, _version bigint")
        snapshot = reader.parquet(paths[0]).drop("_version")
        if len(paths) == 1:
            return snapshot
        changes = reader.parquet(*paths[1:])
        latest_df = changes.groupBy(*self.key).agg(
            max_by(struct(*snapshot.columns), "_version").alias("_row")
        )
        # Take the keys from the grouping columns so that key filters are pushed down to the scan of the changes.
        columns = [
            name if name in self.key else col("_row")[name].alias(name)
            for name in snapshot.columns
        ]
        return null_safe_join(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        ).unionByName(latest_df.select(*columns))

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys``, which should be materialized.

        Versions are sorted by key. If the first key column is an integer, range filters are pushed down so that
        scans skip row groups outside the requested ranges.
        """
        df = self.read(before)
        keys = keys.select(*self.key)
        if isinstance(keys.schema[0].dataType, IntegralType):
            df = df.filter(_build_key_range_filter(keys))
        return null_safe_join(df, keys, self.key, "left_semi")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, one per key, as ``version``. No-op if the table is already at or past that version."""
        if version < self.next_version():
            return
        current_df = self.read()
        rows = rows.to(current_df.schema)
        version_type = "changes"
        if len(self._since_snapshot(None)) % VERSIONS_PER_SNAPSHOT == 0:
            rows = materialize(rows)
            merged_df = null_safe_join(
                current_df, rows.select(*self.key), self.key, "left_anti"
            ).unionByName(rows)
            rows = merged_df.repartitionByRange(*self.key)
            version_type = "snapshot"
        versioned_df = rows.sortWithinPartitions(*self.key).withColumn(
            "_version", lit(version).cast("long")
        )
        write_if_absent(
            self.spark,
            f"{self.folder}/{version:012d}-{version_type}",
            versioned_df.write.parquet,
        )

    def plus(self, increments: DataFrame) -> DataFrame:
        """Return the current values plus ``increments`` for each incremented key, without updating the table.

        Increments are summed by key first, and only those keys are read, using :meth:`read_keys`.
        """
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.key
        ]
        deltas = materialize(increments.groupBy(*self.key).agg(*sums))
        return (
            self.read_keys(deltas)
            .select(*deltas.columns)
            .unionByName(deltas)
            .groupBy(*self.key)
            .agg(*sums)
        )

    def _versions(self) -> dict[int, str]:
        return {
            int(name.partition("-")[0]): name
            for name in list_names(self.spark, self.folder)
        }

    def _since_snapshot(self, before: int | None) -> list[str]:
        names = [
            name
            for version, name in self._versions().items()
            if before is None or version < before
        ]
        snapshot_index = max(
            (i for i, name in enumerate(names) if name.endswith("snapshot")), default=0
        )
        return [f"{self.folder}/{name}" for name in names[snapshot_index:]]


def _build_key_range_filter(keys: DataFrame) -> Column:
    """Build a filter of at most ``MAX_KEY_RANGES`` ranges that covers all integers in the first column of ``keys``."""
    key = col(keys.columns[0])
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    bucket = floor(
        (key.cast("double") - (min_key or 0))
        / (((max_key or 0) - (min_key or 0) + 1) / MAX_KEY_RANGES)
    )
    ranges = keys.dropna().groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(
        Column.__or__,
        [key.between(lower, upper) for _, lower, upper in ranges],
        key.isNull(),
    )
