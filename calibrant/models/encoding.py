"""Tabular feature encodings that are fitted on one DataFrame and can then be applied to others."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    stddev_pop,
    struct,
    to_json,
    when,
)

from calibrant.functions.arrays import indicator_vector, sparse_vector
from calibrant.functions.numeric import finite_or_null
from calibrant.operators.joins import Lookup, estimate_size_bytes
from calibrant.operators.ordering import number_rows
from calibrant.session import run_concurrently, materialize, create_small_dataframe
from calibrant.sources.outputs import read_json, write_json


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns by type: ``unordered`` (nominal categorical), ``numeric`` and ``ordinal``."""

    unordered: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """The names of all input columns."""
        return (*self.unordered, *self.numeric, *self.ordinal)


def level_pairs(columns: Sequence[str]) -> Column:
    """Return a generator expression that unpivots the columns into ``column, level`` rows."""
    pairs = array(
        *[
            struct(lit(name), col(name).cast("string").alias("level"))
            for name in columns
        ]
    )
    return inline(pairs.cast("array<struct<column: string, level: string>>"))


def with_level_values(
    df: DataFrame, levels: Lookup, value: Column, output_cols: dict[str, str]
) -> DataFrame:
    """For each input column in ``output_cols``, left-join ``value`` from a lookup keyed by ``column, level``."""
    joined_df = df
    for name, output_col in output_cols.items():
        lookup_df = (
            levels.table.filter(col("column") == name)
            .select("level", value)
            .toDF("_level", output_col)
        )
        joined_df, keys_df = (
            frame.withColumn("_level", col(name).cast("string"))
            for frame in (joined_df, df)
        )
        joined_df = Lookup(lookup_df, levels.size_bytes).attach(
            joined_df, ["_level"], "left", keys_df
        )
    return joined_df.drop("_level")


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding with each column's levels in code point order, and null last if seen during fitting.

    ``levels`` is the ``column, level, place`` lookup table, and ``sizes`` holds each column's cardinality.
    """

    levels: Lookup
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotEncoding:
        """Index each column's levels. The lookup table stays distributed, so cardinality is not limited."""
        distinct_df = df.select(level_pairs(columns)).distinct()
        indexed_df = number_rows(
            distinct_df, [col("level").asc_nulls_last()], ["column"]
        )
        levels = materialize(
            indexed_df.select(
                "column", "level", col("row_index").cast("int").alias("place")
            )
        )
        stats = (
            levels.groupBy("column")
            .agg(count("*").alias("size"), estimate_size_bytes(levels).alias("bytes"))
            .collect()
        )
        sizes = dict.fromkeys(columns, 0) | {
            row["column"]: row["size"] for row in stats
        }
        return cls(Lookup(levels, sum(row["bytes"] for row in stats)), sizes)

    @property
    def size(self) -> int:
        """The number of indicators."""
        return sum(self.sizes.values())

    @property
    def starts(self) -> dict[str, int]:
        """The offset of each column's first indicator."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    @property
    def places(self) -> dict[str, str]:
        """A mapping from each input column to the index column added by :meth:`with_places`."""
        return {name: f"_place{i}" for i, name in enumerate(self.sizes)}

    def positions(self) -> DataFrame:
        """Return the ``position``, ``column`` and ``level`` of each indicator."""
        offset = coalesce(
            *[
                when(col("column") == name, start)
                for name, start in self.starts.items()
            ],
            lit(0),
        )
        return self.levels.table.select(
            (offset + col("place")).alias("position"), "column", "level"
        )

    def transform(
        self, df: DataFrame, output_col: str = "indicators", sparse: bool = False
    ) -> DataFrame:
        """Add the one-hot array, or a Spark ML vector if ``sparse``. Unseen levels are encoded as all zeros."""
        indicators = (
            indicator_vector(self.size, self.indices()) if sparse else self.indicators()
        )
        return (
            self.with_places(df)
            .withColumn(output_col, indicators)
            .drop(*self.places.values())
        )

    def with_places(self, df: DataFrame) -> DataFrame:
        """Add each level's index within its column, or null for an unseen level."""
        return with_level_values(df, self.levels, col("place"), self.places)

    def indicators(self) -> Column:
        """Return the dense one-hot array. Requires the columns added by :meth:`with_places`."""
        blocks = ["CAST(array() AS array<int>)"]
        for index_col, size in zip(self.places.values(), self.sizes.values()):
            one_hot_expr = f"concat(array_repeat(0, {index_col}), array(1), array_repeat(0, {size - 1} - {index_col}))"
            blocks.append(f"coalesce({one_hot_expr}, array_repeat(0, {size}))")
        return concat(*map(expr, blocks))

    def indices(self) -> Column:
        """Return the nonzero indices, at a cost independent of cardinality. Apply :meth:`with_places` first."""
        positions = [
            col(self.places[name]) + offset for name, offset in self.starts.items()
        ]
        return array_compact(array(*positions).cast("array<int>"))


@dataclass(frozen=True)
class Standardization:
    """The mean and population standard deviation of each column's finite values, or None if it has none."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardization:
        """Compute the mean and standard deviation of all columns in one scan."""
        if not columns:
            return cls({}, {})
        values = [finite_or_null(name).cast("double") for name in columns]
        # Averaging a constant column can introduce rounding error, so it would not standardize to exactly 0.
        means = [
            when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
            for value in values
        ]
        stats = df.agg(array(*means), array(*map(stddev_pop, values))).first()
        return cls(dict(zip(columns, stats[0])), dict(zip(columns, stats[1])))

    def scaled(self, name: str) -> Column:
        """Return the z-score, or null for a non-finite value. Constant columns are divided by 1."""
        return (finite_or_null(name) - lit(self.means[name]).cast("double")) / (
            self.deviations[name] or 1.0
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_z`` for each column."""
        return df.withColumns({f"{name}_z": self.scaled(name) for name in self.means})


@dataclass(frozen=True)
class OrdinalEncoding:
    """Encodes each value as its 0-based rank among the column's distinct non-null values, in the type's sort order."""

    dictionaries: dict[str, Lookup]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OrdinalEncoding:
        """Rank each column's values. The dictionaries stay distributed, so cardinality is not limited."""

        def rank(name: str) -> Lookup:
            ranked_df = number_rows(
                df.select(name).filter(isnotnull(name)).distinct(), [name]
            )
            return Lookup(
                ranked_df.select(
                    name, col("row_index").cast("int").alias(f"{name}_code")
                )
            )

        return cls(
            dict(
                zip(
                    columns,
                    run_concurrently(
                        df.sparkSession, [partial(rank, name) for name in columns]
                    ),
                )
            )
        )

    def codes(self, name: str) -> DataFrame:
        """Return the lookup table mapping a column's values to ``<column>_code``."""
        return self.dictionaries[name].table

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column. Null and unseen values are encoded as null."""
        encoded_df = df
        for name, dictionary in self.dictionaries.items():
            encoded_df = dictionary.attach(encoded_df, [name], "left", df)
        return encoded_df

    def unseen(self) -> list[Column]:
        """Return one predicate per column that flags unseen values. Apply :meth:`transform` first."""
        return [isnotnull(name) & isnull(f"{name}_code") for name in self.dictionaries]


@dataclass(frozen=True)
class TabularEncoding:
    """Concatenates one-hot, standardized and ordinal features into a single feature array."""

    one_hot: OneHotEncoding
    standardization: Standardization
    ordinal: OrdinalEncoding

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> TabularEncoding:
        """Fit all three encodings using only ``df``."""
        fit_jobs = [
            lambda: OneHotEncoding.fit(df, spec.unordered),
            lambda: Standardization.fit(df, spec.numeric),
            lambda: OrdinalEncoding.fit(df, spec.ordinal),
        ]
        return cls(*run_concurrently(df.sparkSession, fit_jobs))

    def positions(self) -> DataFrame:
        """Return the ``position`` and ``name`` of each element of the feature array."""
        indicator_name = expr(
            "concat(`column`, coalesce(concat('=', level), ' is null')) AS name"
        )
        names = enumerate(
            [*self.standardization.means, *self.ordinal.dictionaries], self.one_hot.size
        )
        scalars_df = create_small_dataframe(
            self.one_hot.levels.table.sparkSession, names, "position int, name string"
        )
        return (
            self.one_hot.positions()
            .select("position", indicator_name)
            .union(scalars_df)
        )

    @property
    def feature_names(self) -> list[str]:
        """The names from :meth:`positions`, collected into a list with one entry per encoded feature."""
        return [name for _, name in sorted(self.positions().collect())]

    def transform(
        self,
        df: DataFrame,
        strict: bool = False,
        sparse: bool = False,
        fill_value: float = math.nan,
    ) -> DataFrame:
        """Add ``features`` and ``has_unseen``. If ``strict``, a row with an unseen level fails the job.

        If ``sparse``, the features are a Spark ML vector instead of an array, with nulls replaced by ``fill_value``.
        """
        indices = self.one_hot.places.values()
        codes = [f"{name}_code" for name in self.ordinal.dictionaries]
        if sparse:
            features = self.vector(fill_value)
        else:
            features = concat(
                self.one_hot.indicators().cast("array<double>"), self._values()
            )
        unseen_flags = array(*map(isnull, indices), *self.ordinal.unseen(), lit(False))
        has_unseen = array_contains(unseen_flags, True)
        if strict:
            levels_json = to_json(
                struct(*self.one_hot.sizes, *self.ordinal.dictionaries)
            )
            unseen_error = raise_error(
                concat(lit("A level was not seen in fitting: "), levels_json)
            )
            features = when(has_unseen, unseen_error).otherwise(features)
        return (
            self.with_codes(df)
            .withColumns({"features": features, "has_unseen": has_unseen})
            .drop(*indices, *codes)
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the one-hot index columns and the ordinal code columns."""
        return self.one_hot.with_places(self.ordinal.transform(df))

    def vector(self, fill_value: float) -> Column:
        """Return a sparse feature vector with one entry per input column. Apply :meth:`with_codes` first."""
        size = (
            self.one_hot.size
            + len(self.standardization.means)
            + len(self.ordinal.dictionaries)
        )
        one_hot_indices = self.one_hot.indices()
        indices = concat(
            one_hot_indices,
            lit(list(range(self.one_hot.size, size))).cast("array<int>"),
        )
        values = F.transform(
            self._values(), lambda value: coalesce(value, lit(float(fill_value)))
        )
        return sparse_vector(
            size,
            indices,
            concat(array_repeat(lit(1.0), F.size(one_hot_indices)), values),
        )

    def _values(self) -> Column:
        codes = [f"{name}_code" for name in self.ordinal.dictionaries]
        return array(
            *map(self.standardization.scaled, self.standardization.means), *codes
        ).cast("array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding to a new directory."""
        self.one_hot.levels.table.write.parquet(f"{path}/levels")
        for i, dictionary in enumerate(self.ordinal.dictionaries.values()):
            dictionary.table.write.parquet(f"{path}/ordinal-{i}")
        metadata = {"sizes": self.one_hot.sizes, "moments": vars(self.standardization)}
        write_json(
            spark,
            f"{path}/encoding.json",
            metadata | {"ordinal": list(self.ordinal.dictionaries)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TabularEncoding:
        """Load an encoding written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/encoding.json")
        one_hot = OneHotEncoding(
            Lookup(spark.read.parquet(f"{path}/levels")), metadata["sizes"]
        )
        ranks = {
            name: Lookup(spark.read.parquet(f"{path}/ordinal-{i}"))
            for i, name in enumerate(metadata["ordinal"])
        }
        return cls(
            one_hot, Standardization(**metadata["moments"]), OrdinalEncoding(ranks)
        )
