"""Discretise raw tabular features into the integer bins that trees split on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyarrow.compute import index_in
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from calibrant.functions.numeric import finite_or_null
from calibrant.models.encoding import FeatureSpec
from calibrant.models.trees import Tree
from calibrant.operators.joins import Lookup, estimate_size_bytes
from calibrant.operators.ordering import running_totals
from calibrant.session import materialize, create_small_dataframe

ORDERED_BINS = 255


@dataclass(frozen=True)
class BinnedFeature:
    """Bin definition for one input column. ``marks`` holds upper bin edges if ``ordered``, else categorical levels.

    Bin 0 is reserved for missing values. Categorical (unordered) features have an extra last bin for unlisted levels.
    """

    name: str
    ordered: bool
    is_text: bool
    marks: list

    @property
    def n_bins(self) -> int:
        """The number of bins."""
        return 1 + len(self.marks) + (not self.ordered)

    def value(self) -> Column:
        """Return the input column in the form that :meth:`bins` expects."""
        return (
            col(self.name).cast("string")
            if self.is_text
            else finite_or_null(self.name).cast("double")
        )

    def bins(self, values: pa.Array) -> np.ndarray:
        """Return the bin index of each value."""
        if self.ordered and self.is_text:
            # Strings are compared as Python objects, so dictionary-encode them to look up each distinct value once.
            encoded = values.fill_null("").dictionary_encode()
            distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
            indices = (
                np.array(self.marks, object)
                .searchsorted(distinct)
                .take(encoded.indices.to_numpy())
            )
        elif self.ordered:
            indices = np.array(self.marks, float).searchsorted(
                values.fill_null(0.0).to_numpy(zero_copy_only=False)
            )
        else:
            indices = (
                index_in(values, pa.array(self.marks, values.type))
                .fill_null(len(self.marks))
                .to_numpy()
            )
        return np.minimum(indices + 1, self.n_bins - 1) * values.is_valid().to_numpy(
            zero_copy_only=False
        )


@dataclass(frozen=True)
class Binning:
    """Bin definitions for training. Categorical levels stay in a distributed table, so cardinality is unlimited.

    Attributes:
        features: The ordered features with their bin edges, and the categorical features without their levels.
        levels: Lookup table with the ``feature`` index, ``text`` and 1-based bin index (``place``) of each
            level that has its own bin.
        n_levels: The number of levels per feature in the lookup table.
    """

    features: list[BinnedFeature]
    levels: Lookup
    n_levels: list[int]

    @property
    def offsets(self) -> np.ndarray:
        """The offsets from :func:`bin_offsets`, adjusted to include a bin for every level in the lookup table."""
        return bin_offsets(self.features) + np.cumsum([0, *self.n_levels])

    def inputs(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols``, then the value of each ordered feature and the bin of each categorical one."""
        columns, joined = [], df
        for index, feature in enumerate(self.features):
            column = feature.value()
            if not feature.ordered:
                bin_col = f"_place{index}"
                levels = (
                    self.levels.table.filter(f"feature = {index}")
                    .select("text", "place")
                    .toDF("_level", bin_col)
                )
                joined, keys = (
                    frame.withColumn("_level", column) for frame in (joined, df)
                )
                joined = Lookup(levels, self.levels.size_bytes).attach(
                    joined, ["_level"], "left", keys
                )
                column = when(column.isNull(), 0).otherwise(
                    coalesce(bin_col, lit(self.n_levels[index] + 1))
                )
            columns.append(column.alias(f"_input{index}"))
        return joined.select(*passthrough_cols, *columns)

    def for_scoring(
        self, trees: Sequence[Tree]
    ) -> tuple[list[BinnedFeature], list[Tree]]:
        """Return features pruned to the levels that ``trees`` split on, and the trees reindexed to match."""
        offsets = self.offsets.tolist()
        split_bins = {
            (feature, first)
            for tree in trees
            for _, feature, first, _, _ in tree.splits
        }
        used = [
            (index, first - offsets[index])
            for index, first in split_bins
            if not self.features[index].ordered
        ]
        keys = broadcast(
            create_small_dataframe(
                self.levels.table.sparkSession, used, "feature int, place bigint"
            )
        )
        used_levels = (
            self.levels.table.join(keys, ["feature", "place"])
            .select("feature", "place", "text")
            .collect()
        )
        features = [
            replace(feature, marks=list(feature.marks)) for feature in self.features
        ]
        bin_map = {}
        for index, local_bin, level in sorted(used_levels):
            features[index].marks.append(level)
            bin_map[offsets[index] + local_bin] = len(features[index].marks)
        new_offsets = bin_offsets(features).tolist()

        def reindex_split(leaf: int, index: int, *bins: int) -> tuple[int, ...]:
            new_bins = (
                (
                    old
                    if old < 0
                    else new_offsets[index] + bin_map.get(old, old - offsets[index])
                )
                for old in bins
            )
            return leaf, index, *new_bins

        return features, [
            Tree([reindex_split(*split) for split in tree.splits], tree.values)
            for tree in trees
        ]


def fit_bins(df: DataFrame, spec: FeatureSpec, min_leaf_rows: int = 1) -> Binning:
    """Fit one bin per distinct value, using exact quantiles for ordered features with over ``ORDERED_BINS`` values.

    Every categorical level with at least ``min_leaf_rows`` rows gets a bin, regardless of cardinality. No split
    could isolate a rarer level, so omitting its bin does not change the trees.
    """
    types = {field.name: field.dataType for field in df.schema}
    features = [
        BinnedFeature(
            name,
            name not in spec.unordered,
            name in spec.unordered or types[name] == StringType(),
            [],
        )
        for name in spec.names
    ]

    def to_struct(index: int, feature: BinnedFeature) -> Column:
        value_cols = {
            "number": lit(None).cast("double"),
            "text": lit(None).cast("string"),
        }
        if isinstance(types[feature.name], NumericType):
            value_cols["number"] = col(feature.name).cast("double")
        value_cols["text" if feature.is_text else "number"] = feature.value()
        fields = {"feature": lit(index), "ordered": lit(feature.ordered), **value_cols}
        return struct(*[value.alias(name) for name, value in fields.items()])

    values = df.select(
        inline(array(*[to_struct(*item) for item in enumerate(features)]))
    )
    counts = (
        values.dropna("all", subset=["number", "text"])
        .groupBy(values.columns)
        .agg(F.count("*").alias("rows"))
    )
    counts = counts.filter(f"ordered OR rows >= {min_leaf_rows}").withColumn(
        "values", lit(1)
    )
    totals = running_totals(counts, ["number", "text"], ["rows", "values"], ["feature"])
    after, before = (
        f"{ORDERED_BINS} * ({rank}) div total_rows"
        for rank in ("running_rows", "running_rows - rows")
    )
    bins = totals.filter(
        f"NOT ordered OR total_values <= {ORDERED_BINS} OR {after} > {before}"
    )
    bins = materialize(
        bins.selectExpr(
            "feature", "ordered", "number", "text", "running_values AS place"
        )
    )

    edges = expr("sort_array(collect_list(IF(ordered, struct(number, text), NULL)))")
    summary = (
        bins.groupBy("feature")
        .agg(edges, expr("count_if(NOT ordered)"), estimate_size_bytes(bins))
        .collect()
    )
    n_levels = [0] * len(features)
    for index, feature_edges, count, _ in summary:
        n_levels[index] = count
        features[index].marks.extend(
            value if text is None else text for value, text in feature_edges
        )
    levels = bins.filter("NOT ordered").select("feature", "text", "place")
    return Binning(features, Lookup(levels, sum(row[-1] for row in summary)), n_levels)


def bin_offsets(features: Sequence[BinnedFeature]) -> np.ndarray:
    """Return the global index of each feature's first bin, followed by the total number of bins."""
    return np.cumsum([0, *(feature.n_bins for feature in features)])


def bin_matrix(
    features: Sequence[BinnedFeature], columns: Sequence[pa.Array]
) -> np.ndarray:
    """Return the global bin indices for a batch of rows, with shape (features, rows)."""
    offsets = bin_offsets(features)
    bins = [
        offset + feature.bins(column)
        for offset, feature, column in zip(offsets, features, columns)
    ]
    return np.array(bins, np.min_scalar_type(-offsets[-1]))
