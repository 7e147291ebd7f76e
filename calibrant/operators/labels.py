"""Select classification labels and convert between label names and integer codes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
)

from calibrant.functions.arrays import constant_array
from calibrant.functions.numeric import ColumnOrName, column


@dataclass(frozen=True)
class LabelDictionary:
    """Label names in code point order; a label's code is its 0-based index."""

    names: tuple[str, ...]

    @classmethod
    def of(cls, names: Iterable[str]) -> LabelDictionary:
        """Build a dictionary from the given names, deduplicated and sorted."""
        return cls(tuple(sorted(set(names))))

    @classmethod
    def most_frequent(
        cls, rows: DataFrame, label: str, n_labels: int
    ) -> LabelDictionary:
        """Build a dictionary of the ``n_labels`` most frequent non-null labels, breaking ties by name."""
        counts = (
            rows.filter(isnotnull(label)).groupBy(label).agg(count("*").alias("_rows"))
        )
        return cls.of(
            row[label] for row in counts.orderBy(desc("_rows"), label).take(n_labels)
        )

    def as_array(self) -> Column:
        """Return the label names as a constant array column."""
        return constant_array(self.names, "string")

    def encode(self, name: ColumnOrName) -> Column:
        """Return the code for a label name, or null if the name is not in the dictionary."""
        return (nullif(array_position(self.as_array(), column(name)), lit(0)) - 1).cast(
            "int"
        )

    def decode(self, code: ColumnOrName) -> Column:
        """Return the name for a label code, or null if the code is not in the dictionary."""
        return get(self.as_array(), column(code))

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Filter to rows whose label is in the dictionary, and add ``label_code``."""
        return rows.filter(col(label).isin(*self.names)).withColumn(
            "label_code", self.encode(label)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the dictionary as a DataFrame of ``label_code`` and ``label_name``."""
        return spark.range(1, numPartitions=1).select(
            posexplode(self.as_array()).alias("label_code", "label_name")
        )
