"""Constant arrays and sparse vectors."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, from_json, lit, struct, to_json
from pyspark.sql.types import StructType


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array from a single JSON literal, avoiding the per-element expressions that ``lit`` creates."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse Spark ML vector from arrays of ascending indices and their values, without a Python UDF.

    Uses ``from_json`` because Spark's only built-in constructor creates dense vectors.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()])
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def indicator_vector(size: int, indices: Column) -> Column:
    """Build a :func:`sparse_vector` with ones at the given indices."""
    return sparse_vector(size, indices, array_repeat(lit(1), F.size(indices)))
