"""Checks for non-finite values, and exact decimal arithmetic on counts."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def is_finite_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and greater than zero."""
    return is_finite(value) & (column(value) > 0)


def as_written(fraction: float) -> Decimal:
    """Convert to ``Decimal`` via ``str`` to avoid floating-point error: ``1 - as_written(0.7)`` is exactly 0.3."""
    return Decimal(str(fraction))


def exact_share(count: ColumnOrName, fraction: float | Decimal) -> Column:
    """Compute ``count * fraction`` as a decimal to avoid off-by-one errors when rounding."""
    return column(count).cast("decimal(19,0)") * lit(as_written(fraction))
