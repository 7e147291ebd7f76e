"""Key uniqueness checks and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from calibrant.functions.numeric import is_finite


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with ``n_rows`` and ``n_versions``; one version means the rows are identical."""
    versions = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    counts = versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    return counts.filter("n_rows > 1")


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` contains duplicates."""
    duplicate = find_duplicate_keys(rows.select(key), key).first()
    if duplicate is not None:
        raise ValueError(
            f"{key} is not unique: {duplicate[key]!r} stands on {duplicate['n_rows']:,} rows."
        )


def get_latest_values(
    rows: DataFrame, key: str, value: str, timestamp: str
) -> DataFrame:
    """Return the latest finite ``value`` and its ``timestamp`` for each key, taking the larger value on ties.

    This is a max aggregation, so the result does not depend on duplicates or on the order in which updates arrive.
    """
    latest = (
        rows.filter(is_finite(value))
        .groupBy(key)
        .agg(F.max(struct(timestamp, value)).alias("_latest"))
    )
    return latest.select(key, "_latest.*")
