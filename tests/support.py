"""Shared test helpers."""

from __future__ import annotations

import importlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from calibrant.plans.catalog import SUBJECTS

NAN, INF = math.nan, math.inf

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for subject in SUBJECTS
    for name, statement in vars(
        importlib.import_module(f"{subject.__name__}.sql")
    ).items()
    if name.endswith("_SQL")
}


def side_by_side(tasks: dict[object, Callable]) -> dict[object, Future]:
    """Run tasks concurrently and return their completed futures.

    Intended for tasks that each leave most cores idle. A task's exception is raised only when its result is requested.
    """
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def finite(value: float | None) -> bool:
    """Return whether the value is non-null and finite."""
    return value is not None and math.isfinite(value)


def threshold(scores: list[float], alpha: float) -> float:
    """Compute the reference conformal threshold by sorting the scores."""
    return [*sorted(scores), INF][
        math.ceil((len(scores) + 1) * (1 - Fraction(str(alpha)))) - 1
    ]


def quantile_bin(rank: int, n_rows: int, n_bins: int) -> int:
    """Return the quantile bin for a 0-based rank."""
    return max(0, math.ceil(Fraction(n_bins * rank, max(n_rows - 1, 1))) - 1)


def group_rows_by(rows: list[Row], column: str) -> dict[object, list[Row]]:
    """Group collected rows by the given column."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(folder: str | Path, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the Parquet tables in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that the DataFrame's columns and rows match the SQL result, ignoring row order and rounding error."""
    result = run_sql(folder, sql)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(collect_sorted_rows(df), result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal, ignoring row order and rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_quantile_bins(values_and_bins: list[tuple], n_bins: int) -> None:
    """Assert that the bins have the expected sizes and are ordered by value, within a small tolerance."""
    ordered = sorted((bin_index, value) for value, bin_index in values_and_bins)
    assert [pair[0] for pair in ordered] == [
        quantile_bin(rank, len(ordered), n_bins) for rank in range(len(ordered))
    ]
    assert all(lower[1] < upper[1] + 1e-5 for lower, upper in pairwise(ordered))


def assert_stratified(strata_and_splits: list[tuple], sizes: dict[str, int]) -> None:
    """Assert that each split has the requested size and is stratified.

    Splits are checked in order against a largest-remainder allocation of the rows not yet sampled.
    """
    remaining = Counter(stratum for stratum, _ in strata_and_splits)
    for name, size in sizes.items():
        sampled = Counter(
            stratum for stratum, split in strata_and_splits if split == name
        )
        assert sampled.total() == size
        quotas = {
            stratum: Fraction(n * size, remaining.total())
            for stratum, n in remaining.items()
        }
        extras = [
            extra
            for _, extra in sorted(
                (quota % 1, sampled[key] - quota // 1) for key, quota in quotas.items()
            )
        ]
        assert set(extras) <= {0, 1} and extras == sorted(extras)
        remaining -= sampled


def _close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, value is None
    return 1, float(f"{value:.7g}") if isinstance(value, float) else value
