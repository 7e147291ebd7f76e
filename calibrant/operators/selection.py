"""Exact order statistics per group, without a full sort.

Thresholds, exact split sizes and quantile bins all require selecting the row at rank k. The first
scan counts rows in narrow value buckets, called cells. These counts identify the cell containing each
target rank and the number of rows before it. Oversized cells are subdivided by additional counting
scans, and the final scan sorts only the rows in the selected cells. Counts are partially aggregated
before the shuffle and no task sorts more than one bounded cell at a time, so skewed groups and
heavily tied values cost no more than other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, struct

from calibrant.operators.joins import (
    Lookup,
    null_safe_join,
    lookup_join,
    estimate_size_bytes,
)
from calibrant.session import materialize

MAX_CELL_ROWS = 200_000
_SUBDIVISIONS = 4096

# 16 cells per power of two, on either side of zero: about 4% wide at any scale, with no need to know
# the range beforehand. 20000 exceeds 16 times the largest binary exponent of a double.
_CELL_EXPR = """
    CASE WHEN isnan(double(_v0)) THEN NULL
         WHEN _v0 = 0 THEN 0
         ELSE int(signum(_v0) * (least(rint(16 * log2(abs(double(_v0)))), 20000) + 20000))
    END"""

# Hashes are uniform over the 64-bit integers, so their top ten bits give 1,024 balanced cells.
_HASH_CELL_EXPR = "int(shiftright(_v0, 54))"

# Accumulate the sizes of a group's sorted cells to find the one that contains `rank`.
_LOCATE_RANK_EXPR = """
    aggregate(_cells._size, named_struct('seen', _before, 'before', _before, 'position', 0),
              (walk, size) -> IF(walk.seen + size < rank,
                  named_struct('seen', walk.seen + size, 'before', walk.seen + size,
                               'position', walk.position + 1),
                  named_struct('seen', walk.seen + size, 'before', walk.before,
                               'position', walk.position)))"""


def order_statistics(
    rows: DataFrame,
    order: Sequence[str],
    ranks: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
    pools: DataFrame | None = None,
    hashed: bool = False,
) -> Lookup:
    """Find the values at the given ranks within each group.

    Args:
        rows: The input. It is scanned at least twice, so it must be deterministic.
        order: Numeric sort columns. Columns after the first break ties and must not be null.
            Rows whose first column is null or NaN are not ranked.
        ranks: A function that receives one row per group with its ``by`` columns, ``n`` (ranked rows)
            and ``n_missing`` (unranked rows). It must keep all columns and add the 1-based target
            ``rank``, repeating a group's row to request multiple ranks.
        by: The grouping columns.
        pools: A mapping table for overlapping groups. Each row maps a subset of ``rows``, identified
            by the columns the two tables share, to a group, identified by the ``by`` columns. Each
            subset is counted once, regardless of how many groups it belongs to.
        hashed: Whether the first ``order`` column is a 64-bit hash, which allows finer cells.

    Returns:
        The rows produced by ``ranks``, with the ``order`` values of the row at each rank. These are
        null if the rank is outside ``1..n``. The table's size is known, but the final scan is
        evaluated lazily.
    """
    search = _CellSearch(
        rows, order, by, pools, _HASH_CELL_EXPR if hashed else _CELL_EXPR
    )
    cells = search.locate(ranks(search.histograms()))
    while True:
        cells = materialize(cells)
        size_bytes, needs_subdivision = cells.agg(
            estimate_size_bytes(cells), bool_or(search.crowded)
        ).first()
        if not needs_subdivision:
            return Lookup(search.pick(cells, size_bytes), size_bytes)
        cells = cells.filter(~search.crowded).unionByName(
            search.narrow(cells.filter(search.crowded), size_bytes)
        )


class _CellSearch:
    """Histogram-based selection steps for :func:`order_statistics`.

    The search state is a table of cells. Each cell covers the ``_size`` rows between the bounds ``_lo<i>``
    and ``_hi<i>`` of each sort column and lists the ``_targets`` whose ranks fall within it. ``_before``
    is the number of preceding rows, and ``_cell`` is the cell ID assigned in the first scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        by: Sequence[str],
        pools: DataFrame | None,
        cell_expr: str,
    ):
        self.order = list(order)
        self.by = list(by)
        self.pools = pools
        self.part = (
            self.by
            if pools is None
            else [name for name in pools.columns if name in rows.columns]
        )
        self.axes = range(len(self.order))
        self.values = [f"_v{i}" for i in self.axes]
        self.bounds = [f"_{side}{i}" for i in self.axes for side in ("lo", "hi")]
        self.rows = rows.select(*self.part, *self.order).toDF(*self.part, *self.values)
        self.rows = self.rows.withColumn("_cell", expr(cell_expr))
        is_splittable = " OR ".join(
            f"double(_lo{i}) < double(_hi{i})" for i in self.axes
        )
        self.crowded = expr(
            f"coalesce(_size > {MAX_CELL_ROWS} AND ({is_splittable}), false)"
        )

    def histograms(self) -> DataFrame:
        """Return one row per group with its row counts and a sorted array of its non-empty cells."""
        cells = self._count(self.rows, [*self.part, "_cell"])
        if self.pools is not None:
            bound_aggs = [
                f"{'min' if name.startswith('_lo') else 'max'}({name}) AS {name}"
                for name in self.bounds
            ]
            cells = (
                lookup_join(cells, self.pools, self.part)
                .groupBy(*self.by, "_cell")
                .agg(*map(expr, ["sum(_size) AS _size", *bound_aggs]))
            )
        return cells.groupBy(*self.by).agg(
            expr("coalesce(sum(IF(_cell IS NULL, 0, _size)), 0) AS n"),
            expr("coalesce(sum(IF(_cell IS NULL, _size, 0)), 0) AS n_missing"),
            expr("0L AS _before"),
            self._in_order("_cell"),
        )

    def locate(self, targets: DataFrame) -> DataFrame:
        """Find the cell in each target's ``_cells`` that contains its rank, and group the targets by cell."""
        target = struct(*targets.drop("_cells", "_before").columns).alias("_target")
        containing_cell = (
            "inline_outer(IF(rank >= 1, slice(_cells, _walk.position + 1, 1), NULL))"
        )
        return (
            targets.select(
                *self.by,
                "rank",
                "_cells",
                target,
                expr(f"{_LOCATE_RANK_EXPR} AS _walk"),
            )
            .select(
                *self.by,
                "_target",
                expr("_walk.before AS _before"),
                expr(containing_cell),
            )
            .groupBy(*self.by, "_before", "_cell", "_size", *self.bounds)
            .agg(expr("collect_list(_target) AS _targets"))
        )

    def narrow(self, cells: DataFrame, size_bytes: int) -> DataFrame:
        """Split each cell into equal-width slices on its first non-constant sort column and reassign its targets."""
        when_clauses = " ".join(
            f"WHEN double(_lo{i}) < double(_hi{i}) "
            f"THEN (double(_v{i}) - double(_lo{i})) / (double(_hi{i}) - double(_lo{i})) "
            f"WHEN _lo{i} < _hi{i} THEN (_v{i} - _lo{i}) / (_hi{i} - _lo{i})"
            for i in self.axes
        )
        cell_rows = self._inside(cells, size_bytes)
        sliced = cell_rows.withColumn(
            "_slice", expr(f"floor({_SUBDIVISIONS} * CASE {when_clauses} END)")
        )
        keys = [*self.by, "_before"]
        slices = (
            self._count(sliced, [*keys, "_cell", "_slice"])
            .groupBy(*keys)
            .agg(self._in_order("_slice"))
        )
        return self.locate(
            null_safe_join(cells, slices, keys).selectExpr(
                "inline(_targets)", "_before", "_cells"
            )
        )

    def pick(self, cells: DataFrame, size_bytes: int) -> DataFrame:
        """Select the values at each target rank, skipping the sort for cells whose rows are all equal."""
        cells_to_sort = cells.filter(" OR ".join(f"_lo{i} < _hi{i}" for i in self.axes))
        keys = [*self.by, "_before", "_cell"]
        cell_rows = self._inside(cells_to_sort, size_bytes).select(
            *keys, struct(*self.values).alias("_member")
        )
        lower_bounds = expr(
            f"struct({', '.join(f'_lo{i} AS _v{i}' for i in self.axes)}) AS _lowest"
        )
        agg_exprs = [
            "sort_array(collect_list(_member)) AS _members",
            "any_value(_targets, true) AS _targets",
            "any_value(_lowest, true) AS _lowest",
        ]
        values_at_ranks = """inline(transform(_targets, target -> named_struct(
            '_target', target, '_found', coalesce(get(_members, int(target.rank - _before - 1)), _lowest))))"""
        return (
            cell_rows.unionByName(
                cells.select(*keys, "_targets", lower_bounds), allowMissingColumns=True
            )
            .groupBy(*keys)
            .agg(*map(expr, agg_exprs))
            .selectExpr(values_at_ranks)
            .select(
                "_target.*",
                *[
                    col(f"_found._v{i}").alias(name)
                    for i, name in enumerate(self.order)
                ],
            )
        )

    def _inside(self, cells: DataFrame, size_bytes: int) -> DataFrame:
        """Return the input rows that fall within ``cells``, each joined to its cell."""
        cells = cells.drop("_targets")
        if self.pools is None:
            cell_lookup = Lookup(cells, size_bytes)
        else:
            cell_lookup = Lookup(
                materialize(null_safe_join(cells, self.pools, self.by))
            )
        within_bounds = " AND ".join(
            f"_v{i} >= _lo{i} AND _v{i} <= _hi{i}" for i in self.axes
        )
        return cell_lookup.attach(self.rows, [*self.part, "_cell"]).filter(
            within_bounds
        )

    def _count(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        bound_aggs = [f"min(_v{i}) AS _lo{i}" for i in self.axes] + [
            f"max(_v{i}) AS _hi{i}" for i in self.axes
        ]
        return rows.groupBy(*keys).agg(*map(expr, ["count(*) AS _size", *bound_aggs]))

    def _in_order(self, position_col: str) -> Column:
        """Collect the cells into a sorted array. Its length is bounded by the number of cells, not the row count."""
        cell_struct = f"struct({position_col} AS _position, _cell, _size, {', '.join(self.bounds)})"
        return expr(
            f"sort_array(collect_list(IF(_cell IS NULL, NULL, {cell_struct}))) AS _cells"
        )
