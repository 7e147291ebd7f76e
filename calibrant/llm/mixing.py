"""Mix data sources to target weights, where a document may belong to several sources.

1. Documents with the same set of sources are grouped into a *pool*. Allocation depends only on pool sizes.
2. :func:`source_targets` allocates a token budget across the sources by weight.
3. A minimum-cost flow (:mod:`calibrant.llm.flow`) determines how many tokens each pool supplies to each source,
   keeping repetition as low and as even as the targets allow. Each connected component is solved independently.
4. Each pool's documents are put in a seeded order, repeated per epoch, and each source gets a contiguous range.

The result is a small lookup table of ranges per pool, so applying a mixture shuffles no text. Nothing is collected
to the driver. A task sees one row per source or per pool, and a large pool's documents are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from calibrant.functions.numeric import ColumnOrName, column
from calibrant.functions.randomness import shuffle_key
from calibrant.llm.components import connected_components
from calibrant.llm.flow import route_tokens
from calibrant.llm.frames import unique_column_name, with_lookup
from calibrant.operators.joins import lookup_join
from calibrant.operators.ordering import running_totals
from calibrant.session import materialize_columns


def source_sizes(
    docs: DataFrame, sources: ColumnOrName = "sources", size: ColumnOrName = "size"
) -> DataFrame:
    """Return ``(source, source_size)``. A document counts in full for each source in its array, including null."""
    memberships = docs.select(
        explode(array_distinct(sources)).alias("source"),
        _token_count(size).alias("size"),
    )
    return materialize_columns(
        memberships.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def with_cycling_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources, in code point order with null last."""
    row_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight",
        get(lit([float(value) for value in weights]), row_index % len(weights)),
    )


def source_targets(
    sources: DataFrame, budget: float, max_repeats: int = 2
) -> DataFrame:
    """Add ``target``, each source's weighted share of ``budget`` tokens, to ``(source, source_size, weight)``.

    Targets are capped at ``max_repeats`` times the source's size. The excess is redistributed among the other sources
    until none exceeds its cap or all are capped. A null or non-positive weight gives a target of 0.
    """
    shares = sources.select(
        "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
    )
    shares = shares.withColumn(
        "ceiling",
        when(col("weight") > 0, max_repeats * col("source_size")).otherwise(0),
    )
    fill_window = Window.orderBy(try_divide("ceiling", "weight"), "source")
    preceding_rows = fill_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Water-filling: tokens per unit weight if only the preceding sources are capped. The final level is the maximum.
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    remaining_budget = budget - zeroifnull(F.sum("ceiling").over(preceding_rows))
    level = when(col("weight") > 0, try_divide(remaining_budget, remaining_weight))
    target = least("ceiling", col("weight") * F.max("level").over(all_rows))
    return materialize_columns(
        shares.withColumn("level", level)
        .withColumn("target", target)
        .drop("ceiling", "level")
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that assigns documents to sources.

    ``flows`` holds the ``tokens`` that each pool supplies to each source. ``stretches`` holds, per pool, the
    inclusive ``(epoch, ticket)`` range sampled for each source, where ``ticket`` is a seeded hash of the document key.
    """

    flows: DataFrame
    stretches: DataFrame
    max_repeats: int
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        targets: DataFrame,
        max_repeats: int = 2,
        seed: int = 0,
        key: str = "doc_id",
        sources: ColumnOrName = "sources",
        size: ColumnOrName = "size",
    ) -> Mixture:
        """Plan a mixture for ``(source, target)`` rows, sampling whole documents at most ``max_repeats`` times each.

        A range deviates from its flow by at most half a document at either end. Infeasible targets are met as far
        as possible. The result is deterministic for the same keys and seed, regardless of row order. ``docs`` is
        read twice, so sizes that are expensive to compute should be persisted first.

        A null or negative size counts as 0. A source without a target gets no documents. Rows in a pool with the
        same key, including null, all count and are sampled together. Empty input gives an empty mixture.
        """
        if max_repeats < 1:
            raise ValueError(
                f"A document must be allowed at least once, not {max_repeats} times."
            )
        doc_sizes = materialize_columns(
            docs.select(
                _pool(sources).alias("pool"),
                _ticket(key, seed).alias("ticket"),
                _token_count(size).alias("size"),
            )
            .groupBy("pool", "ticket")
            .agg(F.sum("size").alias("size"))
        )
        flows = _compute_flows(
            doc_sizes.groupBy("pool").agg(F.sum("size").alias("size")),
            targets,
            max_repeats,
        )
        return cls(
            flows,
            materialize_columns(_stretches(doc_sizes, flows, max_repeats)),
            max_repeats,
            seed,
        )

    def with_draws(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        sources: ColumnOrName = "sources",
        output: str = "drawn_for",
    ) -> DataFrame:
        """Add ``output``, an array with the assigned source for each time the document is sampled.

        A document without sources is never sampled. One of size 0, such as a null or empty text, uses no budget and
        is sampled if its hash falls in a range. An existing ``output`` column is replaced; all others are preserved.
        """
        ranges_col = unique_column_name(docs, f"{output.lower()}_stretches")

        def get_matching_ranges(epoch: int) -> Column:
            position = struct(
                lit(epoch).alias("epoch"), _ticket(key, self.seed).alias("ticket")
            )
            return F.filter(
                ranges_col,
                lambda entry: position.between(entry["first"], entry["last"]),
            )

        draws = transform(
            concat(*map(get_matching_ranges, range(self.max_repeats))),
            lambda entry: entry["source"],
        )
        docs_with_ranges = with_lookup(docs, ranges_col, _pool(sources), self.stretches)
        return docs_with_ranges.withColumn(output, coalesce(draws, array())).drop(
            ranges_col
        )

    def apply(
        self, docs: DataFrame, key: str = "doc_id", sources: ColumnOrName = "sources"
    ) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` emitted unchanged once per time it is sampled."""
        temp_col = unique_column_name(docs, "drawn_for")
        return (
            self.with_draws(docs, key, sources, temp_col)
            .withColumn(temp_col, explode(temp_col))
            .drop(temp_col)
        )


def _pool(sources: ColumnOrName) -> Column:
    return array_sort(array_distinct(column(sources).cast("array<string>")))


def _ticket(key: str, seed: int) -> Column:
    return shuffle_key(key, seed, "mixture")


def _token_count(size: ColumnOrName) -> Column:
    return greatest(column(size).cast("long"), lit(0))


def _compute_flows(pools: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Return ``(pool, source, tokens)``. A task loads the pools of one connected component, not its documents."""

    def solve(network: pa.Table) -> pa.Table:
        network = network.sort_by([("pool_name", "ascending"), ("source", "ascending")])
        names, sources, sizes, quotas = (
            network[name].to_pylist()
            for name in ("pool_name", "source", "size", "quota")
        )
        flow = route_tokens(
            dict(zip(names, sizes)),
            dict(zip(sources, quotas)),
            zip(names, sources),
            max_repeats,
        )
        return network.select(["pool", "source"]).append_column(
            "tokens", pa.array(flow.values(), pa.int64())
        )

    quotas = targets.groupBy(col("source").cast("string").alias("source")).agg(
        coalesce(F.round(F.sum("target")).cast("long"), lit(0)).alias("quota")
    )
    memberships = pools.withColumn("source", explode("pool"))
    edges = materialize_columns(
        lookup_join(memberships, materialize_columns(quotas), ["source"])
    )
    components = connected_components(
        edges.select(xxhash64("source"), xxhash64(get("pool", 0)))
    )
    return materialize_columns(
        lookup_join(
            edges.withColumn("node", xxhash64("source")), components, ["node"], "left"
        )
        .withColumns(
            {"network": coalesce("root", "node"), "pool_name": to_json("pool")}
        )
        .groupBy("network")
        .applyInArrow(solve, "pool array<string>, source string, tokens long")
        .filter("tokens > 0")
    )


def _stretches(doc_sizes: DataFrame, flows: DataFrame, max_repeats: int) -> DataFrame:
    """Concatenate each pool's epochs and assign each document to the source whose token range covers its midpoint."""
    range_ends = flows.withColumn(
        "end", F.sum("tokens").over(Window.partitionBy("pool").orderBy("source"))
    )
    doc_offsets = running_totals(
        doc_sizes, ["ticket"], ["size"], by=["pool"]
    ).withColumn("epoch", explode(lit(list(range(max_repeats)))))
    twice_midpoint = expr("2 * (epoch * total_size + running_size) - size")
    position = struct("epoch", "ticket")
    return (
        lookup_join(doc_offsets, materialize_columns(range_ends), ["pool"])
        .filter(
            (twice_midpoint >= expr("2 * (end - tokens)"))
            & (twice_midpoint < expr("2 * end"))
        )
        .groupBy("pool", "source")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .groupBy(col("pool").alias("key"))
        .agg(collect_list(struct("source", "first", "last")).alias("value"))
    )
