"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from calibrant.operators.joins import lookup_join
from calibrant.session import materialize_columns

LINKS_PER_CONTRACTION = 1_000_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return a materialized ``(node, root)`` table for undirected edges given as two integer columns.

    ``root`` is the smallest node of the component, and has no row of its own. Between iterations the edges are
    coalesced into partitions of about ``LINKS_PER_CONTRACTION`` and contracted locally to stars, which eliminates
    most iterations. The edges of a high-degree node are only ever combined in an aggregation or a salted join.
    """
    edges = _contract_edges(edge_list.toDF("node", "root"))
    while not _are_disjoint_stars(edges):
        # Large-star: connect each node to the minimum root of its current root.
        large_star = lookup_join(edges, _get_min_roots(edges, "root"), ["root"], "left")
        large_star = materialize_columns(
            large_star.select(
                "node", coalesce("lowest", "root").alias("root")
            ).distinct()
        )
        # Small-star: connect each node's other roots to its minimum root.
        joined = lookup_join(large_star, _get_min_roots(large_star, "node"), ["node"])
        edges = _contract_edges(
            joined.selectExpr(
                "IF(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
    return edges


def local_roots(first: np.ndarray, second: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph over ``range(n_nodes)``."""
    roots = np.arange(n_nodes)
    while np.any(roots[first] != roots[second]):
        np.minimum.at(
            roots,
            np.maximum(roots[first], roots[second]),
            np.minimum(roots[first], roots[second]),
        )
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots


def spanning_forest(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum spanning forest of in-memory edges sorted best first (Boruvka's algorithm)."""
    forest, roots = edges[:0], np.arange(n_nodes)
    while len(edges) > 1:
        best_idx = np.unique(np.unique(roots[edges], return_index=True)[1] // 2)
        forest = np.concatenate([forest, edges[best_idx]])
        roots = local_roots(*forest.T, n_nodes)
        edges = edges[roots[edges[:, 0]] != roots[edges[:, 1]]]
    return np.concatenate([forest, edges])


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [np.column_stack(batch.columns) for batch in buffer]
        ).astype(np.int64)
        nodes, local_ids = np.unique(endpoints, return_inverse=True)
        roots = nodes[local_roots(*local_ids.reshape(-1, 2).T, len(nodes))]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LINKS_PER_CONTRACTION:
                yield contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield contract_to_stars(buffer)

    edges = materialize_columns(edges)
    n_partitions = edges.count() // LINKS_PER_CONTRACTION + 1
    return materialize_columns(
        edges.coalesce(n_partitions).mapInArrow(
            contract_partition, "node long, root long"
        )
    )


def _get_min_roots(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize_columns(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("role", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.min("role").alias("role"), count("*").alias("edges")
    )
    return node_stats.filter("role = 0 AND edges > 1").isEmpty()
