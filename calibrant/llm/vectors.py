"""Shared vector search utilities: input validation, bounded-size blocking and top-k tracking.

A search table has the columns ``id`` and ``vector``. Ties are always broken by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from calibrant.functions.numeric import is_finite
from calibrant.functions.randomness import shuffle_key
from calibrant.llm.batches import MEGABYTE, flatten_lists
from calibrant.llm.frames import bottom_k_sample
from calibrant.operators.joins import Lookup
from calibrant.session import materialize_columns

BLOCK_BYTES = 16 * MEGABYTE
MATCHES_SCHEMA = "query_id long, vec_id long, score {}"


def filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``(id, vector)`` in double precision, dropping rows with nulls or non-finite vector components."""
    vectors_df = rows.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    return vectors_df.filter(col("id").isNotNull() & forall("vector", is_finite))


def norm(vector: str) -> Column:
    """Return the Euclidean (L2) norm of a vector column."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def rows_per_block(width: int) -> int:
    """Return the number of vectors of dimension ``width`` that fit in one block."""
    return max(BLOCK_BYTES // (8 * (width + 8)), 1)


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def sample_vectors(
    df: DataFrame, n_rows: int, size: int, seed: int, salt: str
) -> pa.Table:
    """Collect a seeded sample of at most ``size`` of the DataFrame's ``n_rows`` rows, in random order."""
    keyed_df = df.select("id", "vector", shuffle_key("id", seed, salt).alias("ticket"))
    return bottom_k_sample(keyed_df, n_rows, size).toArrow()


def block_nested_loop_join(
    candidates: DataFrame,
    queries: DataFrame,
    width: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` so that each query-candidate pair in the same ``cell`` is compared exactly once.

    Both sides of a cell are hash-partitioned into blocks, with one call per pair of blocks. A task holds about
    two blocks regardless of cell size, and no rows are dropped.
    """
    sides = {"candidate": candidates, "query": queries}
    block_counts = [
        df.groupBy("cell").agg(
            ceil(count("*") / rows_per_block(width)).alias(f"{side}_blocks")
        )
        for side, df in sides.items()
    ]
    block_lookup = Lookup(
        materialize_columns(block_counts[0].join(block_counts[1], "cell"))
    )

    def group_blocks(side: str, other_side: str):
        block_cols = {
            f"{side}_block": pmod(xxhash64("id"), col(f"{side}_blocks")),
            f"{other_side}_block": explode(
                sequence(lit(0), col(f"{other_side}_blocks") - 1)
            ),
        }
        df = (
            block_lookup.attach(sides[side], ["cell"])
            .withColumns(block_cols)
            .drop("candidate_blocks", "query_blocks")
        )
        return df.toDF(*df.columns).groupBy("cell", "candidate_block", "query_block")

    def search(candidate_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            search_fn(candidate_block, query_block)
            if len(candidate_block) and len(query_block)
            else pa.table({})
        )

    return (
        group_blocks("candidate", "query")
        .cogroup(group_blocks("query", "candidate"))
        .applyInArrow(search, schema)
    )


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` matches, with duplicates removed."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


class TopKMatches:
    """Tracks the running top ``k`` matches for each query within one pair of blocks.

    ``floor`` is the minimum score needed to enter each query's top ``k``. Scores are summed in component order,
    so they are exact for integers and, for doubles, depend only on the two vectors.
    """

    def __init__(
        self,
        candidates: pa.Table,
        queries: pa.Table,
        width: int,
        k: int,
        skip_own: bool,
    ):
        self.candidates = vectors_to_matrix(candidates["vector"], width)
        self.queries = vectors_to_matrix(queries["vector"], width)
        self.floor = np.full(len(queries), -np.inf)
        self._candidate_ids = candidates["id"].to_numpy()
        self._query_ids = queries["id"].to_numpy()
        self._k, self._skip_own = k, skip_own
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.zeros((len(queries), k), self.candidates.dtype)
        self._counts = np.zeros(len(queries), np.int64)

    def contenders(self) -> np.ndarray:
        """Return indices of candidates eligible for a top ``k``: the ``k + 1`` smallest ids per distinct vector."""
        vector_bytes = self.candidates.view(f"V{self.candidates.strides[0]}").ravel()
        group_ids = np.unique(vector_bytes, return_inverse=True)[1]
        order = np.lexsort((self._candidate_ids, group_ids))
        order = order[
            _differs_from_previous(group_ids[order], self._candidate_ids[order])
        ]
        return order[_places(group_ids[order]) <= self._k]

    def offer(self, query_indices: np.ndarray, candidate_indices: np.ndarray) -> None:
        """Score the given query-candidate pairs by dot product and update the top ``k``."""
        batch_size = max(MEGABYTE // self.candidates.strides[0], 1)
        for i in range(0, len(query_indices), batch_size):
            query_batch = query_indices[i : i + batch_size]
            candidate_batch = candidate_indices[i : i + batch_size]
            scores = np.cumsum(
                self.queries[query_batch] * self.candidates[candidate_batch], axis=1
            )[:, -1]
            eligible = scores >= self.floor[query_batch]
            if self._skip_own:
                eligible &= (
                    self._candidate_ids[candidate_batch] != self._query_ids[query_batch]
                )
            self._merge(
                query_batch[eligible],
                self._candidate_ids[candidate_batch[eligible]],
                scores[eligible],
            )

    def table(self) -> pa.Table:
        """Return the matches as an Arrow table of ``(query_id, vec_id, score)``."""
        query, rank = np.nonzero(np.arange(self._k) < self._counts[:, None])
        columns = [
            self._query_ids[query],
            self._ids[query, rank],
            self._scores[query, rank],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _merge(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_queries = np.unique(query)
        row, rank = np.nonzero(
            np.arange(self._k) < self._counts[affected_queries, None]
        )
        query = np.concatenate([query, affected_queries[row]])
        ids = np.concatenate([ids, self._ids[affected_queries[row], rank]])
        scores = np.concatenate([scores, self._scores[affected_queries[row], rank]])
        order = np.lexsort((ids, -scores, query))
        order = order[_differs_from_previous(query[order], ids[order])]
        rank = _places(query[order])
        order = order[rank < self._k]
        rank = rank[rank < self._k]
        self._ids[query[order], rank], self._scores[query[order], rank] = (
            ids[order],
            scores[order],
        )
        np.maximum.at(self._counts, query[order], rank + 1)
        full_queries = affected_queries[self._counts[affected_queries] == self._k]
        self.floor[full_queries] = self._scores[full_queries, -1]


def _differs_from_previous(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    differs = np.ones(len(ids), bool)
    differs[1:] = (groups[1:] != groups[:-1]) | (ids[1:] != ids[:-1])
    return differs


def _places(sorted_groups: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)
