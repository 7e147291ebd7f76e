"""Exact top-k maximum inner product search over vectors sorted by norm (based on Li et al., 2017).

The vectors are range-partitioned into buckets by descending norm. The largest-norm vectors give every query an
initial score threshold (the ``floor`` column). Two Cauchy-Schwarz bounds then prune the search:

* if ``|q| |x|`` is below the threshold, ``x`` and all vectors of smaller norm are pruned, so a query is sent
  only to the buckets that it needs, and terminates early within them;
* after a rotation onto the singular vectors, the leading components account for most of the inner product. Their
  partial sum plus the product of the two residual norms is an upper bound on the score.

Pairs that pass both bounds are scored on the original vectors. The bounds and the sample used to fit the
rotation affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    size,
    spark_partition_id,
    transform,
)

from calibrant.llm.vectors import (
    MATCHES_SCHEMA,
    TopKMatches,
    rows_per_block,
    sample_vectors,
    vectors_to_matrix,
    block_nested_loop_join,
    norm,
    ranked,
    filter_valid_vectors,
)
from calibrant.operators.joins import lookup_join
from calibrant.session import materialize_columns, create_small_dataframe

ROTATION_SAMPLE = 4096
LONGEST_VECTORS = 2048
LEADING_ENERGY = 0.85
TILE = 512
# Widen the bounds by this fraction of |q| |x|, which far exceeds any floating-point rounding error.
SLACK = 1e-9


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int | None = None,
    skip_own: bool = True,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` largest inner products for each query as ``(query_id, rank, vec_id, score)``.

    With ``scale``, each component ``x`` is quantized to ``floor(scale * x)`` and scores are exact integers;
    ``OverflowError`` is raised if they could overflow. ``skip_own`` excludes the candidate with the same key
    as the query. Ties are broken by the smaller key, and duplicate rows count once.

    Rows with a null key, a null vector or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    spark = candidates.sparkSession
    schema = MATCHES_SCHEMA.format("double" if scale is None else "long")
    candidate_df, query_df = (
        materialize_columns(_prepare_vectors(df, scale, key, vector))
        for df in (candidates, queries)
    )
    stats = [
        df.agg(count("*"), F.max(size("vector")), F.max("norm")).first()
        for df in (candidate_df, query_df)
    ]
    (n_candidates, n_queries), max_dims, max_norms = zip(*stats)
    if not n_candidates or not n_queries:
        return ranked(create_small_dataframe(spark, [], schema), k)
    if scale is not None and max_norms[0] * max_norms[1] >= 2**63:
        raise OverflowError(
            "The integer scores may not fit in 64 bits; choose a smaller scale, or none."
        )

    dim = max(*max_dims, 1)
    sample = sample_vectors(
        candidate_df,
        n_candidates,
        min(ROTATION_SAMPLE, rows_per_block(dim)),
        0,
        "rotation",
    )
    scan = NormSortedScan.for_sample(
        vectors_to_matrix(sample["vector"], dim), k, skip_own
    )
    n_buckets = max(
        -(-n_candidates // rows_per_block(dim)), spark.sparkContext.defaultParallelism
    )
    partitioned_df = candidate_df.repartitionByRange(n_buckets, desc("norm"), "id")
    buckets = materialize_columns(
        partitioned_df.withColumn("cell", spark_partition_id())
    )
    bucket_max_norms = materialize_columns(
        buckets.groupBy("cell").agg(F.max("norm").alias("longest"))
    )
    first_bucket = buckets.filter("cell = 0").orderBy(desc("norm"), "id")
    seed_candidates = first_bucket.limit(
        min(LONGEST_VECTORS, rows_per_block(dim))
    ).toArrow()

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "floor", scan.run(seed_candidates, pa.table(batch), -np.inf).floor
            )

    def search_block(candidate_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return scan.run(
            candidate_block, query_block, query_block["floor"].to_numpy()
        ).table()

    threshold_df = materialize_columns(
        query_df.mapInArrow(
            add_thresholds, query_df.withColumn("floor", col("norm")).schema
        )
    )
    bucket_ids = explode(
        sequence(lit(0), lit(bucket_max_norms.agg(F.max("cell")).first()[0]))
    )
    probes = lookup_join(
        threshold_df.withColumn("cell", bucket_ids), bucket_max_norms, ["cell"]
    )
    probes = probes.filter(col("norm") * col("longest") * (1 + SLACK) >= col("floor"))
    return ranked(
        block_nested_loop_join(
            buckets.drop("norm"),
            probes.drop("norm", "longest"),
            dim,
            search_block,
            schema,
        ),
        k,
    )


def _prepare_vectors(
    rows: DataFrame, scale: int | None, key: str, vector: str
) -> DataFrame:
    df = filter_valid_vectors(rows, key, vector)
    if scale is not None:
        df = df.withColumn("vector", transform("vector", lambda x: floor(x * scale)))
    return df.withColumn("norm", norm("vector"))


@dataclass(frozen=True)
class NormSortedScan:
    """Top-k search within one pair of blocks. The partial sum uses the first ``n_leading`` rotated components."""

    rotation: np.ndarray
    n_leading: int
    k: int
    skip_own: bool

    @classmethod
    def for_sample(cls, sample: np.ndarray, k: int, skip_own: bool) -> NormSortedScan:
        """Fit the rotation by SVD, with enough leading components to capture ``LEADING_ENERGY`` of the sample."""
        sample = sample.astype(np.float64)
        rotation, energies, _ = np.linalg.svd(sample.T @ sample)
        return cls(
            rotation,
            int(np.searchsorted(energies.cumsum(), LEADING_ENERGY * energies.sum()))
            + 1,
            k,
            skip_own,
        )

    def run(
        self, candidates: pa.Table, queries: pa.Table, thresholds: np.ndarray | float
    ) -> TopKMatches:
        """Find each query's top-k matches among the candidates that meet its score threshold."""
        top_k = TopKMatches(
            candidates, queries, len(self.rotation), self.k, self.skip_own
        )
        top_k.floor[:] = thresholds
        candidate_vecs, candidate_norms = self._shortened(top_k.candidates)
        query_vecs, query_norms = self._shortened(top_k.queries)
        order = top_k.contenders()
        order = order[np.argsort(-candidate_norms[order], kind="stable")]

        for start in range(0, len(query_vecs), TILE):
            active = np.arange(start, min(start + TILE, len(query_vecs)))
            n_scanned = 0
            while n_scanned < len(order) and len(active):
                # Start with small tiles, since nothing can be pruned until a query has a threshold.
                tile = order[n_scanned : n_scanned + min(n_scanned + 2 * self.k, TILE)]
                upper_bound = query_norms[active] * candidate_norms[tile[0]]
                min_score = top_k.floor[active] - SLACK * upper_bound
                active = active[upper_bound >= min_score]
                min_score = min_score[upper_bound >= min_score]
                query_idx, candidate_idx = np.nonzero(
                    query_vecs[active] @ candidate_vecs[tile].T >= min_score[:, None]
                )
                top_k.offer(active[query_idx], tile[candidate_idx])
                n_scanned += len(tile)
        return top_k

    def _shortened(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the reduced vectors (leading components followed by the residual norm) and the full norms.

        The inner product of two reduced vectors is an upper bound on their score.
        """
        rotated = vectors.astype(np.float64) @ self.rotation
        residual = np.linalg.norm(rotated[:, self.n_leading :], axis=1)
        return np.column_stack(
            [rotated[:, : self.n_leading], residual]
        ), np.linalg.norm(rotated, axis=1)
