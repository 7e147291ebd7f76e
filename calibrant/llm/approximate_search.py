"""Approximate maximum inner product search over balanced posting lists (based on Chen et al., 2021).

Vectors are grouped into bands of similar norm. An extra dimension gives all vectors in a band the same norm, which
reduces maximum inner product search to nearest neighbour search. Each vector is assigned to the posting list of its
nearest centroid, and boundary vectors are replicated to several lists. In each band, a query finds its nearest
centroids in an in-memory graph and probes the lists whose distance is within a given ratio of the smallest.

The search parameters needed depend on the data, so beam width and distance ratio are tuned against brute-force
results on a sample of the queries. Recall is then measured on a held-out sample.

Neighbouring lists share a shard, and a vector is stored and shuffled only once per shard. Shards are processed
in blocks, so large ones are never truncated.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exists,
    explode,
    expr,
    floor,
    get,
    lit,
    size,
    try_divide,
)

from calibrant.functions.arrays import constant_array
from calibrant.functions.randomness import uniform
from calibrant.llm.batches import (
    MEGABYTE,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from calibrant.llm.centroids import CentroidGraph, balanced_centroids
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
from calibrant.session import materialize_columns, create_small_dataframe

log = logging.getLogger(__name__)

BAND_LENGTH_RATIO = 16.0
SAMPLE_ROWS_PER_LIST = 8
SPLITTING_ROWS_PER_LIST = 32
POSTING_BEAM = 16
MIN_LISTS_READ = 4
TILE = 1024
NORM_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Reach:
    """Search parameters that control how many posting lists a query probes.

    Of the ``beam`` nearest centroids, a query probes those within ``ratio`` times the minimum squared distance.
    ``recall`` is measured on held-out queries, and ``products`` is the mean number of inner products per
    sampled query.
    """

    beam: int
    ratio: float
    recall: float | None = None
    products: float | None = None


@dataclass(frozen=True)
class NormBand:
    """Posting list centroids for vectors of similar norm, up to a maximum norm of ``longest``."""

    graph: CentroidGraph
    longest: float

    def post(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest list IDs and a mask of the lists it is assigned to.

        A centroid is pruned if it is much closer to an already selected centroid than to the vector,
        since queries will usually probe both lists.
        """
        list_ids, distances = self.graph.nearest(
            _lift_to_unit_sphere(vectors, self.longest), max(POSTING_BEAM, max_replicas)
        )
        centroids = self.graph.centroids[list_ids]
        sq_norms = (centroids**2).sum(axis=2)
        pair_distances = (
            sq_norms[:, :, None]
            - 2 * centroids @ centroids.transpose(0, 2, 1)
            + sq_norms[:, None, :]
        )
        selected = distances <= ratio * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            redundant = selected[:, :rank] & (
                pair_distances[:, rank, :rank]
                < distances[:, rank, None] - distances[:, :rank]
            )
            selected[:, rank] &= ~redundant.any(axis=1) & (
                selected[:, :rank].sum(axis=1) < max_replicas
            )
        return list_ids, selected

    def ratios(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest list IDs and the minimum distance ratio at which each list is probed."""
        unit_queries = queries / np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
        )
        list_ids, distances = self.graph.nearest(
            _lift_to_unit_sphere(unit_queries, 1.0), beam
        )
        ratios = distances / distances[:, :1]
        ratios[:, :MIN_LISTS_READ] = 1
        return list_ids, ratios


@dataclass(frozen=True)
class Router:
    """Routes vectors and queries to posting lists. Small enough to be serialised in task closures.

    ``bands`` are sorted by ascending norm, and list IDs are consecutive across them.
    """

    bands: list[NormBand]
    width: int

    @property
    def first_lists(self) -> np.ndarray:
        """The first list ID of each band, followed by the total number of lists."""
        return lengths_to_offsets([len(band.graph.centroids) for band in self.bands])

    @property
    def batch_size(self) -> int:
        """The number of vectors to route per batch."""
        return min(band.graph.batch_size for band in self.bands)

    def post(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply :meth:`NormBand.post` to each vector in its own band, using global list IDs."""
        shape = len(vectors), max(POSTING_BEAM, max_replicas)
        list_ids = np.zeros(shape, np.int64)
        selected = np.zeros(shape, bool)
        band_ids = _assign_bands(vectors, [band.longest for band in self.bands])
        for band_id in np.unique(band_ids):
            local_ids, local_selected = self.bands[band_id].post(
                vectors[band_ids == band_id], max_replicas, ratio
            )
            list_ids[band_ids == band_id, : local_ids.shape[1]] = (
                local_ids + self.first_lists[band_id]
            )
            selected[band_ids == band_id, : local_ids.shape[1]] = local_selected
        return list_ids, selected

    def ratios(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the results of :meth:`NormBand.ratios` across all bands, using global list IDs."""
        list_ids, ratios = zip(*(band.ratios(queries, beam) for band in self.bands))
        return np.hstack(
            [ids + offset for ids, offset in zip(list_ids, self.first_lists)]
        ), np.hstack(ratios)

    def boundary_ratio(self, sample: np.ndarray, fraction: float) -> float:
        """Return the ``fraction`` quantile of the ratio of second-nearest to nearest squared centroid distance."""
        band_ids = _assign_bands(sample, [band.longest for band in self.bands])
        ratios = [[1.0]]
        for band_id in np.unique(band_ids):
            band = self.bands[band_id]
            distances = band.graph.nearest(
                _lift_to_unit_sphere(sample[band_ids == band_id], band.longest),
                POSTING_BEAM,
            )[1]
            ratios.append((distances[:, 1:2] / distances[:, :1]).ravel())
        return float(np.quantile(np.concatenate(ratios), fraction))


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index: the materialised ``(id, vector, lists)`` table, the posting list sizes, and the router.

    Rows with a null key, and vectors that are null, zero or have a null or non-finite component, are excluded
    from both the index and the queries. Vectors with fewer dimensions are zero-padded. Duplicate rows count once,
    ties are broken by the smaller key, and other columns are ignored. An empty index returns no matches.
    """

    postings: DataFrame
    list_sizes: np.ndarray
    router: Router

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        list_size: int = 128,
        max_replicas: int = 4,
        boundary_fraction: float = 0.1,
        max_fit_bytes: int = 16 * MEGABYTE,
        max_lists: int = 50_000,
        seed: int = 0,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> PostingIndex:
        """Build the index, fitting centroids on a seeded sample of at most ``max_fit_bytes``.

        Targets one posting list per ``list_size`` vectors, and at least ``sqrt(n)`` lists for ``n`` vectors. If the
        sample is too small to fit that many centroids, the lists are split on the executors. The target list size
        grows only to respect ``max_lists``, which bounds the graph size. The ``boundary_fraction`` of vectors
        closest to a second centroid is replicated, each to at most ``max_replicas`` lists.
        """
        valid_df = _filter_nonzero_vectors(vectors, key, vector)
        n_rows, dim, max_norm = valid_df.agg(
            F.count("*"), F.max(size("vector")), F.max(norm("vector"))
        ).first()
        dim = dim or 1
        list_size = max(min(list_size, math.sqrt(n_rows)), n_rows / max_lists, 1)
        sample = sample_vectors(
            valid_df, n_rows, max(max_fit_bytes // (8 * dim), 1), seed, "centroids"
        )["vector"]
        sample = vectors_to_matrix(sample, dim) if n_rows else np.ones((1, 1))
        router = _router_from_sample(
            sample, _band_sizes(valid_df, max_norm or 1.0), list_size, seed
        )
        if len(sample) < n_rows and n_rows > 1.5 * list_size * router.first_lists[-1]:
            router = _split_oversized_lists(router, valid_df, list_size, seed)
        replication_ratio = router.boundary_ratio(sample[:TILE], boundary_fraction)

        def select_lists(block: np.ndarray) -> pa.Array:
            return _to_list_array(*router.post(block, max_replicas, replication_ratio))

        postings_df = materialize_columns(
            _assign_posting_lists(valid_df, router, select_lists)
        )
        entries_df = postings_df.select(explode("lists").alias("list"), "id").distinct()
        list_ids, sizes = entries_df.groupBy("list").count().toArrow()
        return cls(
            postings_df,
            np.bincount(list_ids.to_numpy(), sizes.to_numpy(), router.first_lists[-1]),
            router,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        search_params: Reach | None = None,
        skip_own: bool = True,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, vec_id, score)``.

        If there are fewer than ``k`` vectors, all are returned. The score is the inner product of the original
        vectors in double precision. ``search_params`` defaults to the result of :meth:`tune`. ``skip_own`` excludes
        self-matches, where the vector has the same key as the query.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}.")
        search_params = search_params or self.tune(
            queries, k, skip_own=skip_own, key=key, vector=vector
        )
        router = self.router
        sizes = self.list_sizes
        spark = queries.sparkSession

        def select_lists(block: np.ndarray) -> pa.Array:
            list_ids, ratios = router.ratios(block, search_params.beam)
            probe_mask = ratios <= search_params.ratio
            # Fall back to a full scan unless at least one probed list holds more than k vectors.
            has_enough_candidates = (sizes[list_ids] * probe_mask).max(axis=1) > k
            probe_lists = pa.concat_arrays(
                [
                    _to_list_array(list_ids, probe_mask),
                    pa.array([range(len(sizes))], pa.list_(pa.int32())),
                ]
            )
            return probe_lists.take(
                np.where(has_enough_candidates, np.arange(len(block)), len(block))
            )

        def search_shard(candidate_table: pa.Table, query_table: pa.Table) -> pa.Table:
            top_k = TopKMatches(candidate_table, query_table, router.width, k, skip_own)
            candidates_by_list = _rows_by_list(candidate_table, top_k.contenders())
            for list_id, query_rows in _rows_by_list(
                query_table, np.arange(len(query_table))
            ).items():
                _scan(
                    top_k,
                    query_rows,
                    candidates_by_list.get(list_id, query_rows[:0]),
                    k,
                )
            return top_k.table()

        n_shards = max(
            -(-sizes.sum() // rows_per_block(router.width)),
            spark.sparkContext.defaultParallelism,
        )
        lists_per_shard = int(-(-len(sizes) // n_shards))
        routed_df = materialize_columns(
            _assign_posting_lists(
                self._fitting(queries, key, vector), router, select_lists
            )
        )
        candidates_df, queries_df = (
            _explode_by_shard(df, lists_per_shard) for df in (self.postings, routed_df)
        )
        return ranked(
            block_nested_loop_join(
                candidates_df,
                queries_df,
                router.width,
                search_shard,
                MATCHES_SCHEMA.format("double"),
            ),
            k,
        )

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        max_queries: int = 256,
        skip_own: bool = True,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> Reach:
        """Find the smallest search parameters that achieve ``recall`` on half of ``max_queries`` sampled queries.

        Ground truth comes from one brute-force pass over all vectors. The other half is held out to measure recall.
        If it misses the target, the parameters are increased to meet it on that half too, but the reported recall
        remains the original measurement.
        """
        queries_df = self._fitting(queries, key, vector).dropDuplicates(["id"])
        sample = sample_vectors(
            queries_df, queries_df.count(), max_queries, 0, "tuning"
        )
        query_rows, neighbour_lists = self._true_neighbours(sample, k, skip_own)
        if not len(query_rows):
            return Reach(POSTING_BEAM, 1.0)
        split_masks = [
            mask for mask in (query_rows % 2 == 0, query_rows % 2 == 1) if mask.any()
        ]

        beam = POSTING_BEAM
        query_matrix = vectors_to_matrix(sample["vector"], self.router.width)
        while True:
            min_ratios = self._ratios_needed(
                query_matrix, beam, query_rows, neighbour_lists
            )
            ratios = [
                float(np.quantile(min_ratios[mask], recall, method="higher"))
                for mask in split_masks
            ]
            if np.isfinite(ratios).all():
                break
            beam *= 2
        list_ids, probe_ratios = self.router.ratios(query_matrix, beam)
        mean_products = self.list_sizes[
            list_ids[probe_ratios <= max(ratios)]
        ].sum() / len(sample)
        search_params = Reach(
            beam,
            max(ratios),
            float(np.mean(min_ratios[split_masks[-1]] <= ratios[0])),
            float(mean_products),
        )
        log.info("Tuned against brute force: %s", search_params)
        return search_params

    def _fitting(self, queries: DataFrame, key: str, vector: str) -> DataFrame:
        """Return valid queries truncated to the index dimension; extra components would only multiply zero padding."""
        return _filter_nonzero_vectors(queries, key, vector).withColumn(
            "vector", F.slice("vector", 1, self.router.width)
        )

    def _true_neighbours(
        self, sample: pa.Table, k: int, skip_own: bool
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the query's row index and the neighbour's list IDs for each exact neighbour of a sampled query."""
        dim = self.router.width
        spark = self.postings.sparkSession

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                top_k = TopKMatches(pa.table(batch), sample, dim, k, skip_own)
                _scan(top_k, np.arange(len(sample)), top_k.contenders(), k)
                yield from top_k.table().to_batches()

        nearest_df = ranked(
            self.postings.drop("lists").mapInArrow(
                search_partition, MATCHES_SCHEMA.format("double")
            ),
            k,
        )
        query_rows_df = create_small_dataframe(
            spark, enumerate(sample["id"].to_pylist()), "row int, query_id long"
        )
        neighbour_ids_df = broadcast(
            nearest_df.join(broadcast(query_rows_df), "query_id").select(
                "row", col("vec_id").alias("id")
            )
        )
        neighbours = (
            self.postings.join(neighbour_ids_df, "id")
            .select("row", "id", "lists")
            .distinct()
            .toArrow()
        )
        return neighbours["row"].to_numpy(), neighbours["lists"].combine_chunks()

    def _ratios_needed(
        self,
        sample: np.ndarray,
        beam: int,
        query_rows: np.ndarray,
        neighbour_lists: pa.Array,
    ) -> np.ndarray:
        """Return the minimum ratio that retrieves each exact neighbour, or infinity if it is outside the beam."""
        ratios = np.full((len(sample), len(self.list_sizes)), np.inf, np.float32)
        np.put_along_axis(ratios, *self.router.ratios(sample, beam), axis=1)
        list_ids, offsets = flatten_lists(neighbour_lists)
        return np.minimum.reduceat(
            ratios[query_rows[offsets_to_segment_ids(offsets)], list_ids], offsets[:-1]
        )


def _filter_nonzero_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return filter_valid_vectors(df, key, vector).filter(
        exists("vector", lambda x: x != 0)
    )


def _band_sizes(df: DataFrame, max_norm: float) -> dict[float, int]:
    """Count the vectors in each band, keyed by the band's maximum norm in ascending order."""
    norms_df = df.select(norm("vector").alias("length"))
    band = floor(F.log(BAND_LENGTH_RATIO, try_divide(lit(max_norm), "length")))
    band_stats = norms_df.groupBy(band).agg(F.max("length"), F.count("*")).collect()
    return dict(
        sorted((band_norm, count) for _, band_norm, count in band_stats if band_norm)
    ) or {max_norm: 0}


def _assign_bands(vectors: np.ndarray, max_norms: list[float]) -> np.ndarray:
    return np.searchsorted(
        max_norms[:-1], np.linalg.norm(vectors, axis=1) * (1 - NORM_TOLERANCE)
    )


def _fit_centroids(
    vectors: np.ndarray, max_norm: float, n_lists: float, seed: int
) -> np.ndarray:
    """Fit up to ``n_lists`` balanced centroids for a band, limited by sample size. An empty sample yields one."""
    points = np.unique(
        _lift_to_unit_sphere(
            vectors if len(vectors) else np.zeros((1, vectors.shape[1])), max_norm
        ),
        axis=0,
    )
    n_lists = min(round(n_lists), len(points) // SAMPLE_ROWS_PER_LIST)
    return balanced_centroids(points, n_lists, np.random.default_rng(seed))


def _router_from_sample(
    sample: np.ndarray, band_sizes: dict[float, int], list_size: float, seed: int
) -> Router:
    band_ids = _assign_bands(sample, list(band_sizes))
    bands = []
    for band_id, (max_norm, n_vectors) in enumerate(band_sizes.items()):
        centroids = _fit_centroids(
            sample[band_ids == band_id], max_norm, n_vectors / list_size, seed
        )
        bands.append(NormBand(CentroidGraph.over(centroids), max_norm))
    return Router(bands, sample.shape[1])


def _split_oversized_lists(
    router: Router, df: DataFrame, list_size: float, seed: int
) -> Router:
    """Split each list into lists of ``list_size`` on the executors, using a per-list sample that fits in a block."""
    random_value = uniform("id", seed, "splitting")
    sample_fraction = min(SPLITTING_ROWS_PER_LIST / list_size, 1.0)
    assigned_df = _assign_posting_lists(
        df.filter(random_value < sample_fraction),
        router,
        lambda block: _to_list_array(*router.post(block, 1, 1.0)),
    )
    assigned_df = materialize_columns(
        assigned_df.select(col("lists")[0].alias("list"), "id", "vector")
    )
    list_ids, counts = assigned_df.groupBy("list").count().toArrow()
    sizes = (
        np.bincount(list_ids.to_numpy(), counts.to_numpy(), router.first_lists[-1])
        / sample_fraction
    )
    list_fractions = constant_array(
        (rows_per_block(router.width) / np.maximum(sizes, 1)).tolist(), "double"
    )
    max_norms = np.array([band.longest for band in router.bands])[
        offsets_to_segment_ids(router.first_lists)
    ]
    dim = router.width

    def split_list(group: pa.Table) -> pa.Table:
        list_id = group["list"][0].as_py()
        centroids = _fit_centroids(
            vectors_to_matrix(group["vector"], dim),
            max_norms[list_id],
            sizes[list_id] / list_size,
            seed,
        )
        return pa.table(
            {"list": [list_id], "centroids": [centroids.astype(np.float32).tobytes()]}
        )

    grouped_sample = assigned_df.filter(
        random_value < get(list_fractions, "list")
    ).groupBy("list")
    list_centroids = [
        centroid[None] for band in router.bands for centroid in band.graph.centroids
    ]
    for list_id, centroids in grouped_sample.applyInArrow(
        split_list, "list long, centroids binary"
    ).collect():
        list_centroids[list_id] = np.frombuffer(centroids, np.float32).reshape(
            -1, dim + 1
        )
    graphs = (
        CentroidGraph.over(np.concatenate(list_centroids[start:end]))
        for start, end in pairwise(router.first_lists)
    )
    return Router(
        [NormBand(graph, band.longest) for graph, band in zip(graphs, router.bands)],
        dim,
    )


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale the vectors into the unit ball and append a component that gives each of them unit norm."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)


def _to_list_array(list_ids: np.ndarray, mask: np.ndarray) -> pa.Array:
    return list_array(
        list_ids[mask].astype(np.int32), lengths_to_offsets(mask.sum(axis=1))
    )


def _assign_posting_lists(
    df: DataFrame, router: Router, select_lists: Callable[[np.ndarray], pa.Array]
) -> DataFrame:
    def route_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), router.batch_size):
                yield select_lists(
                    vectors_to_matrix(
                        batch[start : start + router.batch_size], router.width
                    )
                )

    return df.withColumn("lists", arrow_udf(route_partition, "array<int>")("vector"))


def _explode_by_shard(df: DataFrame, lists_per_shard: int) -> DataFrame:
    """Explode each row into one row per shard containing any of its lists, keeping only that shard's list IDs."""
    shard_ids = expr(
        f"array_distinct(transform(lists, number -> number div {lists_per_shard}))"
    )
    shard_lists = expr(f"filter(lists, number -> number div {lists_per_shard} = cell)")
    return df.withColumn("cell", explode(shard_ids)).withColumn("lists", shard_lists)


def _rows_by_list(table: pa.Table, rows: np.ndarray) -> dict[int, np.ndarray]:
    list_ids, offsets = flatten_lists(table["lists"].combine_chunks().take(rows))
    order = np.argsort(list_ids, kind="stable")
    unique_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(
        zip(
            unique_ids.tolist(),
            np.split(rows[offsets_to_segment_ids(offsets)[order]], starts[1:]),
        )
    )


def _scan(
    top_k: TopKMatches, query_rows: np.ndarray, candidate_rows: np.ndarray, k: int
) -> None:
    """Score queries against candidates by tiled matrix multiplication, and pass potential matches to ``top_k``."""
    for start in range(0, len(candidate_rows), TILE):
        candidate_tile = candidate_rows[start : start + TILE]
        candidate_matrix = top_k.candidates[candidate_tile]
        max_norm = np.linalg.norm(candidate_matrix, axis=1).max()
        for query_tile in np.split(query_rows, range(TILE, len(query_rows), TILE)):
            query_matrix = top_k.queries[query_tile]
            scores = query_matrix @ candidate_matrix.T
            thresholds = top_k.floor[query_tile]
            if len(candidate_tile) > k:
                is_unset = np.isinf(thresholds)
                thresholds[is_unset] = np.partition(scores[is_unset], -k - 1)[:, -k - 1]
            row, column = np.nonzero(
                scores
                >= (
                    thresholds
                    - NORM_TOLERANCE * max_norm * np.linalg.norm(query_matrix, axis=1)
                )[:, None]
            )
            top_k.offer(query_tile[row], candidate_tile[column])
