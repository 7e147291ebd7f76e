"""Tests that exact vector search matches brute force and approximate search achieves high recall."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from calibrant.llm import exact_search, queries, vectors
from calibrant.llm.approximate_search import PostingIndex, Reach
from calibrant.llm.centroids import CentroidGraph, balanced_centroids, squared_distances
from calibrant.llm.exact_search import NormSortedScan, exact_top_k
from calibrant.llm.sql import EXACT_NEIGHBOURS_SQL
from tests.llm.made_up_corpus import generate_vectors
from tests.support import NAN, assert_matches_sql, finite, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(rows, query_ids, k):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vector and all(map(finite, vector)) and any(vector)
    }
    ids = np.array(list(valid_vectors))
    matrix = np.array(list(valid_vectors.values()))
    results = []
    for query_id in sorted(set(query_ids) & set(valid_vectors)):
        scores = (matrix * valid_vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2], row[3]) for row in actual}
        & {(row[0], row[2], row[3]) for row in expected}
    ) / len(expected)


def test_exact_query_matches_reference_sql(spark, corpus_tables):
    assert_matches_sql(
        queries.exact_neighbours(spark, corpus_tables),
        corpus_tables,
        EXACT_NEIGHBOURS_SQL,
    )


def test_exact_search_matches_brute_force_with_small_blocks(
    table, monkeypatch, as_if_huge
):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(exact_search, "LONGEST_VECTORS", 10)
    rows = generate_vectors()[:-1]
    vectors_df = table(SCHEMA, rows)
    assert collect_sorted_rows(
        exact_top_k(vectors_df, vectors_df.filter("vec_id % 4 = 0"), 7)
    ) == brute_force_search(rows, range(0, 600, 4), 7)


def test_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    candidate_counts = []
    matrix = (
        rng.normal(size=(4000, 32))
        * 0.8 ** np.arange(32)
        @ np.linalg.qr(rng.normal(size=(32, 32)))[0]
    )
    block = pa.table({"id": range(4000), "vector": matrix.tolist()})
    offer = vectors.TopKMatches.offer
    monkeypatch.setattr(
        vectors.TopKMatches,
        "offer",
        lambda *args: candidate_counts.append(len(args[1])) or offer(*args),
    )
    actual = (
        NormSortedScan.for_sample(matrix[:500], 5, True)
        .run(block, block[:50], -np.inf)
        .table()
    )
    assert list(zip(*actual.to_pydict().values())) == [
        (query_id, *match)
        for query_id, _, *match in brute_force_search(
            list(enumerate(matrix.tolist())), range(50), 5
        )
    ]
    assert sum(candidate_counts) < 0.05 * 50 * 4000


@pytest.mark.parametrize("exact", [True, False])
def test_search_handles_short_vectors_duplicates_ties_and_column_conflicts(
    table, exact
):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
        (None, [9.0, 9.0]),
        (4, [NAN, 1.0]),
        (5, []),
    ]
    vectors_df = table(
        f"{SCHEMA}, id int, score int, vector int", [(*row, 0, 0, 0) for row in rows]
    )
    query_df = vectors_df.filter("vec_id = 1")
    result = (
        exact_top_k(vectors_df, query_df, 9)
        if exact
        else PostingIndex.build(vectors_df).search(query_df, 9)
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        *[(1, 3, 5, 0.0)] * exact,
    ]


def test_rejects_integer_scores_that_could_overflow(table):
    vectors_df = table(SCHEMA, [(1, [1e30]), (2, [1.0])])
    with pytest.raises(OverflowError):
        exact_top_k(vectors_df, vectors_df, 1, scale=256)


def test_approximate_query_returns_full_top_k_with_high_recall(spark, corpus_tables):
    expected = brute_force_search(generate_vectors(), range(-500, 600, 20), 20)
    actual = collect_sorted_rows(queries.approximate_neighbours(spark, corpus_tables))
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9


def test_index_contains_all_vectors_and_probes_subset_of_posting_lists(
    table, monkeypatch
):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 100_000)
    rows = generate_vectors(4000, 8)
    vectors_df = table(SCHEMA, rows)
    index = PostingIndex.build(vectors_df, list_size=32)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    replica_counts = Counter(len(row.lists) for row in index.postings.collect())
    assert (
        replica_counts.total() == 4000
        and min(replica_counts) == 1 < max(replica_counts) <= 4
    )

    search_params = index.tune(query_df, 10)
    _, ratios = index.router.ratios(
        np.array([vector for _, vector in rows[:200]]), search_params.beam
    )
    assert (ratios <= search_params.ratio).sum(axis=1).mean() < len(
        index.list_sizes
    ) / 3
    measured_recall = recall(
        collect_sorted_rows(index.search(query_df, 10, search_params)),
        brute_force_search(rows, range(0, 4000, 10), 10),
    )
    assert measured_recall >= 0.9 and search_params.recall == pytest.approx(
        measured_recall, abs=0.05
    )
    assert (
        index.search(vectors_df.filter("vec_id = 1"), 1500, Reach(4, 1.0)).count()
        == 1500
    )


@pytest.mark.parametrize("sampled_rows", [3000, 100])
def test_posting_lists_stay_balanced_with_norm_outlier_and_sampling(
    table, sampled_rows
):
    matrix = np.random.default_rng(5).normal(size=(3000, 8))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[7] *= 10_000
    rows = list(enumerate(matrix.tolist()))
    vectors_df = table(SCHEMA, rows)
    index = PostingIndex.build(
        vectors_df, list_size=40, max_fit_bytes=64 * sampled_rows
    )
    assert (
        60 <= len(index.list_sizes) <= 90
        and index.list_sizes.max() < 2.5 * 40
        and index.list_sizes.sum() < 3600
    )

    query_df = vectors_df.filter("vec_id % 10 = 0")
    search_params = index.tune(query_df, 10)
    assert (
        recall(
            collect_sorted_rows(index.search(query_df, 10, search_params)),
            brute_force_search(rows, range(0, 3000, 10), 10),
        )
        >= 0.9
    )
    assert search_params.products < 3000 / 5


def test_clusters_are_balanced_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(8000, 6)) * rng.choice([0.3, 1.0], (8000, 1))).astype(
        np.float32
    )
    centroids = balanced_centroids(points, 200, rng)
    nearest = squared_distances(points, centroids).argmin(axis=1)
    assert 180 <= len(centroids) <= 220 and np.bincount(nearest).max() < 2.5 * 40
    graph = CentroidGraph.over(centroids)
    assert np.mean(graph.nearest(points[:1000], 16)[0][:, 0] == nearest[:1000]) > 0.99
    assert sorted(graph.nearest(points[:1], 999)[0][0]) == list(range(len(centroids)))
