"""The in-memory part of the ANN index: balanced centroids and a graph for nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BRANCHES = 32
ITERATIONS = 8
NEIGHBOURS = 16
ENTRY_POINTS = 16
SEARCH_CELLS = 2**20


def balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute the centroids of about ``n_clusters`` similarly sized clusters with hierarchical balanced k-means.

    A centroid can be assigned points from outside its own branch, so oversized clusters are split again.
    Clusters from the same branch of the hierarchy are adjacent in the result.
    """
    centres = _hierarchical_kmeans(points, n_clusters, rng)
    target_size = len(points) / max(n_clusters, 1)
    labels = _find_nearest_centres(points, centres, 1)[:, 0]
    cells = np.split(
        points[np.argsort(labels, kind="stable")], np.bincount(labels).cumsum()[:-1]
    )
    n_splits = [round(len(cell) / target_size) for cell in cells]
    refined = [
        _hierarchical_kmeans(cell, n, rng) if n > 1 else [centre]
        for cell, n, centre in zip(cells, n_splits, centres)
    ]
    return np.concatenate(refined)


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's exact ``k`` nearest centres, unsorted."""
    batches = np.array_split(points, -(-len(points) * len(centres) // SEARCH_CELLS))
    orders = (
        np.argpartition(squared_distances(batch, centres), k - 1) for batch in batches
    )
    return np.concatenate([order[:, :k].copy() for order in orders])


def _hierarchical_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    n_clusters = min(n_clusters, len(points))
    if n_clusters <= 1:
        return points.mean(axis=0, keepdims=True)
    is_leaf_level = n_clusters <= BRANCHES
    labels = _balanced_split(
        points,
        n_clusters if is_leaf_level else min(BRANCHES, -(-n_clusters // BRANCHES)),
        rng,
    )
    groups = [points[labels == label] for label in np.unique(labels)]
    if is_leaf_level or len(groups) == 1:
        return np.stack([group.mean(axis=0) for group in groups])
    return np.concatenate(
        [
            _hierarchical_kmeans(
                group, round(n_clusters * len(group) / len(points)), rng
            )
            for group in groups
        ]
    )


def _balanced_split(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign cluster labels using k-means with a distance penalty that grows while a cluster is oversized."""
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    penalties = np.zeros(n_clusters, np.float32)
    for _ in range(ITERATIONS):
        distances = squared_distances(points, centres)
        mean_margin = np.diff(np.partition(distances, 1)[:, :2]).mean()
        for _ in range(ITERATIONS):
            labels = (distances + penalties).argmin(axis=1)
            sizes = np.bincount(labels, minlength=n_clusters)
            penalties += 0.5 * mean_margin * np.clip(sizes / sizes.mean() - 1, -1, 1)
        sums = np.eye(n_clusters, dtype=np.float32)[labels].T @ points
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return labels


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise squared Euclidean distances between ``points`` and ``others``."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1)
    )


def _build_reverse_edges(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to some of its reverse nearest neighbours. Without these edges, outliers are hard to reach."""
    nearest = _find_nearest_centres(
        centroids, centroids, min(NEIGHBOURS // 4, len(centroids))
    )
    order = np.argsort(nearest, axis=None, kind="stable")
    targets = nearest.ravel()[order]
    sources = order // nearest.shape[1]
    edges = np.arange(len(centroids))[:, None].repeat(NEIGHBOURS // 2, axis=1)
    edges[
        targets,
        (np.arange(len(targets)) - np.searchsorted(targets, targets)) % edges.shape[1],
    ] = sources
    return edges


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph over centroids.

    It combines nearest-neighbour edges, reverse edges to reach outliers, and exponentially spaced skip edges
    that keep the graph connected.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph, replacing duplicate edges with self-loops."""
        node_ids = np.arange(len(centroids))[:, None]
        knn_edges = _find_nearest_centres(
            centroids, centroids, min(NEIGHBOURS + 1, len(centroids))
        )
        skip_edges = (
            node_ids + 4 ** np.arange((len(centroids).bit_length() + 1) // 2)
        ) % len(centroids)
        edges = np.sort(
            np.hstack([knn_edges, _build_reverse_edges(centroids), skip_edges])
        )
        return cls(centroids, np.where(np.diff(edges, prepend=-1) > 0, edges, node_ids))

    @property
    def batch_size(self) -> int:
        """The recommended number of points per call to :meth:`nearest`."""
        return max(
            SEARCH_CELLS
            // max(
                len(self.centroids) // 4, self.links.shape[1] * self.centroids.shape[1]
            ),
            1,
        )

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's ``beam_width`` approximate nearest centroids using best-first search.

        The search is vectorized across points. Returns centroid indices and squared distances, sorted by distance.
        """
        beam_width = min(beam_width, len(self.centroids))
        entry_ids = np.unique(
            np.linspace(0, len(self.centroids) - 1, max(beam_width, ENTRY_POINTS))
            .round()
            .astype(int)
        )
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_ids] = True
        distances = squared_distances(points, self.centroids[entry_ids])
        top_idx = np.argsort(distances)[:, :beam_width]
        beam = entry_ids[top_idx]
        distances = np.take_along_axis(distances, top_idx, 1)
        frontier = distances.copy()
        active = np.arange(len(points))

        while len(active):
            slot = frontier[active].argmin(axis=1)
            frontier[active, slot] = np.inf
            neighbours = self.links[beam[active, slot]]
            row, column = np.nonzero(~visited[active[:, None], neighbours])
            visited[active[:, None], neighbours] = True
            deltas = points[active[row]] - self.centroids[neighbours[row, column]]
            new_distances = np.full(neighbours.shape, np.inf, distances.dtype)
            new_distances[row, column] = np.einsum("ij,ij->i", deltas, deltas)

            improved = new_distances.min(axis=1) < distances[active].max(axis=1)
            rows = active[improved]
            neighbours = neighbours[improved]
            new_distances = new_distances[improved]
            top_idx = np.argpartition(
                np.hstack([distances[rows], new_distances]), beam_width - 1
            )[:, :beam_width]
            for current, new in (
                (beam, neighbours),
                (frontier, new_distances),
                (distances, new_distances),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), top_idx, 1
                )
            active = active[frontier[active].min(axis=1) < np.inf]

        order = np.lexsort((beam, distances))
        return np.take_along_axis(beam, order, 1), np.maximum(
            np.take_along_axis(distances, order, 1), 1e-12
        )
