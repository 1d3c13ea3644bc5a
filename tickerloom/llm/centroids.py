"""Balanced centroids and their proximity graph: the part of a vector index that every task holds in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickerloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NEAREST_EDGE_COUNT = 24
LONG_RANGE_EDGE_COUNT = 4
_SPLIT_ITERATIONS = 6
# Wide beams expand several centroids per step, so a search takes roughly this many steps.
_STEPS_PER_BEAM = 16
_BLOCK_ROWS = 512


class CentroidGraph(NamedTuple):
    """Proximity graph over centroids.

    ``links`` is the adjacency list: each centroid's nearest neighbors, a few random long-range
    neighbors, and the next centroid by index, which keeps the graph connected.
    """

    centroids: np.ndarray
    links: np.ndarray

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's ``beam`` approximate nearest centroids using best-first search.

        Returns centroid indices and distances, nearest first.
        """
        num_centroids = len(self.centroids)
        beam = min(beam, len(self.centroids))
        rows = np.arange(len(points))[:, None]
        visited, expanded = np.zeros((2, len(points), num_centroids), bool)
        candidates = np.zeros((len(points), 0), np.intp)
        distances = np.zeros((len(points), 0), np.float32)
        entry_points = (
            np.linspace(0, num_centroids - 1, max(beam, int(num_centroids**0.5)))
            .round()
            .astype(np.intp)
        )
        frontier = np.tile(entry_points, (len(points), 1))
        while True:
            row, column = np.nonzero(
                ~visited[rows, frontier] & (np.diff(frontier, prepend=-1) > 0)
            )
            visited[rows, frontier] = True
            frontier_distances = np.full(frontier.shape, np.inf, np.float32)
            deltas = points[row] - self.centroids[frontier[row, column]]
            frontier_distances[row, column] = np.einsum("ij,ij->i", deltas, deltas)

            candidates = np.hstack([candidates, frontier])
            distances = np.hstack([distances, frontier_distances])
            top_k = np.argsort(distances, kind="stable")[:, :beam]
            candidates = candidates[rows, top_k]
            distances = distances[rows, top_k]
            is_open = ~expanded[rows, candidates]
            if beam == num_centroids or not is_open.any():
                return candidates, np.sqrt(distances)
            nearest_open = candidates[
                rows,
                np.argsort(~is_open, kind="stable")[:, : 1 + beam // _STEPS_PER_BEAM],
            ]
            expanded[rows, nearest_open] = True
            frontier = np.sort(self.links[nearest_open].reshape(len(points), -1))


def build_graph(points: np.ndarray, num_clusters: int, seed: int) -> CentroidGraph:
    """Partition ``points`` into ``num_clusters`` equal-sized clusters and build their centroid graph.

    Clusters with nearby indices are also close in vector space.
    """
    rng = np.random.default_rng(seed)
    centroids = np.array(_fit_balanced_centroids(points, num_clusters, rng), np.float32)
    squared_norms = np.einsum("ij,ij->i", centroids, centroids)
    links = []
    for start in range(0, num_clusters, _BLOCK_ROWS):
        node_ids = np.arange(start, min(start + _BLOCK_ROWS, num_clusters))[:, None]
        distances = squared_norms - 2 * centroids[node_ids[:, 0]] @ centroids.T
        forced_links = (
            np.hstack(
                [
                    node_ids + 1,
                    rng.integers(
                        num_clusters, size=(len(node_ids), LONG_RANGE_EDGE_COUNT)
                    ),
                ]
            )
            % num_clusters
        )
        np.put_along_axis(distances, forced_links, -np.inf, axis=1)
        np.put_along_axis(distances, node_ids, np.inf, axis=1)
        degree = min(NEAREST_EDGE_COUNT + LONG_RANGE_EDGE_COUNT + 1, num_clusters)
        links.append(np.argpartition(distances, degree - 1)[:, :degree].copy())
    return CentroidGraph(centroids, np.vstack(links))


def _fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Fit centroids by recursive 2-means, giving each side points in proportion to its cluster count."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_centroids(
        left, num_clusters // 2, rng
    ) + _fit_balanced_centroids(right, num_clusters - num_clusters // 2, rng)
