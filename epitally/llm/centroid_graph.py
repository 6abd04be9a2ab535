"""The in-memory part of a vector index: balanced centroids and a graph for searching them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of nearest-neighbour edges per centroid, and of candidates retained during beam search.
_NUM_NEAREST_NEIGHBORS = 16
BEAM_WIDTH = 16

_SPLIT_PASSES = 4
_REFINEMENT_PASSES = 3

# Maximum number of elements in an intermediate matrix.
_MAX_MATRIX_CELLS = 2**21


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared distances with one matrix product (fast but inexact)."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def paired_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the exact Euclidean distance for each pair in ``left_rows`` and ``right_rows``."""
    distances = np.empty(len(left_rows))
    batch_size = max(_MAX_MATRIX_CELLS // left.shape[1], 1)
    for start in range(0, len(distances), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = (
            (left[left_rows[batch]] - right[right_rows[batch]]) ** 2
        ).sum(axis=1)
    return np.sqrt(distances)


def fit_balanced_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids, each covering a similar number of distinct vectors.

    Clusters are recursively bisected with 2-means, with each side sized in proportion to its share
    of the centroids. The leaf cluster means are then refined with a few k-means iterations.
    """
    sample = np.unique(sample, axis=0)
    means = []
    stack = [(sample, min(max_centroids, len(sample)))]
    while stack:
        points, k = stack.pop()
        if k == 1:
            means.append(points.mean(axis=0))
            continue
        split_index = len(points) * (k // 2) // k
        direction = points[-1] - points[0]
        for _ in range(_SPLIT_PASSES):
            points = points[np.argsort(points @ direction, kind="stable")]
            direction = points[split_index:].mean(axis=0) - points[:split_index].mean(
                axis=0
            )
        stack += [(points[:split_index], k // 2), (points[split_index:], k - k // 2)]
    centroids = np.array(means)
    for _ in range(_REFINEMENT_PASSES):
        assignments = _find_nearest_centroids(sample, centroids, 1).ravel()
        sums = centroids.copy()
        np.add.at(sums, assignments, sample)
        centroids = (
            sums / (1 + np.bincount(assignments, minlength=len(centroids)))[:, None]
        )
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and their adjacency lists, used for approximate nearest-neighbour search."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build a k-NN graph with skip links at index offsets 1, 2, 4, ... in both directions.

        Centroids are ordered by cluster split, so skip links reach other regions at every scale
        and keep the graph connected. Reverse k-NN links are also added, as far as slots allow,
        because an outlying cluster would otherwise have very few incoming edges.
        """
        count = len(centroids)
        node_ids = np.arange(count)[:, None]
        skip_links = (
            node_ids + np.outer([1, -1], 2 ** np.arange(count.bit_length())).ravel()
        ) % count
        knn_links = _find_nearest_centroids(
            centroids, centroids, _NUM_NEAREST_NEIGHBORS + 1
        )
        reverse_links = np.repeat(node_ids, _NUM_NEAREST_NEIGHBORS, axis=1)
        reverse_links[knn_links, node_ids % _NUM_NEAREST_NEIGHBORS] = node_ids
        links = np.sort(np.hstack([knn_links, reverse_links, skip_links]))
        return cls(
            centroids, np.where(np.diff(links, prepend=-1) == 0, node_ids, links)
        )

    def nearest(
        self, vectors: np.ndarray, width: int = BEAM_WIDTH
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, returning ``width`` centroid ids and distances per vector."""
        width = min(width, len(self.centroids))
        beam = np.tile(
            np.arange(width) * len(self.centroids) // width, (len(vectors), 1)
        )
        active = np.arange(len(vectors))
        visited = np.zeros((len(vectors), len(self.centroids)), bool)

        def visit_centroids(centroid_ids: np.ndarray) -> np.ndarray:
            is_new = ~visited[active[:, None], centroid_ids]
            rows = active[is_new.nonzero()[0]]
            distances = np.full(centroid_ids.shape, np.inf)
            distances[is_new] = paired_distances(
                vectors, rows, self.centroids, centroid_ids[is_new]
            )
            visited[rows, centroid_ids[is_new]] = True
            return distances

        distances = visit_centroids(beam)
        unexpanded = np.ones(beam.shape, bool)
        while len(active):
            best = np.where(unexpanded[active], distances[active], np.inf).argmin(
                axis=1
            )
            unexpanded[active, best] = False
            neighbors = self.links[beam[active, best]]
            new_distances = visit_centroids(neighbors)
            order = np.argsort(
                np.hstack([distances[active], new_distances]), kind="stable"
            )[:, :width]
            for state, new in (
                (beam, neighbors),
                (distances, new_distances),
                (unexpanded, new_distances < np.inf),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), order, axis=1
                )
            active = active[
                (unexpanded[active] & np.isfinite(distances[active])).any(axis=1)
            ]
        return beam, distances

    def within_ratio(
        self, vectors: np.ndarray, ratio: float, at_least: int
    ) -> np.ndarray:
        """Return a per-vector mask of centroids within ``ratio`` times the nearest distance.

        A breadth-first search starts from the ``at_least`` nearest, which are always included.
        """
        beam, distances = self.nearest(vectors, max(at_least, BEAM_WIDTH))
        # Avoid a zero radius when a vector equals a centroid, so a larger ratio still widens it.
        radius = ratio * np.maximum(distances[:, 0], distances[:, :2].max(axis=1) / 2)
        selected = np.zeros((len(vectors), len(self.centroids)), bool)
        np.put_along_axis(selected, beam[:, :at_least], True, axis=1)
        visited = selected.copy()
        rows, frontier = np.nonzero(selected)
        while len(rows):
            reached = np.zeros_like(visited)
            reached[rows[:, None], self.links[frontier]] = True
            rows, frontier = np.nonzero(reached & ~visited)
            visited |= reached
            in_radius = (
                paired_distances(vectors, rows, self.centroids, frontier)
                <= radius[rows]
            )
            rows = rows[in_radius]
            frontier = frontier[in_radius]
            selected[rows, frontier] = True
        return selected


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Find each point's ``k`` nearest centroids by brute force, in no particular order."""
    k = min(k, len(centroids))
    batch_size = max(_MAX_MATRIX_CELLS // len(centroids), 1)
    nearest_ids = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), batch_size):
        sq_distances = squared_distances(points[start : start + batch_size], centroids)
        nearest_ids[start : start + batch_size] = np.argpartition(sq_distances, k - 1)[
            :, :k
        ]
    return nearest_ids
