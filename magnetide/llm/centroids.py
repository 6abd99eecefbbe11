"""The in-memory part of the vector index: balanced centroids and a graph for nearest-centroid search."""

from typing import NamedTuple

import numpy as np

from magnetide.llm.arrays import changes, positions_in_runs

_NEAREST_EDGES = 16
_ENTRY_POINTS = 32
_REFINEMENTS = 6

# Maximum number of elements in any intermediate matrix.
_MAX_BUFFER_VALUES = 1 << 22
_PAIRS_PER_BATCH = 1 << 11


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids with roughly equal cluster sizes. Centroids with nearby indices are close in space.

    The points are recursively bisected along their direction of greatest spread. Lloyd iterations then refine the
    equal-sized clusters, with a penalty on oversized clusters to keep them balanced.
    """
    centroids = np.array(
        [
            points[rows].mean(axis=0)
            for rows in _partition_evenly(points, np.arange(len(points)), k)
        ]
    )
    penalties, batch_size = np.zeros(len(centroids), points.dtype), max(
        1, _MAX_BUFFER_VALUES // len(centroids)
    )
    for _ in range(_REFINEMENTS):
        chunks = (
            _squared_distances(points[i : i + batch_size], centroids)
            for i in range(0, len(points), batch_size)
        )
        nearest = np.concatenate(
            [(distances + penalties).argmin(axis=1) for distances in chunks]
        )
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        inertia = np.bincount(
            nearest, np.square(points - centroids[nearest]).sum(axis=1), len(sizes)
        )
        penalties += (
            0.02
            * inertia
            / np.maximum(sizes, 1)
            * np.clip(sizes / sizes.mean() - 1, -1, 1)
        )
    return centroids[sizes > 0]


class CentroidGraph(NamedTuple):
    """Nearest-neighbour graph of centroids, with skip links at index offsets 1, 2, 4 ... to keep it connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph over the given centroids."""
        count = len(centroids)
        batch_size = max(1, _MAX_BUFFER_VALUES // len(centroids))
        degree = min(_NEAREST_EDGES + 1, count)
        chunks = (
            _squared_distances(centroids[i : i + batch_size], centroids)
            for i in range(0, count, batch_size)
        )
        nearest = np.concatenate(
            [np.argpartition(distances, degree - 1)[:, :degree] for distances in chunks]
        )
        skip_links = (
            np.arange(count)[:, None] + 2 ** np.arange(count.bit_length())
        ) % count
        return cls(centroids, np.hstack([nearest, skip_links]).astype(np.int32))

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` nearest centroids found by beam search, and their squared distances.

        Both arrays are sorted by ascending distance. If there are fewer than ``beam_width`` centroids, return all.
        """
        beam_width = min(beam_width, len(self.centroids))
        batch_size = max(
            1,
            _MAX_BUFFER_VALUES
            // max(len(self.centroids) // 4, 4 * beam_width * self.edges.shape[1]),
        )
        results = [
            self._search(points[i : i + batch_size], beam_width)
            for i in range(0, len(points), batch_size)
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding the centroids newly added to each point's beam until no beam changes."""
        count = len(self.centroids)
        entries = np.linspace(
            0, count, min(count, max(beam_width, _ENTRY_POINTS)), endpoint=False
        ).astype(int)
        # Each (point, centroid) pair is encoded as ``point_ids * count + centroid_ids``.
        frontier = (np.arange(len(points))[:, None] * count + entries).ravel()
        seen = np.zeros(len(points) * count, bool)
        beam, distances = np.empty((len(points), 0), int), np.empty(
            (len(points), 0), np.float32
        )
        while len(frontier):
            seen[frontier] = True
            point_ids, centroid_ids = np.divmod(frontier, count)
            prev_width = beam.shape[1]
            slots = beam.shape[1] + positions_in_runs(point_ids)
            padding = (0, 0), (0, slots.max() + 1 - prev_width)
            beam, distances = np.pad(beam, padding), np.pad(
                distances, padding, constant_values=np.inf
            )
            beam[point_ids, slots], distances[point_ids, slots] = (
                centroid_ids,
                self._distances(points, point_ids, centroid_ids),
            )
            order = np.argsort(distances, kind="stable")[:, :beam_width]
            beam, distances = (
                np.take_along_axis(matrix, order, 1) for matrix in (beam, distances)
            )
            added = np.nonzero(order >= prev_width)
            neighbours = (added[0][:, None] * count + self.edges[beam[added]]).ravel()
            frontier = np.sort(neighbours[~seen[neighbours]])
            frontier = frontier[changes(frontier)]
        return beam, distances

    def _distances(
        self, points: np.ndarray, point_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(point_ids), np.float32)
        for i in range(0, len(point_ids), _PAIRS_PER_BATCH):
            batch = slice(i, i + _PAIRS_PER_BATCH)
            diffs = points.take(point_ids[batch], axis=0) - self.centroids.take(
                centroid_ids[batch], axis=0
            )
            distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
        return distances


def _partition_evenly(points: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
    if min(k, len(rows)) <= 1:
        return [rows]
    centred = points[rows] - points[rows].mean(axis=0)
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(4):
        projections = centred @ (np.sign(projections) @ centred)
    rows = rows[np.argsort(projections, kind="stable")]
    left_k = k // 2
    split = max(1, len(rows) * left_k // k)
    return _partition_evenly(points, rows[:split], left_k) + _partition_evenly(
        points, rows[split:], k - left_k
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(axis=1)
    )
