"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a pair of codes identifies a cell. Two codebooks of
k codes therefore partition the space into k^2 cells, at a cost of 2k comparisons per vector.
"""

from typing import NamedTuple

import numpy as np

_K_MEANS_PASSES = 12
_CALIBRATION_PAIRS = 4_000
_DISTANCE_BATCH_SIZE = 1 << 21


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    for norm_order in (np.inf, 2):
        norms = np.linalg.norm(vectors, norm_order, axis=1, keepdims=True)
        vectors /= np.where(norms > 0, norms, 1)
    return vectors


class MultiIndex(NamedTuple):
    """Two codebooks with the same number of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codes: int) -> "MultiIndex":
        """Train the codebooks by running k-means on each half of the sampled unit vectors."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_k_means(half, min(n_codes, len(sample))) for half in halves))

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each unit vector's `n_probes` nearest cells in order, its assigned cell first."""
        batches = np.array_split(
            vectors, 1 + len(vectors) * len(self.first) // _DISTANCE_BATCH_SIZE
        )
        return np.concatenate([self._traverse(batch, n_probes) for batch in batches])

    def cells_for_recall(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Estimate how many cells each vector must probe to reach `recall` on worst-case pairs.

        Worst-case pairs lie exactly at `min_cosine`, and are generated by rotating sampled vectors
        towards others by that angle. A pair is found if either vector probes the other's cell.
        """
        rng = np.random.default_rng(0)
        queries, directions = (rng.choice(sample, _CALIBRATION_PAIRS) for _ in range(2))
        directions = directions + rng.normal(0, 1e-3, directions.shape)
        orthogonal = unit_vectors(
            directions - queries * (directions * queries).sum(axis=1, keepdims=True)
        )
        neighbours = min_cosine * queries + np.sqrt(1 - min_cosine**2) * orthogonal
        probe_counts = [
            min(self._visits_until(pair), self._visits_until(pair[::-1]))
            for pair in np.stack([queries, neighbours], axis=1)
        ]
        return int(np.quantile(probe_counts, recall, method="higher"))

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(*half) for half in zip(np.array_split(vectors, 2, axis=1), self)
        ]

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorised over the batch.

        With the codes of both halves sorted by distance, the next cell is always the first
        unvisited one in some row of the grid. `frontier` holds that cell's distance for each row.
        """
        distances = self._distances(vectors)
        row_codes, column_codes = (
            np.argsort(d, axis=1, kind="stable") for d in distances
        )
        row_dists, column_dists = (np.sort(d, axis=1)[:, :n_probes] for d in distances)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        visited = np.zeros(row_dists.shape, np.int64)
        cells = np.empty((len(vectors), n_probes), np.int64)
        vector_idx = np.arange(len(vectors))
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            column = visited[vector_idx, row]
            cells[:, step] = (
                row_codes[vector_idx, row] * len(self.first)
                + column_codes[vector_idx, column]
            )
            visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )
        return cells

    def _visits_until(self, pair: np.ndarray) -> int:
        """Count the cells the first vector must probe to reach the second vector's cell."""
        row_dists, column_dists = self._distances(pair)
        target_dist = (
            row_dists[0, row_dists[1].argmin()]
            + column_dists[0, column_dists[1].argmin()]
        )
        return np.searchsorted(
            np.sort(column_dists[0]), target_dist - row_dists[0] + 1e-12
        ).sum()


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = np.random.default_rng(0).choice(points, n_clusters, replace=False)
    batches = np.array_split(
        points, 1 + len(points) * n_clusters // _DISTANCE_BATCH_SIZE
    )
    for _ in range(_K_MEANS_PASSES):
        labels = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
