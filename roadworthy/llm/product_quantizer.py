"""Inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split
into subspaces and encoded as the nearest codeword in each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
NUM_CODEWORDS = 16
LLOYD_ROUNDS, CROWD_ROUNDS = 8, 3
# Safety margin on every distance bound, well above floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse ``centroids`` and residual ``codebooks`` of shape (subspace, codeword, component)."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_lists: int, seed: int = 0) -> ProductQuantizer:
        """Train up to ``num_lists`` coarse centroids and the residual codebooks.

        The dimension of ``points`` must be a multiple of ``SUBSPACE_WIDTH``.
        """
        rng = np.random.default_rng(seed)
        centroids = np.unique(
            _shift_to_dense_regions(points, _k_means(points, num_lists, rng)), axis=0
        )
        residuals = points - centroids[_nearest_centroids(points, centroids)]
        codebooks = [
            _k_means(subvectors, NUM_CODEWORDS, rng)
            for subvectors in _split_subspaces(residuals)
        ]
        return cls(centroids, np.stack(codebooks))

    def assign(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's list ID and a mask of the lists to probe, including its own.

        Two points within ``radius`` but in different lists lie on opposite sides of the hyperplane
        midway between their centroids, so one of them is within half the radius of it. Probing
        every list whose hyperplane is that close is therefore enough to find all such pairs.
        """
        sq_distances = _squared_distances(points, self.centroids)
        list_ids = sq_distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return (
            list_ids,
            sq_distances - sq_distances.min(axis=1, keepdims=True)
            <= radius * centroid_distances + DISTANCE_TOLERANCE,
        )

    def is_central(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the points within ``radius / 2`` of their centroid.

        Any two such points in the same list are within ``radius`` of each other.
        """
        return (
            np.linalg.norm(points - self.centroids[list_ids], axis=1)
            < radius / 2 - DISTANCE_TOLERANCE
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ code of each point's residual and its L2 reconstruction error."""
        subspaces = _split_subspaces(points - self.centroids[list_ids])
        sq_distances = np.stack(
            list(map(_squared_distances, subspaces, self.codebooks)), axis=1
        )
        return sq_distances.argmin(axis=2).astype(np.int8), np.sqrt(
            sq_distances.min(axis=2).sum(axis=1)
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric distances from one list's codes (rows) to exact queries (columns)."""
        sq_distances = np.zeros((len(codes), len(queries)))
        subspaces = _split_subspaces(queries - self.centroids[list_id])
        for subvectors, codebook, codewords in zip(subspaces, self.codebooks, codes.T):
            lookup_table = _squared_distances(codebook, subvectors)
            sq_distances += lookup_table[codewords]
        return np.sqrt(sq_distances)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def normalize_and_resize(vectors: np.ndarray, dim: int) -> np.ndarray:
    """L2-normalize, then zero-pad or truncate to ``dim``. Resizing never increases distances."""
    points = l2_normalize(vectors)[:, :dim]
    return np.pad(points, [(0, 0), (0, dim - points.shape[1])])


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_distances, 0, out=sq_distances)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) * len(centroids) // 2**18 + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm. k-means++ seeding gives a group of near-duplicates one centroid."""
    centroids = np.tile(points[0], (num_clusters, 1))
    weights = np.full(len(points), np.inf)
    for i in range(1, num_clusters):
        weights = np.minimum(weights, _squared_distances(centroids[[i - 1]], points)[0])
        if weights.sum() > 0:
            centroids[i] = points[rng.choice(len(points), p=weights / weights.sum())]
    for _ in range(LLOYD_ROUNDS):
        centroids = _means(
            points,
            _nearest_centroids(points, centroids),
            np.ones(len(points)),
            centroids,
        )
    return centroids


def _shift_to_dense_regions(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Shift each centroid toward any dense region of its cluster by inverse-distance weighting."""
    assignments = _nearest_centroids(points, centroids)
    for _ in range(CROWD_ROUNDS):
        weights = 1 / (((points - centroids[assignments]) ** 2).sum(axis=1) + 0.01)
        centroids = _means(points, assignments, weights, centroids)
    return centroids


def _means(
    points: np.ndarray,
    assignments: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    """Return the weighted mean of each cluster. Empty clusters keep their current centroid."""
    total_weights = np.bincount(assignments, weights, len(centroids))[:, None]
    sums = [
        np.bincount(assignments, column * weights, len(centroids))
        for column in points.T
    ]
    return np.divide(
        np.stack(sums, axis=1),
        total_weights,
        out=centroids.copy(),
        where=total_weights > 0,
    )
