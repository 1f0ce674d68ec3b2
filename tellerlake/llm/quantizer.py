"""Inverted file index with product-quantised residuals (IVF-PQ).

See Jégou, Douze and Schmid, TPAMI 2011.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CODEWORDS = 256
LLOYD_STEPS = 8
TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ model: inverted list centroids, one codebook per subspace, and a probe count.

    Centroids are ordered so that lists with nearby ids tend to be close in vector space.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        subspace_dim: int,
        min_cosine: float,
        recall: float,
    ) -> Quantizer:
        """Fit on unit vectors, tuning the probe count to reach ``recall`` at ``min_cosine``."""
        rng = np.random.default_rng(0)
        centroids = _order_by_locality(_k_means(sample, n_lists, rng))
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        subvectors = np.hsplit(residuals, sample.shape[1] // subspace_dim)
        codebooks = np.array(
            [_k_means(subvector, CODEWORDS, rng) for subvector in subvectors]
        )
        probes = _estimate_probe_count(sample, centroids, min_cosine, recall, rng)
        return cls(centroids, codebooks, probes)

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list ids to probe for each vector, starting with its assigned list."""
        return np.argsort(_squared_distances(vectors, self.centroids), axis=1)[
            :, : self.probes
        ]

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and its reconstruction error."""
        residuals = vectors - self.centroids[list_ids]
        subvectors = np.hsplit(residuals, len(self.codebooks))
        codes = np.array(
            [
                _find_nearest_centroids(*pair)
                for pair in zip(subvectors, self.codebooks)
            ],
            np.uint8,
        )
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return codes.T.copy(), np.linalg.norm(residuals - reconstructed, axis=1)

    def distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances between a list's encoded vectors and exact queries.

        Uses one lookup table per subspace.
        """
        subvectors = np.hsplit(queries - self.centroids[list_id], len(self.codebooks))
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvector, code in zip(self.codebooks, subvectors, codes.T):
            sq_distances += _squared_distances(codebook, subvector)[code]
        return np.sqrt(np.maximum(sq_distances, 0))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(vectors, math.ceil(len(vectors) / 1024))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(points)[:n_clusters]
    for _ in range(LLOYD_STEPS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.array(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        ).T
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting them along their first principal component."""
    if len(points) <= 2:
        return points
    projections = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[0][
        :, 0
    ]
    halves = np.array_split(points[np.argsort(projections)], 2)
    return np.vstack([_order_by_locality(half) for half in halves])


def _estimate_probe_count(
    sample: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the number of probes needed to reach ``recall``.

    Simulates neighbours by rotating sample vectors by the largest angle ``min_cosine`` allows,
    then counts how many lists each vector must probe to find its neighbour.
    """
    queries, targets, origins = sample[rng.integers(len(sample), size=(3, TRIAL_PAIRS))]
    direction = (
        targets - origins + rng.normal(0, 1e-3, queries.shape).astype(np.float32)
    )
    direction -= (direction * queries).sum(axis=1)[:, None] * queries
    direction /= np.linalg.norm(direction, axis=1)[:, None] + 1e-30
    neighbour_lists = _find_nearest_centroids(
        min_cosine * queries + math.sqrt(1 - min_cosine**2) * direction, centroids
    )
    distances = _squared_distances(queries, centroids)
    n_probes = (
        distances <= distances[np.arange(TRIAL_PAIRS), neighbour_lists, None]
    ).sum(axis=1)
    return math.ceil(np.quantile(n_probes, recall))
