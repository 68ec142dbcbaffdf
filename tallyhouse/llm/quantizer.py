"""IVF-PQ for unit vectors: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CODEWORDS = 256

# Added to every distance bound so that rounding errors never exclude a valid candidate.
_DISTANCE_TOLERANCE = 1e-4
_MAX_BATCH_DISTANCES = 2**21
_LLOYD_STEPS = 8
_SAMPLES_PER_CENTROID = 32


@dataclass(frozen=True)
class ProductQuantizer:
    """Approximates a vector as its list's centroid plus one codeword per subspace. All lists share the codebooks."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> ProductQuantizer:
        """Train on randomly ordered vectors whose dimension is a multiple of ``subspaces``."""
        centroids = _k_means(sample, lists)
        sample = sample[: CODEWORDS * _SAMPLES_PER_CENTROID]
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _k_means(subvectors, CODEWORDS)
                    for subvectors in np.hsplit(residuals, subspaces)
                ]
            ),
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, residual codes and reconstruction error."""
        lists = _find_nearest_centroids(vectors, self.centroids)
        residuals = vectors - self.centroids[lists]
        subspaces = zip(np.hsplit(residuals, len(self.codebooks)), self.codebooks)
        codes = np.column_stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in subspaces
            ]
        )
        reconstructed = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            vectors.shape
        )
        return (
            lists,
            codes.astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def probes(
        self, vectors: np.ndarray, lists: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of lists to probe, such that for any two vectors within ``radius``, one probes the other's.

        The hyperplane bisecting their centroids separates the two vectors, so one is within half the radius of it.
        """
        distances = _squared_distances(vectors, self.centroids)
        assigned_distances = np.take_along_axis(distances, lists[:, None], axis=1)
        centroid_spacing = np.sqrt(
            _squared_distances(self.centroids[lists], self.centroids)
        )
        return (
            distances - assigned_distances
            <= radius * centroid_spacing + _DISTANCE_TOLERANCE
        )

    def shortlist(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (encoded vector, query) pairs that may be within ``radius``, using asymmetric distance computation.

        The radius is widened by each vector's reconstruction error, so there are no false negatives.
        """
        estimates = np.zeros((len(codes), len(queries)), np.float32)
        residuals = np.hsplit(queries - self.centroids[list_id], len(self.codebooks))
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, residuals, codes.T
        ):
            unique_codes, inverse = np.unique(subspace_codes, return_inverse=True)
            estimates += _squared_distances(codebook[unique_codes], subvectors).astype(
                np.float32
            )[inverse]
        return np.nonzero(
            estimates <= (radius + errors[:, None]) ** 2 + _DISTANCE_TOLERANCE
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    step = max(_MAX_BATCH_DISTANCES // len(centroids), 1)
    half_norms = (centroids**2).sum(axis=1) / 2
    batch_scores = (
        vectors[start : start + step] @ centroids.T - half_norms
        for start in range(0, len(vectors), step)
    )
    return np.concatenate([scores.argmax(axis=1) for scores in batch_scores])


def _k_means(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids, sample = (
        sample[:n_clusters].copy(),
        sample[: n_clusters * _SAMPLES_PER_CENTROID],
    )
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centroids(sample, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in sample.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
