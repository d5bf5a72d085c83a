"""IVF-PQ: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual from that
centroid is split into subvectors, and each is encoded as the nearest of up to 256 codewords.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_SUBSPACE_DIMENSIONS = 4
_CODEWORDS = 256
_SAMPLES_PER_CODEWORD = 16
_KMEANS_STEPS = 8
_PROBE_TRIALS = 4096
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse ``centroids``, one codebook per subspace, and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, min_cosine: float, recall: float
    ) -> ProductQuantizer:
        """Fit on unit vectors and tune ``probes`` to reach ``recall`` for pairs at ``min_cosine``."""
        rng = np.random.default_rng(0)
        centroids = _kmeans(sample, lists, rng)
        subset = rng.permutation(sample)[: _SAMPLES_PER_CODEWORD * _CODEWORDS]
        subspaces = _split_subspaces(
            subset - centroids[_nearest_centroids(subset, centroids)]
        )
        model = cls(
            centroids,
            np.stack([_kmeans(points, _CODEWORDS, rng) for points in subspaces]),
        )
        return replace(
            model, probes=model._sufficient_probes(sample, min_cosine, recall, rng)
        )

    @classmethod
    def untrained(cls, dimensions: int) -> ProductQuantizer:
        """Return a one-list, one-codeword model. It prunes no pairs, so results stay correct."""
        origin = np.zeros((1, dimensions))
        return cls(origin, _split_subspaces(origin))

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each vector, starting with its assigned list."""
        distances = _squared_distances(vectors, self.centroids)
        nearest = np.argpartition(distances, self.probes - 1, axis=1)[:, : self.probes]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest, order, axis=1)

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code and its Euclidean reconstruction error."""
        residuals = _split_subspaces(vectors - self.centroids[lists])
        codes = np.stack(
            [_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            (errors**2).sum(axis=(0, 2))
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric code-to-query distances for a list, with one lookup per subspace."""
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = _split_subspaces(queries - self.centroids[list_id])
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, residuals, codes.T
        ):
            lookup_table = _squared_distances(codebook, subvectors)
            squared_distances += lookup_table.take(subspace_codes, axis=0)
        return np.sqrt(np.maximum(squared_distances, 0))

    def _sufficient_probes(
        self,
        sample: np.ndarray,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the probes needed for ``recall`` by simulating neighbours at ``min_cosine``."""
        vectors, directions = rng.choice(sample, (2, _PROBE_TRIALS))
        directions = directions + rng.normal(0, 1e-3, directions.shape)
        orthogonal = directions - vectors * (directions * vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = min_cosine * vectors + (1 - min_cosine**2) ** 0.5 * orthogonal
        list_ids = _nearest_centroids(rotated, self.centroids)
        distances = _squared_distances(vectors, self.centroids)
        ranks = (
            distances <= np.take_along_axis(distances, list_ids[:, None], axis=1)
        ).sum(axis=1)
        return int(np.quantile(ranks, recall, method="higher"))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Reshape to (subspace, vector, dimension), zero-padding the last subspace."""
    pad_width = -vectors.shape[1] % _SUBSPACE_DIMENSIONS
    padded = np.pad(vectors.astype(np.float32), [(0, 0), (0, pad_width)])
    return padded.reshape(len(vectors), -1, _SUBSPACE_DIMENSIONS).swapaxes(0, 1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    distances = a @ (-2 * b.T)
    distances += np.einsum("ij,ij->i", a, a)[:, None]
    distances += np.einsum("ij,ij->i", b, b)
    return distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, min(n_clusters, len(points)), replace=False)
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
