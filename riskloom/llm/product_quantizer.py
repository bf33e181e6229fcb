"""An inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODES = 256
KMEANS_ROUNDS = 8
SAMPLES_PER_CENTROID = 32
CALIBRATION_PAIRS = 2_000
SIGN_BITS = 24
_CHUNK_ROWS = 1_024


@dataclass(frozen=True)
class ProductQuantizer:
    """Encodes a vector as its nearest coarse centroid plus one byte per four dimensions of the residual."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_lists: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "ProductQuantizer":
        """Train up to ``max_lists`` centroids and calibrate the probe count to reach ``recall`` at the threshold.

        Centroids are biased towards their training rows, so recall measured on those rows would be optimistic.
        The probe count is therefore calibrated on a held-out quarter of the sample, capped at ``CALIBRATION_PAIRS``
        rows. The vector dimension must be a multiple of ``SUBSPACE_WIDTH``.
        """
        rng = np.random.default_rng(seed)
        sample = rng.permutation(_drop_near_duplicates(sample.astype(np.float32), rng))
        held_out, training = np.split(
            sample, [min(len(sample) // 4, CALIBRATION_PAIRS)]
        )
        centroids = _kmeans(training, min(max_lists, math.ceil(len(training) / 8)), rng)
        residuals = _split_subspaces(
            training - centroids[_find_nearest_centroids(training, centroids)]
        )
        codebooks = np.stack(
            [_kmeans(subvectors, CODES, rng) for subvectors in residuals]
        )
        return cls(
            centroids,
            codebooks,
            _estimate_probe_count(held_out, centroids, threshold, recall, rng),
        )

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the inverted lists to probe for each vector. The first is its assigned list."""
        return _rank_centroids(vectors, self.centres)[:, : self.probes].astype(np.int32)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals and the reconstruction error of each vector."""
        residuals = _split_subspaces(
            (vectors - self.centres[list_ids]).astype(np.float32)
        )
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(
            np.square(errors, dtype=np.float64).sum(axis=(0, 2))
        )

    def estimate(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Estimate asymmetric cosines of one list's encoded vectors (rows) and exact queries (columns) by table lookup."""
        queries = queries.astype(np.float32)
        cosines = np.tile(queries @ self.centres[list_id], (len(codes), 1))
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, _split_subspaces(queries), codes.T
        ):
            cosines += (codebook @ subvectors.T)[subspace_codes]
        return cosines


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _relative_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return scores that rank the centroids in the same order as their Euclidean distance from each vector."""
    return (
        np.square(centroids).sum(axis=1) / 2
        - vectors.astype(np.float32, copy=False) @ centroids.T
    )


def _rank_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(_relative_distances(vectors, centroids), axis=1)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(vectors, range(_CHUNK_ROWS, len(vectors), _CHUNK_ROWS))
    return np.concatenate(
        [_relative_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = rng.permutation(points)[: num_clusters * SAMPLES_PER_CENTROID]
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_ROUNDS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _drop_near_duplicates(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Keep one row per SimHash signature, so that a large group of duplicates does not bias the centroids."""
    signs = sample @ rng.standard_normal((sample.shape[1], SIGN_BITS), np.float32) > 0
    return sample[np.unique(signs @ (1 << np.arange(SIGN_BITS)), return_index=True)[1]]


def _estimate_probe_count(
    held_out: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probe count that reaches ``recall`` on synthetic pairs with cosine similarity ``threshold``.

    Pairs are built by rotating one held-out row towards another, and are found if either vector probes the other's list.
    """
    if recall == 1 or not len(held_out):
        return len(centroids)
    anchors, directions = held_out[
        rng.integers(len(held_out), size=(2, CALIBRATION_PAIRS))
    ].astype(np.float64)
    directions += rng.normal(scale=1e-3, size=directions.shape)
    directions -= anchors * (anchors * directions).sum(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    rotated = threshold * anchors + math.sqrt(1 - threshold**2) * directions
    anchor_lists = _rank_centroids(anchors, centroids)
    rotated_lists = _rank_centroids(rotated, centroids)
    depths = np.minimum(
        (anchor_lists == rotated_lists[:, :1]).argmax(axis=1),
        (rotated_lists == anchor_lists[:, :1]).argmax(axis=1),
    )
    return int(np.quantile(depths, recall, method="higher")) + 1
