"""Inverted file index with product quantisation (IVF-PQ; Jégou, Douze and Schmid, 2011) for angular range search.

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual from that centroid is split into
subvectors, each stored as the index of its nearest codeword. A vector probes its own list and every list whose boundary
with it lies within the probe radius. Two vectors on opposite sides of a boundary cannot both be farther from it than
half their distance, so a probe radius of half the maximum match distance gives full recall. A much smaller radius finds
nearly all matches.

A very large group of near-duplicates would make the cost of one list quadratic. A dense cluster, where many sample
vectors lie within half the angle of a centre, therefore gets its own list. Its members all match each other, and only
vectors close enough to match one of them probe that list.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallyline.llm.vectors import row_slices

SUBSPACE_WIDTH = 4
CODEWORDS = 256

# Minimum number of sample vectors in a dense cluster. Only the first `_DENSE_CLUSTER_TRIALS` are tried as seeds.
MIN_DENSE_CLUSTER_SIZE = 128
_DENSE_CLUSTER_TRIALS = 1024

_ROWS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 8
_PROBE_RADIUS_TRIALS = 8192

# Margin added to bounds. It is well above their rounding error, even in single precision.
_TOLERANCE = 1e-4


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to roughly unit length, so squares cannot overflow. No precision is lost."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalise each row to unit length. Zero rows stay zero."""
    scaled = rescale_vectors(vectors)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


@dataclass(frozen=True)
class InvertedLists:
    """Coarse quantiser for matches within `angle`. Lists for dense clusters (`crowds`) follow those for `centroids`."""

    angle: float
    centroids: np.ndarray
    crowds: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_lists: int, angle: float, rng: np.random.Generator
    ) -> "InvertedLists":
        """Find the sample's dense clusters, then fit up to `max_lists` centroids to the remaining vectors."""
        dense_centres, remaining = _find_dense_clusters(sample, angle)
        remaining = remaining if len(remaining) else sample[:1]
        return cls(
            angle,
            _k_means(
                remaining,
                min(max_lists, math.ceil(len(remaining) / _ROWS_PER_CENTROID)),
                rng,
            ),
            dense_centres,
        )

    @property
    def centres(self) -> np.ndarray:
        """The centre of each list, used to compute residuals."""
        return np.vstack([self.centroids, self.crowds])

    @property
    def lossless_reach(self) -> float:
        """The probe radius that gives full recall: half the distance between two unit vectors `angle` apart."""
        return math.sin(self.angle / 2)

    def assign(
        self, unit_vectors: np.ndarray, probe_radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's list id and a boolean matrix of the lists it probes."""
        list_ids, boundary_distances = self._walls(unit_vectors)
        cluster_angles = np.arccos(np.clip(unit_vectors @ self.crowds.T, -1, 1))
        probes = np.hstack(
            [
                boundary_distances <= probe_radius + _TOLERANCE,
                cluster_angles <= 1.5 * self.angle + _TOLERANCE,
            ]
        )
        dense_rows = np.flatnonzero(
            cluster_angles.min(axis=1, initial=np.inf) <= self.angle / 2 - _TOLERANCE
        )
        if len(dense_rows):
            list_ids[dense_rows] = len(self.centroids) + cluster_angles[
                dense_rows
            ].argmin(axis=1)
            probes[dense_rows, : len(self.centroids)] = probes[
                dense_rows, list_ids[dense_rows]
            ] = False
        return list_ids, probes

    def sufficient_reach(
        self, sample: np.ndarray, recall: float, rng: np.random.Generator
    ) -> float:
        """Estimate the probe radius needed for `recall` on worst-case pairs: sample vectors rotated by the full angle."""
        if recall >= 1:
            return self.lossless_reach
        starts, targets = sample[
            rng.integers(len(sample), size=(2, _PROBE_RADIUS_TRIALS))
        ]
        tangents = l2_normalize(
            targets - np.sum(targets * starts, axis=1, keepdims=True) * starts
        )
        ends = math.cos(self.angle) * starts + math.sin(self.angle) * tangents
        required_radii = []
        for batch in row_slices(_PROBE_RADIUS_TRIALS, len(self.centroids)):
            (start_list_ids, start_distances), (end_list_ids, end_distances) = (
                self._walls(starts[batch]),
                self._walls(ends[batch]),
            )
            trials = np.arange(len(start_list_ids))
            required_radii.append(
                np.minimum(
                    start_distances[trials, end_list_ids],
                    end_distances[trials, start_list_ids],
                )
            )
        probe_radius = np.quantile(np.concatenate(required_radii), recall)
        return float(
            np.clip(probe_radius, self.lossless_reach / 16, self.lossless_reach)
        )

    def _walls(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and its distance to the bisector between that and every centroid."""
        sq_distances = _squared_distances(unit_vectors, self.centroids)
        list_ids = sq_distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids).clip(0)
        )
        return list_ids, (sq_distances - sq_distances.min(axis=1, keepdims=True)) / (
            2 * centroid_distances + _TOLERANCE
        )


@dataclass(frozen=True)
class ProductCodes:
    """Product quantiser for residuals. `codebooks` has shape (subspaces, codewords, `SUBSPACE_WIDTH`)."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, inverted_lists: InvertedLists, rng: np.random.Generator
    ) -> "ProductCodes":
        """Train one codebook per subspace on the residuals of the first vectors in the sample."""
        sample, centres = (
            sample[: _ROWS_PER_CENTROID * CODEWORDS],
            inverted_lists.centres,
        )
        list_ids = np.concatenate(
            [
                inverted_lists.assign(sample[batch], 0)[0]
                for batch in row_slices(len(sample), len(centres))
            ]
        )
        subspaces = _split_subvectors(sample - centres[list_ids])
        return cls(
            np.stack(
                [
                    _k_means(subvectors, min(CODEWORDS, len(sample)), rng)
                    for subvectors in subspaces
                ]
            )
        )

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's code (one byte per subspace) and its L2 reconstruction error."""
        codes = np.column_stack(
            [
                _nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(
                    _split_subvectors(residuals), self.codebooks
                )
            ]
        )
        return codes.astype(np.uint8), np.linalg.norm(
            residuals - self.decode(codes), axis=1
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate residuals from their codes."""
        return self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )

    def squared_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute squared distances from codes (rows) to exact residuals (columns), with one table lookup per subspace."""
        total = np.zeros((len(codes), len(residuals)), np.float32)
        for subvectors, codebook, subspace_codes in zip(
            _split_subvectors(residuals), self.codebooks, codes.T
        ):
            total += _squared_distances(codebook, subvectors)[subspace_codes]
        return total


class QuantizedVectors:
    """Vectors represented only by their list centres, their `codes` and the reconstruction `errors` of those codes.

    For a centre c and a decoded residual d, |x - c - d|² = |x - d|² - 2 x·c + c·(c + 2d). The distance tables for x
    can therefore be shared across all lists, with one extra lookup for the list centre.
    """

    def __init__(
        self,
        quantiser: ProductCodes,
        centres: np.ndarray,
        list_ids: np.ndarray,
        codes: np.ndarray,
        errors: np.ndarray,
    ):
        unique_list_ids, self._homes = np.unique(list_ids, return_inverse=True)
        self._quantiser = quantiser
        self._centres = centres[unique_list_ids]
        self._codes = codes
        self._errors = errors
        self._constants = np.vecdot(
            centres[list_ids], centres[list_ids] + 2 * quantiser.decode(codes)
        )

    def within(self, radius: float, unit_vectors: np.ndarray) -> np.ndarray:
        """Flag the vectors (rows) that may be within `radius` of each of `unit_vectors`, with no false negatives."""
        partial_sq_distances = self._quantiser.squared_distances(
            unit_vectors, self._codes
        )
        partial_sq_distances -= (2 * self._centres @ unit_vectors.T).astype(np.float32)[
            self._homes
        ]
        thresholds = (radius + self._errors) ** 2 + _TOLERANCE - self._constants
        return partial_sq_distances <= thresholds.astype(np.float32)[:, None]


def _split_subvectors(residuals: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        residuals.reshape(len(residuals), -1, SUBSPACE_WIDTH).swapaxes(0, 1), np.float32
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_distances = points @ (-2 * others.T)
    sq_distances += np.sum(points**2, axis=1, keepdims=True)
    sq_distances += np.sum(others**2, axis=1)
    return sq_distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = row_slices(len(points), len(centroids))
    return np.concatenate(
        [
            _squared_distances(points[batch], centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)
        sums = np.column_stack(
            [np.bincount(assignments, column, num_clusters) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_dense_clusters(
    sample: np.ndarray, angle: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of the dense clusters and the vectors not assigned to any of them."""
    centres = [np.empty((0, sample.shape[1]))]
    unassigned = np.ones(len(sample), bool)
    for batch in row_slices(min(len(sample), _DENSE_CLUSTER_TRIALS), len(sample)):
        for neighbours in sample[batch] @ sample.T >= math.cos(angle):
            if np.count_nonzero(neighbours & unassigned) >= MIN_DENSE_CLUSTER_SIZE:
                centre = l2_normalize(
                    sample[neighbours & unassigned].mean(axis=0, keepdims=True)
                )
                in_cluster = unassigned & (sample @ centre[0] >= math.cos(angle / 2))
                if np.count_nonzero(in_cluster) >= MIN_DENSE_CLUSTER_SIZE:
                    centres.append(centre)
                    unassigned &= ~in_cluster
    return np.vstack(centres), sample[unassigned]
