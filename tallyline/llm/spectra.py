"""Incremental eigendecomposition using rank-one updates (Bunch, Nielsen and Sorensen, 1978).

In the eigenvector basis, an update turns a diagonal matrix D into D + z z'. Deflation preserves the eigenpairs where z
is negligible, and all but one eigenpair in each group of equal eigenvalues. The remaining eigenvalues are the roots of
the secular equation 1 + sum(z[j]**2 / (D[j] - x)) = 0, with one root above each old eigenvalue.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps

# Roots typically converge in about six iterations. This limit is enough even for pure bisection.
_MAX_ITERATIONS = 200


@dataclass
class Spectrum:
    """Running row count, mean and eigendecomposition of the scatter matrix.

    The mean is `origin` + `offset`, where the origin is one of the input rows, to avoid precision loss on data far from
    zero. `values` holds the eigenvalues in ascending order, and the columns of `axes` are the eigenvectors.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, n_dims: int) -> "Spectrum":
        """Create an empty spectrum with `n_dims` dimensions."""
        return cls(0, *np.zeros((3, n_dims)), np.eye(n_dims))

    @classmethod
    def unpacked(cls, data: bytes, n_dims: int) -> "Spectrum":
        """Deserialize a spectrum from the output of `packed`."""
        flat = np.frombuffer(data)
        rows = flat[1:].reshape(n_dims + 3, n_dims)
        return cls(int(flat[0]), *rows[:3], rows[3:])

    def packed(self) -> bytes:
        """Serialize the spectrum for transfer between tasks."""
        return np.concatenate(
            [[self.count], self.origin, self.offset, self.values, self.axes.ravel()]
        ).tobytes()

    def add_rows(self, rows: np.ndarray) -> None:
        """Add a batch of rows, applying one rank-one update per centred row and one for the mean shift.

        If there are more rows than dimensions, a QR decomposition first reduces the batch to one row per dimension
        while preserving its scatter matrix.
        """
        shifted = rows - rows[0]
        offset = shifted.mean(axis=0)
        centred = shifted - offset
        self._add(
            len(rows),
            rows[0],
            offset,
            np.linalg.qr(centred, "r") if len(rows) > rows.shape[1] else centred,
        )

    def merge(self, other: "Spectrum") -> None:
        """Merge in another spectrum, applying one rank-one update per eigenpair and one for the mean shift."""
        if other.count:
            self._add(
                other.count,
                other.origin,
                other.offset,
                (other.axes * np.sqrt(other.values)).T[::-1],
            )

    def _add(
        self,
        count: int,
        origin: np.ndarray,
        offset: np.ndarray,
        update_vectors: np.ndarray,
    ) -> None:
        if not self.count:
            self.origin = origin.copy()
        mean_delta = (origin - self.origin) + (offset - self.offset)
        total_count = self.count + count
        for vector in (
            *update_vectors,
            mean_delta * np.sqrt(self.count * count / total_count),
        ):
            self.values, self.axes = rank_one_update(self.values, self.axes, vector)
        self.count, self.offset = total_count, self.offset + mean_delta * (
            count / total_count
        )


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and their eigenvectors after adding the outer product of `vector` with itself.

    `eigvals` must be non-negative and sorted in ascending order.
    """
    if not vector @ vector:
        return eigvals, eigvecs
    scale = max(eigvals[-1], vector @ vector)
    poles = eigvals / scale
    weights = vector @ eigvecs / np.sqrt(scale)
    eigvecs = eigvecs.copy()
    active = _deflate(poles, weights, eigvecs)
    if len(active):
        poles[active], rotation = _diagonalize(poles[active], weights[active])
        eigvecs[:, active] = eigvecs[:, active] @ rotation
    order = np.argsort(poles, kind="stable")
    return poles[order] * scale, eigvecs[:, order]


def _deflate(poles: np.ndarray, weights: np.ndarray, eigvecs: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs to update, which have distinct poles and non-negligible weights.

    Modifies `weights` and `eigvecs` in place: a Householder reflection concentrates the weight of each group of equal
    poles in its last eigenvector.
    """
    active = np.flatnonzero(
        np.abs(weights) * np.linalg.norm(weights) > _ROUNDING_TOLERANCE
    )
    group_ends = np.flatnonzero(
        np.diff(poles[active], append=np.inf) > _ROUNDING_TOLERANCE
    )
    group_sizes = np.diff(group_ends, prepend=-1)
    for last, size in zip(group_ends[group_sizes > 1], group_sizes[group_sizes > 1]):
        group = active[last + 1 - size : last + 1]
        reflector = weights[group]
        group_weight = -np.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] -= group_weight
        eigvecs[:, group] -= np.outer(
            eigvecs[:, group] @ reflector, 2 * reflector / (reflector @ reflector)
        )
        weights[group[-1]] = group_weight
    return active[group_ends]


def _diagonalize(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the eigenvalues and eigenvectors of diag(`poles`) plus the outer product of `weights`.

    The eigenvectors use recomputed weights for which the computed roots are exact. This keeps them orthogonal even when
    the roots are tightly clustered (Gu and Eisenstat, 1994).
    """
    nearest_poles, shifts = secular_roots(poles, weights**2)
    distances = shifts[:, None] + (nearest_poles[:, None] - poles)
    pole_gaps = poles[:, None] - poles + np.eye(len(poles))
    eigvecs = (
        np.copysign(np.sqrt(np.prod(distances / pole_gaps, axis=0)), weights)
        / distances
    )
    return (
        nearest_poles + shifts,
        (eigvecs / np.linalg.norm(eigvecs, axis=1, keepdims=True)).T,
    )


def secular_roots(
    poles: np.ndarray, sq_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(sq_weights / (poles - x)) = 0, returning each root as its nearest pole and exact offset from it.

    `poles` must be strictly increasing. Each iteration approximates the poles on either side of a root by the nearest
    one, matching value and derivative, and solves the resulting quadratic (Li, 1993). Falls back to bisection if a step
    leaves the bracket.
    """
    gaps = np.append(np.diff(poles), 4 * sq_weights.sum())
    in_lower_half = (
        1 + (sq_weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1) >= 0
    )
    nearest_poles = np.where(in_lower_half, poles, np.roll(poles, -1))
    left = np.where(in_lower_half, 0, -gaps)
    right = np.where(in_lower_half, gaps, 0)
    shifted_poles = poles - nearest_poles[:, None]
    left_weights = np.tri(len(poles)) * sq_weights
    right_weights = sq_weights - left_weights

    low = left
    high = right
    shifts = (left + right) / 2
    for _ in range(_MAX_ITERATIONS):
        reciprocals = 1 / (shifted_poles - shifts[:, None])
        left_sum = np.vecdot(left_weights, reciprocals)
        right_sum = np.vecdot(right_weights, reciprocals)
        residual = 1 + left_sum + right_sum
        low = np.where(residual < 0, shifts, low)
        high = np.where(residual > 0, shifts, high)
        converged = (
            np.abs(residual) <= _ROUNDING_TOLERANCE * (1 + right_sum - left_sum)
        ) | (high - low <= _ROUNDING_TOLERANCE * np.abs(shifts))
        if converged.all():
            return nearest_poles, shifts
        reciprocals *= reciprocals
        left_term = np.vecdot(left_weights, reciprocals) * (left - shifts)
        right_term = np.vecdot(right_weights, reciprocals) * (right - shifts)
        left_coef = left_term * (left - shifts)
        right_coef = right_term * (right - shifts)
        a = residual - left_term - right_term
        b = a * (left + right) + left_coef + right_coef
        c = left_coef * right + right_coef * left
        with np.errstate(divide="ignore", invalid="ignore"):
            sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
            estimate = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        shifts = np.where(
            converged,
            shifts,
            np.where((low < estimate) & (estimate < high), estimate, (low + high) / 2),
        )
    raise ArithmeticError("the secular equation was not solved")
