"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Each partition maintains the eigendecomposition of its centred rows with rank-one updates (see `spectra`). The
per-partition spectra are combined in a tree reduction, also with rank-one updates. Rounding errors accumulate, so a
final pass computes the covariance of all rows in the leading eigenvector basis and diagonalizes it (Rayleigh-Ritz).

Input rows are neither shuffled nor sampled. Each update costs O(width**3), so this suits up to a few hundred dimensions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.llm.spectra import Spectrum
from tallyline.llm.vectors import is_finite_vector, list_array, to_matrix
from tallyline.storage.scratch import IterationCheckpointer

BLOCK_ROWS = 10_000
SPECTRA_PER_MERGE = 8

# Extra eigenvectors included in the refinement pass to resolve nearly equal eigenvalues at the cutoff.
_GUARD_VECTORS = 8

# Variances below this fraction of the largest variance are treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-13

_SPECTRA_SCHEMA = "part bigint, spectrum binary"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` vectors with mean `origin` + `offset`.

    The columns of `axes` are unit eigenvectors of the population covariance, and `variances` holds the eigenvalues in
    descending order. Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, vector: Column | str) -> Column:
        """Return the whitened vector, or null if the vector is null or has a null or non-finite component.

        Vectors are zero-padded or truncated to the fitted width.
        """

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            matrix = self._whitened(to_matrix(vectors, len(self.origin)))
            return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

        is_valid = is_finite_vector(vector)
        return F.when(
            is_valid,
            whiten(
                F.when(is_valid, F.slice(vector, 1, len(self.origin))).otherwise(
                    F.array()
                )
            ),
        )

    def identity_error(self, df: DataFrame, vector_column: str = "embedding") -> float:
        """Return the whitened covariance's maximum absolute deviation from the identity, or 0 with no components."""
        width = len(self.origin)
        vectors = _select_valid_vectors(df, vector_column).select(
            F.slice("vector", 1, width).alias("vector")
        )
        _, covariance, _ = _compute_moments(
            vectors, width, self._whitened, np.eye(len(self.variances))
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def _whitened(self, matrix: np.ndarray) -> np.ndarray:
        return (
            (matrix - self.origin - self.offset) @ self.axes / np.sqrt(self.variances)
        )


def fit(
    df: DataFrame,
    n_components: int,
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> WhiteningModel:
    """Fit the top `n_components` principal components on all rows. The input is read three times.

    Vectors that are null or have a null or non-finite component are dropped, and shorter or empty ones are zero-padded.
    Rows are not deduplicated. Zero-variance directions are dropped, so small or rank-deficient input yields fewer
    components, and empty input yields none. Equal eigenvalues get arbitrary orthogonal axes. Other columns are ignored.
    Each partition processes up to `block_rows` rows at a time; with 1, every row is a separate update.
    """
    if min(n_components, block_rows) < 1:
        raise ValueError(
            f"components and block_rows must be positive, not {n_components} and {block_rows}"
        )
    vectors = _select_valid_vectors(df, vector_column)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    spectrum = _compute_spectrum(vectors, width, block_rows)

    origin, offset = spectrum.origin, spectrum.offset
    basis, _ = np.linalg.qr(spectrum.axes[:, ::-1][:, : n_components + _GUARD_VECTORS])
    residual_mean, covariance, total_variance = _compute_moments(
        vectors, width, lambda block: block - origin - offset, basis
    )
    variances, rotation = (
        array[..., ::-1][..., :n_components] for array in np.linalg.eigh(covariance)
    )
    has_variance = variances > _VARIANCE_TOLERANCE * variances[0]
    axes = basis @ rotation[:, has_variance]
    variances = variances[has_variance]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])

    unrefined_variances = spectrum.values[::-1][: len(variances)] / max(
        1, spectrum.count
    )
    metrics.record(
        "whitening.refinement",
        float(np.abs(unrefined_variances / variances - 1).max(initial=0)),
    )
    return WhiteningModel(
        spectrum.count, origin, offset + residual_mean, axes, variances, total_variance
    )


def _select_valid_vectors(df: DataFrame, vector_column: str) -> DataFrame:
    return df.select(F.col(vector_column).cast("array<double>").alias("vector")).filter(
        is_finite_vector("vector")
    )


def _compute_spectrum(vectors: DataFrame, width: int, block_rows: int) -> Spectrum:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                spectrum.add_rows(
                    to_matrix(batch["vector"][start : start + block_rows], width)
                )
        if spectrum.count:
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "spectrum": [spectrum.packed()],
                }
            )

    def merge_spectra(spectra: pa.Table) -> Spectrum:
        spectrum = Spectrum.empty(width)
        for serialized in sorted(spectra["spectrum"].to_pylist()):
            spectrum.merge(Spectrum.unpacked(serialized, width))
        return spectrum

    def merge_group(spectra: pa.Table) -> pa.Table:
        return pa.table(
            {"part": spectra["part"][:1], "spectrum": [merge_spectra(spectra).packed()]}
        )

    checkpointer = IterationCheckpointer()
    spectra = checkpointer.save(
        vectors.mapInArrow(fit_partition, _SPECTRA_SCHEMA), count=F.count("*")
    )
    while checkpointer.figures["count"] > SPECTRA_PER_MERGE:
        groups = spectra.withColumn("part", F.expr(f"part DIV {SPECTRA_PER_MERGE}"))
        groups = groups.repartition(
            checkpointer.figures["count"] // SPECTRA_PER_MERGE + 1, "part"
        ).groupBy("part")
        spectra = checkpointer.save(
            groups.applyInArrow(merge_group, _SPECTRA_SCHEMA), count=F.count("*")
        )
    return merge_spectra(spectra.toArrow())


def _compute_moments(
    vectors: DataFrame,
    width: int,
    transform: Callable[[np.ndarray], np.ndarray],
    basis: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return (mean, covariance in `basis`, total variance) after `transform`, which should bring the mean close to 0."""
    dim, rank = basis.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + dim + rank**2)
        for batch in batches:
            block = transform(to_matrix(batch["vector"], width))
            projected = block @ basis
            sums += np.concatenate(
                [
                    [len(block), np.sum(block**2)],
                    block.sum(axis=0),
                    (projected.T @ projected).ravel(),
                ]
            )
        yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    partial_sums = vectors.mapInArrow(sum_partition, "entry bigint, value double")
    indices, values = (
        column.to_numpy()
        for column in partial_sums.groupBy("entry").sum("value").toArrow()
    )
    sums = np.bincount(indices, values, 2 + dim + rank**2)
    means = sums / max(1, sums[0])
    mean = means[2 : 2 + dim]
    second_moments = means[2 + dim :].reshape(rank, rank)
    return (
        mean,
        second_moments - np.outer(mean @ basis, mean @ basis),
        float(means[1] - mean @ mean),
    )
