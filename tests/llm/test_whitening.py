"""Tests for incremental eigendecomposition and whitening against a direct decomposition, using synthetic vectors."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline import metrics
from tallyline.llm import jobs, whitening
from tallyline.llm.spectra import Spectrum, rank_one_update
from tests.llm.corpus import table, with_conflicting_columns
from tests.parallel import parametrize_concurrently

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

# Chosen to produce repeated, clustered and well-separated eigenvalues, and negligible or nearly negligible weights.
MAGNITUDES = st.sampled_from(
    [0, 1e-30, 1e-16, 3e-15, 1e-14, 1e-9, 1e-4, 0.3, 1, 7, 1e6]
)


def reference_whitening(
    vectors: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors[0]
    centred = centred - centred.mean(axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(vectors))
    )
    eigenvectors = eigenvectors[:, :num_components] * [
        math.copysign(1, max(vector, key=abs))
        for vector in eigenvectors.T[:num_components]
    ]
    return (
        centred @ eigenvectors / np.sqrt(variances[:num_components]),
        variances[:num_components] / variances.sum(),
    )


def apply_whitening(df, model: whitening.WhiteningModel) -> list:
    return [
        row[1]
        for row in sorted(df.select("vec_id", model.apply("embedding")).collect())
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(MAGNITUDES, MAGNITUDES, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=12,
    )
)
def test_rank_one_update_is_accurate_across_eigenvalue_gaps_and_weights(entries):
    gaps, weights, signs = np.array(entries, float).T
    eigenvalues = np.cumsum(gaps)
    update_vector = weights * signs
    expected = np.diag(eigenvalues) + np.outer(update_vector, update_vector)
    new_eigenvalues, eigenvectors = rank_one_update(
        eigenvalues, np.eye(len(eigenvalues)), update_vector
    )
    assert np.all(np.diff(new_eigenvalues) >= 0)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-14
    )
    assert (
        np.abs(eigenvectors * new_eigenvalues @ eigenvectors.T - expected).max()
        <= 1e-13 * np.abs(expected).max()
    )


@pytest.mark.parametrize("block_rows", [1, 7, 100])
def test_merged_spectra_match_full_scatter_matrix_without_refinement(block_rows):
    rng = np.random.default_rng(block_rows)
    rows = np.sort(rng.integers(-50, 50, (300, 9)), axis=0) @ rng.integers(
        -3, 4, (9, 12)
    )
    merged = Spectrum.empty(12)
    for partition in np.split(rows + 1e12, [1, 1, 120]):
        spectrum = Spectrum.empty(12)
        for start in range(0, len(partition), block_rows):
            spectrum.add_rows(partition[start : start + block_rows])
        merged.merge(Spectrum.unpacked(spectrum.packed(), 12))
    scatter = np.cov(rows.T, bias=True) * 300
    assert (
        merged.count == 300
        and merged.origin - 1e12 + merged.offset == pytest.approx(rows.mean(axis=0))
    )
    assert (
        np.abs(merged.axes * merged.values @ merged.axes.T - scatter).max()
        < 1e-12 * scatter.max()
    )
    assert merged.values[2] < 1e-13 * merged.values[-1] < merged.values[3]


@parametrize_concurrently(("partitions", "block_rows"), [(1, 10_000), (3, 1), (70, 5)])
def test_whitening_with_large_mean_is_independent_of_partitioning(
    spark, partitions, block_rows
):
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(size=(600, 20)) @ rng.normal(0, 30, (20, 20))) + 1e9
    df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    with metrics.collect() as collected_metrics:
        model = whitening.fit(
            df.repartition(partitions, "vec_id"), 6, block_rows=block_rows
        )
    expected_vectors, expected_variance_ratios = reference_whitening(vectors, 6)
    assert np.abs(apply_whitening(df, model) - expected_vectors).max() < 1e-11
    assert model.count == 600 and model.explained == pytest.approx(
        expected_variance_ratios, rel=1e-12
    )
    assert (
        model.identity_error(df) < 1e-13
        and collected_metrics["whitening.refinement"] < 1e-11
    )


def test_identity_error_is_computed_on_given_dataframe(spark):
    corners = [[x, y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    model = whitening.fit(table(spark, enumerate(corners), EMBEDDINGS_SCHEMA), 2)
    assert model.explained == pytest.approx([0.5, 0.5])
    scaled_df = table(
        spark, enumerate((3 * np.array(corners) + 5).tolist()), EMBEDDINGS_SCHEMA
    )
    assert model.identity_error(scaled_df) == pytest.approx(8)


def test_handles_ragged_null_and_non_finite_vectors(spark):
    valid_vectors = [[], [4.0], [4.0], [1.0, 7.0, 0.0], [-2.0, 1.0]]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf] * 9]
    df = with_conflicting_columns(
        table(spark, enumerate(valid_vectors + invalid_vectors), EMBEDDINGS_SCHEMA)
    )
    model = whitening.fit(df, 32)
    whitened = apply_whitening(df, model)
    expected, _ = reference_whitening(
        np.array([[0, 0], [4, 0], [4, 0], [1, 7], [-2, 1]]), 2
    )
    assert (
        np.array(whitened[:5]) == pytest.approx(expected) and whitened[5:] == [None] * 4
    )
    assert apply_whitening(
        table(spark, [(None, [4.0, 0.0, 0.0, 8.0])], EMBEDDINGS_SCHEMA), model
    ) == [pytest.approx(expected[1])]


@parametrize_concurrently(
    "vectors", [[], [None], [[]], [[0.1, 5.0]], [[0.1, 5.0]] * 30]
)
def test_zero_variance_input_has_no_components(spark, vectors):
    df = table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    model = whitening.fit(df, 2)
    assert model.explained == [] and model.identity_error(df) == 0
    assert apply_whitening(df, model) == [
        None if vector is None else [] for vector in vectors
    ]


def test_whitened_embeddings_matches_reference(spark, small):
    vectors = [
        row.embedding
        for row in sorted(jobs.read_table(spark, small, "embeddings").collect())
    ]
    whitened = [
        row.whitened for row in sorted(jobs.whitened_embeddings(spark, small).collect())
    ]
    assert np.abs(whitened - reference_whitening(np.array(vectors), 32)[0]).max() < 1e-9
