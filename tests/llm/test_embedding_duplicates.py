"""Tests for near-duplicate search with the product-quantized index against brute force, using synthetic vectors."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tallyline import metrics
from tallyline.llm import jobs
from tallyline.llm.embedding_duplicates import CosineSearch, find_duplicate_groups
from tallyline.llm.product_index import (
    QuantizedVectors,
    InvertedLists,
    ProductCodes,
    l2_normalize,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.parallel import parametrize_concurrently

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors: np.ndarray, threshold: float = 0.95) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency, component_ids = vectors @ vectors.T / np.outer(
        norms, norms
    ) >= threshold, np.arange(len(vectors))
    while not np.array_equal(
        next_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1),
        component_ids,
    ):
        component_ids = next_ids
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    normalized = l2_normalize(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - np.vecdot(noise, normalized)[:, None] * normalized
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * normalized + np.sqrt(1 - cosines**2) * orthogonal


def collect_duplicate_groups(
    spark, vectors: np.ndarray, search: CosineSearch
) -> tuple[list[tuple], dict]:
    with metrics.collect() as stats:
        rows = find_duplicate_groups(
            table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), search
        ).collect()
    return sorted(map(tuple, rows)), {
        name.split(".")[1]: value for name, value in stats.items()
    }


@pytest.fixture(scope="module")
def pairs() -> np.ndarray:
    """Generate 1,000 vector pairs with cosine similarity just above the threshold."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1000, 64))
    return np.vstack([base_vectors, rotate_vectors(base_vectors, 0.9501, rng)])


@parametrize_concurrently("width", [3, 18, 64])
def test_full_recall_matches_brute_force_on_chains_duplicates_and_dense_clusters(
    spark, width
):
    rng = np.random.default_rng(width)
    chains = [rng.normal(size=(150, width))]
    for _ in range(4):
        chains.append(
            rotate_vectors(chains[-1], rng.uniform(0.94, 0.96, 150), rng)
            * rng.uniform(0.1, 9, (150, 1))
        )
    # Two adjacent dense clusters, each with outliers that match only part of the cluster.
    centroids = np.repeat([chains[0][0], chains[1][0]], 400, axis=0)
    clusters = rotate_vectors(centroids, 1 - rng.exponential(0.006, 800), rng)
    vectors = rng.permutation(
        np.vstack([*chains, clusters, clusters[:30], *[chains[2][:3]] * 40])
    )
    actual, stats = collect_duplicate_groups(
        spark, vectors, CosineSearch(recall=1, tile=(150, 100))
    )
    assert actual == brute_force(vectors)
    assert stats["crowds"] >= 1 and stats["audited_recall"] == 1


def test_few_probes_achieve_high_recall_on_borderline_pairs(spark, pairs):
    actual, stats = collect_duplicate_groups(
        spark, pairs, CosineSearch(training_rows=1000)
    )
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, brute_force(pairs), strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * len(pairs)
    assert stats["probes"] < 0.2 * stats["lists"]


def test_reranks_only_vectors_with_candidates(spark, pairs):
    vectors = pairs[:1050]
    actual, stats = collect_duplicate_groups(spark, vectors, CosineSearch(recall=1))
    assert actual == brute_force(vectors)
    assert 100 <= stats["reranked"] < 110


def test_audit_widens_search_when_recall_is_too_low(spark, pairs):
    low_recall_search = CosineSearch(
        recall=0.01, min_audited_recall=0.01, audited_rows=len(pairs)
    )
    recalls = []
    for search in (
        low_recall_search,
        replace(low_recall_search, min_audited_recall=0.995),
    ):
        actual, stats = collect_duplicate_groups(spark, pairs, search)
        recalls.append(sum(row[1] for row in actual) / len(pairs))
        assert stats["audited_recall"] == pytest.approx(recalls[-1])
    assert recalls[0] < 0.995 <= recalls[1]


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            rotate_vectors(np.ones((10_000, 64)), 0.995, rng),
            rng.normal(size=(20_000, 64)),
        ]
    )
    actual, stats = collect_duplicate_groups(
        spark, vectors, CosineSearch(training_rows=4096)
    )
    assert actual == [
        (i, 9_999, 0, i == 0) if i < 10_000 else (i, 0, i, True) for i in range(30_000)
    ]
    assert stats["crowds"] == 1
    ivf = InvertedLists.fit(l2_normalize(vectors[::10]), 50, math.acos(0.95), rng)
    assert not ivf.assign(vectors[:10_000], ivf.lossless_reach)[1].any()


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        None,
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        # The second vector's cosine similarity to each of the others is exactly 19 / 20.
        *[
            (5, [1.0]),
            (4, [19.0, 5.0, 3.0, 2.0, 1.0]),
            (5, [1.0]),
            (None, [1e300, 0.0]),
            (2**62, [5e-324]),
        ],
        *[(-1, [-1.0]), (None, [0.0, 1.0])],
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in (*range(100, 108), -1, None)),
        *((vec_id, 4, 4, vec_id == 4) for vec_id in (5, 4, 5, None, 2**62)),
    ]
    assert_same_rows(
        find_duplicate_groups(
            with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
        ),
        expected,
    )


@parametrize_concurrently("rows", [[], [(1, None)], [(1, [2.0, 3.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    groups_df = find_duplicate_groups(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert (
        groups_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(groups_df, [(1, 0, 1, True)] * len(rows))


def test_lookup_tables_match_decoded_distances_and_yield_few_candidates(pairs):
    rng = np.random.default_rng(3)
    normalized = l2_normalize(pairs)
    ivf = InvertedLists.fit(normalized, 1, math.acos(0.95), rng)
    quantizer = ProductCodes.fit(normalized, ivf, rng)
    residuals = normalized - ivf.centres[0]
    codes, errors = quantizer.encode(residuals[1000:])
    decoded = np.array(
        [
            np.concatenate(
                [codebook[i] for codebook, i in zip(quantizer.codebooks, code)]
            )
            for code in codes
        ]
    )
    expected = np.sum((decoded[:, None] - residuals[:20]) ** 2, axis=2)
    assert quantizer.squared_distances(residuals[:20], codes) == pytest.approx(
        expected, abs=1e-5
    )
    quantized = QuantizedVectors(
        quantizer, ivf.centres, np.zeros(1000, int), codes, errors
    )
    candidate_idx, query_idx = np.nonzero(
        quantized.within(2 * ivf.lossless_reach, normalized[:1000])
    )
    assert (
        np.count_nonzero(candidate_idx == query_idx) == 1000
        and len(candidate_idx) < 1100
    )


@pytest.mark.parametrize("radius", [0.3, 1.1])
def test_codes_from_different_inverted_lists_share_lookup_tables(pairs, radius):
    rng = np.random.default_rng(4)
    normalized = l2_normalize(pairs)
    ivf = InvertedLists.fit(normalized, 40, math.acos(0.95), rng)
    quantizer = ProductCodes.fit(normalized, ivf, rng)
    list_ids = ivf.assign(normalized, 0)[0]
    codes, errors = quantizer.encode(normalized - ivf.centres[list_ids])
    decoded = ivf.centres[list_ids] + quantizer.decode(codes)
    lower_bounds = (
        np.linalg.norm(decoded[:, None] - normalized[:50], axis=2) - errors[:, None]
    )
    is_candidate = QuantizedVectors(
        quantizer, ivf.centres, list_ids, codes, errors
    ).within(radius, normalized[:50])
    assert (
        is_candidate[lower_bounds <= radius].all()
        and not is_candidate[lower_bounds > radius + 1e-3].any()
    )


def test_rejects_invalid_search_settings():
    for invalid_kwargs in (
        {"threshold": 0},
        {"recall": 1.5},
        {"training_rows": 1},
        {"tile": (0, 1)},
    ):
        with pytest.raises(ValueError):
            CosineSearch(**invalid_kwargs)


def test_job_matches_brute_force_on_full_table(spark, small):
    ids, vectors, _ = zip(
        *sorted(jobs.read_table(spark, small, "embeddings").collect())
    )
    expected = [
        (ids[i], n_links, ids[root], kept)
        for i, n_links, root, kept in brute_force(np.array(vectors))
    ]
    assert (
        sorted(map(tuple, jobs.embedding_duplicates(spark, small).collect()))
        == expected
    )
