"""Tests for pruned top-k search against a brute-force inner product reference."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tallyline import metrics
from tallyline.llm import jobs
from tallyline.llm.top_k_search import NormSortedBlock, quantize, top_inner_products
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(
    queries: list[tuple], candidates: list[tuple], k: int, exclude_own: bool = True
) -> list[tuple]:
    scores = {query_id: {} for query_id, _ in queries}
    for query_id, query_vector in queries:
        for candidate_id, candidate_vector in candidates:
            if not (exclude_own and query_id == candidate_id):
                score = sum(a * b for a, b in zip(query_vector, candidate_vector))
                scores[query_id][candidate_id] = max(
                    score, scores[query_id].get(candidate_id, score)
                )
    return [
        (query_id, rank, *neighbour)
        for query_id, query_scores in scores.items()
        for rank, neighbour in enumerate(
            sorted(query_scores.items(), key=lambda item: (-item[1], item[0]))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    ("largest", "k", "exclude_own"), [(1, 5, True), (300, 1, False), (2**29, 7, True)]
)
def test_multi_block_search_handles_ties_duplicates_and_zero_vectors(
    spark, largest, k, exclude_own
):
    rng = np.random.default_rng(k)
    vectors = (
        rng.integers(-largest, largest + 1, (400, 6)) // rng.integers(1, 9, (400, 1))
    ).tolist()
    rows = list(
        zip(
            rng.permutation(600).tolist(),
            [*vectors, *[vectors[0]] * 190, *[[0] * 6] * 10],
        )
    )
    block_sizes = {"candidates_per_block": 150, "queries_per_block": 25}
    result_df = top_inner_products(
        table(spark, rows[::9], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        k,
        exclude_own,
        **block_sizes
    )
    assert_same_rows(result_df, brute_force(rows[::9], rows, k, exclude_own))


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [
        (1, [3, -4]),
        (1, [3, -4]),
        (2, [-1]),
        (3, []),
        (4, [1, 1, 9]),
        (4, [-5, 0]),
        (-5, [-3, 4]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])],
            VECTORS_SCHEMA,
        )
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 10),
        brute_force(valid_rows, valid_rows, 10),
    )
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()
    assert top_inner_products(
        vectors_df.filter("vec_id = 2"), vectors_df.filter("vec_id = 2"), 3
    ).isEmpty()


def test_deduplicates_candidate_ids_across_blocks(spark):
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.integers(-50, 50, (600, 3)).tolist()))
    rows += [(7000, [900, 0, 0]), (7000, [60, 0, 0]), (7000, [55, 1, 1])]
    queries = [(-1, [1, 0, 0]), (-2, [3, 1, 0]), (-2, [1, 0, 2])]
    result_df = top_inner_products(
        table(spark, queries, VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        candidates_per_block=50,
    )
    assert_same_rows(result_df, brute_force(queries, rows, 5))


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
    ]
    quantized_df = table(spark, [(row,) for row in rows], "x array<float>").select(
        quantize("x", 256)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 255],
        [],
        *[None] * 5,
    ]


def test_raises_on_potential_score_overflow(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="too long"):
        top_inner_products(vectors_df, vectors_df, 1).collect()


def test_bounds_prune_most_inner_products():
    rng = np.random.default_rng(0)
    decaying_scales = 50 * 0.8 ** np.arange(32)
    vectors = (
        rng.normal(size=(5000, 32)) * decaying_scales @ rng.normal(size=(32, 32))
    ).astype(np.int64)
    block = NormSortedBlock(np.arange(5000), vectors)
    _, neighbour_ids, _ = block.search(
        np.arange(40), vectors[:40], 5, exclude_own=False
    )
    assert np.array_equal(
        neighbour_ids.reshape(40, 5),
        np.argsort(-(vectors[:40] @ vectors.T), kind="stable")[:, :5],
    )
    assert block.multiplied < 0.05 * 40 * 5000


def test_queries_skip_low_norm_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 8)) * rng.lognormal(4, 1, (3000, 1))).astype(
        np.int64
    )
    rows = list(enumerate(vectors.tolist()))
    queries_df = table(spark, rows[::50], VECTORS_SCHEMA)
    candidates_df = table(spark, rows, VECTORS_SCHEMA)
    with metrics.collect() as collected_metrics:
        result_df = top_inner_products(
            queries_df, candidates_df, 5, candidates_per_block=100
        )
    assert_same_rows(result_df, brute_force(rows[::50], rows, 5))
    assert collected_metrics["top_k_search.block_visits"] < 0.2 * 60 * 30


def test_finds_tied_or_less_negative_score_in_last_block(spark):
    queries = [(1, [3, 0]), (2, [-1, -1]), (3, [0, 0])]
    rows = [
        (10, [1, 0]),
        *((100 + exponent, [1, 2**exponent]) for exponent in range(1, 20)),
    ]
    result_df = top_inner_products(
        table(spark, queries, VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        1,
        candidates_per_block=2,
    )
    assert_same_rows(result_df, [(1, 1, 10, 3), (2, 1, 10, -1), (3, 1, 10, 0)])


def test_nearest_embeddings_matches_sql(spark, small):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, small), jobs.NEAREST_EMBEDDINGS_SQL, small
    )
