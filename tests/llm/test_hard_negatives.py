"""Test tree-based hard negative mining against a brute-force search on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.llm import jobs
from tallyline.llm.gnat import Gnat, cosines_to_angles
from tallyline.llm.hard_negatives import (
    MiningSettings,
    SphereProjection,
    Subtree,
    mine_hard_negatives,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.parallel import parametrize_concurrently

ROWS = "vec_id bigint, label int, vector array<bigint>"


def brute_force(
    rows: list[tuple], anchor_interval: int, settings: MiningSettings = MiningSettings()
) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_interval == 0
    ):
        scored = [
            (vec_id, label, sum(a * b for a, b in zip(anchor_vector, vector)))
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda row: (-row[2], row[0]))
        positives = [
            (vec_id, score)
            for vec_id, label, score in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[: settings.positives]:
            low, high = (
                settings.lowest_percent * positive_score,
                settings.highest_percent * positive_score,
            )
            candidates = [
                row
                for row in scored
                if row[1] != anchor_label and low <= 100 * row[2] <= high
            ]
            for rank, (negative_id, _, score) in enumerate(
                candidates[: settings.negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triplets


def make_clustered_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    centers = rng.normal(size=(40, 16))
    centers *= 1000 / np.linalg.norm(centers, axis=1, keepdims=True)
    return (
        centers[rng.integers(40, size=count)] + rng.normal(0, 15, (count, 16))
    ).astype(np.int64)


@parametrize_concurrently(
    ("largest", "percentages"),
    [(1, (80, 100)), (300, (80, 100)), (2**29, (33, 95)), (40, (100, 120))],
)
def test_matches_brute_force_across_cells_with_ties_duplicates_zeros_and_label_skew(
    spark, largest, percentages
):
    rng = np.random.default_rng(largest)
    vectors = (
        rng.integers(-largest, largest + 1, (600, 6)) // rng.integers(1, 5, (600, 1))
    ).tolist()
    labels = np.maximum(0, rng.integers(-20, 30, 900)).tolist()
    rows = list(
        zip(
            rng.permutation(900).tolist(),
            labels,
            [*vectors, *[vectors[0]] * 270, *[[0] * 6] * 30],
        )
    )
    settings = MiningSettings(
        3, 4, *percentages, sample_rows=200, tile=(30, 100), leaf_size=8
    )
    expected = brute_force(rows, 11, settings)
    assert len(expected) > 500
    assert_same_rows(
        mine_hard_negatives(
            table(spark, rows, ROWS), F.col("vec_id") % 11 == 0, settings
        ),
        expected,
    )


def test_score_range_bounds_are_inclusive(spark):
    positives = [(1, 0, [11]), (2, 0, [10]), (3, 0, [0]), (4, 0, [-10])]
    negatives = [
        (100 + score, 1, [score]) for score in (12, 11, 9, 8, 7, 0, -8, -9, -10)
    ]
    mined_df = mine_hard_negatives(
        table(spark, [(0, 0, [1]), *positives, *negatives], ROWS), F.col("vec_id") == 0
    )
    expected = [(1, 1, 11), (1, 2, 9), (2, 1, 9), (2, 2, 8), (3, 1, 0)]
    assert_same_rows(mined_df.select("positive_id", "rank", "negative_score"), expected)


def test_handles_ragged_vectors_duplicate_ids_and_nulls(spark):
    valid_rows = [
        (1, "a", [3, 4]),
        (2, "a", [3]),
        (3, "", []),
        (4, "b", [3, 0, 9]),
        (-5, "", [0, 2]),
        (8, "b", [2, 1]),
    ]
    duplicate_id_rows = [(1, "a", [3, 4]), (4, "b", [4]), (4, "c", [0])]
    invalid_rows = [
        (6, "a", None),
        (7, "b", [3, None]),
        (None, "b", [3, 0]),
        (9, None, [3, 0]),
    ]
    df = table(
        spark,
        valid_rows + duplicate_id_rows + invalid_rows,
        "vec_id bigint, label string, vector array<bigint>",
    )
    assert_same_rows(
        mine_hard_negatives(with_conflicting_columns(df), F.lit(True)),
        brute_force(valid_rows, 1),
    )


@parametrize_concurrently(
    "rows",
    [
        [],
        [(1, 0, [1]), (3, 1, [1])],
        [(0, 0, [1]), (1, 0, [1])],
        [(0, 0, [1]), (1, 1, [1])],
    ],
)
def test_result_is_empty_without_rows_anchors_negatives_or_positives(spark, rows):
    mined_df = mine_hard_negatives(table(spark, rows, ROWS), F.col("vec_id") == 0)
    assert mined_df.isEmpty() and [dtype for _, dtype in mined_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]


def test_raises_on_potential_score_overflow(spark):
    with pytest.raises(OverflowError):
        mine_hard_negatives(table(spark, [(0, 0, [2**40])], ROWS), F.lit(True))


def test_range_pruning_limits_cells_per_anchor(spark):
    rng = np.random.default_rng(0)
    rows = list(
        zip(
            range(4000),
            rng.integers(3, size=4000).tolist(),
            make_clustered_vectors(4000, rng).tolist(),
        )
    )
    with metrics.collect() as stats:
        mined_df = mine_hard_negatives(
            table(spark, rows, ROWS),
            F.col("vec_id") % 100 == 0,
            MiningSettings(sample_rows=1000, tile=(99, 150)),
        )
    assert_same_rows(mined_df, brute_force(rows, 100))
    assert (
        stats["hard_negatives.cells_per_anchor"] < 0.2 * stats["hard_negatives.cells"]
    )
    assert (
        1
        <= stats["hard_negatives.cells_for_positives"]
        < 0.2 * stats["hard_negatives.cells"]
    )


def test_caps_number_of_duplicate_vectors_searched(spark):
    other_vectors = np.random.default_rng(2).integers(0, 9, (100, 4)).tolist()
    rows = [
        (vec_id, vec_id % 2, vector)
        for vec_id, vector in enumerate([*[[9] * 4] * 2000, *other_vectors])
    ]
    with metrics.collect() as stats:
        mined_df = mine_hard_negatives(
            table(spark, rows, ROWS), F.col("vec_id") % 50 == 0
        )
    assert_same_rows(mined_df, brute_force(rows, 50))
    assert stats["hard_negatives.searched_rows"] == 2 * 6 + len(other_vectors)


def test_range_pruning_skips_most_dot_products_within_a_task():
    vectors = make_clustered_vectors(5000, np.random.default_rng(1))
    members = pa.table(
        {"id": range(5000), "label": [0] * 5000, "vector": vectors.tolist()}
    )
    anchors = (
        members[:50]
        .append_column("lowest", [[[-(2**62)]] * 50])
        .append_column("highest", [[[2**62]] * 50])
    )
    tree = Subtree(
        members,
        SphereProjection(16, np.linalg.norm(vectors, axis=1).max()),
        leaf_size=32,
    )
    scores = vectors[:50] @ vectors.T - 2**40 * np.eye(50, 5000, dtype=np.int64)
    neighbor_ids = (
        tree.search(anchors, 5, same_label=True)["found_id"].to_numpy().reshape(50, 5)
    )
    assert np.array_equal(neighbor_ids, np.argsort(-scores, kind="stable")[:, :5])
    assert tree.multiplied < 0.1 * 50 * 5000


def test_annulus_search_prunes_leaves_below_and_above_distance_range():
    angles = np.linspace(0, math.pi, 2000)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    tree = Gnat(points[::5], leaf_size=8)
    leaves = tree.leaves(points)
    tree.cover(points, leaves)
    visited = np.isin(
        leaves,
        [
            leaf
            for leaf, _ in tree.search(points[:1], np.array([[1.5]]), np.array([[1.6]]))
        ],
    )
    distances = cosines_to_angles(points @ points[0])
    assert visited[(1.5 <= distances) & (distances <= 1.6)].all()
    assert not visited[(distances < 0.7) | (distances > 2.4)].any()


def test_hard_negatives_job_matches_brute_force(spark, small):
    rows = jobs.read_table(spark, small, "embeddings").collect()
    rows = [
        (row.vec_id, row.label, [math.floor(256 * x) for x in row.embedding])
        for row in rows
    ]
    assert_same_rows(jobs.hard_negatives(spark, small), brute_force(rows, 100))
