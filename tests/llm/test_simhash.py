"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyline.llm import jobs
from tallyline.llm.forests import united
from tallyline.llm.simhash import (
    SimHash,
    cell_masks,
    compare_tiles,
    find_spanning_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, prose, table
from tests.parallel import parametrize_concurrently


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_labels(fingerprints: list[int], radius: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i in range(len(fingerprints)):
        for j in range(i):
            if (
                labels[i] != labels[j]
                and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    return labels


def brute_force(docs: list[tuple], settings: SimHash) -> list[tuple]:
    fingerprints = [
        reference_fingerprint(text, settings.shingle_words) for _, text in docs
    ]
    labels = reference_labels(fingerprints, settings.radius)
    labeled_ids = sorted(
        (
            (doc_id, label)
            for (doc_id, _), label in zip(docs, labels)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_ids = {label: doc_id for doc_id, label in labeled_ids}
    sizes = Counter(labels)
    return [
        (doc_id, bits, min_ids.get(label), sizes[label])
        for (doc_id, _), bits, label in zip(docs, fingerprints, labels)
    ]


def collect_unsigned(groups_df) -> list[tuple]:
    return [
        (doc_id, bits % 2**64, *rest) for doc_id, bits, *rest in groups_df.collect()
    ]


def test_groups_match_brute_force_on_edge_case_documents(odd_docs):
    assert_same_rows(
        collect_unsigned(find_near_duplicate_groups(odd_docs)),
        brute_force(EDGE_CASE_DOCS, SimHash()),
    )


@parametrize_concurrently(
    "settings",
    [SimHash(cell_size=2), SimHash(2, radius=4, agreeing_parts=2, cell_size=16)],
    ids=str,
)
def test_groups_transitive_near_duplicates_across_tiles_and_cells(spark, settings):
    rng, texts = random.Random(5), []
    for seed in range(12):
        words = prose(seed, 150).split()
        for edit in range(25):
            words[rng.randrange(len(words))] = f"edit{edit}"
            texts.append(" ".join(words))
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force(docs, settings)
    assert 12 < len({row[2] for row in expected}) < 200
    assert_same_rows(
        collect_unsigned(find_near_duplicate_groups(table(spark, docs), settings)),
        expected,
    )


def test_simhash_groups_job_matches_brute_force(spark, small):
    docs = [row[:2] for row in jobs.read_table(spark, small, "documents").collect()]
    expected = [
        (doc_id, f"{bits:016x}", *rest)
        for doc_id, bits, *rest in brute_force(docs, SimHash())
    ]
    assert_same_rows(jobs.simhash_groups(spark, small), expected)


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The first four texts and the last row contain no words, so they belong to the same group.
    expected = {
        row
        for row in odd_docs.collect()
        if row.doc_id not in (1, 2, 3) and row[:2] != (None, None)
    }
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_same_rows(deduplicated_df, expected)
    deduplicated_df.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning(name#")
        == 2
    )


def test_deduplication_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_dense_tile_yields_one_edge_per_non_root_fingerprint():
    tile = np.array([(1 << a) | (1 << b) for a in range(60) for b in range(a)])
    src, dst = compare_tiles(tile, tile, 3)
    assert len(set(zip(src, dst))) == len(tile) - 1 and len(set(dst)) == 1


@parametrize_concurrently("agreeing_parts", [0, 1, 2])
def test_spanning_edges_preserve_connected_components_under_skew(spark, agreeing_parts):
    # A third share all bits of the first mask, a third have few bits set, and many are a few bit flips from another.
    rng = random.Random(2)
    mask = cell_masks(SimHash())[0]
    generators = (
        lambda: rng.getrandbits(64) | mask,
        lambda: rng.getrandbits(18),
        lambda: rng.getrandbits(64),
    )
    fingerprints = [generate() for generate in generators for _ in range(300)] + [
        2**64 - 1
    ]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        )
    fingerprints = sorted({(bits + 2**63) % 2**64 - 2**63 for bits in fingerprints})

    fingerprints_df = table(spark, zip(fingerprints), "fingerprint bigint")
    edges = find_spanning_edges(
        fingerprints_df,
        len(fingerprints),
        SimHash(agreeing_parts=agreeing_parts, cell_size=30),
    ).collect()
    actual = united(
        np.arange(len(fingerprints)), *np.searchsorted(fingerprints, np.array(edges).T)
    )
    expected = reference_labels([bits % 2**64 for bits in fingerprints], 3)
    assert (
        500
        < len(set(expected))
        == len(set(actual))
        == len(set(zip(actual, expected)))
        < 1200
    )


@pytest.mark.parametrize(("agreeing_parts", "copies"), [(0, 1), (1, 4), (2, 10)])
def test_fingerprints_within_hamming_radius_match_under_at_least_one_mask(
    agreeing_parts, copies
):
    masks = cell_masks(SimHash(agreeing_parts=agreeing_parts))
    rng = random.Random(1)
    assert len(masks) == copies
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)
