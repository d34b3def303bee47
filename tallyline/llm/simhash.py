"""Near-duplicate detection using SimHash (Charikar, 2002), with an exact tiled comparison of the fingerprints.

Fingerprints are deduplicated first. Each distinct fingerprint is then hashed into several buckets, such that any two
within the Hamming radius share at least one bucket. Skewed buckets are split across tasks.

Each task groups its fingerprints into tiles by popcount (the number of set bits). The Hamming distance between two
fingerprints is at least the difference of their popcounts, so tile pairs whose popcounts differ by more than the radius
are pruned. The remaining pairs are compared exhaustively using XOR and popcount. Each task emits only enough edges to
preserve connectivity. The same steps run regardless of corpus size.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.forests import united
from tallyline.llm.texts import sizes_to_offsets, utf8
from tallyline.llm.vectors import cogroup_in_tiles
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.connectivity import find_connected_components
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import top_per_group
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42

# Buckets larger than this multiple of the target size (`cell_size`) are split.
_CELLS_PER_BATCH = 4

_SHINGLES_PER_BATCH = 2**15
_COMPARISONS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimHash:
    """The shingle size in words and the maximum Hamming distance (`radius`) between matching fingerprints.

    The other settings affect performance only. The bits are split into `radius` + `agreeing_parts` bands, so matching
    fingerprints agree on at least `agreeing_parts` bands. Fingerprints are bucketed once per combination of that many
    bands. At radius 3, a value of 1 gives four 16-bit keys, and 2 gives ten 25-bit keys, which pays off from a few
    billion fingerprints. With 0, all share one bucket. `cell_size` is the target number of fingerprints per bucket.
    """

    shingle_words: int = 3
    radius: int = 3
    agreeing_parts: int = 1
    cell_size: int = 4096

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.cell_size) < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"sizes must be positive and the radius from 0 to {BITS - 1}: {self}"
            )
        if not 0 <= self.agreeing_parts <= BITS - self.radius:
            raise ValueError(f"the bits cannot be cut into so many parts: {self}")


def fingerprint(
    text: Column | str, shingle_words: int = SimHash.shingle_words
) -> Column:
    """Compute the full text's 64-bit SimHash as a bigint, by a strict per-bit majority of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased. A text with fewer words than the shingle size
    is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, component_size) for every row, including duplicates.

    Groups are connected components of the near-duplicate graph, each identified by its smallest non-null document id.
    Texts without words are matched like any others. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        _fingerprint_documents(docs, settings, id_column, text_column)
    )
    return join_lookup(
        fingerprints, _assign_components(fingerprints, settings), ["fingerprint"]
    ).selectExpr(
        "document.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. If that row is duplicated, keep one copy."""
    fingerprints = materialize(
        _fingerprint_documents(docs, settings, id_column, text_column)
    )
    representative_keys = (
        _assign_components(fingerprints, settings)
        .filter("holds_first")
        .selectExpr("string(first) AS name")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        _document_key(id_column, text_column).cast("string").alias("name"),
    )
    deduplicated = top_per_group(
        keyed_docs, ["name"], 1, F.xxhash64(F.col("row").cast("string"))
    )
    # An inner join on a plain key reuses the window's shuffle. A semi join would be pushed below the window.
    return deduplicated.join(representative_keys, "name").select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    shingle_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(shingle_hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            shingle_hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(shingle_hashes)).view("<i8")[0])


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies and orders documents, even when ids are null or duplicated."""
    doc_id = F.col(id_column)
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(utf8(text_column)).alias("text_hash"),
    )
    return F.struct(*fields).alias("document")


def _fingerprint_documents(
    docs: DataFrame, settings: SimHash, id_column: str, text_column: str
) -> DataFrame:
    fingerprint_column = fingerprint(text_column, settings.shingle_words)
    return docs.select(
        _document_key(id_column, text_column), fingerprint_column.alias("fingerprint")
    )


def _assign_components(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return (fingerprint, first, component_size, holds_first) for each distinct fingerprint."""
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("document"), F.count("*").alias("copies")
        ),
        count=F.count("*"),
    )
    edges = find_spanning_edges(distinct_fingerprints, metrics["count"], settings)
    components = find_connected_components(LinkGraph.of_edges(edges)).selectExpr(
        "page AS fingerprint", "component_id AS label"
    )
    labelled = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
    )
    members = labelled.filter("label IS NOT NULL")
    component_stats = members.groupBy("label").agg(
        F.min("document").alias("first"), F.sum("copies").alias("component_size")
    )
    return (
        join_lookup(members, component_stats, ["label"])
        .selectExpr(
            "fingerprint",
            "first",
            "component_size",
            "first <=> document AS holds_first",
        )
        .union(
            labelled.filter("label IS NULL").selectExpr(
                "fingerprint", "document", "copies", "true"
            )
        )
    )


def cell_masks(settings: SimHash) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask."""
    num_bands = settings.radius + settings.agreeing_parts
    band_masks = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    combinations = itertools.combinations(band_masks, settings.agreeing_parts)
    return [
        int(np.uint64(sum(combination)).view(np.int64)) for combination in combinations
    ]


def find_spanning_edges(
    distinct_fingerprints: DataFrame, num_fingerprints: int, settings: SimHash
) -> DataFrame:
    """Return (src, dst) edges with the same connectivity as all matching pairs. The input must be materialised."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        edges = compare_tiles(
            left["id"].to_numpy(), right["id"].to_numpy(), settings.radius
        )
        return pa.table(list(edges), ["src", "dst"])

    num_buckets = max(
        math.ceil(num_fingerprints / settings.cell_size),
        get_shuffle_partitions(distinct_fingerprints.sparkSession),
    )
    masks = F.posexplode(F.lit(cell_masks(settings)).cast("array<bigint>")).alias(
        "deal", "mask"
    )
    bucketed = distinct_fingerprints.select("fingerprint", masks).selectExpr(
        "fingerprint AS id",
        f"deal * {num_buckets}L + pmod(xxhash64(fingerprint & mask, deal), {num_buckets}) AS cell",
    )
    batch_size = _CELLS_PER_BATCH * settings.cell_size
    return cogroup_in_tiles(
        bucketed,
        bucketed,
        "cell",
        (batch_size, batch_size),
        compare,
        "src bigint, dst bigint",
    ).distinct()


def compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity as the matches found, at most one per fingerprint on each side.

    Each tile of `left` is compared with the tiles of `right` whose popcount is equal or up to `radius` higher. Tiles
    with a lower popcount are covered when the sides are swapped.
    """
    (left, left_offsets), (right, right_offsets) = _tile_by_popcount(
        left
    ), _tile_by_popcount(right)
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    for popcount in np.flatnonzero(np.diff(left_offsets)):
        right_start = right_offsets[popcount]
        right_end = right_offsets[min(popcount + radius, BITS) + 1]
        tile = left[: left_offsets[popcount + 1]]
        batch_size = max(1, _COMPARISONS_PER_BATCH // max(1, right_end - right_start))
        for start in range(left_offsets[popcount], len(tile), batch_size):
            distances = np.bitwise_count(
                (
                    tile[start : start + batch_size, None]
                    ^ right[right_start:right_end]
                ).view(np.uint64)
            )
            if distances.min(initial=BITS) <= radius:
                left_indices, right_indices = np.nonzero(distances <= radius)
                roots = united(
                    roots, left_indices + start, right_indices + right_start + len(left)
                )
    differs_from_root = nodes != nodes[roots]
    return nodes[differs_from_root], nodes[roots[differs_from_root]]


def _tile_by_popcount(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints sorted by popcount and the start offset of each popcount's tile."""
    popcounts = np.bitwise_count(fingerprints.view(np.uint64))
    return fingerprints[np.argsort(popcounts, kind="stable")], sizes_to_offsets(
        np.bincount(popcounts, minlength=BITS + 1)
    )
