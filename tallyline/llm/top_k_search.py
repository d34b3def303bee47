"""Exact top-k maximum inner product search with norm-based pruning (Li et al., 2017).

Candidates are partitioned into blocks by descending norm. Every query searches the first block to get a score
threshold, and is then routed only to the remaining blocks whose norms are large enough to meet that threshold.

Within a block, a task also scans candidates by descending norm, and prunes a query once the product of norms falls below
its k-th best score. It also rotates the vectors onto the candidates' singular vectors, which concentrates most of each
inner product in the leading dimensions. The partial sum over those dimensions, plus the product of the residual norms,
is an upper bound on the score (Cauchy-Schwarz). Full inner products are computed only for pairs whose bound meets the
k-th best score, using integer arithmetic, so the result is exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import top_per_group
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize, materialize_with_metrics

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 32768

# Blocks shrink, down to this many rows, if there would otherwise be fewer blocks than partitions.
_MIN_BLOCK_SIZE = 128

# Norms are bucketed into log-scale classes. No int64 array has a norm above 2**79, so there are fewer than 1,300 classes.
_CLASSES_PER_DOUBLING = 16

# Fraction of the candidates' total squared norm that the leading dimensions must capture.
LEADING_ENERGY = 0.85

# Bounds are relaxed by this fraction of the product of norms, which far exceeds their rounding error.
_TOLERANCE = 1e-9

_QUERIES_AT_ONCE = 512
_WIDEST_STRIP = 1024
_COMPONENTS_AT_ONCE = 2**20
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(`scale` * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as (query_id, rank, vec_id, score), ranked from 1.

    Vectors are integer arrays; see `quantize`. Ties go to the smaller id. With `exclude_own`, the candidate with the
    query's id is skipped. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. If ids
    are duplicated, each pair of ids appears once, with its highest score. Other columns are ignored, and the result is
    empty if either input is empty. The job fails if the norms are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    query_df, cand_df = (
        materialize(_select_valid_rows(df, id_column, vector_column))
        for df in (queries, candidates)
    )
    n_queries = max(1, query_df.count())
    n_partitions = get_shuffle_partitions(queries.sparkSession)

    def block_size(n_rows: int, max_size: int) -> int:
        return min(max_size, max(_MIN_BLOCK_SIZE, math.ceil(n_rows / n_partitions)))

    starts, stops = _blocks_by_class(
        cand_df, block_size(cand_df.count(), candidates_per_block)
    )
    start, stop = (
        F.get(bounds, _norm_class(F.col("length"))) for bounds in (starts, stops)
    )
    cand_df = cand_df.withColumn(
        "block", start + F.pmod(F.xxhash64("id"), stop - start)
    )

    def search_blocks(
        probes: DataFrame, blocks: DataFrame, queries_per_bucket: int
    ) -> DataFrame:
        """Run one search per candidate block and hash bucket of the queries routed to that block."""
        keys = ("block", "share")
        n_buckets = math.ceil(n_queries / queries_per_bucket)
        sides = (
            probes.selectExpr(
                "id",
                "vector",
                "to_reach",
                "block",
                f"pmod(xxhash64(id), {n_buckets}) AS share",
            ),
            blocks.selectExpr(
                "id",
                "vector",
                "block",
                f"explode(sequence(0L, {n_buckets - 1})) AS share",
            ),
        )
        # Pin the partition count, because AQE coalesces by data size rather than compute cost.
        left, right = (
            df.repartition(n_partitions, *keys).groupBy(*keys) for df in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda bucket, block: _search_top_k(bucket, block, k, exclude_own),
            "query_id bigint, vec_id bigint, score bigint",
        )

    seed_probes = query_df.selectExpr("*", "bigint(NULL) AS to_reach", "0L AS block")
    seed_hits = materialize(
        search_blocks(
            seed_probes,
            cand_df.filter("block = 0"),
            block_size(n_queries, queries_per_block),
        )
    )
    query_df, stats = materialize_with_metrics(
        _with_search_depth(query_df, seed_hits, k, stops),
        deepest=F.max("depth"),
        visits=F.sum("depth"),
    )
    metrics.record("top_k_search.block_visits", stats["visits"] or 0)
    remaining_hits = search_blocks(
        query_df.filter("depth > 1").withColumn(
            "block", F.expr("explode(sequence(1L, depth - 1))")
        ),
        cand_df.filter(F.col("block").between(1, (stats["deepest"] or 0) - 1)),
        queries_per_block,
    )
    # Deduplicate pairs, since vectors with the same id may be in different blocks.
    unique_hits = (
        seed_hits.union(remaining_hits)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_per_group(unique_hits, ["query_id"], k, F.desc("score"), "vec_id")
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _select_valid_rows(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return (id, vector, length) for rows with no null id, vector or component. ``length`` is the L2 norm."""
    typed_df = df.select(
        F.col(id_column).cast("bigint"), F.col(vector_column).cast("array<bigint>")
    )
    valid_df = typed_df.toDF("id", "vector").filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.withColumn(
        "length",
        F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
    )


def _norm_class(norm: Column) -> Column:
    return F.floor(F.log2(norm + 1) * _CLASSES_PER_DOUBLING).cast("int")


def _blocks_by_class(candidates: DataFrame, block_size: int) -> tuple[Column, Column]:
    """Return arrays of the start and stop (exclusive) block of each norm class. Block 0 has the largest norms.

    Small classes share blocks with adjacent classes, and a large class spans as many blocks as it needs.
    """
    class_counts = dict(
        candidates.groupBy(_norm_class(F.col("length"))).count().collect()
    )
    starts = []
    stops = []
    start = 0
    n_classes = 0
    n_rows = 0
    for norm_class in range(max(class_counts, default=0), -1, -1):
        n_classes = n_classes + 1
        n_rows = n_rows + class_counts.get(norm_class, 0)
        if n_rows >= block_size or norm_class == 0:
            stop = start + math.ceil(n_rows / block_size)
            starts = [start] * n_classes + starts
            stops = [stop] * n_classes + stops
            start, n_classes, n_rows = stop, 0, 0
    return F.lit(starts), F.lit(stops)


def _with_search_depth(
    queries: DataFrame, hits: DataFrame, k: int, stops: Column
) -> DataFrame:
    """Add ``to_reach``, the k-th best score so far (if any), and ``depth``, the number of blocks that could match it."""
    thresholds = (
        hits.groupBy("query_id")
        .agg(F.expr(f"IF(count(*) >= {k}, min(score), NULL)"))
        .toDF("id", "to_reach")
    )
    min_norm = F.when(
        F.col("to_reach") > 0,
        F.try_divide("to_reach", F.col("length") * (1 + _TOLERANCE)),
    ).otherwise(0)
    depth = F.coalesce(F.get(stops, _norm_class(min_norm)), F.lit(1))
    return join_lookup(queries, thresholds, ["id"], "left").withColumn("depth", depth)


class NormSortedBlock:
    """A block of candidates sorted by descending norm. `multiplied` counts the pairs scored rather than pruned."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        float_vectors = self._vectors.astype(np.float64)
        self._rotation, energies, _ = np.linalg.svd(float_vectors.T @ float_vectors)
        self._leading = (
            int(np.searchsorted(np.cumsum(energies), LEADING_ENERGY * energies.sum()))
            + 1
        )
        self._summaries = self._summarised(float_vectors)
        self.multiplied = 0

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        exclude_own: bool,
        min_score: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top `k` hits scoring at least `min_score`, as (query ids, candidate ids, scores) arrays."""
        norms = np.linalg.norm(vectors, axis=1) * (1 + _TOLERANCE)
        summaries = self._summarised(vectors)
        if norms.max() * self._lengths[0] >= 2**63:
            raise OverflowError("the vectors are too long for scores of 64 bits")
        top_k = (np.empty(0, np.int64),) * 3
        thresholds = np.full(len(ids), min_score)
        start = 0
        while start < len(self._ids) and len(
            active := np.flatnonzero(norms * self._lengths[start] >= thresholds)
        ):
            # Start with small batches, so that thresholds are set before most candidates are scanned.
            stop = start + min(start + k + 1, _WIDEST_STRIP)
            rows, columns = np.nonzero(
                summaries[active] @ self._summaries[start:stop].T
                >= thresholds[active, None]
            )
            rows, columns = active[rows], columns + start
            scores = self._products(vectors, rows, columns)
            is_hit = (scores >= thresholds[rows]) & ~(
                exclude_own & (ids[rows] == self._ids[columns])
            )
            top_k = _top_k_per_query(
                *map(
                    np.append,
                    top_k,
                    (rows[is_hit], self._ids[columns[is_hit]], scores[is_hit]),
                ),
                k,
            )
            is_kth = _positions_within_groups(top_k[0]) == k - 1
            thresholds[top_k[0][is_kth]], start = top_k[2][is_kth], stop
        return ids[top_k[0]], top_k[1], top_k[2]

    def _summarised(self, vectors: np.ndarray) -> np.ndarray:
        """Return rows of leading coordinates, residual norm and slack. The dot product of two rows bounds their score."""
        rotated = vectors @ self._rotation
        residual_norms = np.linalg.norm(rotated[:, self._leading :], axis=1)
        norms = np.linalg.norm(rotated, axis=1)
        return np.column_stack(
            [rotated[:, : self._leading], residual_norms, norms * _TOLERANCE**0.5]
        )

    def _products(
        self, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        self.multiplied += len(rows)
        scores = np.empty(len(rows), np.int64)
        batch_size = max(1, _COMPONENTS_AT_ONCE // vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", vectors[rows[batch]], self._vectors[columns[batch]]
            )
        return scores


def _search_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    hits = [(np.empty(0, np.int64),) * 3]
    if len(queries) and len(candidates):
        query_vecs, cand_vecs = _to_padded_matrices(
            queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
        )
        block = NormSortedBlock(candidates["id"].to_numpy(), cand_vecs)
        ids = queries["id"].to_numpy()
        thresholds = queries["to_reach"].fill_null(_NO_SCORE).to_numpy()
        for start in range(0, len(ids), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            hits.append(
                block.search(
                    ids[batch], query_vecs[batch], k, exclude_own, thresholds[batch]
                )
            )
    return pa.table(
        list(_top_k_per_query(*map(np.concatenate, zip(*hits)), k)),
        ["query_id", "vec_id", "score"],
    )


def _to_padded_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert each array of vectors to a matrix, zero-padded to a common width."""
    sizes = [array.value_lengths().to_numpy() for array in arrays]
    width = max(size.max(initial=1) for size in sizes)
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, size in zip(matrices, arrays, sizes):
        matrix[np.arange(width) < size[:, None]] = array.flatten().to_numpy()
    return matrices


def _top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top `k` distinct ids for each query, sorted by query and rank."""
    order = np.lexsort((-scores, ids, queries))
    is_duplicate = (queries[order][1:] == queries[order][:-1]) & (
        ids[order][1:] == ids[order][:-1]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((-scores[order], queries[order]))]
    order = order[_positions_within_groups(queries[order]) < k]
    return queries[order], ids[order], scores[order]


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)
