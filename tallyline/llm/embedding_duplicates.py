"""Find groups of near-duplicate embeddings by cosine similarity, using a product-quantized (PQ) index.

Identical vectors are deduplicated first. Each distinct vector is shuffled to its home inverted list, and only its PQ
code is sent to the lists it probes (see `product_index`). Table lookups identify which vectors have candidate matches,
and in which lists. Only those are reranked on their full vectors, and linked if the exact cosine similarity meets the
threshold. Tasks emit a candidate flag or link count per vector and a spanning forest, never the pairs themselves.

Recall is audited by brute-force search on a sample of vectors. If it is too low, the search is widened.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.llm.forests import united
from tallyline.llm.product_index import (
    CODEWORDS,
    SUBSPACE_WIDTH,
    QuantizedVectors,
    InvertedLists,
    ProductCodes,
    l2_normalize,
    rescale_vectors,
)
from tallyline.llm.texts import binary_array, flat_bytes
from tallyline.llm.vectors import (
    collect_sample,
    is_finite_vector,
    nonzero_columns,
    to_matrix,
    cogroup_in_tiles,
    row_slices,
)
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.connectivity import find_connected_components
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class CosineSearch:
    """Similarity search settings. Vectors are linked when their cosine similarity is at least `threshold`.

    `recall` is the target recall for pairs exactly at the threshold and determines how many lists are probed; 1
    guarantees that no link is missed. The index is trained on at most `training_rows` vectors, which also bounds its
    size: it has about sqrt(rows) lists, capped at one per 16 training rows. Up to `audited_rows` vectors are checked by
    brute force, and their mean recall must reach `min_audited_recall`. `tile` is the number of query vectors and list
    members a task holds at a time; it does not affect results.
    """

    threshold: float = 0.95
    recall: float = 0.999
    training_rows: int = 32_768
    audited_rows: int = 1_024
    min_audited_recall: float = 0.98
    tile: tuple[int, int] = (32_768, 16_384)
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 < value <= 1
            for value in (self.threshold, self.recall, self.min_audited_recall)
        ):
            raise ValueError(
                f"the threshold and the recalls must be above 0 and at most 1: {self}"
            )
        if min(self.training_rows, self.audited_rows) < 32 or min(self.tile) < 1:
            raise ValueError(
                f"the samples need 32 rows or more, and a tile one or more: {self}"
            )


def find_duplicate_groups(
    df: DataFrame,
    config: CosineSearch = CosineSearch(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row, including duplicates. Empty input returns no rows.

    ``n_links`` counts the other rows directly linked by a double-precision cosine similarity at or above the threshold.
    ``component_id`` is the smallest non-null id in the row's connected component, and ``kept`` is true if that is the
    row's own id. Vectors that are null, empty or all zero, or that contain a null or non-finite element, are never
    linked. Shorter vectors are zero-padded. Other columns are ignored. `df` is scanned twice.
    """
    vectors_df = df.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = is_finite_vector("vector") & F.expr(
        "array_max(vector) > 0 OR array_min(vector) < 0"
    )
    vectors_df = vectors_df.withColumn(
        "digest",
        F.when(is_valid, F.expr("array(xxhash64(1, vector), xxhash64(2, vector))")),
    )
    by_digest = vectors_df.filter("digest IS NOT NULL").groupBy("digest")
    by_digest = by_digest.agg(
        F.first("vector").alias("vector"),
        F.min("vec_id").alias("first"),
        F.count("*").alias("copies"),
    )
    distinct_df, stats = materialize_with_metrics(
        by_digest.withColumn("id", F.monotonically_increasing_id()),
        count=F.count("*"),
        width=F.max(F.size("vector")),
    )
    if stats["count"]:
        dim = SUBSPACE_WIDTH * math.ceil(stats["width"] / SUBSPACE_WIDTH)
        links_df = _find_links(distinct_df, stats["count"], dim, config)
    else:
        links_df = distinct_df.selectExpr("id", "0L AS links", "id AS root")
    return (
        join_lookup(
            vectors_df.drop("vector"),
            _assign_components(distinct_df, links_df),
            ["digest"],
            "left",
        )
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _find_links(
    distinct_df: DataFrame, num_vectors: int, dim: int, config: CosineSearch
) -> DataFrame:
    """Return (id, links, root): partial link counts per distinct vector, with copies, and an id in its component."""
    rng = np.random.default_rng(config.seed)
    training_sample = l2_normalize(
        to_matrix(
            collect_sample(
                distinct_df, num_vectors, config.training_rows, config.seed, "digest"
            )["vector"],
            dim,
        )
    )
    ivf = InvertedLists.fit(
        training_sample, math.isqrt(num_vectors), math.acos(config.threshold), rng
    )
    quantizer = ProductCodes.fit(training_sample, ivf, rng)
    probe_radius = ivf.sufficient_reach(training_sample, config.recall, rng)
    audit_sample = collect_sample(
        distinct_df, num_vectors, config.audited_rows, config.seed + 1, "digest"
    )
    ground_truth_df = materialize(
        _brute_force_links(distinct_df, audit_sample, dim, config.threshold)
    )
    while True:
        indexed_df = _index_vectors(distinct_df, ivf, quantizer, probe_radius)
        indexed_df, stats = materialize_with_metrics(
            indexed_df, probes=F.avg(F.size("probes"))
        )
        shortlist_df, shortlist_stats = materialize_with_metrics(
            _filter_candidates(indexed_df, ivf, quantizer, config),
            reranked=F.count("*"),
        )
        candidates_df = materialize(indexed_df.drop("probes").join(shortlist_df, "id"))
        links_df = materialize(
            _links(candidates_df, ivf, quantizer, config).union(
                _dense_cluster_links(indexed_df, ivf)
            )
        )
        recall = _compute_recall(links_df, ground_truth_df)
        if recall >= config.min_audited_recall or probe_radius >= ivf.lossless_reach:
            break
        probe_radius = min(2 * probe_radius, ivf.lossless_reach)
    stats |= shortlist_stats | {
        "lists": len(ivf.centroids),
        "crowds": len(ivf.crowds),
        "audited_recall": recall,
    }
    for name, value in stats.items():
        metrics.record(f"embedding_duplicates.{name}", value)
    return links_df


def _index_vectors(
    distinct_df: DataFrame,
    ivf: InvertedLists,
    quantizer: ProductCodes,
    probe_radius: float,
) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = ivf.centres
        for batch in batches:
            for row_slice in row_slices(len(batch), max(centres.shape)):
                unit_vectors = l2_normalize(
                    to_matrix(batch["vector"][row_slice], centres.shape[1])
                )
                home_lists, probes = ivf.assign(unit_vectors, probe_radius)
                codes, errors = quantizer.encode(unit_vectors - centres[home_lists])
                index_columns = {
                    "home": home_lists.astype(np.int32),
                    "probes": nonzero_columns(probes),
                    "code": binary_array(
                        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                    ),
                    "error": errors,
                }
                yield pa.record_batch(
                    {name: batch[name][row_slice] for name in batch.schema.names}
                    | index_columns
                )

    input_df = distinct_df.select("id", "copies", "vector")
    return input_df.mapInArrow(
        index_partition,
        f"{input_df.schema.toDDL()}, home int, probes array<int>, code binary, error double",
    )


def _iter_candidate_masks(
    queries: pa.Table, members: pa.Table, ivf: InvertedLists, quantizer: ProductCodes
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of `members`, each with a (query, member) mask of candidate pairs based on the queries' PQ codes."""
    centres = ivf.centres
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    codes = flat_bytes(queries["code"].combine_chunks())[0].reshape(len(queries), -1)
    quantized = QuantizedVectors(
        quantizer,
        centres,
        queries["home"].to_numpy(),
        codes,
        queries["error"].to_numpy(),
    )
    for member_slice in row_slices(
        len(members), max(len(queries), CODEWORDS, centres.shape[1])
    ):
        unit_vectors = l2_normalize(
            to_matrix(members["vector"][member_slice], centres.shape[1])
        )
        yield member_slice, quantized.within(2 * ivf.lossless_reach, unit_vectors) & (
            query_ids[:, None] != member_ids[member_slice]
        )


def _filter_candidates(
    indexed_df: DataFrame,
    ivf: InvertedLists,
    quantizer: ProductCodes,
    config: CosineSearch,
) -> DataFrame:
    """Return (id, probes) for vectors in any candidate pair, keeping only the probes that produced a candidate."""

    def shortlist_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
        query_matched = np.zeros(len(queries), bool)
        member_matched = np.zeros(len(members), bool)
        for member_slice, is_candidate in _iter_candidate_masks(
            queries, members, ivf, quantizer
        ):
            query_matched |= is_candidate.any(axis=1)
            member_matched[member_slice] = is_candidate.any(axis=0)
        matches = queries.select(["id", "list"]).filter(query_matched), members.select(
            ["id"]
        ).filter(member_matched)
        return pa.concat_tables(matches, promote_options="default")

    queries_df = indexed_df.selectExpr(
        "explode(probes) AS list", "id", "home", "code", "error"
    )
    members_df = indexed_df.selectExpr("home AS list", "id", "vector")
    matches_df = cogroup_in_tiles(
        queries_df,
        members_df,
        "list",
        config.tile,
        shortlist_tile,
        "id bigint, list int",
    )
    return matches_df.groupBy("id").agg(F.collect_set("list").alias("probes"))


def _links(
    candidates_df: DataFrame,
    ivf: InvertedLists,
    quantizer: ProductCodes,
    config: CosineSearch,
) -> DataFrame:
    num_lists, dim = ivf.centres.shape

    def rerank(queries: pa.Table, members: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            [side.select(["id", "copies", "vector"]) for side in (queries, members)]
        )
        ids = combined["id"].to_numpy()
        copies = combined["copies"].to_numpy()
        vectors = rescale_vectors(to_matrix(combined["vector"], dim))
        home_lists = queries["home"].to_numpy()
        probes = members["probes"]
        squared_norms = np.vecdot(vectors, vectors)
        probe_keys = (
            pc.list_parent_indices(probes).to_numpy() * num_lists
            + pc.list_flatten(probes).to_numpy()
        )

        link_counts = np.zeros(len(combined), np.int64)
        roots = np.arange(len(combined))
        for member_slice, is_candidate in _iter_candidate_masks(
            queries, members, ivf, quantizer
        ):
            query_idx, member_idx = np.nonzero(is_candidate)
            # Deduplicate pairs also compared in the query's home list: count them where the query has the smaller id.
            is_mutual = np.isin(
                (member_idx + member_slice.start) * num_lists + home_lists[query_idx],
                probe_keys,
            )
            member_idx = member_idx + member_slice.start + len(queries)
            should_count = ~is_mutual | (ids[query_idx] < ids[member_idx])
            query_idx = query_idx[should_count]
            member_idx = member_idx[should_count]
            is_linked = (
                _products(vectors, query_idx, member_idx)
                / np.sqrt(squared_norms[query_idx] * squared_norms[member_idx])
                >= config.threshold
            )
            query_idx = query_idx[is_linked]
            member_idx = member_idx[is_linked]
            np.add.at(
                link_counts,
                np.append(query_idx, member_idx),
                copies[np.append(member_idx, query_idx)],
            )
            roots = united(roots, query_idx, member_idx)
        return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
            link_counts > 0
        )

    queries_df = candidates_df.withColumn("list", F.explode("probes")).drop("probes")
    members_df = candidates_df.selectExpr(
        "home AS list", "id", "copies", "vector", "probes"
    )
    return cogroup_in_tiles(
        queries_df,
        members_df,
        "list",
        config.tile,
        rerank,
        "id bigint, links bigint, root bigint",
    )


def _products(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(left_idx))
    for pair_slice in row_slices(len(left_idx), vectors.shape[1]):
        dot_products[pair_slice] = np.vecdot(
            vectors[left_idx[pair_slice]], vectors[right_idx[pair_slice]]
        )
    return dot_products


def _dense_cluster_links(indexed_df: DataFrame, ivf: InvertedLists) -> DataFrame:
    members_df = indexed_df.filter(F.col("home") >= len(ivf.centroids)).select(
        "home", "id", "copies"
    )
    clusters_df = members_df.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    return join_lookup(members_df, clusters_df, ["home"]).selectExpr(
        "id", "size - copies AS links", "root"
    )


def _brute_force_links(
    distinct_df: DataFrame, audit_sample: pa.Table, dim: int, threshold: float
) -> DataFrame:
    """Compute (id, links) by brute force for the vectors in `audit_sample` that have at least one link."""
    ids = audit_sample["id"].to_numpy()
    unit_vectors = l2_normalize(to_matrix(audit_sample["vector"], dim))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in row_slices(len(batch), max(len(ids), dim))
            ):
                sample_idx, match_idx = np.nonzero(
                    unit_vectors @ l2_normalize(to_matrix(chunk["vector"], dim)).T
                    >= threshold
                )
                np.add.at(
                    link_counts,
                    sample_idx,
                    chunk["copies"].to_numpy()[match_idx]
                    * (ids[sample_idx] != chunk["id"].to_numpy()[match_idx]),
                )
        yield pa.record_batch({"id": ids, "links": link_counts}).filter(link_counts > 0)

    partial_counts_df = distinct_df.select("id", "copies", "vector").mapInArrow(
        count_links, "id bigint, links bigint"
    )
    return partial_counts_df.groupBy("id").agg(F.sum("links").alias("links"))


def _compute_recall(links_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the mean recall of the audited vectors, or 1 if they have no true links."""
    recall_sum_df = join_lookup(
        links_df, ground_truth_df.toDF("id", "possible"), ["id"]
    ).agg(F.expr("nvl(sum(links / possible), 0)"))
    num_audited = ground_truth_df.count()
    return round(recall_sum_df.first()[0] / num_audited, 9) if num_audited else 1.0


def _assign_components(distinct_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return (digest, n_links, component_id) for each distinct vector."""
    edges_df = links_df.filter("id != root").selectExpr("id AS src", "root AS dst")
    labels_df = find_connected_components(LinkGraph.of_edges(edges_df)).selectExpr(
        "page AS id", "component_id AS label"
    )
    link_counts_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    labelled_df = materialize(
        distinct_df.join(link_counts_df, "id", "left")
        .join(labels_df, "id", "left")
        .selectExpr(
            "digest",
            "first",
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(label, id) AS label",
        )
    )
    component_ids_df = labelled_df.groupBy("label").agg(
        F.min("first").alias("component_id")
    )
    return join_lookup(labelled_df, component_ids_df, ["label"]).select(
        "digest", "n_links", "component_id"
    )
