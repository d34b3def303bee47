"""Link-based page similarity: triangle counting, co-citation and near-duplicate detection."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import digest
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.joins import (
    join_lookup,
    broadcast_if_small,
    add_column_suffix,
    tiled_join,
)
from tallyline.operators.ranking import add_running_total, top_per_group
from tallyline.storage.scratch import materialize, materialize_with_metrics


def count_triangles(graph: LinkGraph) -> DataFrame:
    """Return (page, neighbours, triangles, clustering) for the undirected graph.

    Each edge is stored only at its lower-degree endpoint. This bounds every adjacency list, even a hub's, by the square
    root of twice the edge count, and each triangle is found exactly once, in the intersection of two lists.
    """
    degrees = materialize(graph.undirected.sizes())
    neighbour_degrees = graph.undirected.send(
        degrees.selectExpr("page", "page AS other", "size AS other_size")
    )
    oriented_edges = join_lookup(neighbour_degrees, degrees, ["page"]).filter(
        "size < other_size OR size = other_size AND page < other"
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("page").agg(F.collect_list("other").alias("above"))
    )
    edges = adjacency_lists.filter("size(above) > 1").selectExpr(
        "page AS low", "above AS above_low", "explode(above) AS page"
    )
    triangle_vertices = (
        join_lookup(edges, adjacency_lists, ["page"])
        .selectExpr("low", "page", "explode(array_intersect(above_low, above)) AS top")
        .selectExpr("explode(array(low, page, top)) AS page")
    )
    return (
        graph.pages.join(degrees, "page", "left")
        .join(triangle_vertices.groupBy("page").count(), "page", "left")
        .selectExpr(
            "page",
            "nvl(size, 0) AS neighbours",
            "nvl(count, 0) AS triangles",
            "nvl(try_divide(2D * count, double(size) * (size - 1)), 0) AS clustering",
        )
    )


def find_top_cocited_pages(
    graph: LinkGraph, members: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` co-cited pages for each page in `members`, by the number of distinct pages linking to both."""
    cocitation_counts = (
        generate_cocitation_pairs(graph, members)
        .groupBy("page", "related_page")
        .agg(F.count("*").alias("shared_sources"))
    )
    return top_per_group(
        cocitation_counts, ["page"], n, F.desc("shared_sources"), F.desc("related_page")
    )


def generate_cocitation_pairs(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Return (page, related_page) once per source that links to both. A tiled join spreads long lists across tasks."""
    citations = materialize(
        join_lookup(
            graph.forward.edges().toDF("src", "page"), members, ["page"], "left_semi"
        )
    )
    citation_counts = citations.groupBy("src").agg(F.count("*").alias("cited"))
    sources = materialize(
        citation_counts.join(graph.forward.sizes().toDF("src", "size"), "src")
    )
    targets = graph.forward.send(
        sources.withColumn("page", F.col("src"))
    ).withColumnRenamed("page", "related_page")
    pairs = tiled_join(
        join_lookup(citations, sources, ["src"]),
        targets,
        ["src"],
        ("page", "related_page"),
        ("cited", "size"),
    )
    return pairs.filter("page != related_page").select("page", "related_page")


def find_similar_pages(
    graph: LinkGraph, threshold: float = 0.7, min_targets: int = 5
) -> DataFrame:
    """Return all (page_a, page_b, similarity) whose target sets have a Jaccard similarity of at least `threshold`.

    The result is exact. Sets that fit in one shard are compared as arrays; larger sets are compared link by link.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    exact_threshold = Fraction(str(threshold))
    shard_size = graph.links_per_shard
    sizes, metrics = materialize_with_metrics(
        graph.forward.sizes(), too_long=F.expr(f"count_if(size > {shard_size})")
    )
    sharded_pages = broadcast_if_small(
        sizes.filter(f"size > {shard_size}"), metrics["too_long"]
    )
    target_sets = (
        join_lookup(graph.forward.lists, sharded_pages, ["page"], "left_anti")
        .groupBy("page")
        .agg(F.expr("sort_array(flatten(collect_list(targets))) AS targets"))
        .filter(f"size(targets) >= {min_targets}")
    )
    pairs = _match_distinct_sets(
        materialize(
            target_sets.withColumn("content", digest(F.col("targets").cast("string")))
        ),
        exact_threshold,
    )
    if not metrics["too_long"]:
        return pairs
    candidate_pages = sizes.filter(
        f"size >= {max(math.ceil(exact_threshold * shard_size), min_targets)}"
    )
    return pairs.union(_match_sharded_lists(graph, candidate_pages, exact_threshold))


def _match_sharded_lists(
    graph: LinkGraph, pages: DataFrame, bar: Fraction
) -> DataFrame:
    """Find similar pairs among `pages` (page, size) that involve a multi-shard list, without collecting any list."""
    messages = graph.forward.send(pages.selectExpr("page", "page AS kind", "size"))
    entries = materialize(messages.withColumnRenamed("page", "target"))
    shared_entries = join_lookup(
        entries, entries.groupBy("target").count(), ["target"]
    ).filter("count > 1")
    # Order by ascending frequency, as in `_generate_candidate_pairs`. The hash breaks ties, and its top bits split
    # equally frequent targets into buckets.
    hashed_entries = materialize(shared_entries.withColumn("lot", F.xxhash64("target")))
    ranked_entries = add_running_total(
        hashed_entries,
        ["kind"],
        F.expr("struct(count, shiftright(lot, 56))"),
        "lot",
        F.lit(1),
    )
    candidates = _meetings(
        ranked_entries.selectExpr(
            "kind", "size", "target", "total - so_far + 1 AS rest"
        ),
        bar,
    )
    candidates = materialize(candidates.filter(f"size_b > {graph.links_per_shard}"))

    candidate_targets = graph.forward.send(
        candidates.withColumn("page", F.col("kind_a"))
    ).withColumnRenamed("page", "target")
    return (
        join_lookup(
            candidate_targets,
            entries.selectExpr("kind AS kind_b", "target"),
            ["kind_b", "target"],
            "left_semi",
        )
        .groupBy("kind_a", "kind_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .withColumn("either", F.expr("size_a + size_b - shared"))
        .filter(_min_ratio_condition("shared", bar, "either"))
        .selectExpr(
            "least(kind_a, kind_b)", "greatest(kind_a, kind_b)", "shared / either"
        )
    )


def _min_ratio_condition(part: str, min_ratio: Fraction, total: str) -> str:
    """Build the SQL predicate part >= min_ratio * total, using integer arithmetic."""
    return f"({part}) * {min_ratio.denominator}L >= ({total}) * {min_ratio.numerator}L"


def _match_distinct_sets(target_sets: DataFrame, bar: Fraction) -> DataFrame:
    """Match deduplicated target sets, so that a widely copied template is compared once, then expand to page pairs."""
    distinct_sets = materialize(
        target_sets.groupBy("content").agg(
            F.min("page").alias("kind"),
            F.count("*").alias("copies"),
            F.first("targets").alias("targets"),
        )
    )
    candidates = _generate_candidate_pairs(distinct_sets, bar)
    for side in "ab":
        candidates = join_lookup(
            candidates, add_column_suffix(distinct_sets, side), [f"kind_{side}"]
        )
    join_keys = ["content_a", "content_b"]
    similar_pairs = (
        candidates.withColumn(
            "shared", F.expr("size(array_intersect(targets_a, targets_b))")
        )
        .withColumn("either", F.expr("size(targets_a) + size(targets_b) - shared"))
        .filter(_min_ratio_condition("shared", bar, "either"))
        .selectExpr(*join_keys, "copies_a", "copies_b", "shared / either AS similarity")
    )
    exact_duplicates = distinct_sets.filter("copies > 1").selectExpr(
        "content", "content", "copies", "copies", "1D"
    )
    matches = materialize(similar_pairs.union(exact_duplicates))

    pages = target_sets.select("page", "content")
    left = matches.join(add_column_suffix(pages, "a"), "content_a")
    right = matches.drop("similarity").join(add_column_suffix(pages, "b"), "content_b")
    return (
        tiled_join(
            left,
            right,
            join_keys,
            ids=("page_a", "page_b"),
            sizes=("copies_a", "copies_b"),
        )
        .filter("content_a != content_b OR page_a < page_b")
        .selectExpr(
            "least(page_a, page_b) AS page_a",
            "greatest(page_a, page_b) AS page_b",
            "similarity",
        )
    )


def _generate_candidate_pairs(distinct_sets: DataFrame, bar: Fraction) -> DataFrame:
    """Return candidate pairs (kind_a, kind_b) that may reach the similarity threshold `bar`.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Each set is sorted by ascending target
    frequency. Two similar sets must share a target in their prefixes, with enough targets remaining in both. Frequent
    targets sort last, so sharing only a hub or a site template does not produce a candidate.
    """
    entries = distinct_sets.selectExpr("kind", "explode(targets) AS target")
    ranked_entries = (
        join_lookup(entries, entries.groupBy("target").count(), ["target"])
        .groupBy("kind")
        .agg(
            F.expr("sort_array(collect_list(struct(count, target))) AS ordered"),
            F.count("*").alias("size"),
        )
        .selectExpr("kind", "size", "posexplode(ordered)")
        .filter("col.count > 1")
        .selectExpr("kind", "size", "col.target", "size - pos AS rest")
    )
    return _meetings(ranked_entries, bar).select("kind_a", "kind_b")


def _meetings(placed: DataFrame, bar: Fraction) -> DataFrame:
    """Return the pairs (kind_a, kind_b, size_a, size_b) that pass the prefix and positional filters.

    `placed` has columns (kind, size, target, rest), where ``rest`` counts the set's targets from this position onward.
    """
    prefix_entries = materialize(
        placed.filter(_min_ratio_condition("rest", bar, "size"))
    )
    in_index_prefix = _min_ratio_condition("rest", 2 * bar / (1 + bar), "size")
    target_counts = prefix_entries.groupBy("target").agg(
        F.expr(f"count_if({in_index_prefix}) AS shorter"), F.count("*").alias("longer")
    )
    prefix_entries = join_lookup(
        prefix_entries, target_counts.filter("shorter > 0 AND longer > 1"), ["target"]
    )
    index_entries = add_column_suffix(
        prefix_entries.filter(in_index_prefix), "a", "kind", "size", "rest"
    )
    probe_entries = add_column_suffix(prefix_entries, "b", "kind", "size", "rest")
    return (
        tiled_join(
            index_entries,
            probe_entries,
            ["target"],
            ids=("kind_a", "kind_b"),
            sizes=("shorter", "longer"),
        )
        .filter("size_a < size_b OR size_a = size_b AND kind_a < kind_b")
        .filter(
            _min_ratio_condition(
                "least(rest_a, rest_b)", bar / (1 + bar), "size_a + size_b"
            )
        )
        .select("kind_a", "kind_b", "size_a", "size_b")
        .distinct()
    )
