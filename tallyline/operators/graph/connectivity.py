"""Graph connectivity: connected components, spider traps, dead ends, shortest distances and reach estimates."""

from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyline.operators.graph.adjacency import Adjacency, LinkGraph
from tallyline.operators.graph.propagation import HOPS_PER_CHECKPOINT, propagate
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import materialize, materialize_with_metrics

_FINITE = "length < double('inf')"


def assign_group_ids(labels: DataFrame, label_col: str, prefix: str) -> DataFrame:
    """Convert (page, `label_col`) to (page, <prefix>_id, <prefix>_size). A group's id is its minimum page id."""
    groups = labels.groupBy(label_col).agg(
        F.min("page").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return join_lookup(labels, groups, [label_col]).select(
        "page", f"{prefix}_id", f"{prefix}_size"
    )


def _update_with_min(
    gathered: GroupedData, column: str = "value", offer: str = "value"
) -> DataFrame:
    """Take the minimum of each page's `column` and its incoming `offer` values, marking changed pages as active."""
    updated = gathered.agg(
        F.expr(f"min(IF(own, {column}, {offer})) AS {column}"),
        F.expr(f"max(IF(own, {column}, NULL)) AS before"),
    )
    return updated.selectExpr("page", column, f"NOT {column} <=> before AS active")


def find_connected_components(graph: LinkGraph) -> DataFrame:
    """Return (page, component_id, component_size) for the weakly connected components."""
    return assign_group_ids(_compute_component_labels(graph), "label", "component")


def _compute_component_labels(graph: LinkGraph) -> DataFrame:
    """Return (page, label), with one label per connected component.

    Each page takes the minimum hash within a few hops, and pages that share a label are contracted into one vertex of
    a smaller graph. The hash is one-to-one on integer ids and randomizes their order, so even a path graph shrinks by
    a constant factor, and the recursion depth is logarithmic.
    """
    labels = graph.pages.selectExpr("page", "xxhash64(page) AS label", "true AS active")
    for _ in range(HOPS_PER_CHECKPOINT):
        labels = _update_with_min(
            graph.undirected.gather(labels, senders="active").groupBy("page"),
            "label",
            "label",
        )
    labels, stats = materialize_with_metrics(labels, active=F.count_if("active"))
    labels = labels.drop("active")
    if not stats["active"]:
        return labels

    neighbour_labels = join_lookup(
        graph.undirected.send(labels.toDF("page", "other")), labels, ["page"]
    )
    contracted_edges = (
        neighbour_labels.filter("other < label")
        .selectExpr("label AS src", "other AS dst")
        .distinct()
    )
    merged = _compute_component_labels(LinkGraph.of_edges(contracted_edges))
    relabelled = join_lookup(labels, merged.toDF("label", "merged"), ["label"], "left")
    return relabelled.selectExpr("page", "nvl(merged, xxhash64(label)) AS label")


def _propagate_min_labels(adjacency: Adjacency, labels: DataFrame) -> DataFrame:
    """Assign each page the minimum label that reaches it along `adjacency`. Nulls sort first.

    A label is the 64-bit hash of a page id, which is one-to-one on integer ids and randomizes their order.
    """
    initial_state = labels.selectExpr(
        "page", "struct(0D AS length, label AS origin) AS value", "true AS active"
    )
    min_labels = propagate(
        adjacency,
        initial_state,
        _update_with_min,
        settled="value.origin IS NULL",
        link_length=0,
    )
    return min_labels.selectExpr("page", "origin AS label")


def spider_traps(graph: LinkGraph) -> DataFrame:
    """Return the pages of strongly connected components with at least one internal link and no outbound links.

    A backward pass finds the minimum label each page can reach and excludes pages that reach a dead end, as they cannot
    be in a trap. A forward pass then propagates each label among the pages that share it. The pages it reaches are
    strongly connected with the label's origin, and they form a trap unless a link leaves the component.
    """
    initial_labels = graph.pages.selectExpr(
        "page", "IF(out_degree > 0, xxhash64(page), NULL) AS label"
    )
    candidates = _propagate_min_labels(graph.backward, initial_labels).filter(
        "label IS NOT NULL"
    )
    edges = graph.backward.edges().toDF("dst", "src")

    subgraph = LinkGraph.of_edges(
        _with_labels(edges, candidates, "inner").filter("src_label = dst_label")
    )
    forward_labels = _propagate_min_labels(
        subgraph.forward, candidates.selectExpr("page", "xxhash64(page) AS label")
    )
    members = materialize(
        forward_labels.join(candidates, ["page", "label"], "left_semi")
    )

    boundary_edges = _with_labels(edges, members, "left").filter(
        "NOT src_label <=> dst_label"
    )
    endpoints = "inline(array(struct(src_label AS label, true AS leaves), struct(dst_label AS label, false AS leaves)))"
    component_stats = (
        boundary_edges.selectExpr(endpoints)
        .unionByName(members, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.min("page").alias("trap_id"),
            F.count("page").alias("trap_size"),
            F.expr("count_if(NOT leaves) AS entry_links"),
            F.expr("count_if(leaves) AS exit_links"),
        )
    )
    traps = join_lookup(members, component_stats.filter("exit_links = 0"), ["label"])
    return traps.select("page", "trap_id", "trap_size", "entry_links")


def _with_labels(edges: DataFrame, labels: DataFrame, how: str) -> DataFrame:
    for side in ("src", "dst"):
        edges = join_lookup(
            edges,
            labels.selectExpr(f"page AS {side}", f"label AS {side}_label"),
            [side],
            how,
        )
    return edges


def find_recursive_dead_ends(graph: LinkGraph) -> DataFrame:
    """Return (page, removed_in) for the pages removed by iteratively pruning dead ends. Passes are numbered from 1.

    Each page tracks its remaining target count, and a removed page notifies only the pages that link to it.
    """

    def decrement_target_counts(gathered: GroupedData) -> DataFrame:
        return gathered.agg(
            F.expr("sum(IF(own, targets_left, -1)) AS targets_left"),
            F.expr(
                "struct(max(value.length + int(NOT own)) AS length, 0L AS origin) AS value"
            ),
            F.expr("count(*) > 1 AND sum(IF(own, targets_left, -1)) = 0 AS active"),
        )

    target_counts = (
        graph.backward.edges()
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count("*").alias("targets"))
    )
    initial_state = graph.pages.join(target_counts, "page", "left").selectExpr(
        "page",
        "nvl(targets, 0) AS targets_left",
        "struct(1D AS length, 0L AS origin) AS value",
        "targets IS NULL AS active",
    )
    passes = propagate(
        graph.backward,
        initial_state,
        decrement_target_counts,
        settled="targets_left = 0",
        longest=True,
    )
    return passes.filter(_FINITE).selectExpr("page", "int(length) AS removed_in")


def compute_distances_to(graph: LinkGraph, targets: DataFrame) -> DataFrame:
    """Return (page, distance, nearest_member) for each page's nearest target by hop count. Ties go to the smallest id.

    Both values are null if no target is reachable. The search runs backward from all `targets` at once.
    """
    return _breadth_first_search(graph, graph.backward, targets).toDF(
        "page", "distance", "nearest_member"
    )


def _breadth_first_search(
    graph: LinkGraph, adjacency: Adjacency, origins: DataFrame
) -> DataFrame:
    """Run a multi-source BFS and return (page, distance, origin) for the nearest origin. Ties go to the smallest id."""
    seeds = origins.selectExpr("page", "page AS origin").distinct()
    initial_state = graph.pages.join(seeds, "page", "left").selectExpr(
        "page",
        "struct(nvl2(origin, 0D, double('inf')) AS length, origin) AS value",
        "origin IS NOT NULL AS active",
    )
    update_fn = partial(
        _update_with_min, offer="struct(value.length + 1 AS length, value.origin)"
    )
    distances = propagate(
        adjacency, initial_state, update_fn, settled=f"value.{_FINITE}"
    )
    return distances.selectExpr(
        "page", f"int(IF({_FINITE}, length, NULL)) AS distance", "origin"
    )


def classify_bow_tie_regions(graph: LinkGraph) -> DataFrame:
    """Return (page, region) according to the bow-tie model (Broder et al., 2000).

    The ``core`` is the largest strongly connected component (SCC), with ties going to the smallest page id. Other pages
    are ``in`` if they can reach the core, ``out`` if they are reachable from it, and ``aside`` otherwise.

    The SCC of the page with the highest min(in_degree, out_degree) is tried first. Every other SCC lies within one of
    the other three regions, so this one is the largest if it is larger than each of those regions.
    """
    pivot = (
        graph.pages.orderBy(F.least("in_degree", "out_degree").desc(), "page")
        .select("page")
        .limit(1)
    )
    sizes = {
        region: F.count_if(F.col("region") == region)
        for region in ("core", "in", "out", "aside")
    }
    regions, sizes = materialize_with_metrics(
        _classify_regions(graph, materialize(pivot)), **sizes
    )
    core_size = sizes.pop("core")
    if core_size > max(sizes.values()) or not core_size:
        return regions
    return _classify_regions(graph, _find_largest_scc_page(graph, regions))


def _classify_regions(graph: LinkGraph, pivot: DataFrame) -> DataFrame:
    upstream = _breadth_first_search(graph, graph.backward, pivot).selectExpr(
        "page", "distance IS NOT NULL AS leads_in"
    )
    downstream = _breadth_first_search(graph, graph.forward, pivot).selectExpr(
        "page", "distance IS NOT NULL AS led_to"
    )
    region = "CASE WHEN leads_in AND led_to THEN 'core' WHEN leads_in THEN 'in' WHEN led_to THEN 'out' ELSE 'aside' END"
    return upstream.join(downstream, "page").selectExpr("page", f"{region} AS region")


def _find_largest_scc_page(graph: LinkGraph, regions: DataFrame) -> DataFrame:
    """Return the minimum page id of the largest SCC, given the bow-tie `regions` around a candidate SCC.

    Pages in an SCC share the same minimum label under forward propagation, and likewise under backward propagation.
    Where the two labels are equal, those pages form a complete SCC. Groups are repeatedly split by this label pair,
    dropping the links between groups, until the largest group is a complete SCC.
    """
    groups = regions.selectExpr("page", "region AS label", "region = 'core' AS whole")
    while True:
        summaries = groups.groupBy("label", "whole").agg(
            F.count("*").alias("size"), F.min("page").alias("page")
        )
        summaries, stats = materialize_with_metrics(
            summaries,
            largest=F.expr("min(struct(-size, page, whole))"),
            to_beat=F.expr("max(IF(whole, size, 0))"),
        )
        if stats["largest"]["whole"]:
            return summaries.filter(F.col("page") == stats["largest"]["page"]).select(
                "page"
            )
        candidates = join_lookup(
            groups,
            summaries.filter(f"size >= {stats['to_beat']}"),
            ["label"],
            "left_semi",
        )
        graph = LinkGraph.of_edges(
            _with_labels(graph.forward.edges(), candidates, "inner").filter(
                "src_label = dst_label"
            )
        )
        initial_labels = candidates.selectExpr("page", "xxhash64(page) AS label")
        forward, backward = (
            _propagate_min_labels(view, initial_labels)
            for view in (graph.forward, graph.backward)
        )
        pairs = forward.toDF("page", "above").join(
            backward.toDF("page", "below"), "page"
        )
        groups = materialize(
            pairs.selectExpr(
                "page", "struct(above, below) AS label", "above = below AS whole"
            )
        )


def estimate_reach(graph: LinkGraph, hops: int = 3, precision: int = 9) -> DataFrame:
    """Return (page, reach): the approximate number of pages that reach the page within `hops` links, including itself.

    Each page keeps a HyperLogLog sketch of 2**`precision` bytes and merges the sketches of the pages that link to it
    (Boldi, Rosa and Vigna, 2011), so paths are never enumerated. The standard error is 1.04 / sqrt(2**`precision`).
    """
    if hops < 1:
        raise ValueError(f"hops must be positive, not {hops}")
    origins = graph.forward.gather(graph.pages.selectExpr("page", "page AS origin"))
    sketches = origins.groupBy("page").agg(
        F.hll_sketch_agg("origin", precision).alias("sketch")
    )
    for _ in range(hops - 1):
        sketches = (
            graph.forward.gather(sketches)
            .groupBy("page")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )
    return sketches.select("page", F.hll_sketch_estimate("sketch").alias("reach"))
