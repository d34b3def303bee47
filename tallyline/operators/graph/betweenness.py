"""Betweenness centrality over the shortest paths between a subset of pages (Brandes, 2001 and 2008).

Only the searches in `shortest_paths` traverse the full graph. Within the subgraph they find, the shortest paths from
each member are counted level by level. Dependencies are then accumulated backwards from the reached members, so
individual paths and per-pair subgraphs are never enumerated.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.shortest_paths import (
    index_members,
    find_shortest_path_pages,
)
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Interval, in levels, at which the searches are pruned and the partial scores are merged.
_LEVELS_PER_MERGE = 12

_SEARCH_KEYS = ["page", "source"]


def bridge_pages(graph: LinkGraph, group: DataFrame) -> DataFrame:
    """Return (page, pairs, betweenness) for the intermediate pages on shortest paths between pages of `group`.

    ``pairs`` counts the ordered pairs with a shortest path through the page, and ``betweenness`` sums the fraction of
    each pair's shortest paths that pass through it. Duplicate links count once.
    """
    members = index_members(graph, group)
    path_pages, hops = find_shortest_path_pages(graph, members, _LEVELS_PER_MERGE)
    path_pages, stats = materialize_with_metrics(
        path_pages, places=F.count("*"), deepest=F.expr("nvl(max(distance), 0)")
    )
    metrics.record("bridge_pages.levels", hops + 1)
    metrics.record("bridge_pages.path_counts", stats["places"])
    subgraph = _build_induced_subgraph(
        graph, materialize(path_pages.select("page").distinct())
    )
    levels = _count_paths_by_level(subgraph, path_pages, stats["deepest"])
    targets = members.selectExpr("page", "word", "bit AS goals")

    checkpointer = IterationCheckpointer()
    dependencies = None
    partial_scores = [
        members.selectExpr("page", "0L AS pairs", "0D AS betweenness").limit(0)
    ]
    for distance in range(len(levels) - 1, 1, -1):
        endpoints = join_lookup(levels[distance], targets, ["page"]).selectExpr(
            *_SEARCH_KEYS, "word", "goals", "1 / paths AS share"
        )
        messages = subgraph.backward.send(
            endpoints
            if dependencies is None
            else endpoints.unionByName(dependencies.drop("paths"))
        )
        aggregated = messages.groupBy(*_SEARCH_KEYS, "word").agg(
            F.bit_or("goals").alias("goals"), F.sum("share").alias("share")
        )
        dependencies = materialize(aggregated.join(levels[distance - 1], _SEARCH_KEYS))
        partial_scores.append(
            dependencies.selectExpr("page", "bit_count(goals)", "paths * share")
        )
        if len(partial_scores) > _LEVELS_PER_MERGE:
            partial_scores = [checkpointer.save(_sum_by_page(partial_scores))]
    return _sum_by_page(partial_scores)


def _build_induced_subgraph(graph: LinkGraph, pages: DataFrame) -> LinkGraph:
    """Return the subgraph of links whose source and target are both in `pages`."""
    outbound_links = graph.forward.send(pages.selectExpr("page", "page AS src"))
    return LinkGraph.of_edges(
        join_lookup(outbound_links, pages, ["page"], "left_semi").selectExpr(
            "src", "page AS dst"
        )
    )


def _count_paths_by_level(
    graph: LinkGraph, places: DataFrame, deepest: int
) -> list[DataFrame]:
    """Return shortest path counts (page, source, paths) for the rows of `places`, as one DataFrame per distance."""
    levels = [places.filter("distance = 0").selectExpr(*_SEARCH_KEYS, "1D AS paths")]
    for distance in range(1, deepest + 1):
        frontier = (
            graph.forward.send(levels[-1])
            .groupBy(*_SEARCH_KEYS)
            .agg(F.sum("paths").alias("paths"))
        )
        frontier = frontier.join(
            places.filter(F.col("distance") == distance), _SEARCH_KEYS, "left_semi"
        )
        level, stats = materialize_with_metrics(frontier, most=F.max("paths"))
        if stats["most"] == float("inf"):
            raise OverflowError("there are more shortest paths than a double can count")
        levels.append(level)
    return levels


def _sum_by_page(partial_scores: list[DataFrame]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("pairs", "betweenness"))
    return reduce(DataFrame.union, partial_scores).groupBy("page").agg(*sums)
