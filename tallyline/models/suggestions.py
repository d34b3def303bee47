"""Link prediction: suggest targets that other pages in the same community link to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.communities import communities
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import add_running_total, top_per_group
from tallyline.storage.scratch import materialize

# A page that needs at most this many ranked candidates receives them as a single array.
SHORT_RANKING = 128


def suggest_links(graph: LinkGraph, n: int = 10, seed: int = 0) -> DataFrame:
    """Return (page, target, position) with up to `n` new targets for each page that has a link, best first.

    Each community ranks targets by how many of its pages link to them, then by global in-degree. The pages with the
    highest in-degree are added to every ranking as a fallback for small communities. A page gets the top `n` targets it
    does not already link to. These lie within the top n + 1 + out-degree, so the cost is linear in the graph size.
    """
    members = materialize(
        communities(graph, seed=seed)
        .join(graph.forward.sizes(), "page")
        .selectExpr("page", "community_id", f"size + {n + 1} AS depth")
    )
    ranking = materialize(_rank_targets(graph, members, n))
    is_low_degree = F.col("depth") <= SHORT_RANKING
    return _suggest_for_low_degree_pages(
        graph, members.filter(is_low_degree), ranking, n
    ).union(
        _suggest_by_tiered_join(
            graph, materialize(members.filter(~is_low_degree)), ranking, n
        )
    )


def _suggest_for_low_degree_pages(
    graph: LinkGraph, members: DataFrame, ranking: DataFrame, n: int
) -> DataFrame:
    """Suggest links for low-degree pages, using array operations on one row per page."""
    top_targets = ranking.filter(f"place <= {SHORT_RANKING}").groupBy("community_id")
    top_targets = top_targets.agg(
        F.expr("sort_array(collect_list(struct(place, target))).target AS head")
    )
    existing_links = join_lookup(graph.forward.lists, members, ["page"])
    if graph.forward.hubs is not None:
        existing_links = existing_links.groupBy("page", "community_id", "depth").agg(
            F.expr("flatten(collect_list(targets)) AS targets")
        )
    new_targets = f"slice(array_except(slice(head, 1, int(depth)), array_append(targets, page)), 1, {n})"
    ranked = join_lookup(existing_links, top_targets, ["community_id"]).selectExpr(
        "page", f"posexplode({new_targets}) AS (place, target)"
    )
    return ranked.selectExpr("page", "target", "place + 1 AS position")


def _suggest_by_tiered_join(
    graph: LinkGraph, members: DataFrame, ranking: DataFrame, n: int
) -> DataFrame:
    """Suggest links for pages of any degree, using one row per page and candidate target."""
    candidates = join_lookup(
        members.withColumn(
            "tier", F.expr(f"explode(sequence(0, {_tier_expr('depth')}))")
        ),
        ranking.withColumn("tier", F.expr(_tier_expr("place"))),
        ["community_id", "tier"],
    ).filter("place <= depth AND target != page")
    existing_links = join_lookup(
        graph.forward.lists, members, ["page"], "left_semi"
    ).selectExpr("page", "explode(targets) AS target")
    new_links = candidates.join(existing_links, ["page", "target"], "left_anti")
    return top_per_group(new_links, ["page"], n, "place").select(
        "page", "target", "position"
    )


def _tier_expr(place: str) -> str:
    """Return SQL that buckets a rank into tiers of doubling size, so a page joins only the tiers it needs."""
    return f"greatest(length(bin({place})) - 4, 0)"


def _rank_targets(graph: LinkGraph, members: DataFrame, n: int) -> DataFrame:
    """Rank each community's targets as (community_id, target, place), where ``place`` is the 1-based rank."""
    member_links = join_lookup(graph.forward.lists, members, ["page"])
    linked_targets = member_links.selectExpr(
        "community_id", "explode(targets) AS page", "1 AS n"
    )
    top_pages = (
        graph.pages.orderBy(F.desc("in_degree"), "page")
        .limit(2 * n)
        .agg(F.collect_list("page"))
        .scalar()
    )
    fallback = (
        members.select("community_id")
        .distinct()
        .select("community_id", top_pages.alias("pages"))
    )
    link_counts = (
        linked_targets.union(fallback.selectExpr("community_id", "explode(pages)", "0"))
        .groupBy("community_id", "page")
        .agg(F.sum("n").alias("votes"))
    )
    candidates = materialize(
        join_lookup(link_counts, graph.pages.select("page", "in_degree"), ["page"])
    )
    # The hash only breaks ties, acting as a salt that splits a large community's long tail across buckets.
    bucket = F.expr("struct(-votes, -in_degree, pmod(xxhash64(page), 16))")
    ranked = add_running_total(candidates, ["community_id"], bucket, "page", F.lit(1))
    return ranked.selectExpr("community_id", "page AS target", "so_far AS place")


def recovered_share(suggestions: DataFrame, held_out: DataFrame) -> float | None:
    """Return the recall of `suggestions` on the distinct `held_out` links (page, target), or None if there are none."""
    joined = held_out.distinct().join(suggestions, ["page", "target"], "left")
    return joined.selectExpr("try_divide(count(position), count(*))").first()[0]
