"""Jobs that count links and analyse the structure of the graph in ``link_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.graph import connectivity, degrees, similarity
from tallyline.operators.graph.betweenness import bridge_pages
from tallyline.operators.graph.communities import communities
from tallyline.operators.graph.cores import core_numbers
from tallyline.operators.joins import join_lookup
from tallyline.plans import report_formats
from tallyline.sinks.outputs import Output, require_new_output_folder
from tallyline.sources.feeds import Inputs
from tallyline.sources.graphs import (
    read_graph,
    read_adjacency_lists,
    scan_adjacency_lists,
)
from tallyline.sources.side_inputs import read_league
from tallyline.storage.scratch import materialize, write_table


def orphan_pages(
    spark: SparkSession, inputs: Inputs, *, output: Output = None, strict: bool = False
) -> DataFrame:
    """Report pages with no inbound links."""
    folder = require_new_output_folder(spark, output, "orphan_pages")
    scan = scan_adjacency_lists(spark, inputs, strict=strict)
    orphans = scan.finish(
        degrees.find_orphans(degrees.compute_page_degrees(scan.records))
    )
    report_formats.write_pages(orphans, folder)
    return orphans


def top_linked_pages(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n: int = 10,
    output: Output = None,
    strict: bool = False
) -> DataFrame:
    """Report the `n` pages with the most inbound links, in ascending order of link count."""
    folder = require_new_output_folder(spark, output, "top_linked_pages")
    scan = scan_adjacency_lists(spark, inputs, strict=strict)
    top_pages = scan.finish(
        degrees.get_most_linked_pages(degrees.compute_page_degrees(scan.records), n)
    )
    report_formats.write_top_list(top_pages, folder)
    return top_pages


def top_five_linked_pages(
    spark: SparkSession, inputs: Inputs, *, output: Output = None, strict: bool = False
) -> DataFrame:
    """Run `top_linked_pages` with ``n=5``."""
    return top_linked_pages(spark, inputs, n=5, output=output, strict=strict)


def league_rank(
    spark: SparkSession, inputs: Inputs, *, output: Output = None, strict: bool = False
) -> DataFrame:
    """Report each league page's rank: the number of league pages with fewer inbound links."""
    folder = require_new_output_folder(spark, output, "league_rank")
    scan = scan_adjacency_lists(spark, inputs, strict=strict)
    members = scan.finish(
        degrees.filter_league_members(
            degrees.compute_page_degrees(scan.records), read_league(spark, inputs)
        )
    )
    ranked = materialize(degrees.rank_by_inbound_links(members))
    report_formats.write_league(ranked, folder)
    return ranked


def page_degrees(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the in-degree and out-degree of every page, including pages that appear only as link targets."""
    return degrees.compute_page_degrees(read_adjacency_lists(spark, inputs))


def popularity_rank_all(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank all pages by inbound links, using the same rank definition as `league_rank`."""
    return degrees.rank_by_popularity(
        materialize(page_degrees(spark, inputs).select("page", "in_degree"))
    )


def link_graph_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute graph health metrics, including broken links, orphans, dead ends and skew."""
    return degrees.compute_health_metrics(read_adjacency_lists(spark, inputs))


def link_churn(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the links retained, added and removed in each recrawl of a page, to help tune crawl frequency."""
    return degrees.compute_link_churn(read_adjacency_lists(spark, inputs))


def league_related_pages(
    spark: SparkSession, inputs: Inputs, *, n: int = 10
) -> DataFrame:
    """Find the `n` pages most often co-cited with each league page."""
    return similarity.find_top_cocited_pages(
        read_graph(spark, inputs), read_league(spark, inputs), n
    )


def page_triangles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count triangles per page to measure local clustering, which is high in link farms."""
    return similarity.count_triangles(read_graph(spark, inputs))


def similar_pages(
    spark: SparkSession, inputs: Inputs, *, threshold: float = 0.7, min_targets: int = 5
) -> DataFrame:
    """Find all pairs of pages with near-duplicate sets of link targets, such as mirrors."""
    return similarity.find_similar_pages(
        read_graph(spark, inputs), threshold, min_targets
    )


def dead_end_pruning(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Recursively prune dead ends, write the remaining distinct edges (src, dst), and return the pruned pages."""
    folder = require_new_output_folder(spark, output, "dead_end_pruning")
    graph = read_graph(spark, inputs)
    pruned_pages = connectivity.find_recursive_dead_ends(graph)
    # Pruned pages link only to other pruned pages, so filtering edges by destination is sufficient.
    inbound_lists = join_lookup(
        graph.backward.lists, pruned_pages, ["page"], "left_anti"
    )
    write_table(
        inbound_lists.selectExpr("explode(targets) AS src", "page AS dst"), folder
    )
    return pruned_pages


def spider_traps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the pages in spider traps: groups that accumulate PageRank because no links lead out of them."""
    return connectivity.spider_traps(read_graph(spark, inputs))


def link_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each page to its connected component to identify isolated subgraphs."""
    return connectivity.find_connected_components(read_graph(spark, inputs))


def link_bow_tie(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each page by bow-tie region: the core, upstream of it (IN), downstream of it (OUT), or other."""
    return connectivity.classify_bow_tie_regions(read_graph(spark, inputs))


def league_distance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each page's nearest league page by shortest-path distance."""
    return connectivity.compute_distances_to(
        read_graph(spark, inputs), read_league(spark, inputs)
    )


def league_bridge_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the pages on shortest paths between league pages, with their share of those paths (betweenness)."""
    return bridge_pages(read_graph(spark, inputs), read_league(spark, inputs))


def page_core_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each page's k-core number, which separates the dense core from pages that only have a high in-degree."""
    return core_numbers(read_graph(spark, inputs))


def approx_page_reach(
    spark: SparkSession, inputs: Inputs, *, hops: int = 3
) -> DataFrame:
    """Estimate how many pages can reach each page within `hops` hops."""
    return connectivity.estimate_reach(read_graph(spark, inputs), hops)


def link_communities(
    spark: SparkSession, inputs: Inputs, *, max_sweeps: int = 200, seed: int = 0
) -> DataFrame:
    """Assign each page to a densely linked community. Fails if detection does not converge within `max_sweeps`."""
    return communities(read_graph(spark, inputs), max_sweeps, seed)
