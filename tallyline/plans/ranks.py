"""Iterative link analysis jobs: PageRank variants and HITS (hubs and authorities)."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.incremental.pagerank import run_or_resume
from tallyline.operators.graph import pagerank as ranking
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.bucketed import BucketedGraph, store_graph
from tallyline.operators.words import parse_title_page_ids
from tallyline.plans import report_formats
from tallyline.sinks.outputs import (
    Output,
    require_new_output_folder,
    resolve_output_folder,
)
from tallyline.sources.feeds import Inputs, read_feed
from tallyline.sources.graphs import read_graph, read_adjacency_lists
from tallyline.sources.layouts import NAMED_LINKS
from tallyline.sources.side_inputs import read_league
from tallyline.storage import files
from tallyline.storage.scratch import materialize, write_table
from tallyline.storage.versions import VersionedFolder


def pagerank(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n: int | None = None,
    iterations: int = 10,
    damping: float = 0.8,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Report the PageRank of the pages in ``named_link_lines``, in ascending rank order.

    Ranks are initialized to 1 / `n`, where `n` defaults to the number of declared pages. Rank mass that reaches a
    dangling node is not redistributed.
    """
    folder = require_new_output_folder(spark, output, "pagerank")
    ranks = ranking.pagerank(
        read_graph(spark, inputs, NAMED_LINKS, strict=strict), iterations, damping, n
    )
    report_formats.write_ranks(ranks, folder)
    return ranks


def pagerank_with_links(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 15, damping: float = 1.0
) -> DataFrame:
    """Return each page with its outbound links and PageRank, in descending rank order.

    The default is undamped, which exposes the effect of dangling nodes and spider traps.
    """
    adjacency_lists = materialize(read_adjacency_lists(spark, inputs, NAMED_LINKS))
    ranks = ranking.pagerank(
        LinkGraph(adjacency_lists.drop("line")), iterations, damping
    )
    ranks_with_links = ranks.join(
        ranking.listed_neighbours(adjacency_lists), "page", "left"
    )
    # Materialize first: a global sort reads its input twice, once to sample the range partition bounds.
    result = materialize(
        ranks_with_links.selectExpr(
            "page", "nvl(neighbours, array()) AS neighbours", "rank"
        )
    )
    return result.orderBy(F.desc("rank"), "page")


def pagerank_round_trace(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 10, damping: float = 0.8
) -> DataFrame:
    """Return the rank delta and the dangling rank mass for each iteration of `pagerank`."""
    return ranking.trace(read_graph(spark, inputs, NAMED_LINKS), iterations, damping)


def resumable_pagerank(
    spark: SparkSession,
    inputs: Inputs,
    *,
    iterations: int = 10,
    damping: float = 0.8,
    output: Output = None,
) -> DataFrame:
    """Run PageRank on ``link_lines``, resuming from the last complete checkpoint in `output` if there is one.

    ``resumed_from`` is that checkpoint's iteration, or null for a fresh run. Each iteration is checkpointed as a
    version of ``<output>/states``, and the text report is written to ``<output>/report``.
    """
    folder = resolve_output_folder(spark, output, "resumable_pagerank")
    checkpoints = VersionedFolder(spark, f"{folder}/states")
    ranks, resumed_from = run_or_resume(
        checkpoints,
        lambda: read_adjacency_lists(spark, inputs).select("page", "targets"),
        iterations,
        damping,
    )
    with files.staged(spark, f"{folder}/report", replace=True) as staging_path:
        report_formats.write_ranks(ranks, staging_path)
    return ranks.withColumn("resumed_from", F.lit(resumed_from).cast("int"))


def pagerank_converged(
    spark: SparkSession,
    inputs: Inputs,
    *,
    damping: float = 0.8,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> DataFrame:
    """Run mass-conserving PageRank to a relative `tolerance`; fail if it does not converge within `max_iterations`."""
    ranks, num_iterations = ranking.converged_pagerank(
        read_graph(spark, inputs), damping, tolerance, max_iterations
    )
    metrics.record("pagerank_converged.iterations", num_iterations)
    return ranks


def pagerank_damping_sweep(
    spark: SparkSession,
    inputs: Inputs,
    *,
    percentages: str = "50,80,100",
    iterations: int = 10,
    output: Output = None,
) -> DataFrame:
    """Run PageRank on ``link_lines`` for each damping factor in `percentages` to show sensitivity to damping.

    All runs join the same bucketed graph (see `store_link_graph`). If the feed is not already a bucketed graph, one is
    written to `output`.
    """
    damping_percents = sorted({int(percent) for percent in percentages.split(",")})
    graph = read_graph(spark, inputs)
    if not isinstance(graph, BucketedGraph):
        graph = store_graph(
            graph, require_new_output_folder(spark, output, "pagerank_damping_sweep")
        )
    runs = (
        ranking.pagerank(graph, iterations, percent / 100).selectExpr(
            "page", f"{percent} AS damping_percent", "rank"
        )
        for percent in damping_percents
    )
    return reduce(DataFrame.union, runs)


def league_pagerank(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 10, damping: float = 0.8
) -> DataFrame:
    """Compute personalized PageRank for all pages, using the league pages as the teleport set."""
    return ranking.personalized_pagerank(
        read_graph(spark, inputs), read_league(spark, inputs), iterations, damping
    )


def page_importance_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    iterations: int = 10,
    damping: float = 0.8,
    output: Output = None,
) -> DataFrame:
    """Write a table of each page's title (the lexicographically first, if it has several), in-degree and PageRank."""
    folder = require_new_output_folder(spark, output, "page_importance_report")
    graph = read_graph(spark, inputs)
    titles = (
        parse_title_page_ids(read_feed(spark, inputs, "title_lines"))
        .groupBy("page")
        .agg(F.min("line").alias("title"))
    )
    report = graph.pages.join(
        ranking.pagerank(graph, iterations, damping), "page"
    ).join(titles, "page", "left")
    return write_table(report.select("page", "title", "in_degree", "rank"), folder)


def hubs_and_authorities(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 10
) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return ranking.hubs_and_authorities(read_graph(spark, inputs), iterations)
