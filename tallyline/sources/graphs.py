"""Read graphs from adjacency list feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.bucketed import BucketedGraph, graph_exists
from tallyline.sources.checked import ValidatedScan
from tallyline.sources.feeds import Inputs, resolve_feed_path
from tallyline.sources.layouts import LINKS, Layout


def read_adjacency_lists(
    spark: SparkSession, inputs: Inputs, layout: Layout = LINKS
) -> DataFrame:
    """Read the valid lines with parsed ``page`` and ``targets`` columns."""
    return layout.read(spark, inputs, "page", "targets")


def scan_adjacency_lists(
    spark: SparkSession, inputs: Inputs, layout: Layout = LINKS, *, strict: bool = False
) -> ValidatedScan:
    """Like `read_lists`, accounting for the malformed lines."""
    return ValidatedScan(spark, inputs, layout, "page", "targets", strict=strict)


def read_graph(
    spark: SparkSession, inputs: Inputs, layout: Layout = LINKS, *, strict: bool = False
) -> LinkGraph:
    """Parse and materialize the adjacency lists once, for algorithms that make multiple passes over the graph.

    If the feed path points to a stored graph, read it in place without parsing.
    """
    if graph_exists(spark, path := resolve_feed_path(spark, inputs, layout.feed)):
        return BucketedGraph(spark, path)
    scan = scan_adjacency_lists(spark, inputs, layout, strict=strict)
    return LinkGraph(scan.finish(scan.records.select("page", "targets")))
