"""Jobs that validate the raw feeds and load them into typed Parquet tables.

Each load publishes its tables to ``<output>/current``, including a quarantine table of malformed lines with their id
and rejection reason. A rerun replaces the whole folder rather than appending; the previous load is archived under
``<output>/_superseded``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import digest
from tallyline.operators import deliveries
from tallyline.operators.graph.bucketed import compute_link_profiles, store_graph
from tallyline.sinks.outputs import (
    Output,
    require_new_output_folder,
    resolve_output_folder,
)
from tallyline.sinks.quarantine import RECORDS, write_with_quarantine
from tallyline.sources.feeds import Inputs, read_feed
from tallyline.sources.graphs import read_graph
from tallyline.sources.layouts import LINKS, NAMED_LINKS, POSTS, TRIPS, VISITS, Layout
from tallyline.storage import files
from tallyline.storage.scratch import cleaned, write_table

CURRENT = "current"


def _load(
    spark: SparkSession,
    inputs: Inputs,
    layout: Layout,
    folder: str,
    *,
    keep_line: bool = False,
) -> DataFrame:
    parsed = layout.parse(read_feed(spark, inputs, layout.feed), *layout.columns)
    with files.staged(spark, f"{folder}/{CURRENT}", replace=True) as staging_path:
        records = write_with_quarantine(parsed, staging_path, keep_line=keep_line)
    return spark.read.schema(records.schema).parquet(f"{folder}/{CURRENT}/{RECORDS}")


def load_visits(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Load the visitor log into a typed table that retains the raw line, and return its main columns."""
    return _load(
        spark,
        inputs,
        VISITS,
        resolve_output_folder(spark, output, "load_visits"),
        keep_line=True,
    ).select(
        *(
            "line_id",
            "last_name",
            "first_name",
            "mid_name",
            "arrival_raw",
            "appointment_raw",
        ),
        *("host_last", "host_first", "arrival_ts", "appointment_ts"),
    )


def load_posts(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Load posts of every type into a typed table, and return it."""
    return _load(
        spark, inputs, POSTS, resolve_output_folder(spark, output, "load_posts")
    ).drop("delivered_at")


def load_trips(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Load all vendors' trips into a typed table with exact amounts, and return its main columns."""
    return _load(
        spark, inputs, TRIPS, resolve_output_folder(spark, output, "load_trips")
    ).selectExpr(
        *("line_id", "vendor", "pickup_ts", "dropoff_ts", "double(miles) AS miles"),
        *("pickup_zone", "payment_type", "double(fare) AS fare", "double(tip) AS tip"),
    )


def load_link_graph(
    spark: SparkSession,
    inputs: Inputs,
    *,
    text_ids: bool = False,
    output: Output = None,
) -> DataFrame:
    """Load ``link_lines`` into ``vertices`` and ``edges`` tables, and return each edge with its line id and position.

    A line without links is returned as position 0 with a null target. With `text_ids`, any string is a valid id.
    """
    parsed = (NAMED_LINKS if text_ids else LINKS).parse(
        read_feed(spark, inputs, LINKS.feed), "page", "targets"
    )
    folder = f"{resolve_output_folder(spark, output, 'load_link_graph')}/{CURRENT}"
    with files.staged(spark, folder, replace=True) as staging_path:
        adjacency_lists = write_with_quarantine(parsed, staging_path)
        write_table(
            adjacency_lists.select("page").distinct(), f"{staging_path}/vertices"
        )
        links = adjacency_lists.selectExpr("line_id", "page", "posexplode(targets)")
        edges = links.selectExpr(
            "line_id", "pos + 1 AS position", "page AS src", "col AS dst"
        )
        write_table(edges, f"{staging_path}/edges")
    lines_without_links = (
        spark.read.schema(adjacency_lists.schema)
        .parquet(f"{folder}/{RECORDS}")
        .filter("size(targets) = 0")
    )
    stored_edges = spark.read.schema(edges.schema).parquet(f"{folder}/edges")
    return stored_edges.union(
        lines_without_links.selectExpr("line_id", "0", "page", "NULL")
    )


def store_link_graph(
    spark: SparkSession,
    inputs: Inputs,
    *,
    buckets: int | None = None,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Write ``link_lines`` to a new folder as bucketed, sorted tables that graph jobs can join without a shuffle.

    Pass the folder to a graph job as its ``link_lines`` input. Returns each page's degrees and distinct sources,
    targets and neighbours, joined from the stored tables.
    """
    folder = require_new_output_folder(spark, output, "store_link_graph")
    with cleaned():
        return compute_link_profiles(
            store_graph(read_graph(spark, inputs, strict=strict), folder, buckets)
        )


def _read_line_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validation result for each line of the four raw feeds, with the line's text replaced by a hash."""
    validated_feeds = (
        layout.parse(read_feed(spark, inputs, layout.feed)).select(
            F.lit(layout.feed).alias("source"),
            F.expr("nvl(defect, 'ok') AS verdict"),
            "line_id",
            "delivered_at",
            digest("line").alias("text"),
        )
        for layout in (LINKS, VISITS, POSTS, TRIPS)
    )
    return reduce(DataFrame.union, validated_feeds)


def input_validation_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count lines in the four raw feeds by validation result: ``ok``, or the error that would fail a strict job."""
    return deliveries.count_by_verdict(_read_line_verdicts(spark, inputs))


def delivery_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each feed's lines, malformed lines and resent lines per day of delivery, so that a bad one stands out."""
    return deliveries.count_by_date(_read_line_verdicts(spark, inputs))
