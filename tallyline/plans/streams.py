"""Streaming jobs that process all available data in a feed and return the stored table.

By default, the feed is a table or text input that is replayed as `batches` micro-batches. With `live`, it is a landing
folder of Parquet files, and only new files are processed. In both modes, rerunning a job with the same `output` resumes
where the previous run stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.incremental import posts, trips, visits
from tallyline.operators.trips import AVG_TIP
from tallyline.sinks.outputs import Output, resolve_output_folder
from tallyline.sources.feeds import Inputs, resolve_feed_path
from tallyline.sources.side_inputs import read_word_rules
from tallyline.storage.tables import Store
from tallyline.streaming import aggregates, runner
from tallyline.streaming.sink import Query, store_sink, upsert_sink

# Micro-batch size for processing a backlog in a landing folder.
LIVE_BATCH_BYTES = 256 * 2**30


def _run_stream(
    store: Store, inputs: Inputs, feed: str, batches: int, live: bool, query: Query
) -> None:
    if live:
        runner.process_available_files(
            store.spark,
            feed,
            resolve_feed_path(store.spark, inputs, feed),
            query,
            LIVE_BATCH_BYTES,
        )
    else:
        runner.replay(store.spark, inputs, feed, store.root, batches, query)


def stream_title_word_count(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Maintain running counts of the title words."""
    store = Store(
        spark, resolve_output_folder(spark, output, "stream_title_word_count")
    )
    table = aggregates.WORD_COUNTS
    count_words = partial(aggregates.word_counts, rules=read_word_rules(spark, inputs))
    _run_stream(
        store,
        inputs,
        "title_lines",
        batches,
        live,
        upsert_sink(store, table, count_words),
    )
    return store.read(table)


def stream_orphan_watch(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Track which crawled pages are still orphans, and when the others received their first inbound link."""
    store = Store(spark, resolve_output_folder(spark, output, "stream_orphan_watch"))
    table = aggregates.PAGE_STATES
    _run_stream(
        store,
        inputs,
        "link_lines",
        batches,
        live,
        upsert_sink(store, table, aggregates.page_states),
    )
    return store.read(table)


def stream_daily_punctuality(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Maintain punctuality metrics by date and hour, with no cutoff for late-arriving records."""
    store = Store(
        spark, resolve_output_folder(spark, output, "stream_daily_punctuality")
    )
    table = aggregates.PUNCTUALITY
    _run_stream(
        store,
        inputs,
        "visit_lines",
        batches,
        live,
        upsert_sink(store, table, aggregates.punctuality),
    )
    return store.read(table)


def stream_host_sessions(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Sessionize each host's arrivals, with at most 30 minutes between consecutive arrivals in a session."""
    store = Store(spark, resolve_output_folder(spark, output, "stream_host_sessions"))
    _run_stream(
        store,
        inputs,
        "visit_lines",
        batches,
        live,
        store_sink(store, visits.merge_sessions),
    )
    return store.read(visits.SESSIONS).drop("week")


def stream_tag_totals(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Maintain per-tag counts of solved and unsolved questions and answers, handling retagging and late acceptance."""
    store = Store(spark, resolve_output_folder(spark, output, "stream_tag_totals"))
    _run_stream(
        store,
        inputs,
        "post_lines",
        batches,
        live,
        store_sink(store, posts.merge_tag_totals),
    )
    return store.read(posts.TAG_TOTALS)


def stream_tagged_answers(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Tag each answer record by joining it to its question's records within 30 days, regardless of arrival order."""
    store = Store(spark, resolve_output_folder(spark, output, "stream_tagged_answers"))
    _run_stream(
        store,
        inputs,
        "post_lines",
        batches,
        live,
        store_sink(store, posts.merge_tagged_answers),
    )
    return store.read(posts.TAGGED_ANSWERS)


def stream_trip_ingest(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Build a clean table in which each trip stands once, and a quarantine of the malformed lines."""
    store = Store(spark, resolve_output_folder(spark, output, "stream_trip_ingest"))
    _run_stream(
        store,
        inputs,
        "trip_lines",
        batches,
        live,
        store_sink(store, trips.merge_distinct_trips),
    )
    return store.read(trips.CLEAN_TRIPS).drop("dropoff_date")


def stream_zone_tip_windows(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    live: bool = False,
    output: Output = None
) -> DataFrame:
    """Maintain each pickup zone's average tip over one-hour sliding windows.

    Trips outside the accepted time range are routed to the ``untimely_trips`` table.
    """
    store = Store(
        spark, resolve_output_folder(spark, output, "stream_zone_tip_windows")
    )
    _run_stream(
        store,
        inputs,
        "trip_lines",
        batches,
        live,
        store_sink(store, trips.merge_zone_periods),
    )
    return store.read(trips.ZONE_PERIODS).selectExpr(
        "pickup_zone", "period_start", "trips", AVG_TIP
    )
