"""Jobs that incrementally merge a feed into stored tables.

Each job processes the lines not yet applied to its `output`, regardless of delivery time, in the given number of
`batches`. The same call can therefore backfill a new table, resume an interrupted run or ingest new deliveries.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyline import metrics
from tallyline.incremental import links, posts, ranks, trips, visits
from tallyline.incremental.batches import (
    LEDGER,
    apply_batch,
    write_pending_batches,
    write_pending_periods,
)
from tallyline.operators import audiences
from tallyline.operators.graph.residual_push import PushSettings
from tallyline.operators.trips import AVG_TIP
from tallyline.sinks.outputs import Output, resolve_output_folder
from tallyline.sources.feeds import Inputs
from tallyline.storage.files import TemporaryFolder
from tallyline.storage.scratch import cleaned, get_checkpoint_folder
from tallyline.storage.tables import Change, Merge, Store


def _merge_pending_batches(
    store: Store,
    inputs: Inputs,
    feed: str,
    batches: int,
    merge_fn: Merge,
    newest_first: bool = False,
) -> None:
    spark = store.spark
    with TemporaryFolder(spark, get_checkpoint_folder(spark)) as staging, cleaned():
        pending = write_pending_batches(
            spark, inputs, feed, store.read(LEDGER), batches, f"{staging.path}/batches"
        )
        for batch_path in reversed(pending) if newest_first else pending:
            apply_batch(store, spark.read.parquet(batch_path), merge_fn)


def posts_upsert(
    spark: SparkSession, inputs: Inputs, *, batches: int = 3, output: Output = None
) -> DataFrame:
    """Upsert new, edited and redelivered posts into a table holding the latest record for each post."""
    store = Store(spark, resolve_output_folder(spark, output, "posts_upsert"))
    _merge_pending_batches(store, inputs, "post_lines", batches, posts.merge_posts)
    return store.read(posts.CURRENT_POSTS).drop("delivered_at")


def post_history(
    spark: SparkSession, inputs: Inputs, *, batches: int = 3, output: Output = None
) -> DataFrame:
    """Maintain every version of each post with its validity period (SCD Type 2) for point-in-time reporting.

    Pending batches are processed newest first, so the posts' current states are correct after the first batch.
    """
    store = Store(spark, resolve_output_folder(spark, output, "post_history"))
    _merge_pending_batches(
        store,
        inputs,
        "post_lines",
        batches,
        posts.merge_post_history,
        newest_first=True,
    )
    return store.read(posts.POST_HISTORY)


def link_recrawl_merge(
    spark: SparkSession, inputs: Inputs, *, batches: int = 3, output: Output = None
) -> DataFrame:
    """Merge each page's latest crawl into the stored graph, and return the updated page degrees."""
    store = Store(spark, resolve_output_folder(spark, output, "link_recrawl_merge"))
    _merge_pending_batches(store, inputs, "link_lines", batches, links.merge_crawl)
    return store.read(links.DEGREES).drop("delivered_at")


def pagerank_refresh(
    spark: SparkSession,
    inputs: Inputs,
    *,
    cut_offs: str = "2023-05-01,2023-06-01",
    damping: float = PushSettings.damping,
    tolerance: float = PushSettings.tolerance,
    max_rounds: int = PushSettings.max_rounds,
    output: Output = None,
) -> DataFrame:
    """Incrementally update PageRank from new crawls and recrawls by correcting the stored ranks where links changed.

    New lines are processed in stages that end at the comma-separated `cut_offs`, plus a final open-ended stage. Returns
    a snapshot of the ranks after each stage, each rank within a relative `tolerance` of its true value. A late-arriving
    line takes effect from the latest stage already started. A refresh that does not converge within `max_rounds` fails
    without committing any changes.
    """
    settings = PushSettings(damping, tolerance, max_rounds)
    stage_ends = sorted(
        datetime.fromisoformat(cut_off.strip())
        for cut_off in cut_offs.split(",")
        if cut_off
    )
    store = Store(spark, resolve_output_folder(spark, output, "pagerank_refresh"))

    def refresh_stage(stage: int, change: Change, lines: DataFrame) -> None:
        for name, value in ranks.merge_ranks(change, lines, settings).items():
            metrics.record(f"pagerank_refresh.stage_{stage}.{name}", value)
        last_batch_ids = change.remarks.setdefault("last_batches_of_stages", [])
        last_batch_ids.extend([change.batch - 1] * (stage - 1 - len(last_batch_ids)))

    with TemporaryFolder(spark, get_checkpoint_folder(spark)) as staging, cleaned():
        pending = write_pending_periods(
            spark,
            inputs,
            "link_lines",
            store.read(LEDGER),
            stage_ends,
            f"{staging.path}/batches",
        )
        for period, batch_path in pending.items():
            apply_batch(
                store,
                spark.read.parquet(batch_path),
                partial(refresh_stage, period + 1),
            )
    last_batch_by_stage = dict(
        enumerate(
            store.snapshot().remarks.get("last_batches_of_stages", [])[
                : len(stage_ends)
            ],
            1,
        )
    )
    stage_ranks = (
        ranks.read_ranks(store.snapshot(last_batch_by_stage.get(stage))).selectExpr(
            f"{stage} AS stage", "*"
        )
        for stage in range(1, len(stage_ends) + 2)
    )
    return reduce(DataFrame.union, stage_ranks)


def visitor_history_merge(
    spark: SparkSession, inputs: Inputs, *, batches: int = 3, output: Output = None
) -> DataFrame:
    """Incrementally update visitor histories, deduplicating redelivered lines."""
    store = Store(spark, resolve_output_folder(spark, output, "visitor_history_merge"))
    _merge_pending_batches(store, inputs, "visit_lines", batches, visits.merge_history)
    return store.read(visits.HISTORY)


def audience_turnover(
    spark: SparkSession,
    inputs: Inputs,
    *,
    batches: int = 3,
    precision: int = audiences.PRECISION,
    output: Output = None,
) -> DataFrame:
    """Maintain a visitor sketch per host and month, and estimate monthly new, retained, returning and lapsed visitors.

    Visitor names are not stored, and processed lines are never reparsed. `compare_audiences` also reads the `output`.
    """
    store = Store(spark, resolve_output_folder(spark, output, "audience_turnover"))
    _merge_pending_batches(
        store,
        inputs,
        "visit_lines",
        batches,
        partial(visits.merge_audiences, precision=precision),
    )
    return audiences.estimate_monthly_turnover(store.read(visits.AUDIENCES))


def tip_totals_merge(
    spark: SparkSession, inputs: Inputs, *, batches: int = 3, output: Output = None
) -> DataFrame:
    """Maintain tip totals per date and hour, so that averages can be computed without rescanning historical trips."""
    store = Store(spark, resolve_output_folder(spark, output, "tip_totals_merge"))
    _merge_pending_batches(store, inputs, "trip_lines", batches, trips.merge_tip_totals)
    totals = store.read(trips.TIP_TOTALS)
    return totals.selectExpr(
        "dropoff_date",
        "hour",
        "trips",
        "double(tip_sum) AS tip_sum",
        AVG_TIP,
        "late_trips",
    )
