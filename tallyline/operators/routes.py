"""Sequential pattern mining: find frequent routes (sequences of stops) with exact support counts.

Routes grow by one stop per level (Srikant and Agrawal, 1996; Zaki, 2001). Each frequent route has one occurrence row
per supporting traveller, holding their earliest completion time. A longer route can be frequent only if its prefix
(all but the last stop) and suffix (all but the first) are, so candidates are generated by self-joining each traveller's
routes on that overlap.

With a maximum gap between stops, the earliest completion may be too old to extend to the next stop. In that case, a row
is kept for every event that completes the route.

A traveller's history is never collected into one row or truncated. Travellers with very many routes are handled by a
tiled join, and the next event at a stop is found by an as-of join, which splits long histories.
"""

import math
from datetime import timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.as_of import as_of_join
from tallyline.operators.joins import join_lookup, tiled_join
from tallyline.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)


def mine_frequent_routes(
    events: DataFrame,
    min_followers: int,
    min_share: Fraction = Fraction(0),
    max_gap: float | timedelta | None = None,
) -> DataFrame:
    """Return (route, stops, followers, share) for all routes of two or more distinct stops that meet minimum support.

    `events` is (traveller, stop, time); duplicates and rows with nulls are dropped. A traveller supports a route if
    they visit its stops in order at strictly increasing times, not necessarily consecutively. If `max_gap` is set, it
    limits the time between successive stops of the route. Support must reach both `min_followers` and `min_share` of
    all travellers.
    """
    if min_followers < 1:
        raise ValueError(f"min_followers must be positive, not {min_followers}")
    events = materialize(events.toDF("traveller", "stop", "time").dropna().distinct())
    num_travellers = events.agg(F.count_distinct("traveller")).first()[0]
    min_support = max(min_followers, math.ceil(min_share * num_travellers))
    levels = (
        _mine_levels(events, min_support)
        if max_gap is None
        else _mine_levels_with_max_gap(events, min_support, max_gap)
    )
    routes = reduce(DataFrame.union, levels).selectExpr(
        "route", "size(route) AS stops", "followers"
    )
    return routes.filter("stops > 1").withColumn(
        "share", F.col("followers") / num_travellers
    )


def _mine_levels(events: DataFrame, min_support: int) -> list[DataFrame]:
    """Return one (route, followers) DataFrame of frequent routes per route length, starting at one stop."""
    levels = []
    candidate_ckpt = IterationCheckpointer()
    occurrence_ckpt = IterationCheckpointer()
    event_ckpt = IterationCheckpointer()
    candidates = candidate_ckpt.save(
        _compute_time_spans(events, "stop").withColumn("route", F.array("stop"))
    )
    while True:
        frequent, num_frequent = _filter_by_min_support(candidates, min_support)
        levels.append(frequent)
        # A frequent route of n + 1 stops requires n + 1 frequent subsequences of n stops.
        if num_frequent <= len(levels):
            return levels
        occurrences = join_lookup(candidates, frequent, ["route"], "left_semi")
        if len(levels) == 1:
            occurrences = occurrence_ckpt.save(
                occurrences.withColumn("time", F.col("first"))
            )
        else:
            occurrences, events = _advance_to_next_stop(
                occurrences, events, occurrence_ckpt, event_ckpt
            )
        candidates = candidate_ckpt.save(_extend_routes(occurrences))


def _mine_levels_with_max_gap(
    events: DataFrame, min_support: int, max_gap: float | timedelta
) -> list[DataFrame]:
    """Like `_mine_levels`, with a gap constraint. An event completes a route if it completes the suffix and the prefix
    was completed at most `max_gap` earlier. Only the latest prefix completion matters, so no event pairs are generated.
    """
    levels = []
    completion_ckpt = IterationCheckpointer()
    occurrence_ckpt = IterationCheckpointer()
    extension_ckpt = IterationCheckpointer()
    completions = events.selectExpr("traveller", "array(stop) AS route", "time")
    while True:
        occurrences = occurrence_ckpt.save(_compute_time_spans(completions, "route"))
        frequent, num_frequent = _filter_by_min_support(occurrences, min_support)
        levels.append(frequent)
        # Dropping an inner stop widens the gap, so only a frequent route's prefix and suffix must be frequent.
        if num_frequent < 2:
            return levels
        earliest = occurrences.selectExpr(
            "*", "element_at(route, -1) AS stop", "first AS time"
        )
        candidates = _extend_routes(
            join_lookup(earliest, frequent, ["route"], "left_semi")
        ).selectExpr(
            "traveller", "route AS longer", f"slice(route, 2, {len(levels)}) AS route"
        )
        extensions = join_lookup(
            completions, extension_ckpt.save(candidates), ["traveller", "route"]
        )
        extensions = extension_ckpt.save(
            extensions.withColumn("route", F.slice("longer", 1, len(levels)))
        )
        joined = as_of_join(
            extensions,
            completions,
            ["traveller", "route"],
            "time",
            inclusive=False,
            within=max_gap,
        )
        within_gap = joined.filter("before IS NOT NULL").selectExpr(
            "traveller", "longer AS route", "time"
        )
        completions = completion_ckpt.save(within_gap)


def _compute_time_spans(events: DataFrame, group_col: str) -> DataFrame:
    return events.groupBy("traveller", group_col).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )


def _filter_by_min_support(
    occurrences: DataFrame, min_support: int
) -> tuple[DataFrame, int]:
    """Return the materialized (route, followers) rows that meet `min_support`, and their count."""
    supports = (
        occurrences.groupBy("route")
        .agg(F.count("*").alias("followers"))
        .filter(f"followers >= {min_support}")
    )
    frequent, metrics = materialize_with_metrics(supports, routes=F.count("*"))
    return frequent, metrics["routes"]


def _extend_routes(occurrences: DataFrame) -> DataFrame:
    """Extend each traveller's routes by one stop. ``time`` remains the completion time of the prefix."""
    heads = occurrences.selectExpr(
        "traveller",
        "slice(route, 2, size(route)) AS middle",
        "route[0] AS start",
        "time",
    )
    tails = occurrences.selectExpr(
        "traveller",
        "slice(route, 1, size(route) - 1) AS middle",
        "stop",
        "first",
        "last",
    )
    join_keys = ["traveller", "middle"]
    combined = heads.selectExpr(*join_keys, "true AS head").union(
        tails.selectExpr(*join_keys, "false")
    )
    sizes = combined.groupBy(*join_keys).agg(
        F.expr("count_if(head) AS heads"), F.expr("count_if(NOT head) AS tails")
    )
    heads, tails = (
        join_lookup(side, sizes.filter("heads > 0 AND tails > 0"), join_keys)
        for side in (heads, tails)
    )
    return (
        tiled_join(
            heads, tails, join_keys, ids=("start", "stop"), sizes=("heads", "tails")
        )
        .filter("start != stop AND time < last")
        .selectExpr(
            "traveller",
            "stop",
            "first",
            "last",
            "concat(array(start), middle, array(stop)) AS route",
            "time",
        )
    )


def _advance_to_next_stop(
    occurrences: DataFrame,
    events: DataFrame,
    occurrence_ckpt: IterationCheckpointer,
    event_ckpt: IterationCheckpointer,
) -> tuple[DataFrame, DataFrame]:
    """Advance each ``time`` to the next event at the route's last stop. Also return the events still needed."""
    occurrences = occurrence_ckpt.save(
        occurrences, returning=F.expr("count_if(first <= time)")
    )
    first_visits = occurrences.filter("first > time").withColumn("time", F.col("first"))
    if not occurrence_ckpt.figures["returning"]:
        return first_visits, events
    join_keys = ["traveller", "stop"]
    events = event_ckpt.save(
        join_lookup(
            events,
            occurrences.filter("first < last").select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    )
    revisits = as_of_join(
        occurrences.filter("first <= time"), events, join_keys, "time"
    ).withColumn("time", F.col("after.time"))
    return (
        occurrence_ckpt.save(
            first_visits.unionByName(revisits.drop("before", "after"))
        ),
        events,
    )
