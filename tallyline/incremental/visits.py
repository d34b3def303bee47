"""Incremental tables for visitor histories, audience sketches and host sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.functions.fields import digest
from tallyline.incremental.appends import append_new_rows
from tallyline.operators import audiences
from tallyline.operators.visits import visitor_history
from tallyline.sources.layouts import VISITS
from tallyline.storage.tables import Change, Table

SEEN_LINES = Table(
    "seen_lines",
    "digest binary, visitor string, appointment_ts timestamp_ntz, appointment_date date",
    date_column="appointment_date",
)
HISTORY = Table(
    "history",
    "visitor string, first_ts timestamp_ntz, last_ts timestamp_ntz, visits bigint",
    key=("visitor",),
)


def merge_history(change: Change, lines: DataFrame) -> None:
    """Update each visitor's first and last appointment time and distinct line count."""
    appointments = (
        VISITS.records(lines, "visitor", "appointment_ts")
        .filter("appointment_ts IS NOT NULL")
        .withColumns(
            {
                "digest": digest("line"),
                "appointment_date": clock.date_of("appointment_ts"),
            }
        )
    )
    new_appointments = append_new_rows(
        change, SEEN_LINES, appointments, identity="digest"
    )
    change.merge(HISTORY, visitor_history(new_appointments), _aggregate_histories)


def _aggregate_histories(histories: DataFrame) -> DataFrame:
    return histories.groupBy("visitor").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("visits").alias("visits"),
    )


AUDIENCES = Table(
    "audiences",
    "kind string, name string, lines bigint, sketch binary",
    key=("kind", "name"),
)


def merge_audiences(
    change: Change, lines: DataFrame, precision: int = audiences.PRECISION
) -> None:
    """Update the visitor sketch for each host and month. Raises ValueError if the store uses a different precision."""
    if change.remarks.setdefault("precision", precision) != precision:
        raise ValueError(
            f"{change.store.root} holds sketches of the precision {change.remarks['precision']}"
        )
    sketches = audiences.build_audience_sketches(
        VISITS.records(lines, "visitor", "host", "appointment_ts"), precision
    )
    change.merge(
        AUDIENCES, sketches, lambda df: audiences.merge_sketches(df, precision)
    )


# Maximum gap, in minutes, between consecutive arrivals in the same session.
SESSION_GAP = 30

# Time bucket size used to spread the merging of a host's intervals across tasks.
TIME_BUCKET_SECONDS = 7 * clock.DAY

# Each session is stored under the time bucket in which it starts.
SESSIONS = Table(
    "sessions",
    "host string, first_arrival timestamp_ntz, last_arrival timestamp_ntz, arrivals bigint, week bigint",
    key=("host", "week"),
    place="week",
)


def merge_sessions(change: Change, lines: DataFrame) -> None:
    """Sessionize arrivals per host. An arrival, however late, can extend an existing session or merge several.

    Arrivals in the same gap-sized tumbling window always share a session, so they are pre-aggregated. Reads are limited
    to the weeks in which an affected session could have started, based on the longest session so far.
    """
    arrival_intervals = (
        VISITS.records(lines, "host", "arrival_ts")
        .filter("arrival_ts IS NOT NULL")
        .groupBy(
            "host", clock.floor_timestamp("arrival_ts", SESSION_GAP * clock.MINUTE)
        )
        .agg(
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
            F.count("*").alias("arrivals"),
        )
    )
    max_duration = change.remarks.get("longest_session", 0)
    gap = SESSION_GAP * clock.MINUTE

    def sessionize(spells: DataFrame) -> DataFrame:
        return merge_session_intervals(spells).withColumn(
            "week", _time_bucket("first_arrival")
        )

    def get_affected_weeks(spells: DataFrame) -> DataFrame:
        weeks = F.sequence(
            _time_bucket("first_arrival", -gap - max_duration),
            _time_bucket("last_arrival", gap),
        )
        return spells.select("host", F.explode(weeks).alias("week")).distinct()

    _, sessions = change.merge(
        SESSIONS, arrival_intervals, sessionize, reach=get_affected_weeks
    )
    max_duration_expr = F.max(clock.seconds_between("first_arrival", "last_arrival"))
    change.remarks["longest_session"] = max(
        max_duration, sessions.agg(max_duration_expr).first()[0] or 0
    )


def _time_bucket(timestamp_col: str, offset_seconds: int = 0) -> Column:
    return F.floor(
        (clock.to_epoch_seconds(timestamp_col) + offset_seconds) / TIME_BUCKET_SECONDS
    )


def merge_session_intervals(spells: DataFrame) -> DataFrame:
    """Merge each host's intervals that overlap or are at most `SESSION_GAP` minutes apart.

    Each interval is replicated to every time bucket that it or its trailing gap overlaps, with its arrivals counted
    only in the first. After merging within buckets, only intervals that cross a bucket boundary (at most two per
    bucket) are shuffled to a single task per host.
    """
    first = _time_bucket("first_arrival")
    last = _time_bucket("last_arrival", SESSION_GAP * clock.MINUTE)
    exploded = spells.withColumn("stretch", F.explode(F.sequence(first, last)))
    bucketed = exploded.withColumn(
        "arrivals", F.when(F.col("stretch") == first, F.col("arrivals")).otherwise(0)
    )
    partial_sessions = _joined_in_stretches(bucketed).withColumn(
        "stretch", F.when(first == last, F.col("stretch"))
    )
    return _joined_in_stretches(partial_sessions).drop("stretch")


def _joined_in_stretches(spells: DataFrame) -> DataFrame:
    window = Window.partitionBy("host", "stretch").orderBy("first_arrival")
    max_previous_end = F.max("last_arrival").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "pause", clock.minutes_between(max_previous_end, "first_arrival")
        )
        .withColumn("session", F.count_if(F.col("pause") > SESSION_GAP).over(window))
        .groupBy("host", "stretch", "session")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("arrivals").alias("arrivals"),
        )
        .drop("session")
    )
