"""Incremental tables for tip totals by hour and by zone, and for validated, deduplicated trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.incremental.appends import append_new_rows
from tallyline.operators.trips import tip_aggregates
from tallyline.sources.layouts import TRIPS, filter_valid, filter_malformed
from tallyline.storage.tables import Change, Table

# A trip is late if it is delivered more than this many hours after its drop-off.
DELIVERY_DEADLINE_HOURS = 48


def _is_delivered_late() -> Column:
    """Return whether a trip missed the delivery deadline."""
    return F.expr(
        f"delivered_at - dropoff_ts > INTERVAL {DELIVERY_DEADLINE_HOURS} HOURS"
    )


TIP_TOTALS = Table(
    "tip_totals",
    "dropoff_date date, hour int, trips bigint, tip_sum decimal(38,6), late_trips bigint",
    key=("dropoff_date", "hour"),
    place="unix_date(dropoff_date)",
)


def merge_tip_totals(change: Change, lines: DataFrame) -> None:
    """Add a batch's trip counts, exact tip sums and late-trip counts to the totals by drop-off date and hour."""
    totals = (
        TRIPS.records(lines, "dropoff_ts", "tip")
        .groupBy(
            clock.date_of("dropoff_ts").alias("dropoff_date"),
            F.hour("dropoff_ts").alias("hour"),
        )
        .agg(*tip_aggregates(), F.count_if(_is_delivered_late()).alias("late_trips"))
    )
    change.add_up(TIP_TOTALS, totals)


CLEAN_TRIPS = Table(
    "trips",
    "line string, dropoff_ts timestamp_ntz, tip double, dropoff_date date",
    date_column="dropoff_date",
)
QUARANTINE = Table("quarantine", "line_id bigint, reason string, line string")


def merge_distinct_trips(change: Change, lines: DataFrame) -> None:
    """Append the trips whose text has not been seen before, and quarantine the malformed lines."""
    parsed = TRIPS.parse(lines, "dropoff_ts", "tip")
    trips = filter_valid(parsed).withColumn("dropoff_date", clock.date_of("dropoff_ts"))
    append_new_rows(change, CLEAN_TRIPS, trips, identity="line")
    change.append(QUARANTINE, filter_malformed(parsed))


ZONE_PERIODS = Table(
    "periods",
    "pickup_zone bigint, period_start timestamp_ntz, trips bigint, tip_sum decimal(38,6)",
    key=("pickup_zone", "period_start"),
    place="unix_date(date(period_start))",
)
UNTIMELY_TRIPS = Table(
    "untimely_trips",
    "line_id bigint, delivered_at timestamp_ntz, dropoff_ts timestamp_ntz, reason string, line string",
)


def merge_zone_periods(change: Change, lines: DataFrame) -> None:
    """Add on-time trips to the totals by pickup zone, using one-hour windows that slide every 30 minutes.

    Other trips are quarantined as ``late`` or ``dated_ahead``, based on their delivery time rather than processing
    time. There is therefore no watermark: a window accepts an on-time trip regardless of processing order.
    """
    reason = F.when(_is_delivered_late(), "late").when(
        F.expr("dropoff_ts > delivered_at"), "dated_ahead"
    )
    trips = TRIPS.records(lines, "dropoff_ts", "pickup_zone", "tip").withColumn(
        "reason", reason
    )
    change.append(UNTIMELY_TRIPS, trips.filter("reason IS NOT NULL"))
    totals = (
        trips.filter("reason IS NULL AND pickup_zone IS NOT NULL")
        .groupBy(
            "pickup_zone",
            F.window(clock.ntz_to_utc("dropoff_ts"), "60 minutes", "30 minutes"),
        )
        .agg(*tip_aggregates())
    )
    change.add_up(
        ZONE_PERIODS,
        totals.withColumn("period_start", clock.utc_to_ntz("window.start")).drop(
            "window"
        ),
    )
