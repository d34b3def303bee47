"""Taxi tips by time, vendor and zone.

A trip's date, weekday and hour come from its drop-off timestamp. Tips are summed as exact decimals before dividing, so
results do not depend on row order.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.operators.bootstrap import estimate_win_probabilities
from tallyline.operators.change_points import segment_series
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import add_running_total, histogram_quantile
from tallyline.storage.scratch import materialize

AVG_TIP = "double(tip_sum) / trips AS avg_tip"
_TIME_SLOT_COLUMNS = ("weekday", "hour")
_TRIP_COLUMN_RENAMES = {"count": "trips", "mean": "avg_tip"}


def tip_aggregates() -> tuple[Column, Column]:
    """Return the ``trips`` and ``tip_sum`` aggregate expressions that `AVG_TIP` requires."""
    return F.count("*").alias("trips"), F.sum("tip").alias("tip_sum")


def _with_time_slot(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"weekday": clock.weekday_name("dropoff_ts"), "hour": F.hour("dropoff_ts")}
    )


def compute_weekly_averages(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``trips``, ``tip_sum`` and ``avg_tip`` by `group_cols`, weekday and hour."""
    return (
        _with_time_slot(trips)
        .groupBy(*group_cols, *_TIME_SLOT_COLUMNS)
        .agg(*tip_aggregates())
        .selectExpr("*", AVG_TIP)
    )


def get_weekday_profile(
    averages: DataFrame, *group_cols: str, weekday: str = "Friday"
) -> DataFrame:
    """Filter the output of `compute_weekly_averages` to one weekday."""
    if weekday not in clock.WEEKDAYS:
        raise ValueError(
            f"weekday must be one of {', '.join(clock.WEEKDAYS)}, not {weekday!r}"
        )
    return averages.filter(F.col("weekday") == weekday).select(
        *group_cols, "hour", "weekday", "avg_tip"
    )


def _top_by_ratio(
    df: DataFrame, group_cols: Sequence[str], n: int, ratio: tuple[str, str], tie: str
) -> DataFrame:
    """Return each group's top `n` rows by the ratio of two columns, with ``position``. Ties go to the highest `tie`.

    Ratios are compared exactly by cross-multiplying. Each group must be small, such as one row per weekday.
    """
    numerator, denominator = (
        F.expr(f"CAST({name} * 1000000 AS decimal(31))") for name in ratio
    )
    entry = F.struct(
        numerator.alias("over"),
        denominator.alias("under"),
        F.struct(*df.columns).alias("row"),
    )
    comparator = f"""(a, b) -> CASE
        WHEN a.over * b.under != b.over * a.under THEN IF(a.over * b.under > b.over * a.under, -1, 1)
        WHEN a.row.{tie} != b.row.{tie} THEN IF(a.row.{tie} > b.row.{tie}, -1, 1)
        ELSE 0 END"""
    return (
        df.groupBy(*group_cols)
        .agg(F.collect_list(entry).alias("entries"))
        .selectExpr(f"posexplode(slice(array_sort(entries, {comparator}), 1, {n}))")
        .selectExpr("col.row.*", "pos + 1 AS position")
    )


def find_best_days(averages: DataFrame, *group_cols: str) -> DataFrame:
    """Return the weekday with the highest average tip for each hour. Ties go to the alphabetically last weekday."""
    best = _top_by_ratio(
        averages, [*group_cols, "hour"], 1, ratio=("tip_sum", "trips"), tie="weekday"
    )
    return best.select(*group_cols, "hour", "weekday", "avg_tip")


def find_best_positive_days(averages: DataFrame) -> DataFrame:
    """Like `find_best_days`, but return an empty weekday and 0 for hours with no positive average."""
    return find_best_days(averages).selectExpr(
        "hour",
        "IF(avg_tip > 0, weekday, '') AS weekday",
        "greatest(avg_tip, 0D) AS avg_tip",
    )


def build_tip_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip count, tipped trip count and average tip over vendor, weekday and hour.

    Subtotals are rolled up from the finest grain, so each trip is aggregated once instead of eight times.
    """
    dimensions = ("vendor", *_TIME_SLOT_COLUMNS)
    cells = (
        _with_time_slot(trips)
        .groupBy(*dimensions)
        .agg(*tip_aggregates(), F.expr("count_if(tip > 0) AS tipped"))
    )
    grouped_by = F.concat_ws(
        ",",
        *(F.expr(f"IF(grouping({name}) = 0, '{name}', NULL)") for name in dimensions),
    )
    sums = (F.sum(name).alias(name) for name in ("trips", "tipped", "tip_sum"))
    cube = cells.cube(*dimensions).agg(grouped_by.alias("grouped_by"), *sums)
    return cube.selectExpr("grouped_by", *dimensions, "trips", "tipped", AVG_TIP)


def find_best_hours_per_zone(
    trips: DataFrame, n: int = 3, min_trips: int = 5
) -> DataFrame:
    """Return each pickup zone's top `n` hours by tip-to-fare ratio for card payments (payment type 1)."""
    hourly_totals = (
        trips.filter("payment_type = 1 AND pickup_zone IS NOT NULL AND fare > 0")
        .groupBy("pickup_zone", F.hour("dropoff_ts").alias("hour"))
        .agg(*tip_aggregates(), F.sum("fare").alias("fare_sum"))
        .filter(f"trips >= {min_trips}")
    )
    return _top_by_ratio(
        hourly_totals, ["pickup_zone"], n, ratio=("tip_sum", "fare_sum"), tie="hour"
    ).selectExpr(
        "pickup_zone",
        "hour",
        "trips",
        "double(tip_sum) / double(fare_sum) AS tip_rate",
        "position",
    )


def find_tip_outliers(trips: DataFrame) -> DataFrame:
    """Return tips above Q3 + 3 * IQR, using exact quartiles of the positive tips for the same weekday and hour."""
    tipped = materialize(
        _with_time_slot(trips)
        .filter("tip > 0")
        .select("line_id", *_TIME_SLOT_COLUMNS, "tip")
    )
    histogram = tipped.groupBy(*_TIME_SLOT_COLUMNS, "tip").count()
    # Log-scale buckets are 0.1% wide, so at most 35,000 cover all amounts.
    cumulative = add_running_total(
        histogram,
        _TIME_SLOT_COLUMNS,
        F.expr("floor(1000 * ln(tip))"),
        "tip",
        F.col("count"),
    )
    fences = (
        cumulative.groupBy(*_TIME_SLOT_COLUMNS)
        .agg(
            histogram_quantile("tip", Fraction(1, 4)).alias("q1"),
            histogram_quantile("tip", Fraction(3, 4)).alias("q3"),
        )
        .selectExpr(*_TIME_SLOT_COLUMNS, "q3 + 3 * (q3 - q1) AS fence")
    )
    # Safe to broadcast: at most 168 rows, one per hour of the week.
    outliers = tipped.join(F.broadcast(fences), list(_TIME_SLOT_COLUMNS)).filter(
        "tip > fence"
    )
    return outliers.selectExpr(
        "line_id", *_TIME_SLOT_COLUMNS, "double(tip) AS tip", "double(fence) AS fence"
    )


def estimate_tip_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 tip per weekday and hour, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = F.expr(
        f"percentile_approx(double(tip), array(0.5, 0.9, 0.99), {accuracy}) AS q"
    )
    slot_stats = (
        _with_time_slot(trips)
        .groupBy(*_TIME_SLOT_COLUMNS)
        .agg(F.count("*").alias("trips"), quantiles)
    )
    return slot_stats.selectExpr(
        *_TIME_SLOT_COLUMNS, "trips", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def compute_zone_trailing_tips(
    trips: DataFrame, lookback: int = clock.HOUR
) -> DataFrame:
    """For each trip, aggregate the other trips from its pickup zone that ended 1 to `lookback` seconds before it began.

    A sweep line avoids a self-join: each drop-off is added to the zone's running total one second later and removed
    after `lookback` seconds, and each pickup reads the total. Time is split into buckets of `lookback` seconds that are
    summed independently, so a window partition has at most `lookback` rows even for the busiest zone.
    """
    timed_trips = materialize(
        trips.filter("pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL").select(
            "line_id",
            "pickup_zone",
            "tip",
            clock.to_epoch_seconds("pickup_ts").alias("second"),
            (clock.to_epoch_seconds("dropoff_ts") + 1).alias("recent_from"),
        )
    )
    deltas = timed_trips.selectExpr(
        "pickup_zone",
        "tip",
        f"""inline(array(
            named_struct('second', recent_from, 'step', 1),
            named_struct('second', recent_from - pmod(recent_from, {lookback}) + {lookback}, 'step', 1),
            named_struct('second', recent_from + {lookback}, 'step', -1),
            named_struct('second', second, 'step', 0)))""",
    )
    by_bucket = Window.partitionBy(
        "pickup_zone", F.expr(f"second - pmod(second, {lookback})")
    ).orderBy("second")
    totals = (
        deltas.groupBy("pickup_zone", "second")
        .agg(
            F.expr("sum(step) AS trips"),
            F.expr("sum(step * tip) AS tip_sum"),
            F.expr("any(step = 0) AS asked"),
        )
        .withColumns(
            {name: F.sum(name).over(by_bucket) for name in ("trips", "tip_sum")}
        )
        .filter("asked")
    )
    return (
        join_lookup(timed_trips, totals, ["pickup_zone", "second"])
        .withColumn(
            "itself", F.expr(f"int(second - recent_from BETWEEN 0 AND {lookback - 1})")
        )
        .selectExpr(
            "line_id",
            "pickup_zone",
            "trips - itself AS recent_trips",
            "try_divide(double(tip_sum - itself * tip), trips - itself) AS recent_avg_tip",
        )
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute each vendor's daily average tip, 7-day rolling average, and average for the same day a week earlier."""
    daily_totals = trips.groupBy(
        "vendor", clock.date_of("dropoff_ts").alias("dropoff_date")
    ).agg(*tip_aggregates())
    by_date = Window.partitionBy("vendor").orderBy(F.unix_date("dropoff_date"))

    def average_over_range(start_offset: int, end_offset: int) -> Column:
        frame = by_date.rangeBetween(start_offset, end_offset)
        return F.sum("tip_sum").over(frame).cast("double") / F.sum("trips").over(frame)

    return daily_totals.select(
        "vendor",
        "dropoff_date",
        "trips",
        F.expr(AVG_TIP),
        average_over_range(-6, 0).alias("avg_tip_7_days"),
        average_over_range(-7, -7).alias("avg_tip_week_before"),
    )


def compute_zone_flows(trips: DataFrame) -> DataFrame:
    """Compute trip counts in both directions, average tip, and median and p90 duration per origin-destination pair.

    ``timed`` counts trips with a positive duration. Percentiles are exact, computed from a duration histogram that is
    summed in 1% log-scale buckets, so even the busiest route is never sorted in a single task.
    """
    route_cols = ["pickup_zone", "dropoff_zone"]
    seconds = F.when(
        F.expr("pickup_ts < dropoff_ts"),
        clock.seconds_between("pickup_ts", "dropoff_ts"),
    )
    histogram = materialize(
        trips.dropna(subset=route_cols)
        .groupBy(*route_cols, seconds.alias("seconds"))
        .agg(*tip_aggregates())
    )
    bucket = F.expr("nvl(floor(100 * ln(seconds)), -1)")
    timed_count = F.expr("nvl2(seconds, trips, 0)")
    flows = materialize(
        add_running_total(histogram, route_cols, bucket, "seconds", timed_count)
        .groupBy(*route_cols)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("tip_sum").alias("tip_sum"),
            F.max("total").alias("timed"),
            histogram_quantile("seconds", Fraction(1, 2)).alias("median_seconds"),
            histogram_quantile("seconds", Fraction(9, 10)).alias("p90_seconds"),
        )
    )
    reverse_flows = flows.select(*reversed(route_cols), "trips").toDF(
        *route_cols, "back"
    )
    return flows.join(reverse_flows, route_cols, "left").selectExpr(
        *route_cols,
        "trips",
        "nvl(back, 0) AS return_trips",
        AVG_TIP,
        "timed",
        "median_seconds",
        "p90_seconds",
    )


def compute_zone_balance(trips: DataFrame) -> DataFrame:
    """Compute ``pickups``, ``dropoffs`` and net taxi inflow (``surplus``) per zone and hour of the week.

    Pickups and drop-offs are each counted at their own timestamp. Events with a null timestamp or zone are dropped.
    """
    events = trips.selectExpr(
        "stack(2, pickup_zone, pickup_ts, -1, dropoff_zone, dropoff_ts, 1) AS (zone, moment, change)"
    ).dropna()
    return events.groupBy(
        "zone",
        clock.weekday_name("moment").alias("weekday"),
        F.hour("moment").alias("hour"),
    ).agg(
        F.expr("count_if(change < 0) AS pickups"),
        F.expr("count_if(change > 0) AS dropoffs"),
        F.expr("sum(change) AS surplus"),
    )


def compute_delivery_lags(trips: DataFrame) -> DataFrame:
    """Compute each vendor's exact median, p99 and maximum lag from drop-off to delivery, in calendar days.

    Trips that end on a later date than their delivery are counted as ``dated_ahead`` and have no lag. Trips are
    pre-aggregated, so each vendor's window partition holds only one row per distinct lag.
    """
    lag = F.date_diff(clock.date_of("delivered_at"), clock.date_of("dropoff_ts"))
    histogram = trips.groupBy("vendor", F.when(lag >= 0, lag).alias("days")).count()
    by_vendor = Window.partitionBy("vendor")
    num_valid = F.sum(F.expr("nvl2(days, count, 0)"))
    return (
        histogram.withColumns(
            {
                "so_far": num_valid.over(by_vendor.orderBy("days")),
                "total": num_valid.over(by_vendor),
            }
        )
        .groupBy("vendor")
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr("sum(count) - max(total) AS dated_ahead"),
            histogram_quantile("days", Fraction(1, 2)).alias("median_days"),
            histogram_quantile("days", Fraction(99, 100)).alias("p99_days"),
            F.max("days").alias("max_days"),
        )
    )


def estimate_best_day_confidence(
    trips: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Bootstrap the probability that each weekday has the highest average tip for each hour.

    Returns (hour, weekday, trips, avg_tip, std_error, win_chance).
    """
    return estimate_win_probabilities(
        _with_time_slot(trips), ["hour"], "weekday", "tip", resamples, seed
    ).withColumnsRenamed(_TRIP_COLUMN_RENAMES)


def segment_zone_tips(trips: DataFrame, min_dates: int, penalty: float) -> DataFrame:
    """Split each zone's tip history into stable periods using change point detection.

    Returns (pickup_zone, period, first_date, last_date, trips, avg_tip).
    """
    segments = segment_series(
        trips, "pickup_zone", clock.date_of("dropoff_ts"), "tip", min_dates, penalty
    )
    return segments.withColumnsRenamed(_TRIP_COLUMN_RENAMES)
