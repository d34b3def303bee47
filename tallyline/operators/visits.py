"""Visitor log analytics: visit frequency, punctuality, retention, occupancy and co-visitors.

All window functions run on rows pre-aggregated by minute, day or month, so window partition sizes are bounded by the
time range, regardless of host or visitor skew.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.functions.fields import digest
from tallyline.operators.cooccurrence import find_cooccurring_pairs
from tallyline.operators.ranking import (
    take_last_rows,
    top_per_group,
    histogram_quantile,
)
from tallyline.storage.scratch import materialize

MINUTES_PER_DAY = 1440

MEAN_ABS_ERROR = "(minutes_late + minutes_early) / planned AS mean_abs_error"


def _filter_booked(visits: DataFrame) -> DataFrame:
    return visits.filter("appointment_ts IS NOT NULL")


def _delay_minutes() -> Column:
    """Return the minutes from appointment to arrival, or null (invalid) if they are more than a day apart."""
    minutes = clock.minutes_between("appointment_ts", "arrival_ts")
    return F.when(F.abs(minutes) <= MINUTES_PER_DAY, minutes)


def filter_timed_visits(visits: DataFrame) -> DataFrame:
    """Keep visits whose arrival is within a day of the appointment, and add the ``delay`` in minutes."""
    return visits.withColumn("delay", _delay_minutes()).filter("delay IS NOT NULL")


def aggregate_punctuality(visits: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count timed, late and early visits per group, and sum the minutes late and early."""
    return (
        filter_timed_visits(visits)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("planned"),
            F.expr("count_if(delay > 0) AS late"),
            F.expr("count_if(delay < 0) AS early"),
            F.expr("sum(greatest(delay, 0)) AS minutes_late"),
            F.expr("sum(greatest(-delay, 0)) AS minutes_early"),
        )
    )


def hourly_punctuality(visits: DataFrame) -> DataFrame:
    """Aggregate punctuality by appointment hour. Averages use appointment minus arrival, so delays are negative."""
    return aggregate_punctuality(
        visits, F.hour("appointment_ts").alias("hour")
    ).selectExpr(
        "*",
        "nvl(try_divide(-minutes_late, late), 0D) AS avg_delay",
        "nvl(try_divide(minutes_early, early), 0D) AS avg_early",
        MEAN_ABS_ERROR,
    )


def top_visitor_host_pairs(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most frequent ``visitor;host`` pairs in ascending order. Ties favour the greater string."""
    pair_counts = visits.groupBy(F.concat_ws(";", "visitor", "host").alias("pair")).agg(
        F.count("*").alias("visits")
    )
    return take_last_rows(pair_counts, n, "visits", "pair")


def visitor_history(visits: DataFrame) -> DataFrame:
    """Return each visitor's first and last appointment time and booked visit count."""
    return (
        _filter_booked(visits)
        .groupBy("visitor")
        .agg(
            F.min("appointment_ts").alias("first_ts"),
            F.max("appointment_ts").alias("last_ts"),
            F.count("*").alias("visits"),
        )
    )


def get_top_visitors_per_host(visits: DataFrame, n: int = 3) -> DataFrame:
    """Return each host's top `n` visitors and their share of the host's visits, breaking ties by name descending."""
    pair_counts = visits.groupBy("host", "visitor").agg(F.count("*").alias("visits"))
    host_totals = pair_counts.groupBy("host").agg(F.sum("visits").alias("total"))
    top_visitors = top_per_group(
        pair_counts, ["host"], n, F.desc("visits"), F.desc("visitor")
    )
    return top_visitors.join(host_totals, "host").selectExpr(
        "host", "visitor", "visits", "visits / total AS share", "position"
    )


def compute_host_punctuality(visits: DataFrame) -> DataFrame:
    """Compute no-shows, late arrivals and the exact median and 90th percentile delay per host and month."""
    histogram = (
        _filter_booked(visits)
        .groupBy(
            "host",
            clock.month_of("appointment_ts").alias("month_start"),
            _delay_minutes().alias("delay"),
        )
        .agg(
            F.count("*").alias("booked"),
            F.expr("count_if(arrival_raw = '') AS no_shows"),
        )
        .withColumn("timed", F.expr("IF(delay IS NULL, 0, booked)"))
    )
    month_window = Window.partitionBy("host", "month_start")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("timed").over(month_window.orderBy("delay")),
            "total": F.sum("timed").over(month_window),
        }
    )
    return cumulative.groupBy("host", "month_start").agg(
        *(F.sum(name).alias(name) for name in ("booked", "no_shows", "timed")),
        F.expr("sum(IF(delay > 0, timed, 0)) AS late"),
        histogram_quantile("delay", Fraction(1, 2)).alias("median_delay"),
        histogram_quantile("delay", Fraction(9, 10)).alias("p90_delay"),
    )


def compute_return_gaps(visits: DataFrame) -> DataFrame:
    """Compute gaps between appointment dates and the longest daily streak for visitors with multiple dates."""
    visit_days = (
        _filter_booked(visits)
        .select("visitor", F.unix_date(clock.date_of("appointment_ts")).alias("day"))
        .distinct()
    )
    visitor_window = Window.partitionBy("visitor").orderBy("day")
    streak_start = F.max(F.expr("IF(gap = 1, NULL, day)")).over(visitor_window)
    return (
        visit_days.withColumn("gap", F.col("day") - F.lag("day").over(visitor_window))
        .withColumn("streak", F.col("day") - streak_start + 1)
        .groupBy("visitor")
        .agg(
            F.count("*").alias("visit_days"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
            F.avg("gap").alias("avg_gap"),
            F.max("streak").alias("longest_streak"),
        )
        .filter("visit_days > 1")
    )


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly active visitors and retention rates per cohort (month of first appointment)."""
    active_months = (
        _filter_booked(visits)
        .select("visitor", clock.month_of("appointment_ts").alias("month"))
        .distinct()
    )
    months_later = F.expr(
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_later"
    )
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("visitor"))
        )
        .groupBy("cohort", months_later)
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "share",
            F.col("visitors") / F.max("visitors").over(Window.partitionBy("cohort")),
        )
    )


def find_co_visitors(visits: DataFrame, min_bookings: int = 2) -> DataFrame:
    """Find visitor pairs that share at least `min_bookings` bookings, with the Jaccard similarity of their bookings."""
    booking_visitors = materialize(
        visits.filter("booking != ''")
        .selectExpr("booking AS group", "visitor AS item")
        .distinct()
    )
    return find_cooccurring_pairs(
        booking_visitors.withColumn("weight", F.lit(1)), min_bookings
    ).selectExpr(
        "item_a AS visitor_a",
        "item_b AS visitor_b",
        "shared AS shared_bookings",
        "shared / (support_a + support_b - shared) AS overlap",
    )


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute peak occupancy per building and date, and the first minute it is reached.

    Only stays of 1 minute to 1 day are counted, and identical lines are deduplicated. Arrivals and exits become +1/-1
    deltas in a running total per date; a stay that crosses midnight adds another +1 at the start of the next date.
    """
    stays = (
        visits.filter(
            clock.minutes_between("arrival_ts", "exit_ts").between(1, MINUTES_PER_DAY)
        )
        .select(digest("line"), "building", "arrival_ts", "exit_ts")
        .distinct()
    )
    occupancy_deltas = stays.selectExpr(
        "building",
        """inline(array(
            named_struct('minute', arrival_ts, 'step', 1),
            named_struct('minute', exit_ts, 'step', -1),
            named_struct('minute', CAST(date(exit_ts) AS timestamp_ntz), 'step', int(date(exit_ts) > date(arrival_ts)))
        ))""",
    )
    group_cols = ("building", "visit_date")
    return (
        occupancy_deltas.filter("step != 0")
        .groupBy("building", "minute")
        .agg(F.sum("step").alias("step"), clock.date_of("minute").alias("visit_date"))
        .withColumn(
            "inside",
            F.sum("step").over(Window.partitionBy(*group_cols).orderBy("minute")),
        )
        .filter("inside > 0")
        .groupBy(*group_cols)
        .agg(
            F.max("inside").alias("peak"),
            F.expr("min(struct(-inside, minute)).minute AS peak_at"),
        )
    )


def build_monthly_visitor_sketches(visits: DataFrame, precision: int = 12) -> DataFrame:
    """Count booked visits and build a HyperLogLog visitor sketch of 2**`precision` bytes per host and month."""
    return (
        _filter_booked(visits)
        .groupBy("host", clock.month_of("appointment_ts").alias("month_start"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("visitor", precision).alias("sketch"),
        )
    )


def estimate_distinct_visitors(sketches: DataFrame, *period_cols: Column) -> DataFrame:
    """Estimate distinct visitors per host and period using only the monthly sketches.

    Each of `period_cols` maps a month to a period label, such as its year; sketches with the same label are merged.
    """
    return (
        sketches.withColumn("period", F.explode(F.array(*period_cols)))
        .groupBy("host", "period")
        .agg(
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )
