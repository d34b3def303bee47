"""Jobs for the visitor log in ``visit_lines``.

Visitors are keyed by last, first and middle name, and hosts by last and first name, joined by spaces without
normalization. Unless a job states otherwise, records are not deduplicated.
"""

from datetime import timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.incremental.visits import AUDIENCES
from tallyline.operators import audiences, names, sampling, visits
from tallyline.operators.routes import mine_frequent_routes
from tallyline.plans import report_formats
from tallyline.sinks.outputs import Output, require_new_output_folder
from tallyline.sources.checked import ValidatedScan
from tallyline.sources.feeds import Inputs, read_for_sampling
from tallyline.sources.layouts import VISITS
from tallyline.storage.scratch import write_table
from tallyline.storage.tables import Store

_RAW_TIME_FIELDS = ("arrival_raw", "appointment_raw")
_TIMESTAMP_FIELDS = ("arrival_ts", "appointment_ts")
_APPOINTMENT_FIELDS = ("visitor", "host", "appointment_ts")


def visit_sample(
    spark: SparkSession,
    inputs: Inputs,
    *,
    percentage: int = 1,
    seed: int = 0,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Write a random `percentage` of the lines that have both an arrival and an appointment."""
    folder = require_new_output_folder(spark, output, "visit_sample")
    scan = ValidatedScan(
        spark, inputs, VISITS, *_RAW_TIME_FIELDS, strict=strict, read=read_for_sampling
    )
    sampled_visits = sampling.sample_by(
        sampling.filter_complete_visits(scan.records), "line_id", percentage, seed
    )
    sample = scan.finish(sampled_visits.select("line_id", "line"))
    report_formats.write_sample(sample, folder)
    return sample


def top_visitor_host_pairs(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n: int = 10,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Report the `n` most frequent visitor-host pairs, in ascending order of frequency."""
    folder = require_new_output_folder(spark, output, "top_visitor_host_pairs")
    scan = ValidatedScan(spark, inputs, VISITS, "visitor", "host", strict=strict)
    top_pairs = scan.finish(visits.top_visitor_host_pairs(scan.records, n))
    report_formats.write_top_list(top_pairs, folder)
    return top_pairs


def visitor_history(
    spark: SparkSession, inputs: Inputs, *, output: Output = None, strict: bool = False
) -> DataFrame:
    """Report each visitor's first appointment, last appointment and appointment count."""
    folder = require_new_output_folder(spark, output, "visitor_history")
    scan = ValidatedScan(
        spark, inputs, VISITS, "visitor", "appointment_ts", strict=strict
    )
    history = scan.finish(visits.visitor_history(scan.records)).withColumn(
        "report_line", report_formats.history_line()
    )
    report_formats.write_history(history, folder)
    return history


def hourly_punctuality(
    spark: SparkSession, inputs: Inputs, *, output: Output = None, strict: bool = False
) -> DataFrame:
    """Report late and early arrival counts and the average minutes late or early, by hour of the day."""
    folder = require_new_output_folder(spark, output, "hourly_punctuality")
    scan = ValidatedScan(spark, inputs, VISITS, *_TIMESTAMP_FIELDS, strict=strict)
    hourly_stats = scan.finish(
        visits.hourly_punctuality(scan.records).select(
            *(
                "hour",
                "planned",
                "late",
                "avg_delay",
                "early",
                "avg_early",
                "mean_abs_error",
            ),
            report_formats.punctuality_line().alias("report_line"),
        )
    )
    report_formats.write_punctuality(hourly_stats, folder)
    return hourly_stats


def host_top_visitors(spark: SparkSession, inputs: Inputs, *, n: int = 3) -> DataFrame:
    """Return the `n` most frequent visitors per host."""
    return visits.get_top_visitors_per_host(
        VISITS.read(spark, inputs, "visitor", "host"), n
    )


def host_punctuality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute bookings, no-shows and typical delays by host and month."""
    return visits.compute_host_punctuality(
        VISITS.read(spark, inputs, "host", "arrival_raw", *_TIMESTAMP_FIELDS)
    )


def visitor_return_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the days between appointments and the longest streak of consecutive days for returning visitors."""
    return visits.compute_return_gaps(
        VISITS.read(spark, inputs, "visitor", "appointment_ts")
    )


def visitor_cohorts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute monthly retention for each month's cohort of first-time visitors."""
    return visits.compute_cohort_retention(
        VISITS.read(spark, inputs, "visitor", "appointment_ts")
    )


def co_visitors(
    spark: SparkSession, inputs: Inputs, *, min_bookings: int = 2
) -> DataFrame:
    """Find the pairs of visitors who were booked together at least `min_bookings` times."""
    return visits.find_co_visitors(
        VISITS.read(spark, inputs, "visitor", "booking"), min_bookings
    )


def visitor_routes(
    spark: SparkSession, inputs: Inputs, *, min_visitors: int = 5, one_in: int = 2000
) -> DataFrame:
    """Mine frequent routes (host sequences) with a support of at least `min_visitors` and 1 / `one_in` of all visitors.

    No-shows are included, and the appointments in a route need not be consecutive.
    """
    appointments = VISITS.read(spark, inputs, *_APPOINTMENT_FIELDS).select(
        *_APPOINTMENT_FIELDS
    )
    return mine_frequent_routes(
        appointments, min_visitors, Fraction(1, one_in)
    ).withColumnRenamed("followers", "visitors")


def visitor_journeys(
    spark: SparkSession,
    inputs: Inputs,
    *,
    max_days: int = 90,
    min_visitors: int = 5,
    one_in: int = 2000,
) -> DataFrame:
    """Mine frequent routes (host sequences) with a gap of at most `max_days` between successive appointments.

    The result is the subset of `visitor_routes` that remains frequent under this maximum gap constraint.
    """
    if max_days < 1:
        raise ValueError(f"max_days must be positive, not {max_days}")
    appointments = VISITS.read(spark, inputs, *_APPOINTMENT_FIELDS).select(
        *_APPOINTMENT_FIELDS
    )
    routes = mine_frequent_routes(
        appointments, min_visitors, Fraction(1, one_in), timedelta(days=max_days)
    )
    return routes.withColumnRenamed("followers", "visitors")


def building_peak_occupancy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each building's daily peak occupancy and when it occurred."""
    return visits.compute_peak_occupancy(
        VISITS.read(spark, inputs, "building", "arrival_ts", "exit_ts")
    )


def visitor_name_variants(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find last names at edit distance 1 that share the same first name."""
    return names.find_name_variants(
        VISITS.read(spark, inputs, "last_name", "first_name")
    )


def visitor_keyed_sample(
    spark: SparkSession, inputs: Inputs, *, percentage: int = 10, seed: int = 0
) -> DataFrame:
    """Sample a `percentage` of the visitors, keeping all their records so that their histories remain complete."""
    lines = VISITS.read(spark, inputs, "visitor").select("line_id", "visitor", "line")
    return sampling.sample_by(lines, "visitor", percentage, seed)


def visit_sample_per_host(
    spark: SparkSession, inputs: Inputs, *, n: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of `n` complete visits per host, with sampling weights to correct for host size."""
    records = VISITS.records(
        read_for_sampling(spark, inputs, VISITS.feed), "host", *_RAW_TIME_FIELDS
    )
    return sampling.sample_per_host(sampling.filter_complete_visits(records), n, seed)


def punctuality_estimate(
    spark: SparkSession, inputs: Inputs, *, percentage: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each hour's share of late visitors from a sample. Only the sampled lines are parsed."""
    sample = sampling.sample_by(
        read_for_sampling(spark, inputs, VISITS.feed), "line_id", percentage, seed
    )
    return sampling.estimate_punctuality(
        VISITS.records(sample, *_TIMESTAMP_FIELDS), percentage
    )


def approx_distinct_visitors(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Store a visitor sketch per host and month, then estimate distinct visitors per month and overall (``all``)."""
    folder = require_new_output_folder(spark, output, "approx_distinct_visitors")
    records = VISITS.read(spark, inputs, "visitor", "host", "appointment_ts")
    sketches = write_table(visits.build_monthly_visitor_sketches(records), folder)
    return visits.estimate_distinct_visitors(
        sketches, F.expr("left(string(month_start), 7)"), F.lit("all")
    )


def approx_shared_visitors(
    spark: SparkSession,
    inputs: Inputs,
    *,
    hosts: int = 20,
    precision: int = audiences.PRECISION,
    output: Output = None,
) -> DataFrame:
    """Store a visitor sketch per host and per month, and estimate pairwise shared and exclusive visitor counts.

    All pairs of months and all pairs of the busiest `hosts` are compared. Use `compare_audiences` for other pairs.
    """
    folder = require_new_output_folder(spark, output, "approx_shared_visitors")
    sketches = audiences.build_audience_sketches(
        VISITS.read(spark, inputs, *_APPOINTMENT_FIELDS), precision
    )
    stored_sketches = write_table(sketches.sortWithinPartitions("kind", "name"), folder)
    return audiences.estimate_overlaps(
        stored_sketches, audiences.build_top_group_pairs(stored_sketches, hosts)
    )


def compare_audiences(
    spark: SparkSession,
    inputs: str,
    *,
    kind: str = audiences.HOST,
    group_a: str = "",
    group_b: str = "",
) -> DataFrame:
    """Estimate the visitor overlap of two hosts or periods (e.g. 2022-03 and 2023-01..2023-06) without reading the log.

    `inputs` is the sketch folder written by `approx_shared_visitors` or maintained by `audience_turnover`.
    """
    if kind not in (audiences.HOST, audiences.MONTH):
        raise ValueError(
            f"kind must be {audiences.HOST} or {audiences.MONTH}, not {kind!r}"
        )
    pair = (
        spark.range(1)
        .select(*map(F.lit, (kind, group_a, group_b)))
        .toDF("kind", "group_a", "group_b")
    )
    store = Store(spark, inputs)
    sketches = (
        store.read(AUDIENCES) if store.batches() else spark.read.parquet(str(inputs))
    )

    def merge_sketches(group: str) -> DataFrame:
        bounds = group.split("..") if kind == audiences.MONTH else [group]
        return audiences.union_group_sketches(
            sketches,
            (F.col("kind") == kind) & F.col("name").between(bounds[0], bounds[-1]),
            group,
        )

    return audiences.estimate_overlaps(
        reduce(DataFrame.union, map(merge_sketches, {group_a, group_b})), pair
    )
