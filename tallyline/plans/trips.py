"""Jobs for the taxi trips in ``trip_lines``. In text format, the feed has one folder per vendor.

Unless a job states otherwise, duplicate records, refunds and trips without a tip are all included.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import trips
from tallyline.plans import report_formats
from tallyline.sinks.outputs import Output, require_new_output_folder
from tallyline.sources.checked import ValidatedScan
from tallyline.sources.feeds import Inputs
from tallyline.sources.layouts import TRIPS

_TIP_FIELDS = ("dropoff_ts", "tip")


def avg_tip_by_weekday_hour(
    spark: SparkSession, inputs: Inputs, *, output: Output = None, strict: bool = False
) -> DataFrame:
    """Report the average tip by weekday and hour."""
    folder = require_new_output_folder(spark, output, "avg_tip_by_weekday_hour")
    scan = ValidatedScan(spark, inputs, TRIPS, *_TIP_FIELDS, strict=strict)
    report_key = report_formats.weekday_hour_key().alias("report_key")
    averages = scan.finish(
        trips.compute_weekly_averages(scan.records).select(
            "weekday", "hour", "avg_tip", report_key
        )
    )
    report_formats.write_tip_averages(averages, folder)
    return averages


def best_positive_tip_day(
    spark: SparkSession, inputs: Inputs, *, output: Output = None, strict: bool = False
) -> DataFrame:
    """Report the weekday with the highest average tip for each hour of the day, if that average is positive."""
    folder = require_new_output_folder(spark, output, "best_positive_tip_day")
    scan = ValidatedScan(spark, inputs, TRIPS, *_TIP_FIELDS, strict=strict)
    best_days = scan.finish(
        trips.find_best_positive_days(trips.compute_weekly_averages(scan.records))
    )
    report_formats.write_best_days(best_days, folder)
    return best_days


def weekday_tip_profile(
    spark: SparkSession,
    inputs: Inputs,
    *,
    weekday: str = "Friday",
    strict: bool = False
) -> DataFrame:
    """Return the average tip by vendor and hour for the given `weekday`."""
    scan = ValidatedScan(spark, inputs, TRIPS, *_TIP_FIELDS, strict=strict)
    profile = trips.get_weekday_profile(
        trips.compute_weekly_averages(scan.records, "vendor"), "vendor", weekday=weekday
    )
    return scan.finish(profile).orderBy("vendor", "hour")


def best_tip_day(
    spark: SparkSession, inputs: Inputs, *, strict: bool = False
) -> DataFrame:
    """Return the weekday with the highest average tip for each vendor and hour of the day."""
    scan = ValidatedScan(spark, inputs, TRIPS, *_TIP_FIELDS, strict=strict)
    best_days = trips.find_best_days(
        trips.compute_weekly_averages(scan.records, "vendor"), "vendor"
    )
    return scan.finish(best_days).orderBy("vendor", "hour")


def best_tip_day_confidence(
    spark: SparkSession, inputs: Inputs, *, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each weekday's probability of having the highest average tip per hour, and its standard error."""
    return trips.estimate_best_day_confidence(
        TRIPS.read(spark, inputs, *_TIP_FIELDS), resamples, seed
    )


def zone_tip_shifts(
    spark: SparkSession, inputs: Inputs, *, min_dates: int = 7, penalty: float = 2.0
) -> DataFrame:
    """Detect change point dates in each pickup zone's average tip. A higher `penalty` requires stronger evidence."""
    return trips.segment_zone_tips(
        TRIPS.read(spark, inputs, *_TIP_FIELDS, "pickup_zone"), min_dates, penalty
    )


def tip_cube(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a cube of trip counts and average tips by vendor, weekday and hour, including all subtotals."""
    return trips.build_tip_cube(TRIPS.read(spark, inputs, *_TIP_FIELDS))


def zone_best_tip_hours(
    spark: SparkSession, inputs: Inputs, *, n: int = 3, min_trips: int = 5
) -> DataFrame:
    """Find each pickup zone's top `n` hours by tip rate on card payments."""
    return trips.find_best_hours_per_zone(
        TRIPS.read(spark, inputs, *_TIP_FIELDS, "pickup_zone", "payment_type", "fare"),
        n,
        min_trips,
    )


def tip_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find tips that are high outliers for their weekday and hour."""
    return trips.find_tip_outliers(TRIPS.read(spark, inputs, *_TIP_FIELDS))


def zone_trailing_tip(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each trip, average the tips of trips from the same pickup zone that ended in the hour before its pickup."""
    return trips.compute_zone_trailing_tips(
        TRIPS.read(spark, inputs, *_TIP_FIELDS, "pickup_ts", "pickup_zone")
    )


def daily_tip_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each vendor's daily average tip with its seven-day rolling average and the same day a week earlier."""
    return trips.compute_daily_trend(TRIPS.read(spark, inputs, *_TIP_FIELDS))


def approx_tip_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median, 90th and 99th percentile tips by weekday and hour."""
    return trips.estimate_tip_quantiles(TRIPS.read(spark, inputs, *_TIP_FIELDS))


def zone_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute trip counts, return trip counts, average tip and travel times for each origin-destination zone pair."""
    return trips.compute_zone_flows(
        TRIPS.read(
            spark, inputs, *_TIP_FIELDS, "pickup_ts", "pickup_zone", "dropoff_zone"
        )
    )


def zone_taxi_balance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the surplus or deficit of empty taxis by zone and hour of the week."""
    return trips.compute_zone_balance(
        TRIPS.read(
            spark, inputs, *_TIP_FIELDS, "pickup_ts", "pickup_zone", "dropoff_zone"
        )
    )


def vendor_delivery_lags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure each vendor's data delivery lag, which shows how long late data may still change daily tip metrics."""
    return trips.compute_delivery_lags(TRIPS.read(spark, inputs, *_TIP_FIELDS))
