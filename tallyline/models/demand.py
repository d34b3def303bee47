"""Forecast hourly pickups per zone.

The forecast is the expected weekly pickups, times the zone's share of them, times the share of the zone's pickups in
that hour of the week. Most zones have too few trips to estimate their own weekly seasonality, so it is smoothed towards
the pooled seasonality of all zones. Recent weeks are weighted more heavily than older ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.functions import clock
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import materialize_with_metrics

HOURS_PER_WEEK = 168

# Half-life of the exponential decay applied to older weeks.
HALF_LIFE_WEEKS = 8

# Prior strength: the pooled seasonality has the same weight as this many of a zone's own trips.
POOLED_TRIPS = 5000


def forecast_pickups(
    trips: DataFrame, cutoff: datetime, horizon_hours: int
) -> DataFrame:
    """Return (pickup_zone, hour_start, pickups, forecast) for `horizon_hours` from `cutoff`, per zone seen before it.

    Only trips picked up before the cutoff are used for training. The mean squared errors of the forecast and of a
    seasonal naive baseline (repeating the last week) are recorded as the ``zone_demand_forecast.errors`` metric.
    """
    if horizon_hours < 1:
        raise ValueError(f"hours must be positive, not {horizon_hours}")
    cutoff_ts = F.expr(f"TIMESTAMP_NTZ '{cutoff}'")
    hourly_counts, stats = materialize_with_metrics(
        trips.filter("pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL")
        .groupBy(
            "pickup_zone",
            F.floor(clock.seconds_between(cutoff_ts, "pickup_ts") / clock.HOUR).alias(
                "hour"
            ),
        )
        .agg(F.count("*").alias("pickups")),
        last_week=F.expr(
            f"nvl(max(IF(hour < 0, floor(hour / {HOURS_PER_WEEK}), NULL)), 0)"
        ),
    )
    history_df = hourly_counts.filter("hour < 0").withColumn(
        "slot", F.expr(f"pmod(hour, {HOURS_PER_WEEK})")
    )
    baseline_df = history_df.filter(f"hour >= -{HOURS_PER_WEEK}").selectExpr(
        "pickup_zone", "slot", "pickups AS baseline"
    )
    forecast_df = (
        _weekly_forecast(history_df, stats["last_week"])
        .filter(f"slot < {horizon_hours}")
        .join(baseline_df, ["pickup_zone", "slot"], "left")
        .withColumn(
            "hour",
            F.expr(f"explode(sequence(slot, {horizon_hours - 1}, {HOURS_PER_WEEK}))"),
        )
        .join(hourly_counts, ["pickup_zone", "hour"], "left")
        .fillna(0, ["pickups", "baseline"])
    )
    mse_exprs = {
        name: F.expr(f"avg(pow({name} - pickups, 2))")
        for name in ("forecast", "baseline")
    }
    forecast_df, errors = materialize_with_metrics(forecast_df, **mse_exprs)
    metrics.record("zone_demand_forecast.errors", errors)
    hour_start = clock.from_epoch_seconds(
        clock.to_epoch_seconds(cutoff_ts) + F.col("hour") * clock.HOUR
    )
    return forecast_df.select(
        "pickup_zone", hour_start.alias("hour_start"), "pickups", "forecast"
    )


def _weekly_forecast(history_df: DataFrame, last_week: int) -> DataFrame:
    """Return (pickup_zone, slot, forecast) for every hour of the week."""
    age = F.lit(last_week) - F.floor(F.col("hour") / HOURS_PER_WEEK)
    weighted_df = history_df.withColumns(
        {"age": age, "weighted": F.col("pickups") * F.pow(0.5, age / HALF_LIFE_WEEKS)}
    )
    # Also weight weeks by trip count, so that outliers with very old dates don't skew the mean with near-empty weeks.
    weekly_df = weighted_df.groupBy("age").agg(
        F.sum("pickups").alias("pickups"), F.sum("weighted").alias("weighted")
    )
    total, weekly_pickups = weekly_df.selectExpr(
        "sum(weighted)", "sum(weighted * pickups) / sum(weighted)"
    ).first()

    def sum_weighted(alias: str, *keys: str) -> DataFrame:
        return weighted_df.groupBy(*keys).agg(F.sum("weighted").alias(alias))

    grid = sum_weighted("in_zone", "pickup_zone").withColumn(
        "slot", F.expr(f"explode(sequence(0L, {HOURS_PER_WEEK - 1}))")
    )
    zone_slots = join_lookup(grid, sum_weighted("in_slot", "slot"), ["slot"], "left")
    zone_slots = zone_slots.join(
        sum_weighted("own", "pickup_zone", "slot"), ["pickup_zone", "slot"], "left"
    ).fillna(0)
    seasonality = (F.col("own") + POOLED_TRIPS * F.col("in_slot") / F.lit(total)) / (
        F.col("in_zone") + POOLED_TRIPS
    )
    forecast = F.lit(weekly_pickups) * F.col("in_zone") / F.lit(total) * seasonality
    return zone_slots.select("pickup_zone", "slot", forecast.alias("forecast"))
