"""Deterministic sampling of the visitor log. A seed selects the same rows regardless of partitioning or row order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.draws import is_sampled, lot
from tallyline.operators.ranking import top_per_group
from tallyline.operators.visits import aggregate_punctuality
from tallyline.storage.scratch import materialize

IS_COMPLETE = "arrival_raw != '' AND appointment_raw != ''"


def filter_complete_visits(visits: DataFrame) -> DataFrame:
    """Keep visits whose raw arrival and appointment are both non-empty, even if they cannot be parsed."""
    return visits.filter(IS_COMPLETE)


def sample_by(df: DataFrame, key: str, percentage: int, seed: int) -> DataFrame:
    """Sample each value of `key` with probability `percentage` / 100, keeping all rows of the sampled keys."""
    return df.filter(is_sampled(percentage, seed, key))


def sample_per_host(visits: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample exactly `n` records per host, or all if fewer. ``weight`` is the inverse of the sampling fraction."""
    records = materialize(visits.select("host", "line_id"))
    host_counts = records.groupBy("host").agg(F.count("*").alias("eligible"))
    sampled = top_per_group(records, ["host"], n, lot(seed, "line_id"))
    return sampled.join(host_counts, "host").selectExpr(
        "line_id", "host", "eligible", f"eligible / least(eligible, {n}) AS weight"
    )


def estimate_punctuality(sampled_visits: DataFrame, percentage: int) -> DataFrame:
    """Estimate hourly visit counts and late share from a sample. ``margin`` is five worst-case standard errors."""
    return aggregate_punctuality(
        sampled_visits, F.hour("appointment_ts").alias("hour")
    ).selectExpr(
        "hour",
        "planned AS sampled",
        f"planned * 100 DIV {min(percentage, 100)} AS planned_estimate",
        "late / planned AS late_share",
        "2.5D / sqrt(planned) AS margin",
    )
