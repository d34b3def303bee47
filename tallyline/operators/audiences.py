"""Distinct visitors per host and per month, stored as theta sketches (Dasgupta et al., 2016).

A sketch holds the smallest hashes of a set's members. Unlike HyperLogLog, theta sketches also support intersection and
difference. With k hashes, an estimate x among U visitors in the union of both sets has a standard error of about
sqrt(x * U / k), and sets of up to k members are represented exactly. The union of two sketches is the sketch of the
union of their sets, so log releases can be merged incrementally, and months can be rolled up into longer periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.operators.joins import join_lookup

HOST, MONTH = "host", "month"
PRECISION = 14

# Log2 of the maximum number of hashes in a query-time union of stored sketches.
_ESTIMATION_PRECISION = 18


def build_audience_sketches(visits: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Build (kind, name, lines, sketch) for every host and every month with appointments, in one pass and one shuffle.

    A sketch has at most 2**`precision` eight-byte hashes. Each task shuffles one sketch per group, regardless of skew.
    """
    month = F.left(clock.date_of("appointment_ts").cast("string"), F.lit(7))
    groups = F.explode(
        F.create_map(F.lit(HOST), F.col("host"), F.lit(MONTH), month)
    ).alias("kind", "name")
    return (
        visits.filter("appointment_ts IS NOT NULL")
        .select("visitor", groups)
        .groupBy("kind", "name")
        .agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg("visitor", precision).alias("sketch"),
        )
        # A self-union keeps only the smallest hashes, so the result does not depend on input row order.
        .withColumn("sketch", F.theta_union("sketch", "sketch", precision))
    )


def merge_sketches(sketches: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Merge the `build_audience_sketches` output for several parts of a log into sketches of the whole log."""
    merged_sketch = F.theta_union_agg("sketch", precision).alias("sketch")
    return sketches.groupBy("kind", "name").agg(
        F.sum("lines").alias("lines"), merged_sketch
    )


def union_group_sketches(
    sketches: DataFrame, condition: Column, name: str
) -> DataFrame:
    """Union the groups matching `condition` into (kind, name, sketch) under a new `name`; empty if none match."""
    merged_sketch = F.theta_union_agg("sketch", _ESTIMATION_PRECISION).alias("sketch")
    return (
        sketches.filter(condition)
        .groupBy("kind")
        .agg(F.lit(name).alias("name"), merged_sketch)
    )


def estimate_monthly_turnover(sketches: DataFrame) -> DataFrame:
    """Estimate (month, visitors, newcomers, stayed, returned, lapsed, seen_so_far) for each month with appointments.

    Visitors are new (``newcomers``), retained from the previous calendar month (``stayed``), or reactivated (``returned``).
    ``lapsed`` counts the previous month's visitors who churned. The window holds one sketch per month at any log size.
    """
    months = sketches.filter(F.col("kind") == MONTH)
    indexed_months = months.withColumn(
        "number", F.expr("12 * int(left(name, 4)) + int(right(name, 2))")
    )
    month_window = Window.partitionBy("kind").orderBy("number")
    empty_sketch = F.theta_difference("sketch", "sketch")
    history_cols = {
        "previous": F.coalesce(
            F.first("sketch").over(month_window.rangeBetween(-1, -1)), empty_sketch
        ),
        "so_far": F.theta_union_agg("sketch", _ESTIMATION_PRECISION).over(month_window),
    }
    return (
        indexed_months.withColumns(history_cols)
        .withColumn(
            "earlier", F.coalesce(F.lag("so_far").over(month_window), empty_sketch)
        )
        .selectExpr(
            "name AS month",
            "theta_sketch_estimate(sketch) AS visitors",
            "theta_sketch_estimate(theta_difference(sketch, earlier)) AS newcomers",
            "theta_sketch_estimate(theta_intersection(sketch, previous)) AS stayed",
            "theta_sketch_estimate(theta_difference(theta_intersection(sketch, earlier), previous)) AS returned",
            "theta_sketch_estimate(theta_difference(previous, sketch)) AS lapsed",
            "theta_sketch_estimate(so_far) AS seen_so_far",
        )
    )


def build_top_group_pairs(sketches: DataFrame, num_hosts: int) -> DataFrame:
    """Return (kind, group_a, group_b), with group_a < group_b, for all pairs of months and of the `num_hosts` busiest hosts."""
    groups = sketches.select("kind", "name", "lines")
    top_hosts = (
        groups.filter(F.col("kind") == HOST)
        .orderBy(F.desc("lines"), F.desc("name"))
        .limit(num_hosts)
    )
    selected = top_hosts.union(groups.filter(F.col("kind") == MONTH)).drop("lines")
    return (
        selected.toDF("kind", "group_a")
        .join(selected.toDF("kind", "group_b"), "kind")
        .filter("group_a < group_b")
    )


def estimate_overlaps(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the estimates ``shared``, ``only_a`` and ``only_b`` to `pairs` (kind, group_a, group_b).

    Estimates are computed from `sketches` alone. A group without a sketch is treated as having no visitors.
    """
    joined = pairs
    for side in "ab":
        side_sketches = sketches.selectExpr(
            "kind", f"name AS group_{side}", f"sketch AS {side}"
        )
        joined = join_lookup(joined, side_sketches, ["kind", f"group_{side}"], "left")
    return joined.selectExpr(
        *pairs.columns,
        "nvl(theta_sketch_estimate(theta_intersection(a, b)), 0) AS shared",
        "nvl(theta_sketch_estimate(coalesce(theta_difference(a, b), a)), 0) AS only_a",
        "nvl(theta_sketch_estimate(coalesce(theta_difference(b, a), b)), 0) AS only_b",
    )
