"""As-of join: match each row to the rows of another table that immediately precede and follow it in time.

Both tables are shuffled once and sorted into one timeline per key, so no row is ever joined to all versions of its key.
To avoid skew from hot keys, the combined timeline is range-partitioned into roughly equal ranges, using sampled bounds.
Few keys span multiple ranges. For those that do, each range also gets a copy of the nearest version on either side.
"""

import json
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tallyline.functions.search import constant_array, bucket_index
from tallyline.session import get_shuffle_partitions

RANGES_PER_PARTITION = 8

_SAMPLES_PER_RANGE = 16


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    time_col: str,
    tie_break: Sequence[str] = (),
    inclusive: bool = True,
    within: float | timedelta | None = None,
    names: tuple[str, str] = ("before", "after"),
) -> DataFrame:
    """Add the structs ``before`` and ``after`` to every row of `df`, holding the previous and next version of its key.

    Both tables must have the columns `on` and `time_col`, with the same types. The structs hold all non-key columns of
    `versions`, including `time_col`, or are null if there is no match. A version with the same time as the row precedes
    it if `inclusive`, and follows it otherwise. Versions with equal times are ordered by `tie_break`, then by their other
    columns. Null keys and times never match. Both tables are scanned several times, so they should be materialized.

    `within` sets a tolerance: versions further than that from the row's time are treated as no match. `names` renames the
    two structs, so that joins can be chained; raises ValueError if `df` already has a column with either name.
    """
    if conflicts := {name.lower() for name in names} & {
        name.lower() for name in df.columns
    }:
        raise ValueError(
            f"the rows already have the columns {sorted(conflicts)}; choose other names"
        )
    value_cols = [
        time_col,
        *tie_break,
        *(name for name in versions.columns if name not in (*on, time_col, *tie_break)),
    ]
    common_cols = F.struct(F.struct(*on), F.isnull(time_col)).alias("key"), F.col(
        time_col
    ).alias("time")
    left = df.select(*common_cols, F.lit(1).alias("turn"), F.struct("*").alias("row"))
    for name in (*on, time_col):
        versions = versions.filter(F.col(name).isNotNull())
    right = versions.select(
        *common_cols,
        F.lit(0 if inclusive else 2).alias("turn"),
        F.struct(*value_cols).alias("version"),
    )
    timeline = left.unionByName(right, allowMissingColumns=True)
    key_hash = F.expr("shiftright(xxhash64(key), 1) AS key_hash")
    version_order = _to_orderable_struct(timeline, "version")
    salt = F.xxhash64(
        "key", _to_orderable_struct(timeline, "row"), version_order
    ).alias("salt")
    timeline = timeline.withColumn("place", F.struct(key_hash, "time", "turn", salt))

    bounds, num_bounds = _compute_range_bounds(timeline)
    timeline = timeline.withColumn(
        "piece", bucket_index(F.col("place"), bounds, num_bounds)
    )
    boundary_versions = _get_boundary_versions(
        timeline.filter("turn != 1"), bounds["key_hash"], num_bounds
    )
    range_window = Window.partitionBy("key", "piece").orderBy(
        "time", "turn", version_order
    )
    before, after = (
        F.expr(f"{window_fn}(version) IGNORE NULLS").over(range_window)
        for window_fn in ("lag", "lead")
    )

    def apply_tolerance(version: Column) -> Column:
        return (
            version
            if within is None
            else F.when(
                F.abs(version[time_col] - F.col("time")) <= F.lit(within), version
            )
        )

    return (
        timeline.unionByName(
            boundary_versions.withColumn("time", F.col("version")[time_col]),
            allowMissingColumns=True,
        )
        .select("turn", "time", "row", before.alias("before"), after.alias("after"))
        .filter("turn = 1")
        .select(
            "row.*",
            apply_tolerance(F.col("before")).alias(names[0]),
            apply_tolerance(F.col("after")).alias(names[1]),
        )
    )


def _to_orderable_struct(df: DataFrame, struct_col: str) -> Column:
    """Make a struct column sortable and hashable by serialising fields that contain maps or variants to JSON."""
    struct = F.col(struct_col)
    data_type = df.schema[struct_col].dataType
    if _is_orderable(data_type):
        return struct
    fields = (
        (struct[field.name], _is_orderable(field.dataType)) for field in data_type
    )
    return F.struct(
        *(value if orderable else F.to_json(value) for value, orderable in fields)
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return (
        _is_orderable(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else not isinstance(data_type, MapType | VariantType)
    )


def _compute_range_bounds(timeline: DataFrame) -> tuple[Column, int]:
    """Sample the timeline and return the lower bounds of its ranges, along with the number of bounds."""
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(timeline.sparkSession)
    sample_modulus = max(1, timeline.count() // (num_ranges * _SAMPLES_PER_RANGE))
    sample = timeline.filter(
        f"pmod(xxhash64(place.salt), {sample_modulus}) = 0"
    ).select("place")
    bounds_expr = f"filter(sort_array(collect_set(place)), (_, at) -> (at + 1) % {_SAMPLES_PER_RANGE} = 0)"
    bounds_json = sample.selectExpr(f"to_json({bounds_expr})").first()[0]
    return constant_array(
        bounds_json, sample.schema["place"].dataType.simpleString()
    ), len(json.loads(bounds_json))


def _get_boundary_versions(
    versions: DataFrame, key_bounds: Column, num_bounds: int
) -> DataFrame:
    """For keys that span multiple ranges, return copies (key, turn, piece, version) of the versions adjacent to each range."""
    key_hash = F.col("place.key_hash")
    version_order = _to_orderable_struct(versions, "version")
    key_span = {
        "first_piece": bucket_index(key_hash - 1, key_bounds, num_bounds),
        "last_piece": bucket_index(key_hash, key_bounds, num_bounds),
    }
    summaries = (
        versions.withColumns(key_span)
        .filter("first_piece < last_piece")
        .groupBy("key", "turn", "piece", *key_span)
        .agg(
            F.min_by("version", version_order).alias("earliest"),
            F.max_by("version", version_order).alias("latest"),
        )
    )

    def propagate_version(
        agg_fn: Callable[[str, Column], Column],
        version_col: str,
        order: Column,
        end_col: str,
    ) -> Column:
        """Propagate a version to every range up to and including the next one that has versions of its own."""
        key_window = Window.partitionBy("key").orderBy(order)
        target_ranges = F.sequence(
            "piece", F.coalesce(F.lead("piece").over(key_window), end_col)
        )
        version = agg_fn(
            version_col, _to_orderable_struct(summaries, version_col)
        ).over(key_window)
        return F.struct(version.alias("version"), target_ranges.alias("receivers"))

    forward_fill = propagate_version(F.max_by, "latest", F.asc("piece"), "last_piece")
    backward_fill = propagate_version(
        F.min_by, "earliest", F.desc("piece"), "first_piece"
    )
    propagated = summaries.select(
        "key", "turn", F.array(forward_fill, backward_fill).alias("both")
    )
    return propagated.selectExpr("*", "inline(both)").selectExpr(
        "key", "turn", "explode(receivers) AS piece", "version"
    )
