"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import get_shuffle_partitions

ROWS_PER_TILE = 512

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 48


def broadcast_if_small(
    narrow_df: DataFrame, rows: int, text_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its measured size is within the limit; else joins shuffle it."""
    return (
        F.broadcast(narrow_df)
        if rows * _BYTES_PER_ROW + text_bytes <= MAX_BROADCAST_BYTES
        else narrow_df
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a `lookup` table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits the skewed partitions of
    `rows`. However, AQE skips the split if an adjacent operator shares the join's partitioning, e.g. when the lookup
    was just aggregated on the same key. To prevent this, the keys are wrapped in a no-op that is opaque to the planner.
    """
    opaque_keys = {key: F.greatest(key, key) for key in on}
    return rows.join(lookup.withColumns(opaque_keys), list(on), how).withColumns(
        opaque_keys
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ids: tuple[str, str],
    sizes: tuple[str, str],
) -> DataFrame:
    """Run a many-to-many join, salting both sides to spread a hot key's matches across tasks.

    Both sides must have the two `sizes` columns: upper bounds on the key's left and right row counts. `ids` names a
    column on each side that identifies its rows. Each row gets a hashed salt for its own side and is replicated for
    every salt of the other side, so each pair matches in exactly one tile (pair of salts). A small key uses one tile.
    """
    salt_counts = [F.ceil(F.col(size) / ROWS_PER_TILE) for size in sizes]
    join_keys = [*on, "_left_stripe", "_right_stripe"]
    # Use a fixed partition count, because AQE coalesces based on the small input rather than the large output.
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def compute_salt(side: int) -> Column:
        return F.pmod(F.xxhash64(ids[side]), salt_counts[side])

    def explode_salts(side: int) -> Column:
        return F.explode(F.sequence(F.lit(0), salt_counts[side] - 1))

    left = left.select(
        "*",
        compute_salt(0).alias("_left_stripe"),
        explode_salts(1).alias("_right_stripe"),
    )
    right = right.select(
        "*",
        explode_salts(0).alias("_left_stripe"),
        compute_salt(1).alias("_right_stripe"),
    )
    left, right = (
        df.drop(*sizes).repartition(num_partitions, *join_keys) for df in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop(
        "_left_stripe", "_right_stripe"
    )


def add_column_suffix(rows: DataFrame, suffix: str, *columns: str) -> DataFrame:
    """Rename the given columns (all columns by default) to ``<name>_<suffix>``, for one side of a self-join."""
    return rows.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in columns or rows.columns}
    )
