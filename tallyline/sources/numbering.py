"""Assign line numbers to text files, regardless of input partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.storage.scratch import materialize


def places() -> list[Column]:
    """Return the position columns that `with_line_numbers` requires from a text scan."""
    return [
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    ]


def with_line_numbers(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Replace the `places` columns with a 1-based ``line_no`` per `group_col` value, taking files in name order.

    Lines are numbered within each input split, so the cumulative sum processes only one row per split.
    """
    lines_df = materialize(lines_df)
    block_keys = [group_col, "file", "block"]
    cumulative_count = F.sum("lines").over(
        Window.partitionBy(group_col).orderBy("file", "block")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_keys, (cumulative_count - F.col("last_serial")).alias("shift"))
    )
    numbered_df = lines_df.join(offsets_df, block_keys).withColumn(
        "line_no", F.col("serial") + F.col("shift")
    )
    return numbered_df.drop("file", "block", "serial", "shift")
