"""Version history (SCD Type 2) for records that are delivered repeatedly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import materialize

# Records with the same key and delivery are bucketed (column ``band``) into ranges of this many line ids.
IDS_PER_BAND = 2**20


def build_version_history(
    lines: DataFrame, key: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive records with the same state into one row per version.

    Returns (key, version, *state_cols, line_id, valid_from, valid_to). Records are ordered by (delivered_at, line_id)
    and compared with null-safe equality. Versions start at 1, and the current one has a null ``valid_to``. Changes are
    detected per bucket in parallel; only one summary row per bucket goes through the per-key window.
    """
    bucket_keys = [key, "delivered_at", "band"]
    by_bucket = Window.partitionBy(*bucket_keys).orderBy("line_id")
    candidates = materialize(
        lines.select(
            key, "delivered_at", "line_id", F.struct(*state_cols).alias("state")
        )
        .withColumn("band", F.expr(f"line_id DIV {IDS_PER_BAND}"))
        .withColumn(
            "differs", ~F.col("state").eqNullSafe(F.lag("state").over(by_bucket))
        )
        .filter("differs")
        .withColumns(
            {
                "place": F.row_number().over(by_bucket),
                "followed": F.lead("differs", 1, False).over(by_bucket),
            }
        )
    )

    # A bucket's first record does not start a new version if the previous bucket ended in the same state.
    by_key = Window.partitionBy(key).orderBy("delivered_at", "band")
    by_key_desc = Window.partitionBy(key).orderBy(
        F.desc("delivered_at"), F.desc("band")
    )
    next_start = F.min(F.expr("IF(starts > 0, delivered_at, NULL)"))
    bucket_summaries = (
        candidates.groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("state", "place").alias("opens"),
            F.max_by("state", "place").alias("ends"),
        )
        .withColumn("continued", F.col("opens").eqNullSafe(F.lag("ends").over(by_key)))
        .withColumn("starts", F.expr("runs - int(continued)"))
        .select(
            *bucket_keys,
            "continued",
            (F.sum("starts").over(by_key) - F.col("runs")).alias("shift"),
            next_start.over(
                by_key_desc.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("next_start"),
        )
    )
    return (
        join_lookup(candidates, bucket_summaries, bucket_keys)
        .filter("place > 1 OR NOT continued")
        .selectExpr(
            key,
            "int(place + shift) AS version",
            "state.*",
            "line_id",
            "delivered_at AS valid_from",
            "IF(followed, delivered_at, next_start) AS valid_to",
        )
    )
