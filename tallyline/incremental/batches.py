"""Detect a feed's unprocessed lines and split them into batches.

A ledger records every processed line, so each line is ingested exactly once, regardless of when it is added or what
its delivery time is.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import digest
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import add_running_total
from tallyline.sources.feeds import (
    Inputs,
    is_parquet_table,
    resolve_feed_path,
    read_feed,
)
from tallyline.storage import files
from tallyline.storage.scratch import cleaned, materialize, materialize_with_metrics
from tallyline.storage.tables import Merge, Store, Table

# Lines from tables are keyed by id. Text files and titles have no stable ids, so their lines are keyed by file and
# content hash, and duplicates are tracked by occurrence count.
LEDGER = Table("ledger", "known_id bigint, known_file string, known_content binary")

_LINES_PER_BAND = 2**20


def write_pending_batches(
    spark: SparkSession,
    inputs: Inputs,
    feed: str,
    ledger: DataFrame,
    num_batches: int,
    output_dir: str,
) -> list[str]:
    """Write lines missing from `ledger` to `output_dir` in up to `num_batches` batches and return the paths in order.

    Batches are roughly balanced by delivery count, or by row count if the feed has no delivery times. The output
    includes the ledger columns. Raises ValueError if previously processed lines without ids were modified or deleted.
    """
    if num_batches < 1:
        raise ValueError(f"the number of batches must be positive, not {num_batches}")
    lines = _get_pending_lines(spark, inputs, feed, ledger)
    if "delivered_at" in lines.columns:
        quantiles = F.percentile_approx(
            "delivered_at", [i / num_batches for i in range(1, num_batches + 1)]
        )
        bounds = lines.select("delivered_at").distinct().agg(quantiles).first()[0] or []
        batch_id = sum(
            (
                F.expr(f"int(delivered_at > TIMESTAMP_NTZ '{bound}')")
                for bound in bounds[:-1]
            ),
            F.lit(0),
        )
    else:
        batch_id = F.pmod(F.xxhash64("known_content"), F.lit(num_batches))
    return list(_write_batches(lines, batch_id, num_batches, output_dir).values())


def write_pending_periods(
    spark: SparkSession,
    inputs: Inputs,
    feed: str,
    ledger: DataFrame,
    cutoffs: Sequence[datetime],
    output_dir: str,
) -> dict[int, str]:
    """Like `write_pending_batches`, but write one batch per non-empty period. Period n starts at the nth cutoff."""
    cutoff_flags = (
        F.expr(f"int(delivered_at >= TIMESTAMP_NTZ '{cutoff}')") for cutoff in cutoffs
    )
    lines = _get_pending_lines(spark, inputs, feed, ledger)
    return _write_batches(
        lines, sum(cutoff_flags, F.lit(0)), len(cutoffs) + 1, output_dir
    )


def apply_batch(store: Store, batch: DataFrame, merge: Merge) -> None:
    """Apply `merge` to a batch from `write_pending_batches` and update the store's ledger in the same commit."""
    with store.change() as change:
        ledger_entries = change.append(LEDGER, batch)
        merge(change, batch.drop(*ledger_entries.columns))


def apply_new_lines(store: Store, lines: DataFrame, merge: Merge) -> bool:
    """Apply the lines with an unprocessed ``line_id`` as a single batch. Returns whether there were any."""
    with cleaned():
        new_lines = _filter_new_ids(_with_id_ledger_columns(lines), store.read(LEDGER))
        batch, batch_metrics = materialize_with_metrics(new_lines, lines=F.count("*"))
        if batch_metrics["lines"]:
            apply_batch(store, batch, merge)
    return bool(batch_metrics["lines"])


def _get_pending_lines(
    spark: SparkSession, inputs: Inputs, feed: str, ledger: DataFrame
) -> DataFrame:
    lines, keyed_by_id = _read_with_ledger_columns(spark, inputs, feed)
    if ledger.isEmpty():
        return lines
    return materialize(
        _filter_new_ids(lines, ledger)
        if keyed_by_id
        else _get_new_occurrences(lines, ledger)
    )


def _write_batches(
    lines: DataFrame, batch_id: Column, num_batches: int, output_dir: str
) -> dict[int, str]:
    lines.withColumn("batch", batch_id).write.partitionBy("batch").parquet(output_dir)
    paths = {index: f"{output_dir}/batch={index}" for index in range(num_batches)}
    return {
        index: path
        for index, path in paths.items()
        if files.exists(lines.sparkSession, path)
    }


def _read_with_ledger_columns(
    spark: SparkSession, inputs: Inputs, feed: str
) -> tuple[DataFrame, bool]:
    """Return the feed's rows with the ledger columns added, and whether they are keyed by id."""
    lines = read_feed(spark, inputs, feed, file_column="known_file")
    if "line_id" in lines.columns and is_parquet_table(
        spark, resolve_feed_path(spark, inputs, feed)
    ):
        return _with_id_ledger_columns(lines), True
    content_hash = digest(
        F.to_json(
            F.struct(*(name for name in lines.columns if name in ("page", "line")))
        )
    )
    return (
        lines.withColumns(
            {"known_id": F.lit(None).cast("bigint"), "known_content": content_hash}
        ),
        False,
    )


def _with_id_ledger_columns(lines: DataFrame) -> DataFrame:
    placeholders = {
        "known_file": F.lit(""),
        "known_content": F.lit(None).cast("binary"),
    }
    return lines.withColumns({"known_id": F.col("line_id"), **placeholders})


def _filter_new_ids(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find new lines by anti-joining only their ids to the ledger. A range filter lets Parquet skip old row groups."""
    bounds = {"first": F.min("known_id"), "last": F.max("known_id")}
    ids, bounds = materialize_with_metrics(
        lines.select("known_id").join(ledger, "known_id", "left_anti"), **bounds
    )
    return lines.filter(
        F.col("known_id").between(bounds["first"], bounds["last"])
    ).join(ids, "known_id", "left_semi")


def _get_new_occurrences(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the occurrences of each line in excess of its ledger count. Files deleted entirely are ignored."""
    keys = ["known_file", "known_content"]
    staged = materialize(lines.withColumn("serial", F.monotonically_increasing_id()))
    ledger_counts = ledger.groupBy(*keys).agg(F.count("*").alias("taken"))
    expected_counts = join_lookup(
        ledger_counts,
        staged.select("known_file").distinct(),
        ["known_file"],
        "left_semi",
    )
    compared = expected_counts.join(staged.groupBy(*keys).count(), keys, "left")
    if not compared.filter("nvl(count, 0) < taken").isEmpty():
        raise ValueError(
            "lines that were applied earlier have been changed or removed, so the new ones cannot be told"
        )
    numbered = add_running_total(
        staged, keys, F.expr(f"serial DIV {_LINES_PER_BAND}"), "serial", F.lit(1)
    )
    return (
        join_lookup(numbered, ledger_counts, keys, "left")
        .filter("so_far > nvl(taken, 0)")
        .select(*lines.columns)
    )
