"""Streaming sinks that write to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyline.storage.tables import Merge, Store, Table

# Builds a writer from a feed's streaming DataFrame. The caller sets the trigger and starts the query.
Query = Callable[[DataFrame], DataStreamWriter]


def store_sink(store: Store, merge: Merge) -> Query:
    """Build a query that applies `merge` to each micro-batch and commits the result as one store batch.

    The query must be the store's only writer, and keeps its checkpoint under the store's root. After a restart, Spark
    may retry the last micro-batch with the same batch ID. Comparing that ID with the store's committed batch count
    makes the write idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        num_committed = store.batches()
        if num_committed == batch_id:
            with store.change() as change:
                merge(change, batch_df)
        elif num_committed == batch_id + 1:
            # Already committed, but Spark only updates its state store if the micro-batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{store.root} has {num_committed} batches, but its checkpoint knows of {batch_id}"
            )

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{store.root}/checkpoint"
        )
        return writer.outputMode("update").foreachBatch(write_batch)

    return build_writer


def upsert_sink(
    store: Store, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> Query:
    """Build a query that applies `transform` to the stream and upserts the result into `table` by key."""
    build_writer = store_sink(
        store, lambda change, batch_df: change.replace(table, batch_df)
    )
    return lambda stream_df: build_writer(transform(stream_df))
