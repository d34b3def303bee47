"""Run a streaming query until it has processed all available data in a feed."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyline.incremental.batches import LEDGER, write_pending_batches
from tallyline.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from tallyline.sources.feeds import SCHEMAS, Inputs
from tallyline.storage import files
from tallyline.storage.scratch import cleaned
from tallyline.streaming.sink import Query

# Applied unless already set on the session. RocksDB lets the state exceed the executor heap. All queries run in update
# mode, where no-data micro-batches have nothing to emit.
DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# By default, Spark ignores a new file if it was last modified more than a week before the newest one.
_MAX_FILE_AGE = "100000d"

_query_start_lock = threading.Lock()


def process_available_files(
    spark: SparkSession,
    feed: str,
    source_path: str,
    query: Query,
    max_bytes: int | None = None,
) -> None:
    """Process the Parquet files added under `source_path` since the query last ran, then stop.

    Files are read in a single micro-batch or, if `max_bytes` is set, oldest first in micro-batches up to that size.
    """
    reader = spark.readStream.schema(SCHEMAS[feed]).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    stream_df = (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(source_path)
    with _session_defaults(spark):
        active_query = query(stream_df).trigger(availableNow=True).start()
    try:
        active_query.awaitTermination()
    finally:
        active_query.stop()


def replay(
    spark: SparkSession,
    inputs: Inputs,
    feed: str,
    base_dir: str,
    num_batches: int,
    query: Query,
) -> None:
    """Replay a feed's unprocessed lines through the query in delivery order, one batch at a time.

    The input is split into batches in a single pass. Each batch lands under `base_dir` with its ledger entries, and
    its lines are deleted once processed. The query restarts from its checkpoint for every batch, just as it does
    after an interrupted replay or when the feed has new data.
    """
    lines_glob = f"{base_dir}/landing/batch-*/lines"
    ledger_glob = f"{base_dir}/landing/batch-*/{LEDGER.name}"
    if files.glob_exists(spark, lines_glob):
        process_available_files(spark, feed, lines_glob, query)
    ledger = (
        LEDGER.scan(spark, ledger_glob)
        if files.glob_exists(spark, ledger_glob)
        else LEDGER.scan(spark)
    )
    with files.TemporaryFolder(spark, base_dir) as temp_dir, cleaned():
        for batch_dir in write_pending_batches(
            spark, inputs, feed, ledger, num_batches, f"{temp_dir.path}/batches"
        ):
            landing_dir = f"{base_dir}/landing/batch-{uuid.uuid4().hex}"
            with files.staged(spark, landing_dir) as staging_dir:
                LEDGER.scan(spark, batch_dir).write.parquet(
                    f"{staging_dir}/{LEDGER.name}"
                )
                lines_dir = files.TemporaryFolder(spark, staging_dir, "lines")
                files.publish(spark, batch_dir, f"{lines_dir.path}/rows")
            process_available_files(spark, feed, lines_glob, query)
            lines_dir.moved_with_parent(landing_dir).remove()


@contextmanager
def _session_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `DEFAULTS` to unset config keys so that a query can copy them at startup."""
    defaults = {**DEFAULTS, SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
