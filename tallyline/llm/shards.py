"""Write rows sorted by id to files of any format, with deterministic output and an atomic commit.

Rows are range-partitioned into shards by id. Shard boundaries depend only on the data, not on its partitioning or the
cluster. Each task writes to a temporary file and then renames it. Retries are idempotent: they write the same bytes to
the same name. The manifest is published last, and readers only read the files it lists.

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.texts import ROW_BYTES
from tallyline.storage import files

SHARD_BYTES = 32 * 2**20

# Above this count, shard size grows instead. This bounds the id sample collected to compute shard boundaries.
MAX_SHARDS = 50_000

MANIFEST = "manifest"

_SAMPLES_PER_SHARD = 32
_WRITE_BUFFER_BYTES = 2**20


def compute_shard_boundaries(row_sizes: DataFrame, shard_bytes: int) -> list[float]:
    """Return the ids at which new shards start, given materialised (id, bytes) rows.

    The boundaries are quantiles of a sample selected by id hash, with probability proportional to row size.
    """
    bytes_by_id = (
        row_sizes.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.sum(F.col("bytes") + ROW_BYTES).alias("bytes"))
    )
    total_bytes = row_sizes.agg(F.sum(F.col("bytes") + ROW_BYTES)).first()[0] or 0
    shard_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
    bytes_per_sample = max(1, shard_bytes // _SAMPLES_PER_SHARD)
    sampled_df = bytes_by_id.filter(
        F.pmod(F.xxhash64("id"), F.lit(bytes_per_sample)) < F.col("bytes")
    )
    sample = (
        sampled_df.select(
            "id", F.greatest("bytes", F.lit(bytes_per_sample)).alias("bytes")
        )
        .toArrow()
        .sort_by("id")
    )
    ids = sample["id"].to_numpy()
    weights = sample["bytes"].to_numpy()
    shard_ids = (weights.cumsum() - weights) // shard_bytes
    return sorted(set(ids[1:][shard_ids[1:] > shard_ids[:-1]].astype(float).tolist()))


def repartition_by_shard(df: DataFrame, boundaries: list[float]) -> DataFrame:
    """Add a ``shard`` column based on ``id`` and repartition to one partition per shard. Null ids go to the first."""
    null_sentinel = -(2.0**64)
    bucketizer = Bucketizer(
        splits=[-math.inf, null_sentinel, *boundaries, math.inf],
        inputCol="place",
        outputCol="shard",
    )
    bucketed = bucketizer.transform(
        df.withColumn(
            "place", F.coalesce(F.col("id").cast("double"), F.lit(null_sentinel))
        )
    )
    sharded = bucketed.drop("place").withColumn("shard", F.col("shard").cast("int") - 1)
    return sharded.repartitionById(len(boundaries) + 1, "shard")


class Destination(NamedTuple):
    """The output and staging folders that tasks write to."""

    folder: str
    staging: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a staging file, which is moved to its final name only if the ``with`` block succeeds."""
        fs, staging_path = _resolve_filesystem(self.staging)
        temp_path = posixpath.join(staging_path, f"{name}.{uuid.uuid4().hex}")
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        fs.move(temp_path, posixpath.join(_resolve_filesystem(self.folder)[1], name))


def require_no_committed_output(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if the folder contains committed output. Files left by a failed attempt are harmless."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a manifest")


def commit(
    spark: SparkSession, folder: str, write_files: Callable[[Destination], DataFrame]
) -> None:
    """Evaluate the DataFrame that writes the files, and publish its rows (one per file) as the manifest."""
    folder = files.qualify_path(spark, folder)
    with files.TemporaryFolder(spark, folder) as staging:
        entries = write_files(Destination(folder, staging.path))
        entries.repartition(1).sortWithinPartitions("file").write.json(
            f"{staging.path}/{MANIFEST}"
        )
        files.publish(spark, f"{staging.path}/{MANIFEST}", f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest, which has one row per committed file."""
    return spark.read.schema(schema).json(f"{folder}/{MANIFEST}", mode="FAILFAST")


def read_files(
    manifest: DataFrame,
    folder: str,
    read_file: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read rows by calling `read_file` with each open file and its manifest entry, at roughly one file per task."""
    folder = files.qualify_path(manifest.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(posixpath.join(path, entry["file"])) as file:
                    if file.size() != entry["bytes"]:
                        raise OSError(
                            f"{entry['file']} has {file.size()} bytes instead of {entry['bytes']}"
                        )
                    yield from read_file(file, entry)

    return manifest.repartition(min(MAX_SHARDS, max(1, manifest.count()))).mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))
