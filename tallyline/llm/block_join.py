"""Join every token in a corpus to a corpus-wide lookup table without shuffling one row per token.

Texts are packed into compressed blocks. Each block sends its distinct keys to buckets, which are partitioned by hash
range. A bucket therefore sees every use of its keys in the corpus, builds its shard of the lookup table and returns
results in request order. The responses are then cogrouped with their block and matched by position.

The bucket count scales with the block count, so each bucket holds at most a few blocks' worth of distinct keys. A hot
key's bucket still receives one message from every block, so tasks stream a bucket's messages in bounded batches, in two
passes: aggregation, then lookup. Nothing is broadcast. As the bucket count grows, fewer keys share a message, degrading
to one row per key as in a plain join. Larger blocks delay this.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import (
    ROW_BYTES,
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    text_batch_slices,
)
from tallyline.session import get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20

# Use one bucket per block up to this limit, so that small corpora are also spread across many tasks.
_FIRST_BUCKETS = 256
_MAX_BLOCKS_PER_TASK = 256
_MESSAGES_AT_ONCE = 2**16

_ZSTD_LEVEL = 6
_MIN_COMPRESS_BYTES = 512

# A message's source block and destination bucket, and the total number of messages sent by that block.
_ROUTING_SCHEMA = "block bigint, bucket int, siblings bigint"


class Request(NamedTuple):
    """A block's distinct keys, sorted ascending by their 64-bit `hashes`, with optional per-key values to aggregate."""

    hashes: np.ndarray
    keys: pa.Array
    amounts: pa.Array | None = None


class Bucket(Protocol):
    """One shard of the corpus-wide lookup table. Keys and amounts arrive as concatenated message bytes."""

    def hear(self, keys: np.ndarray, amounts: np.ndarray) -> None:
        """Aggregate a batch of amounts. All aggregation precedes any lookup; keys without amounts are skipped."""

    def answer(self, keys: np.ndarray) -> pa.Array:
        """Look up one binary value per key."""


def join_by_blocks(
    rows: DataFrame,
    build_request: Callable[[pa.RecordBatch], Request],
    bucket_factory: Callable[[], Bucket],
    finalize_block: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
    schema: str,
    blocks_per_bucket: int,
    block_bytes: int = BLOCK_BYTES,
    listed_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Run the request, lookup and finalize stages over `rows`, which must have a binary ``text`` column.

    `build_request` extracts a block's keys. `bucket_factory` creates each bucket, which serves lookups for its own
    keys. `finalize_block` takes a block and its response bytes and returns rows matching `schema`. `blocks_per_bucket`
    is a bucket's capacity, in blocks' worth of distinct keys.

    `listed_ids_df` is an optional single-column table of ids, of any size. If given, the first column of `rows` must be
    a bigint id, and each block gains a ``listed`` column flagging the ids found in it. This join shuffles only ids.
    """
    total_bytes = rows.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    num_buckets = max(
        min(num_blocks, _FIRST_BUCKETS), math.ceil(num_blocks / blocks_per_bucket)
    )
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), num_blocks // _MAX_BLOCKS_PER_TASK
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"]):
                yield _build_messages(
                    block_id, build_request(_read_block(batch, row_idx)), num_buckets
                )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in itertools.groupby(
            _iter_message_runs(batches), lambda run: run["bucket"][0].as_py()
        ):
            bucket = bucket_factory()
            for run in runs:
                if run["answering"][0].as_py():
                    payloads = _compress_groups(
                        bucket.answer(_decompress_column(run["keys"])),
                        sizes_to_offsets(run["count"].to_numpy()),
                    )
                    routing = run.select(["block", "bucket", "siblings"])
                    yield from routing.append_column("answers", payloads).to_batches()
                else:
                    bucket.hear(
                        _decompress_column(run["keys"]),
                        _decompress_column(run["amounts"]),
                    )

    def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        if (
            len(block) != 1
            or not len(responses)
            or responses["siblings"][0].as_py() != len(responses)
        ):
            raise RuntimeError(
                "a partition of the input changed while it was read; store the input first"
            )
        return finalize_block(
            _read_block(block, 0),
            _decompress_column(responses.sort_by("bucket")["answers"]),
        )

    # Sort so that a recomputed partition yields the same blocks. All consumers reuse the block shuffle.
    blocks_df = (
        rows.sortWithinPartitions(*rows.columns)
        .mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes),
            "block bigint, rows binary",
        )
        .repartition(num_partitions, "block")
    )
    if listed_ids_df is not None:
        blocks_df = _with_listed_ids(blocks_df, listed_ids_df)
    responses_df = (
        blocks_df.mapInArrow(
            emit_requests,
            f"{_ROUTING_SCHEMA}, count bigint, keys binary, amounts binary",
        )
        .repartitionById(num_partitions, "bucket")
        .selectExpr(
            "*",
            "explode(IF(amounts IS NULL, array(true), array(false, true))) AS answering",
        )
        .withColumn("amounts", F.expr("IF(answering, NULL, amounts)"))
        .sortWithinPartitions("bucket", "answering")
        .mapInArrow(serve_requests, f"{_ROUTING_SCHEMA}, answers binary")
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(merge_responses, schema)
    )


def _iter_message_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split sorted messages into bounded runs, each for a single bucket and phase (aggregation or lookup)."""
    buffered, current_key = [], None
    for batch in batches:
        run_keys = 2 * batch["bucket"].to_numpy().astype(np.int64) + batch[
            "answering"
        ].to_numpy(zero_copy_only=False)
        split_points = np.union1d(
            np.flatnonzero(np.diff(run_keys)) + 1,
            np.arange(0, len(batch), _MESSAGES_AT_ONCE),
        )
        for start, stop in itertools.pairwise([*split_points, len(batch)]):
            if buffered and (
                run_keys[start] != current_key
                or sum(map(len, buffered)) + stop - start > _MESSAGES_AT_ONCE
            ):
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered = [*buffered, batch[start:stop]]
            current_key = run_keys[start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Serialize the input into compressed blocks, one row per block.

    The block id is a hash of its position and content, so a block cannot be matched with another block's responses.
    """
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", _ZSTD_LEVEL), use_threads=False
    )
    hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"], block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            serialized = sink.getvalue().to_pybytes()
            hasher.update(serialized)
            yield pa.record_batch(
                {"block": [hasher.intdigest() - 2**63], "rows": [serialized]}
            )


def _deserialize_block(
    serialized: pa.Scalar, columns: list[int] | None = None
) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False, included_fields=columns)
    return pa.ipc.open_stream(serialized.as_buffer(), options=options).read_next_batch()


def _with_listed_ids(blocks_df: DataFrame, listed_ids_df: DataFrame) -> DataFrame:
    """Add an array of each block's ids that appear in `listed_ids_df`, preserving the blocks' partitioning."""

    def extract_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(batch["block"], batch["rows"]):
                ids = _deserialize_block(serialized, [0])[0].drop_null().unique()
                yield pa.record_batch(
                    {"block": pa.repeat(block_id, len(ids)), "id": ids}
                )

    matched_df = blocks_df.mapInArrow(extract_ids, "block bigint, id bigint").join(
        listed_ids_df.toDF("id").distinct(), "id", "left_semi"
    )
    ids_by_block_df = matched_df.groupBy("block").agg(
        F.collect_list("id").alias("listed")
    )
    return blocks_df.join(ids_by_block_df.hint("shuffle_hash"), "block", "left")


def _read_block(blocks: pa.RecordBatch | pa.Table, place: int) -> pa.RecordBatch:
    """Deserialize the block at index `place`, adding the ``listed`` flag if an id table was joined."""
    rows = _deserialize_block(blocks["rows"][place])
    if "listed" not in blocks.column_names:
        return rows
    ids = pa.array(blocks["listed"][place].as_py() or [], pa.int64())
    return rows.append_column("listed", pc.is_in(rows[0], ids))


def _build_messages(block: pa.Scalar, request: Request, buckets: int) -> pa.RecordBatch:
    """Split a request into one message per destination bucket. A block with no keys emits one empty message."""
    bucket_ids = ((request.hashes >> 32) * buckets >> 32).astype(np.int64)
    destinations = (
        bucket_ids[np.flatnonzero(np.diff(bucket_ids, prepend=-1))]
        if len(bucket_ids)
        else np.zeros(1, np.int64)
    )
    offsets = np.append(bucket_ids.searchsorted(destinations), len(bucket_ids))
    amounts = (
        pa.nulls(len(destinations), pa.binary())
        if request.amounts is None
        else _compress_groups(request.amounts, offsets)
    )
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(destinations)),
            "bucket": destinations.astype(np.int32),
            "siblings": np.full(len(destinations), len(destinations)),
            "count": np.diff(offsets),
            "keys": _compress_groups(request.keys, offsets),
            "amounts": amounts,
        }
    )


def _compress_groups(items: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary items between consecutive offsets and compress the groups that need it.

    Short groups are left uncompressed unless they could be mistaken for a zstd frame.
    """
    data, byte_offsets = flat_bytes(items)
    groups = binary_array(data, byte_offsets[group_offsets])
    should_compress = pc.or_(
        pc.greater_equal(pc.binary_length(groups), _MIN_COMPRESS_BYTES),
        _looks_compressed(groups),
    )
    return _map_masked(
        groups, should_compress, zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
    )


def _decompress_column(column: pa.ChunkedArray) -> np.ndarray:
    groups = column.drop_null().combine_chunks()
    return flat_bytes(
        _map_masked(
            groups, _looks_compressed(groups), zstandard.ZstdDecompressor().decompress
        )
    )[0]


def _looks_compressed(groups: pa.Array) -> pa.Array:
    return pc.starts_with(groups, zstandard.FRAME_HEADER)


def _map_masked(
    groups: pa.Array, mask: pa.Array, convert: Callable[[bytes], bytes]
) -> pa.Array:
    converted = [convert(group) for group in groups.filter(mask).to_pylist()]
    return pc.replace_with_mask(groups, mask, pa.array(converted, groups.type))
