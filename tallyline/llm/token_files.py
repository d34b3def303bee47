"""Read and write a corpus as compressed token id files, sorted by ascending document id.

Each shard is one file with the following layout, where all numbers are little-endian 64-bit integers:

- the concatenated token ids of its documents, in patched frame-of-reference blocks (see `patched_blocks`);
- the block index: the byte offset of each block, followed by the end offset of the last block;
- per-document metadata: the id, a null flag (1 if the id is null) and the token count;
- the trailer: the block count, the document count and `MAGIC`.

The block index allows random access to any token range. The manifest records each file's ``start``, the total number of
tokens in the preceding files.
"""

import itertools
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm import shards
from tallyline.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from tallyline.llm.text_encoder import TextEncoder
from tallyline.llm.texts import (
    binary_array,
    sizes_to_offsets,
    batch_slices,
    text_batch_slices,
    utf8,
)
from tallyline.llm.vocabularies import broadcast_loader
from tallyline.storage.scratch import materialize

MAGIC = b"TOKPFOR1"
MANIFEST_SCHEMA = (
    "file string, bytes bigint, documents bigint, tokens bigint, start bigint"
)

_TRAILER_FORMAT = "<qq8s"
_ENCODE_BATCH_BYTES = 2**23
_TOKENS_PER_BATCH = 2**18


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    percentile: float = 90,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = shards.SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, write the token files and return the manifest.

    `tokenizer_path` is a tokenizers library file. Each block's bit width fits `percentile` percent of its values. Null
    or empty text produces only `end_id`. Duplicate rows are preserved, null ids sort first, and rows with the same id
    are ordered by text. Other columns are ignored, and empty input produces an empty manifest. Raises FileExistsError
    if `output_dir` already contains committed output.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs_df.sparkSession
    shards.require_no_committed_output(spark, output_dir)
    get_encoder = broadcast_loader(spark, tokenizer_path, _single_threaded_encoder)
    texts_df = docs_df.select(
        F.col(id_column).cast("bigint").alias("id"), utf8(text_column).alias("text")
    )
    boundaries = shards.compute_shard_boundaries(
        materialize(texts_df.selectExpr("id", "octet_length(text) AS bytes")),
        shard_bytes,
    )

    def write_all_shards(destination: shards.Destination) -> DataFrame:
        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for first_batch in batches:
                file_name = f"tokens-{first_batch['shard'][0].as_py():05d}.pfor"
                with destination.create(file_name) as stream:
                    encoded_batches = _encode_batches(
                        itertools.chain([first_batch], batches), get_encoder(), end_id
                    )
                    stats = _write_file(stream, encoded_batches, percentile)
                yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

        sorted_df = shards.repartition_by_shard(
            texts_df, boundaries
        ).sortWithinPartitions("id", "text")
        manifest_df = sorted_df.mapInArrow(
            write_shard, "file string, bytes bigint, documents bigint, tokens bigint"
        )
        return manifest_df.withColumn(
            "start", F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
        )

    shards.commit(spark, output_dir, write_all_shards)
    return shards.read_manifest(spark, output_dir, MANIFEST_SCHEMA)


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read one (doc_id, start, n_tokens, ids) row per document, where ``start`` is its token offset in the corpus.

    ``ids`` is an array or, if `as_bytes` is set, packed little-endian unsigned 32-bit integers.
    """

    def read_shard(
        stream: pa.NativeFile, manifest_entry: dict
    ) -> Iterator[pa.RecordBatch]:
        token_file = TokenFile(stream)
        for row_slice in batch_slices(np.diff(token_file.bounds), _TOKENS_PER_BATCH):
            offsets = token_file.bounds[row_slice.start : row_slice.stop + 1]
            tokens = token_file.tokens(offsets[0], offsets[-1])
            batch_offsets = offsets - offsets[0]
            if as_bytes:
                ids = binary_array(
                    tokens.astype("<u4", copy=False).view(np.uint8), 4 * batch_offsets
                )
            else:
                ids = pa.ListArray.from_arrays(batch_offsets, tokens.astype(np.int32))
            span_columns = {
                "start": manifest_entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {"doc_id": token_file.doc_ids[row_slice], **span_columns, "ids": ids}
            )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return shards.read_files(
        shards.read_manifest(spark, input_dir, MANIFEST_SCHEMA),
        input_dir,
        read_shard,
        schema,
    )


class TokenFile:
    """Random-access token file reader. Document ``doc_ids[i]`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_end = stream.size() - struct.calcsize(_TRAILER_FORMAT)
        n_blocks, n_docs, magic = struct.unpack(
            _TRAILER_FORMAT, stream.read_at(stream.size() - footer_end, footer_end)
        )
        if magic != MAGIC:
            raise ValueError("this is not a token file")
        footer_size = 8 * (n_blocks + 1 + 3 * n_docs)
        footer = np.frombuffer(
            stream.read_at(footer_size, footer_end - footer_size), "<i8"
        )
        self._block_starts = footer[: n_blocks + 1]
        doc_ids, null_flags, lengths = footer[n_blocks + 1 :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids.copy(), mask=null_flags > 0)
        self.bounds = sizes_to_offsets(lengths)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in the non-empty range [start, stop), reading only the blocks that contain them."""
        first = start // BLOCK_SIZE
        offsets = self._block_starts[first : (stop - 1) // BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._stream.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[
            start - first * BLOCK_SIZE : stop - first * BLOCK_SIZE
        ]


def _single_threaded_encoder(definition: bytes) -> TextEncoder:
    """Create an encoder with tokenizer parallelism disabled by default, since each Spark task has only one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple]:
    """Yield (footer metadata, token ids) for each size-limited batch of documents."""
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"], _ENCODE_BATCH_BYTES):
            doc_ids = batch["id"][row_slice]
            token_ids = encoder.encode(batch["text"][row_slice])
            lengths = token_ids.value_lengths().to_numpy()
            metadata = (
                doc_ids.fill_null(0).to_numpy(),
                doc_ids.is_null().to_numpy(zero_copy_only=False),
                lengths + 1,
            )
            yield np.column_stack(metadata), np.insert(
                token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id
            )


def _write_file(
    stream: pa.NativeFile, encoded_batches: Iterable[tuple], percentile: float
) -> dict[str, int]:
    metadata_batches = []
    block_sizes = []
    token_buffer = np.empty(0, np.int32)

    def write_blocks(tokens: np.ndarray) -> None:
        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            data, sizes = encode_blocks(
                tokens[start : start + _TOKENS_PER_BATCH], percentile
            )
            stream.write(data)
            block_sizes.append(sizes)

    for metadata, tokens in encoded_batches:
        metadata_batches.append(metadata)
        token_buffer = np.concatenate([token_buffer, tokens])
        aligned_length = len(token_buffer) - len(token_buffer) % BLOCK_SIZE
        write_blocks(token_buffer[:aligned_length])
        token_buffer = token_buffer[aligned_length:].copy()
    write_blocks(token_buffer)

    block_offsets = sizes_to_offsets(np.concatenate(block_sizes))
    metadata = np.concatenate(metadata_batches)
    stream.write(np.append(block_offsets, metadata).astype("<i8"))
    stream.write(
        struct.pack(_TRAILER_FORMAT, len(block_offsets) - 1, len(metadata), MAGIC)
    )
    return {
        "bytes": stream.tell(),
        "documents": len(metadata),
        "tokens": int(metadata[:, 2].sum()),
    }
