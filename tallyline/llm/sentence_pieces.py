"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct chunks.

The model's normaliser replaces whitespace with markers. A chunk is a run of markers plus the characters that follow, up
to the next marker. If no piece in the model has a marker after another character, pieces cannot cross chunk boundaries,
and a chunk's segmentation is independent of its context. Each distinct chunk in the corpus is therefore segmented once,
and its token ids are joined back to every position where it occurs.
"""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyline.llm.block_join import BLOCK_BYTES, Request, join_by_blocks
from tallyline.llm.texts import Words, sizes_to_offsets, hashes, text_batch_slices, utf8
from tallyline.llm.varints import pack, unpack
from tallyline.llm.vocabularies import broadcast_loader

SPACE_MARKER = "▁"

# This byte never occurs in valid UTF-8.
_CHUNK_SEPARATOR = b"\xff"

# Appended to a serialised model, this overrides fields 2, 3 and 4 of its normaliser (field 3) to disable the character
# map, the dummy prefix and whitespace collapsing, because chunks are already normalised.
_NO_NORMALIZATION_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_BLOCKS_PER_BUCKET = 8
_SEGMENT_BATCH_BYTES = 2**20


def encode(
    docs: DataFrame,
    model_path: str | os.PathLike,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return (doc_id, ids) with the token ids SentencePiece produces for each full text, without BOS or EOS.

    With `round_trip`, the same task also adds a ``decoded`` column, equivalent to calling `decode` on the ids.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have no tokens, and a text
    larger than the block size gets its own block. Other columns are ignored, and empty input returns no rows. Raises
    ValueError if the model's pieces can cross whitespace markers.
    """
    _require_separable(
        SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    )
    get_normaliser = broadcast_loader(docs.sparkSession, model_path, _load_processor)
    get_segmenter = broadcast_loader(
        docs.sparkSession,
        model_path,
        lambda content: _load_processor(content + _NO_NORMALIZATION_PROTO),
    )

    def build_lookup_request(block: pa.RecordBatch) -> Request:
        chunks = _chunks(block["text"], get_normaliser()).distinct
        chunk_hashes = hashes(chunks)
        order = np.argsort(chunk_hashes, kind="stable")
        return Request(
            chunk_hashes[order],
            pc.binary_join_element_wise(chunks.take(order), b"", _CHUNK_SEPARATOR),
        )

    def encode_block(block: pa.RecordBatch, responses: np.ndarray) -> pa.Table:
        chunks = _chunks(block["text"], get_normaliser())
        shifted_ids = unpack(responses).astype(np.int32)
        ends = np.flatnonzero(shifted_ids == 0)
        ids_by_chunk = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), shifted_ids[shifted_ids > 0] - 1
        )
        inverse_order = np.argsort(np.argsort(hashes(chunks.distinct), kind="stable"))
        ids = chunks.expand(ids_by_chunk.take(inverse_order))
        encoded = pa.table({"doc_id": block["doc_id"], "ids": ids})
        return (
            encoded.append_column("decoded", _decode_ids(ids, get_normaliser()))
            if round_trip
            else encoded
        )

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), utf8(text_column).alias("text")
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return join_by_blocks(
        texts,
        build_lookup_request,
        lambda: _ChunkTable(get_segmenter()),
        encode_block,
        schema,
        _BLOCKS_PER_BUCKET,
        block_bytes,
    )


def decode(
    spark: SparkSession, ids: Column | str, model_path: str | os.PathLike
) -> Column:
    """Decode an array of token ids with SentencePiece. A null or empty array decodes to an empty string."""
    get_processor = broadcast_loader(spark, model_path, _load_processor)
    return F.arrow_udf(
        lambda id_lists: _decode_ids(id_lists, get_processor()), "string"
    )(ids)


class _ChunkTable:
    """Cache of token ids for the distinct chunks in one bucket. Each chunk is segmented on first lookup."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def answer(self, keys: np.ndarray) -> pa.Array:
        requested_chunks = pc.split_pattern(
            pa.array([keys.tobytes()]), _CHUNK_SEPARATOR
        ).flatten()[:-1]
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays(
            [self._chunks, requested_chunks]
        ).dictionary_encode()
        new_chunks = dict_encoded.dictionary[num_cached:]
        new_ids = (
            _segment_chunks(new_chunks[batch], self._model)
            for batch in text_batch_slices(new_chunks, _SEGMENT_BATCH_BYTES)
        )
        self._chunks, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])


def _segment_chunks(chunks: pa.Array, model: SentencePieceProcessor) -> pa.Array:
    """Return each chunk's token ids as varints, incremented by one and zero-terminated."""
    ids_by_chunk = [
        [*ids, -1] for ids in model.encode(chunks.to_pylist(), num_threads=1)
    ]
    shifted_ids = np.fromiter(itertools.chain.from_iterable(ids_by_chunk), np.int64) + 1
    return pack(shifted_ids, sizes_to_offsets([len(ids) for ids in ids_by_chunk]))


def _decode_ids(id_lists: pa.ListArray, model: SentencePieceProcessor) -> pa.Array:
    values = id_lists.flatten().to_numpy()
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    rows = (values[start:end].tolist() for start, end in itertools.pairwise(offsets))
    return pa.array([model.decode(ids) if ids else "" for ids in rows], pa.string())


def _load_processor(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


def _require_separable(model: SentencePieceProcessor) -> None:
    if " " in model.normalize("a b"):
        raise ValueError("the model does not mark white space")
    for piece in model.id_to_piece(list(range(model.get_piece_size()))):
        if SPACE_MARKER in piece.lstrip(SPACE_MARKER):
            raise ValueError(f"the piece {piece!r} crosses a white space marker")


def _chunks(texts: pa.Array, model: SentencePieceProcessor) -> Words:
    """Normalise the texts and split them into chunks, replacing each marker with a space."""
    marker = SPACE_MARKER.encode()
    delimited = (
        model.normalize(text.as_py())
        .replace(marker, _CHUNK_SEPARATOR + b" ")
        .replace(b" " + _CHUNK_SEPARATOR, b" ")
        for text in texts
    )
    return Words.of_lists(
        pc.split_pattern(
            pa.array(delimited, pa.binary(), size=len(texts)), _CHUNK_SEPARATOR
        )
    )
