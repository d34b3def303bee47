"""Texts as tasks handle them: Arrow arrays of UTF-8 bytes, a bounded number of bytes at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# What a row is taken to weigh besides its text, so that runs of empty texts are cut into batches too.
ROW_BYTES = 32


def utf8(text: Column | str) -> Column:
    """A text's bytes. Null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """The number of words in a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive items of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive ranges whose sizes add up to at most `limit`. A larger item is a range of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_batch_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """`ranges` of whole texts that hold about `limit` bytes each."""
    return batch_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def flat_bytes(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, back to back, and the items' bounds in them."""
    items = items.cast(pa.large_binary())
    _, offsets, data = items.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(items) + 1, items.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def hashes(items: pa.Array) -> np.ndarray:
    """A 64-bit hash of each item of a binary array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, items.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(items),
    )


class Words(NamedTuple):
    """Texts cut into words. Text i consists of the `distinct` words at ``slots[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts at white space."""
        return cls.of_lists(
            pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        """Take texts that are split already. Empty items are no words."""
        items = lists.flatten().view(pa.binary())
        filled = pc.binary_length(items).to_numpy() > 0
        bounds = lists.offsets.to_numpy().astype(np.int64)
        coded = items.filter(filled).dictionary_encode()
        return cls(
            coded.dictionary,
            coded.indices.to_numpy(),
            bounds - np.flatnonzero(~filled).searchsorted(bounds),
        )

    def expand(self, ids: pa.ListArray) -> pa.ListArray:
        """Each text's ids, given the ids of each of the distinct words."""
        by_position = ids.take(self.slots)
        return pa.ListArray.from_arrays(
            by_position.offsets.take(self.bounds), by_position.values
        )
