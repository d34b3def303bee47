"""Unit tests for the block join, using word counts to cover hot keys and recomputed tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyline.llm import block_join
from tallyline.llm.block_join import Request, join_by_blocks
from tallyline.llm.texts import Words, binary_array, hashes
from tests.comparison import assert_same_rows


def blocks_per_word(df, block_bytes: int = 50_000):
    """Return a (word, blocks, load, held) row for each distinct word in each block.

    `blocks` is the number of blocks that requested the word, `load` is the total number of keys its bucket received,
    and `held` is the peak number of keys passed to that bucket at once.
    """

    def build_request(block):
        keys = np.sort(hashes(Words.of(block["text"]).distinct))
        return Request(
            keys,
            binary_array(keys.view(np.uint8), 8 * np.arange(len(keys) + 1)),
            pa.repeat(b"", len(keys)),
        )

    class Bucket:
        def __init__(self):
            self.blocks, self.held = Counter(), 0

        def hear(self, keys, _):
            self.blocks.update(keys.view(np.uint64).tolist())
            self.held = max(self.held, len(keys) // 8)

        def answer(self, keys):
            stats = self.blocks.total(), max(self.held, len(keys) // 8)
            return pa.array(
                [
                    np.array([self.blocks[key], *stats]).tobytes()
                    for key in keys.view(np.uint64).tolist()
                ]
            )

    def build_output(block, responses):
        words = Words.of(block["text"]).distinct
        stats = responses.view(np.int64).reshape(-1, 3).T.copy()
        return pa.table(
            [words.take(np.argsort(hashes(words))), *stats],
            ["word", "blocks", "load", "held"],
        )

    schema = "word binary, blocks bigint, load bigint, held bigint"
    return join_by_blocks(
        df, build_request, Bucket, build_output, schema, 2, block_bytes
    )


@pytest.fixture
def rows(spark):
    """Create 40 blocks of 500 rows. Each row has one unique word and 15 occurrences of a shared word."""
    return spark.range(0, 20_000, 1, 2).selectExpr(
        "binary(repeat('the ', 15) || lpad(string(id), 8, '0')) AS text"
    )


def test_hot_key_is_sent_once_per_block_and_buckets_stay_balanced(rows, monkeypatch):
    monkeypatch.setattr(block_join, "_FIRST_BUCKETS", 4)
    results = blocks_per_word(rows).distinct().collect()
    assert Counter(row.blocks for row in results) == {1: 20_000, 40: 1}
    assert (
        800
        < min(row.load for row in results)
        <= max(row.load for row in results)
        < 1200
    )


def test_hot_key_bucket_is_processed_in_bounded_batches(spark, monkeypatch, settings):
    monkeypatch.setattr(block_join, "_MESSAGES_AT_ONCE", 50)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    results = blocks_per_word(
        spark.range(0, 1000, 1, 2).selectExpr("binary('the') AS text"), block_bytes=1
    ).collect()
    assert len(results) == 1000 and all(
        row.blocks == row.load == 1000 and row.held <= 50 for row in results
    )


def test_partition_recomputed_in_different_order_yields_same_blocks(rows, settings):
    settings({"spark.sql.exchange.reuse": "false"})

    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    counts_df = (
        blocks_per_word(rows.mapInArrow(permute_rows, "text binary"))
        .distinct()
        .groupBy("blocks")
        .count()
    )
    assert_same_rows(counts_df, [(1, 20_000), (40, 1)])


def test_nondeterministic_partition_contents_raise_error(rows, settings):
    settings({"spark.sql.exchange.reuse": "false"})
    nondeterministic_df = rows.limit(10).select(
        F.expr("binary(reflect('java.util.UUID', 'randomUUID')) AS text")
    )
    with pytest.raises(PythonException, match="changed while it was read"):
        blocks_per_word(nondeterministic_df).collect()


def test_compression_round_trips_even_with_zstd_header_in_payload():
    payloads = [b"", b"short", zstandard.FRAME_HEADER + b"by chance", b"long " * 500]
    messages = block_join._compress_groups(
        pa.array(payloads), np.arange(len(payloads) + 1)
    )
    assert len(messages[3].as_py()) < 100
    assert block_join._decompress_column(
        pa.chunked_array([messages, [None]], pa.binary())
    ).tobytes() == b"".join(payloads)
