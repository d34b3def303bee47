"""Tests for token files: block encoding and exact round trips of the tokenizers library's output."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import jobs
from tallyline.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from tallyline.llm.text_encoder import TextEncoder
from tallyline.llm.texts import sizes_to_offsets
from tallyline.llm.token_files import TokenFile, read_token_files, write_token_files
from tallyline.llm.vocabularies import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, EDGE_CASE_TEXTS

WORD_TOKENIZER_FILE = tokenizer_file(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(WORD_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful():
    return TextEncoder(WORD_TOKENIZER_FILE.read_bytes(), remembered_words=20)


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 3 * BLOCK_SIZE),
    st.integers(0, 32),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip(seed, count, bits, percentile):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    values = (values + rng.integers(0, 2**32 - values.max())).astype(np.uint32)
    data, sizes = encode_blocks(values, percentile)
    assert np.array_equal(
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[:count], values
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 40_000 + np.arange(BLOCK_SIZE) % 8
    values[[3, 200]] = 70_000
    data, sizes = encode_blocks(values, 90)
    assert sizes.tolist() == [7 + 3 * BLOCK_SIZE // 8 + 2 * 3]
    assert data[:7].tobytes() == (40_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert data[-3:].tobytes() == bytes([200]) + (30_000 >> 3).to_bytes(2, "little")


@settings(deadline=None)
@given(st.lists(st.text(" \n\t ́ 'sStTaΣİ1.,!<|>") | st.text(), min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(library, forgetful, texts):
    assert forgetful.by_word
    assert forgetful.encode(
        pa.array([text.encode() for text in texts])
    ).to_pylist() == list(map(library, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:]
    encoder = TextEncoder(path.read_bytes())
    tokenizer = Tokenizer.from_file(str(path))
    assert not encoder.by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode(pa.array([text.encode() for text in texts])).to_pylist()
        == expected
    )


def reference_token_layout(docs: list[tuple], tokenize, end_id: int) -> list[tuple]:
    docs = sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0], (doc[1] or "").encode())
    )
    ids = [[*tokenize(text), end_id] for _, text in docs]
    offsets = itertools.accumulate(map(len, ids), initial=0)
    return [
        (doc_id, offset, len(tokens), tokens)
        for (doc_id, _), offset, tokens in zip(docs, offsets, ids)
    ]


def test_edge_case_documents_round_trip_across_shards(
    spark, odd_docs, library, tmp_path
):
    first_dir = tmp_path / "first one"
    second_dir = tmp_path / "second"
    manifest = (
        write_token_files(
            odd_docs, str(first_dir), WORD_TOKENIZER_FILE, end_id=7, shard_bytes=2000
        )
        .orderBy("file")
        .collect()
    )
    expected = reference_token_layout(EDGE_CASE_DOCS, library, 7)
    assert_same_rows(read_token_files(spark, str(first_dir)), expected)
    assert len(manifest) > 3
    assert {path.name for path in first_dir.iterdir()} == {
        "manifest",
        *(entry.file for entry in manifest),
    }

    all_tokens = [token for *_, ids in expected for token in ids]
    with pa.OSFile(str(first_dir / manifest[-1].file)) as file:
        assert (
            TokenFile(file).tokens(1000, 1300).tolist()
            == all_tokens[manifest[-1].start :][1000:1300]
        )

    write_token_files(
        odd_docs.repartition(5),
        str(second_dir),
        WORD_TOKENIZER_FILE,
        end_id=7,
        shard_bytes=2000,
    )
    assert all(
        (first_dir / entry.file).read_bytes() == (second_dir / entry.file).read_bytes()
        for entry in manifest
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(first_dir), WORD_TOKENIZER_FILE, end_id=7)


def test_empty_table_writes_no_files(spark, no_docs, tmp_path):
    assert write_token_files(
        no_docs, str(tmp_path), WORD_TOKENIZER_FILE, end_id=1
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_id_files_checksums_match_reference(spark, small, library):
    docs = [row[:2] for row in jobs.read_table(spark, small, "documents").collect()]
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in reference_token_layout(docs, library, 1)
    ]
    assert_same_rows(jobs.token_id_files(spark, small), expected)
