"""Test that encoding deduplicated chunks exactly matches SentencePiece on full texts."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tallyline.llm import jobs
from tallyline.llm.sentence_pieces import decode, encode
from tallyline.llm.vocabularies import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, table

MODEL = tokenizer_file(jobs.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL))


@pytest.mark.parametrize("block_bytes", [5000, 2**23])
def test_round_trip_matches_sentencepiece_on_edge_case_documents(
    spark, odd_docs, library, block_bytes
):
    encoded_df = encode(odd_docs, MODEL, block_bytes=block_bytes)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_DOCS]
    round_trips = [
        (doc_id, ids, library.decode(ids) if ids else "") for doc_id, ids in expected
    ]
    assert_same_rows(
        encoded_df.withColumn("text", decode(spark, "ids", MODEL)), round_trips
    )


def test_encodes_random_whitespace_and_word_boundary_markers(spark, library):
    rng = random.Random(4)
    parts = [" ", " ", "  ", "▁", "\n", "\t", "the", "a", "ing", ".", "é", "𠀋"]
    docs = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(25))))
        for doc_id in range(2000)
    ]
    encoded_df = encode(table(spark, docs), MODEL, block_bytes=10_000, round_trip=True)
    assert_same_rows(
        encoded_df,
        [
            (doc_id, library.encode(text), text.replace("▁", " "))
            for doc_id, text in docs
        ],
    )


def test_handles_empty_and_null_inputs(spark, no_docs):
    assert encode(no_docs, MODEL).isEmpty()
    assert_same_rows(
        encode(table(spark, [(1, None), (2, "")]), MODEL), [(1, []), (2, [])]
    )
    assert_same_rows(
        table(spark, [(None,), ([],)], "ids array<int>").select(
            decode(spark, "ids", MODEL)
        ),
        [("",)] * 2,
    )


def test_texts_are_packed_and_shuffled_once(odd_docs, capsys):
    encoded_df = encode(odd_docs, MODEL)
    encoded_df.collect()
    encoded_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (plan.count("- Exchange "), plan.count("ReusedExchange")) == (3, 1)


def test_rejects_model_with_pieces_crossing_word_boundaries(no_docs, tmp_path):
    # Add one piece to the model by appending it as field 1 of the serialized protobuf.
    piece = "of▁the".encode()
    (tmp_path / "model").write_bytes(
        MODEL.read_bytes() + bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="crosses"):
        encode(no_docs, tmp_path / "model")


def test_round_trip_job_digests_match_sentencepiece(spark, small, library):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row.doc_id, library.encode(row.text))
        for row in jobs.read_table(spark, small, "documents").collect()
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert_same_rows(jobs.piece_round_trip(spark, small), expected)
