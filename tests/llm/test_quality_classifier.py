"""Test the byte-level quality classifier's gradients, full-text coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.functions.draws import lot
from tallyline.llm import jobs
from tallyline.llm.byte_network import CHUNK_BYTES, FILTER_WIDTH, ByteNetwork, Chunks
from tallyline.llm.quality_classifier import filter_by_quality_score, score, train
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, prose, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def garbled(seed: int, words: int) -> str:
    return "@@ ".join(prose(seed, words).split())


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents and labels: clean texts are labeled 1, fully or partially garbled texts 0."""
    generators = (
        lambda n: prose(n, 60),
        lambda n: garbled(n, 60),
        lambda n: prose(n, 20) + garbled(n, 40),
    )
    docs = table(spark, [(n, generators[max(n % 4 - 1, 0)](n)) for n in range(120)])
    return with_conflicting_columns(docs), table(
        spark, [(n, int(n % 4 < 2)) for n in range(120)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def network(examples):
    return train(*examples, steps=150)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(rng)
    network.output[:] = rng.normal(size=network.output.shape)
    batch = rng.integers(0, 257, (CHUNK_BYTES, 6)), np.array([0.0, 1.0, 1.0])
    for weights, gradient in zip(network, network.loss_and_gradient(*batch)[1]):
        direction = gradient / np.linalg.norm(gradient)
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weights += step * direction
            losses.append(network.loss_and_gradient(*batch)[0])
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


@pytest.mark.parametrize(
    "length",
    [0, 3, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - 4, 255],
)
def test_chunks_cover_every_convolution_window(length):
    chunks = Chunks(pa.array([b"before", bytes(range(length)), b"after"]))
    text_chunks = [
        bytes(int(byte) for byte in chunk if byte < 256)
        for chunk in chunks.symbols(chunks.owners == 1).T
    ]
    assert set().union(*text_chunks) == set(range(length))
    for start in range(length - FILTER_WIDTH + 1):
        assert any(
            bytes(range(start, start + FILTER_WIDTH)) in chunk for chunk in text_chunks
        )


def reference_probability(network: ByteNetwork, text: bytes) -> float:
    symbols = [*text, *[256] * (CHUNK_BYTES - len(text))]
    last_start = len(symbols) - CHUNK_BYTES
    features = []
    for start in [*range(0, last_start, CHUNK_BYTES - FILTER_WIDTH + 1), last_start]:
        responses = [
            sum(
                network.embedding[symbols[position + tap]] @ network.filters[tap]
                for tap in range(FILTER_WIDTH)
            )
            for position in range(start, start + CHUNK_BYTES - FILTER_WIDTH + 1)
        ]
        features.append(
            np.tanh(np.max(responses, axis=0) @ network.dense + network.dense_bias)
        )
    pooled = np.concatenate([np.mean(features, axis=0), np.max(features, axis=0)])
    return 1 / (1 + np.exp(-(pooled @ network.output + network.output_bias[0])))


def test_forward_pass_matches_reference(network):
    scaled_network = network._replace(output=network.output / 10)
    mixed_text = (prose(1, 40) + "𠀋é\x00" + garbled(2, 60)).encode()
    texts = [mixed_text[:length] for length in (0, 1, 127, 128, 129, 252, 253, 700)]
    expected = [reference_probability(scaled_network, text) for text in texts]
    assert np.ptp(expected) > 0.1 and scaled_network.probabilities(
        pa.array(texts)
    ) == pytest.approx(expected, abs=1e-6)


def test_garbled_suffix_lowers_score_of_very_long_text(network):
    long_text = prose(1000, 100_000)
    clean_score, garbled_score = network.probabilities(
        pa.array([long_text.encode(), (long_text + garbled(1, 40)).encode()])
    )
    assert 1 - garbled_score > 10 * (1 - clean_score)


def test_score_depends_only_on_text(odd_docs, network):
    scored_rows = odd_docs.select("text", score(network)).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCS)
    for text, probability in scored_rows:
        assert 0 <= probability <= 1
        assert probability == pytest.approx(
            network.probabilities(pa.array([(text or "").encode()]))[0], abs=1e-8
        )


def test_filter_preserves_accepted_rows(spark, network, no_docs):
    rows = [
        (1, prose(500, 50)),
        (1, prose(500, 50)),
        (None, prose(501, 50)),
        (2, garbled(502, 50)),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    assert_same_rows(
        filter_by_quality_score(docs, network),
        docs.filter("NOT doc_id <=> 2").collect(),
    )
    assert filter_by_quality_score(no_docs, network).isEmpty()


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, network
):
    docs, labels = examples
    extra_docs = with_conflicting_columns(
        table(spark, [(900, "disputed"), (901, "unrated"), (None, "nameless")])
    )
    invalid_labels = table(
        spark,
        [(900, 0), (900, 1), (901, None), (901, 7), (None, 1), (999, 0)],
        LABELS_SCHEMA,
    )
    retrained = train(
        docs.union(docs).union(extra_docs).repartition(5),
        labels.union(labels).union(invalid_labels),
        steps=150,
    )
    assert all(
        np.array_equal(expected, actual) for expected, actual in zip(network, retrained)
    )


@pytest.mark.parametrize(
    ("bounds", "rows"), [({"max_rows": 7}, 7), ({"max_bytes": 35}, 3)]
)
def test_training_sample_respects_row_and_byte_limits(spark, bounds, rows):
    docs = spark.range(50).selectExpr(
        "id AS doc_id", "'ten bytes.' AS text", "int(id % 2) AS quality"
    )
    with metrics.collect() as stats:
        train(docs, docs, steps=1, **bounds)
    assert stats["quality_classifier.training_rows"] == rows


def test_very_long_texts_first_in_sampling_order_do_not_displace_other_examples(
    spark, examples
):
    docs, labels = examples
    first_ids = [
        row.doc_id
        for row in labels.filter("quality = 1")
        .orderBy(lot(0, "doc_id"))
        .limit(4)
        .collect()
    ]
    sizes = F.map_from_arrays(
        F.lit(first_ids), F.lit([size * 2**20 for size in (17, 17, 15, 33)])
    )
    padded_docs = docs.withColumn(
        "text",
        F.coalesce(F.rpad("text", sizes[F.col("doc_id")], F.col("text")), "text"),
    )
    with metrics.collect() as stats:
        network = train(padded_docs, labels, steps=150)
    assert (
        stats["quality_classifier.training_rows"],
        stats["quality_classifier.oversized_texts"],
    ) == (117, 1)
    unseen_docs = table(
        spark, [(n, (garbled, prose)[n % 2](n, 60)) for n in range(500, 540)]
    )
    assert_same_rows(
        filter_by_quality_score(unseen_docs, network),
        unseen_docs.filter("doc_id % 2 = 1").collect(),
    )


def test_training_samples_minority_class_or_raises(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "space(IF(id = 7, 100, 10)) AS text", "id != 7 AS quality"
    )
    assert train(docs, docs, max_rows=5, steps=1).output.any()
    with pytest.raises(ValueError, match="each label"):
        train(docs, docs, max_bytes=99)


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path):
    docs, labels = examples
    scores = []
    for quality in (
        F.col("quality"),
        F.abs(F.col("quality") - jobs.held_out().cast("int")),
    ):
        data_dir = f"{tmp_path}/{len(scores)}"
        docs.write.parquet(f"{data_dir}/documents.parquet")
        labels.withColumn("quality", quality).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        scores.append(sorted(jobs.quality_scores(spark, data_dir).collect()))
    assert scores[0] == scores[1] and any(row.held_out for row in scores[0])


@pytest.mark.parametrize(("labelled", "share"), [([], 0.5), ([(0, 1), (4, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, odd_docs, labelled, share
):
    network = train(odd_docs, table(spark, labelled, LABELS_SCHEMA))
    assert_same_rows(odd_docs.select(score(network)).distinct(), [(share,)])


def test_held_out_recall_meets_per_class_thresholds(spark, medium):
    scored_df = jobs.quality_scores(spark, medium)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scored_df.join(
        F.broadcast(jobs.read_table(spark, medium, "labels")), "doc_id", "left"
    ).collect()
    assert len(rows) == jobs.read_table(spark, medium, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    correct_by_label = [
        [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        for label in (0, 1)
    ]
    assert np.mean(correct_by_label[0]) >= 0.8 and np.mean(correct_by_label[1]) >= 0.98
