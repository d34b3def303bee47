"""Tests for cross-entropy difference scoring against a brute-force leave-one-out reference."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.cross_entropy import (
    Listed,
    SmoothingSettings,
    cross_entropy_difference,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, prose, table

BEGIN, END = "begin mark", "end mark"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [BEGIN] * (order - 1) + (text or "").encode().lower().split() + [END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def count_ngrams(texts: list, order: int) -> Counter:
    """Count the occurrences of each n-gram up to `order` and of each context."""
    suffixes = [
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    ]
    return Counter(("gram", suffix) for suffix in suffixes) + Counter(
        ("context", suffix[:-1]) for suffix in suffixes
    )


def get_vocabulary(counts: Counter) -> list[tuple]:
    return [ngram for kind, ngram in counts if kind == "gram" and len(ngram) == 1]


def probability(
    ngram: tuple, get_count, vocab_size: int, scale: float, smoothing: SmoothingSettings
) -> float:
    count = scale * get_count(("gram", ngram[-1:]))
    total = scale * get_count(("context", ()))
    prob = (count + smoothing.pseudo_count) / (
        total + smoothing.pseudo_count * vocab_size
    )
    for length in range(2, len(ngram) + 1):
        count = scale * get_count(("gram", ngram[-length:]))
        total = scale * get_count(("context", ngram[-length:-1]))
        prob = (count + smoothing.prior * prob) / (total + smoothing.prior)
    return prob


def brute_force(
    docs: list[tuple], external_texts: list[str], smoothing: SmoothingSettings
) -> list[tuple]:
    """Compute leave-one-out target and background cross-entropies for (doc_id, text, in_target) rows.

    `external_texts` are additional target texts from outside the corpus.
    """
    target = count_ngrams(
        [*external_texts, *(text for _, text, in_target in docs if in_target)],
        smoothing.order,
    )
    background = count_ngrams([text for _, text, _ in docs], smoothing.order)
    totals = target["context", ()], background["context", ()]
    rows = []
    vocab_size = len(get_vocabulary(target + background))
    for doc_id, text, in_target in docs:
        doc_counts, ngrams, entropies = (
            count_ngrams([text], smoothing.order),
            extract_ngrams(text, smoothing.order),
            [],
        )
        for model, in_model, scale in (
            (target, in_target, 1),
            (background, True, totals[0] / totals[1] or 1),
        ):
            probs = [
                probability(
                    ngram,
                    lambda key: model[key] - in_model * doc_counts[key],
                    vocab_size,
                    scale,
                    smoothing,
                )
                for ngram in ngrams
            ]
            entropies.append(-math.fsum(map(math.log2, probs)) / len(ngrams))
        rows.append((doc_id, len(ngrams), *entropies))
    return rows


def sort_by_score(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: round(row[2] + row[3], 9))


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2**20), (2, 20_000), (3, 50_000)]
)
def test_edge_case_scores_match_brute_force(odd_docs, order, block_bytes):
    smoothing = SmoothingSettings(order, prior=3, pseudo_count=0.2)
    actual = cross_entropy_difference(
        odd_docs, F.col("doc_id") % 2 == 0, smoothing, block_bytes=block_bytes
    ).collect()
    labeled_docs = [
        (doc_id, text, doc_id is not None and doc_id % 2 == 0)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        sort_by_score(row[:4] for row in actual),
        sort_by_score(brute_force(labeled_docs, [], smoothing)),
    )
    assert all(
        row.score == row.target_entropy - row.background_entropy for row in actual
    )


@pytest.mark.parametrize(
    "ids", [[], [None, 10**15, *(doc_id for doc_id, _ in 2 * EDGE_CASE_DOCS[::3])]]
)
def test_selects_target_by_document_id(spark, odd_docs, ids):
    target_ids = Listed(table(spark, [(doc_id, "ignored") for doc_id in ids]))
    actual = cross_entropy_difference(
        odd_docs, target_ids, block_bytes=20_000
    ).collect()
    labeled_docs = [
        (doc_id, text, doc_id is not None and doc_id in ids)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        sort_by_score(row[:4] for row in actual),
        sort_by_score(brute_force(labeled_docs, [], SmoothingSettings())),
    )


def test_texts_are_shuffled_once_without_broadcasting_labels(spark, medium):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    scores_df = jobs.cross_entropy_scores(session, medium)
    assert (
        len(scores_df.collect()) == jobs.read_table(spark, medium, "documents").count()
    )
    plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((\w+)#[^)]*\), (\w+), \[plan_id=(\d+)", plan
    )
    assert plan.count("documents.parquet") == 1
    assert [(key, origin) for key, origin, _ in set(shuffles)].count(
        ("block", "REPARTITION_BY_NUM")
    ) == 1


@pytest.mark.parametrize("outside", [[], ["the cat sat on the mat", None, "the cat"]])
def test_supports_external_target_corpus(spark, outside):
    docs = [(1, "The cat sat"), (2, "dogs bark at dogs"), (3, "dogs sat")]
    scores_df = cross_entropy_difference(
        table(spark, docs), table(spark, [(text,) for text in outside], "text string")
    )
    assert_same_rows(
        scores_df.drop("score"),
        brute_force([(*doc, False) for doc in docs], outside, SmoothingSettings()),
    )


def test_conditional_probabilities_sum_to_one():
    smoothing = SmoothingSettings(3, prior=2)
    counts = count_ngrams([prose(1, 300), "ba ba ba ke", ""], 3)
    vocab = get_vocabulary(counts)
    for context in ((BEGIN, BEGIN), (b"ba", b"ba"), (b"unseen", b"ke")):
        total = sum(
            probability(context + word, counts.__getitem__, len(vocab), 0.5, smoothing)
            for word in vocab
        )
        assert total == pytest.approx(1)


def test_handles_empty_and_single_document_corpora(spark, no_docs):
    assert cross_entropy_difference(no_docs, F.lit(True)).isEmpty()
    assert cross_entropy_difference(
        no_docs, Listed(table(spark, [(1, "absent")]))
    ).isEmpty()
    scores_df = cross_entropy_difference(table(spark, [(1, "word")]), F.lit(True))
    assert_same_rows(scores_df, [(1, 2, 1.0, 1.0, 0.0)])


def test_held_out_low_quality_documents_score_higher(spark, medium):
    labels_df = jobs.read_table(spark, medium, "labels").filter(jobs.held_out())
    rows = jobs.cross_entropy_scores(spark, medium).join(labels_df, "doc_id").collect()
    low_quality, high_quality = (
        np.array([row.score for row in rows if row.quality == label])
        for label in (0, 1)
    )
    assert np.mean(low_quality[:, None] > high_quality) >= 0.85


def test_rejects_zero_pseudo_count():
    with pytest.raises(ValueError, match="pseudo_count"):
        SmoothingSettings(pseudo_count=0)
