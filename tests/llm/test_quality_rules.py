"""Test suffix arrays and repetition metrics against brute-force implementations."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import jobs
from tallyline.llm.quality_rules import QualityRules, evaluate_rules, filter_by_rules
from tallyline.llm.suffix_arrays import lcp_array, maximal_repeats, suffix_array
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, prose, table, split_words


def common_prefix_length(left: list, right: list) -> int:
    return next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.sampled_from([0, 3, 9]),
    st.integers(1, 4),
)
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(
    body, sentinel, min_length
):
    symbols = [3 * symbol + 1 for symbol in body] + [sentinel]
    positions = range(len(symbols))
    suffix_order = sorted(positions, key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == suffix_order
    expected_lcp = [
        0,
        *(
            common_prefix_length(symbols[a:], symbols[b:])
            for a, b in zip(suffix_order, suffix_order[1:])
        ),
    ]
    assert lcp_array(np.array(symbols), np.array(suffix_order)).tolist() == expected_lcp

    spans = {
        (a, a + common_prefix_length(symbols[a:], symbols[b:]))
        for a in positions
        for b in positions
        if a != b
    }
    spans = {span for span in spans if span[1] - span[0] >= min_length}
    maximal_spans = [
        (a, b)
        for a, b in spans
        if not any(c <= a and b <= d for c, d in spans - {(a, b)})
    ]
    assert list(zip(*maximal_repeats(np.array(symbols), min_length))) == sorted(
        maximal_spans
    )


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    ngram_counts = Counter(
        tuple(words[start : start + 5]) for start in range(len(words) - 4)
    )
    repeat_starts = (
        start
        for start in range(len(words) - 4)
        if ngram_counts[tuple(words[start : start + 5])] > 1
    )
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        sum(len(words[position]) for position in repeat_positions),
        len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words),
    )


BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "base_failed",
)
UNSPACED_COLUMNS = ("unspaced_repeat_chars", "longest_unspaced_repeat")


def test_metrics_match_reference_on_edge_case_documents(odd_docs, no_docs):
    assert_same_rows(
        evaluate_rules(odd_docs).select(*BASE_COLUMNS),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in EDGE_CASE_DOCS],
    )
    assert evaluate_rules(no_docs).isEmpty()


def test_repetition_job_metrics_match_reference(spark, small):
    expected = [
        (row.doc_id, *reference_base_metrics(row.text))
        for row in jobs.read_table(spark, small, "documents").collect()
    ]
    assert_same_rows(
        jobs.repetition_verdicts(spark, small).select(*BASE_COLUMNS), expected
    )


def test_repeat_spans_are_merged_and_do_not_cross_documents(spark):
    docs = table(
        spark, [(1, "a b c x a b c y d e\nd e\nd e"), (2, "a b c x"), (3, "z z z")]
    ).coalesce(1)
    rows = (
        evaluate_rules(docs, QualityRules(shortest_repeat=2))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        ([tuple(span) for span in row.repeats], row.longest_repeat, row.n_dup_lines)
        for row in rows
    ]
    assert actual == [([(0, 3), (4, 7), (8, 14)], 4, 1), ([], 0, 0), ([(0, 3)], 2, 0)]


def test_each_threshold_rejects_documents_independently(spark):
    long_words = " ".join(letter * 40 for letter in "abcde")
    texts = {
        "clean": prose(1, 10),
        "short": prose(1, 9),
        "a fifth repeated": f"a b c d e {prose(2, 40)}a b c d e",
        "over a fifth repeated": f"a b c d e {prose(2, 39)}a b c d e",
        "long words repeated": f"{long_words} {prose(2, 60)}{long_words}",
        "longest repeat allowed": prose(3, 100) + prose(4, 3000) + prose(3, 100),
        "repeat too long": prose(3, 101) + prose(4, 3000) + prose(3, 101),
    }
    evaluated_df = evaluate_rules(
        table(spark, texts.items(), "doc_id string, text string")
    )
    assert {
        row.doc_id: (row.base_failed, row.kept) for row in evaluated_df.collect()
    } == {
        "clean": (False, True),
        "short": (True, False),
        "a fifth repeated": (False, True),
        "over a fifth repeated": (True, False),
        "long words repeated": (False, False),
        "longest repeat allowed": (False, True),
        "repeat too long": (False, False),
    }


def test_detects_repeats_in_text_without_spaces(spark):
    def make_cjk_text(start: int, count: int) -> str:
        return "".join(chr(0x4E00 + start + offset) for offset in range(count))

    passage = f"a b c d {make_cjk_text(0, 100)}"
    suffixes = {
        "one phrase again and again": make_cjk_text(0, 8) * 2000,
        "no repeat": f"{make_cjk_text(0, 3000)} {make_cjk_text(3000, 100)}",
        "too short to count": make_cjk_text(0, 29)
        + make_cjk_text(100, 100)
        + make_cjk_text(0, 29),
        "across two runs": f"{make_cjk_text(0, 600)} and {make_cjk_text(1000, 9000)}{make_cjk_text(0, 600)}",
        "too long": f"{make_cjk_text(0, 601)} and {make_cjk_text(1000, 9000)}{make_cjk_text(0, 601)}",
        "covered by words already": f"{passage} {make_cjk_text(1000, 2000)} {passage}",
    }
    docs = table(
        spark,
        [(name, prose(1, 60) + suffix) for name, suffix in suffixes.items()],
        "doc_id string, text string",
    )
    evaluated_df = evaluate_rules(docs.coalesce(1)).filter("NOT base_failed")
    assert {
        row[0]: row[1:]
        for row in evaluated_df.select("doc_id", *UNSPACED_COLUMNS, "kept").collect()
    } == {
        "one phrase again and again": (16_000, 15_992, False),
        "no repeat": (0, 0, True),
        "too short to count": (0, 0, True),
        "across two runs": (1200, 600, True),
        "too long": (1202, 601, False),
        "covered by words already": (0, 0, True),
    }


def test_filter_preserves_passing_rows(odd_docs):
    assert_same_rows(
        filter_by_rules(odd_docs),
        [row for row in odd_docs.collect() if not reference_base_metrics(row.text)[-1]],
    )


def test_rejects_zero_minimum_repeat_length(odd_docs):
    with pytest.raises(ValueError, match="shortest_repeat"):
        evaluate_rules(odd_docs, QualityRules(shortest_repeat=0))
