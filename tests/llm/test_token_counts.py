"""Test per-section token counts against offsets from the tokenizers library with the same vocabulary."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm import jobs
from tallyline.llm.token_counts import (
    ALLOCATION_RULES,
    count_section_tokens,
    fields,
    line_sections,
)
from tallyline.llm.vocabularies import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, EDGE_CASE_TEXTS, prose, table

RANKS = tokenizer_file(jobs.BYTE_RANKS)


@pytest.fixture(scope="module")
def spans_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force(sections: list[str], spans: list[tuple], rule: str) -> list[tuple]:
    bounds = list(
        itertools.pairwise(itertools.accumulate(map(len, sections), initial=0))
    )
    token_counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    shares = [0.0] * len(sections)
    for start, end in spans:
        overlaps = {
            index: min(end, b) - max(start, a) for index, (a, b) in enumerate(bounds)
        }
        overlaps = {
            index: overlap for index, overlap in overlaps.items() if overlap > 0
        }
        assigned_section = {
            "first": min(overlaps),
            "last": max(overlaps),
            "largest": max(overlaps, key=overlaps.get),
        }[rule]
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += len(overlaps) > 1
        for index, overlap in overlaps.items():
            shares[index] += overlap / (end - start)
    return [
        (index, *bounds[index], *counts, len(spans))
        for index, counts in enumerate(zip(token_counts, crossing_counts, shares))
    ]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocates_tokens_crossing_random_section_boundaries(spark, spans_of, rule):
    rng, rows, expected = random.Random(2), [], []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS[1:], prose(1, 40)]):
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=12)), len(text)]
        sections = [text[start:end] for start, end in itertools.pairwise(boundaries)]
        rows.append(
            (doc_id, [{"name": "part", "text": section} for section in sections])
        )
        expected += [
            (doc_id, *row) for row in brute_force(sections, spans_of(text), rule)
        ]
    docs = table(
        spark, rows, "doc_id bigint, parts array<struct<name string, text string>>"
    ).coalesce(2)
    assert sum(row[5] for row in expected) > 30
    assert_same_rows(
        count_section_tokens(docs, F.col("parts"), RANKS, rule).drop("name"), expected
    )


def test_allocates_token_spanning_two_fields(spark):
    docs = table(
        spark,
        [(1, "Hel", "lo world"), (2, None, "Hello")],
        "doc_id bigint, title string, body string",
    )
    counts_df = count_section_tokens(docs, fields("title", "body", separator=""), RANKS)
    expected = [
        (1, "title", 1, 0.6),
        (1, "body", 1, 1.4),
        (2, "title", 0, 0.0),
        (2, "body", 1, 1.0),
    ]
    assert_same_rows(
        counts_df.select("doc_id", "name", "n_tokens", "token_share"), expected
    )


def test_line_token_counts_sum_to_total_for_edge_case_documents(
    odd_docs, no_docs, spans_of
):
    rows = count_section_tokens(odd_docs, line_sections("text"), RANKS).collect()
    totals = [(doc_id, len(spans_of(text))) for doc_id, text in EDGE_CASE_DOCS]
    assert_same_rows(
        [(row.doc_id, row.doc_tokens) for row in rows if row.section == 0], totals
    )
    assert sum(row.n_tokens for row in rows) == sum(
        token_count for _, token_count in totals
    )
    assert [tuple(row) for row in rows if row.doc_id == 0] == [
        (0, 0, None, 0, 0, 0, 0, 0.0, 0)
    ]
    assert count_section_tokens(no_docs, line_sections("text"), RANKS).isEmpty()


def test_handles_very_long_whitespace_runs(spark, spans_of):
    docs = [
        (length, "a" + "\n" * length + " b" + " " * length)
        for length in (999, 1000, 1001, 2001)
    ]
    counts_df = count_section_tokens(
        table(spark, [*docs, (0, " " * 2_000_000 + "a")]), fields("text"), RANKS
    )
    expected = [(doc_id, len(spans_of(text))) for doc_id, text in docs]
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), [*expected, (0, 2_000_000)]
    )


def test_section_token_counts_job_matches_reference_tokenizer(spark, small, spans_of):
    docs = jobs.read_table(spark, small, "documents").collect()
    totals_df = (
        jobs.section_token_counts(spark, small)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"), F.max("end"))
    )
    assert_same_rows(
        totals_df,
        [(row.doc_id, len(spans_of(row.text)), len(row.text)) for row in docs],
    )


def test_rejects_unknown_allocation_rule(no_docs):
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(no_docs, line_sections("text"), RANKS, "middle")
