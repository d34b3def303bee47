"""Rule-based filtering of documents that are too short or too repetitive.

A suffix array over a document's words finds its maximal repeats, regardless of length or distance. Their spans are
merged, and the rules limit the fraction of the document they cover and the length of the longest repeat. Long runs
without whitespace, as in Chinese or Japanese, get a second, character-level suffix array with the same thresholds.
Each document is evaluated independently in the scan stage, without a shuffle.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.suffix_arrays import maximal_repeats, union
from tallyline.llm.texts import (
    Words,
    sizes_to_offsets,
    flat_bytes,
    text_batch_slices,
    utf8,
)

SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "repeat_chars bigint, longest_repeat bigint, repeats array<struct<start bigint, end bigint>>, "
    "unspaced_repeat_chars bigint, longest_unspaced_repeat bigint"
)

# Words of at least `UNSPACED_CHARS` characters are treated as unspaced text, at `CHARS_PER_WORD` characters per word.
UNSPACED_CHARS = 100
CHARS_PER_WORD = 6

_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class QualityRules:
    """The minimum repeat length and the thresholds a document must meet. Lengths are in words."""

    shortest_repeat: int = 5
    min_words: int = 10
    max_repeat_words_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 100

    def base_failed(self, metrics: Column) -> Column:
        """Return whether a document has too few words or too high a share of words in repeats."""
        too_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_words_percent * metrics["n_words"]
        )
        return (metrics["n_words"] < self.min_words) | too_repetitive

    def kept(self, metrics: Column) -> Column:
        """Return whether a document passes the base rules and the limits on repeated characters and repeat length."""
        repeat_chars = metrics["repeat_chars"] + metrics["unspaced_repeat_chars"]
        exceeds_coverage = (
            repeat_chars > self.max_covered_fraction * metrics["word_chars"]
        )
        longest_repeat = F.greatest(
            metrics["longest_repeat"],
            metrics["longest_unspaced_repeat"] / CHARS_PER_WORD,
        )
        return ~(
            self.base_failed(metrics)
            | exceeds_coverage
            | (longest_repeat > self.max_longest_repeat)
        )


def compute_quality_metrics(
    text: Column | str, min_repeat_words: int = QualityRules.shortest_repeat
) -> Column:
    """Compute a `METRICS_SCHEMA` struct over the full text, of any length. All metrics are zero for null or empty text.

    ``word_chars`` counts the code points in words, ``n_symbols`` those in `SYMBOLS`, and ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line. ``repeats`` holds the merged spans of all occurrences, including the first, of
    repeated passages of at least `min_repeat_words` words. Spans are zero-based, end-exclusive word offsets.
    ``n_repeat_words`` and ``repeat_chars`` measure their coverage. The two ``unspaced`` metrics count the characters
    of repeated passages within unspaced runs that lie outside those spans.
    """
    if min_repeat_words < 1:
        raise ValueError(f"shortest_repeat must be positive, not {min_repeat_words}")

    @F.arrow_udf(f"struct<{METRICS_SCHEMA}>")
    def repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_metrics(texts[batch], min_repeat_words)
                for batch in text_batch_slices(texts, _BATCH_BYTES)
            ]
        )

    return repetition(utf8(text))


def evaluate_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, `METRICS_SCHEMA` fields, base_failed, kept) for every row, including duplicates and null ids.

    Null and empty texts fail the minimum word count. Other columns are ignored, and empty input returns no rows.
    """
    metrics = F.col("measures")
    metrics_df = docs.select(
        id_column, compute_quality_metrics(text_column, rules.shortest_repeat)
    ).toDF("doc_id", "measures")
    return metrics_df.select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def filter_by_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_rules` marks as kept, unchanged."""
    return docs.filter(
        rules.kept(compute_quality_metrics(text_column, rules.shortest_repeat))
    )


def _compute_batch_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    """Compute metrics for a batch with one suffix array. Texts use disjoint symbol ranges, so they cannot cross-match."""
    words = Words.of(texts)
    text_ids = np.arange(len(texts))
    alphabet_size = len(words.distinct) + 1
    text_id_by_position = np.repeat(text_ids, np.diff(words.bounds) + 1)
    sequence = text_id_by_position * alphabet_size + np.insert(
        words.slots + 1, words.bounds[1:], 0
    )
    starts, ends = maximal_repeats(sequence, min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_id_by_position[starts], ends - starts)

    starts, ends = union(starts, ends)
    span_text_ids = text_id_by_position[starts]
    starts = starts - span_text_ids
    ends = ends - span_text_ids
    span_offsets = np.append(span_text_ids.searchsorted(text_ids), len(span_text_ids))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[span_text_ids], ends - words.bounds[span_text_ids]],
        ["start", "end"],
    )

    data, byte_offsets = flat_bytes(words.distinct)
    cumulative_chars, cumulative_symbols = (
        sizes_to_offsets(
            np.diff(sizes_to_offsets(byte_mask)[byte_offsets])[words.slots]
        )
        for byte_mask in (data & 0xC0 != 0x80, np.isin(data, list(SYMBOLS)))
    )
    unspaced_metrics = _measure_unspaced_repeats(
        words,
        np.diff(cumulative_chars),
        starts,
        ends,
        min_repeat_words * CHARS_PER_WORD,
    )
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(cumulative_chars[words.bounds]),
        "n_symbols": np.diff(cumulative_symbols[words.bounds]),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        "repeat_chars": np.diff(
            sizes_to_offsets(cumulative_chars[ends] - cumulative_chars[starts])[
                span_offsets
            ]
        ),
        "longest_repeat": longest_repeat,
        "repeats": pa.ListArray.from_arrays(span_offsets, spans),
        "unspaced_repeat_chars": unspaced_metrics[0],
        "longest_unspaced_repeat": unspaced_metrics[1],
    }
    return pa.record_batch(metrics).to_struct_array()


def _measure_unspaced_repeats(
    words: Words,
    word_lengths: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_repeat_chars: int,
) -> np.ndarray:
    """Return each text's repeated character count and longest repeat, over unspaced runs outside the given spans."""
    run_indices = np.flatnonzero(word_lengths >= UNSPACED_CHARS)
    run_indices = run_indices[
        starts.searchsorted(run_indices, "right")
        == ends.searchsorted(run_indices, "right")
    ]
    run_text_ids = words.bounds.searchsorted(run_indices, "right") - 1
    metrics = np.zeros((2, len(words.bounds) - 1), np.int64)
    for text_id in np.unique(run_text_ids):
        runs = words.distinct.take(
            words.slots[run_indices[run_text_ids == text_id]]
        ).to_pylist()
        code_points = np.frombuffer(
            b" ".join([*runs, b""]).decode(errors="replace").encode("utf-32-le"), "<i4"
        ).copy()
        # End each run with a unique sentinel so that repeats cannot cross run boundaries.
        code_points[code_points == ord(" ")] = sys.maxunicode + 1 + np.arange(len(runs))
        spans = maximal_repeats(code_points, min_repeat_chars)
        metrics[:, text_id] = np.diff(union(*spans), axis=0).sum(), np.diff(
            spans, axis=0
        ).max(initial=0)
    return metrics


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
