"""Token counts per field or section that sum to the document total.

Tokens can cross section boundaries, so encoding sections separately would give incorrect counts. Instead, each document
is encoded once and the tokens' character spans are joined to the section spans. Both lists are sorted and local to one
document, so the interval join runs as a binary search within the task and needs no shuffle.
"""

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import sizes_to_offsets, flat_bytes, batch_slices
from tallyline.llm.vocabularies import broadcast_loader

# Pre-tokenization pattern for GPT-2-style byte-level BPE. The usual \s+(?!\S) is matched in chunks of 1,000 characters
# because it overflows the regex engine's stack on a million consecutive spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"""

# A token that spans several sections is allocated to the first, the last, or the one with the largest character
# overlap (ties go to the earliest section).
ALLOCATION_RULES = ("first", "last", "largest")

COUNTS_SCHEMA = (
    "doc_id bigint, section bigint, name string, start bigint, end bigint, n_tokens bigint, n_crossing bigint, "
    "token_share double, doc_tokens bigint"
)

_BATCH_BYTES = 2**19


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column, appending `separator` to all but the last. Nulls are treated as empty."""
    seps = [separator] * (len(columns) - 1) + [""]
    return F.array(
        *(
            _section(F.lit(name), F.concat_ws("", name, F.lit(sep)))
            for name, sep in zip(columns, seps)
        )
    )


def line_sections(text: Column | str) -> Column:
    """Build one section per line, including its newline. The first is named ``head`` and the rest ``body``."""
    lines = F.regexp_extract_all(text, F.lit(r"[^\n]+\n?|\n"), 0)
    return F.transform(
        lines,
        lambda line, index: _section(
            F.when(index == 0, "head").otherwise("body"), line
        ),
    )


def _section(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), text.alias("text"))


def count_section_tokens(
    docs_df: DataFrame,
    sections: Column,
    ranks_path: str | os.PathLike,
    rule: str = "largest",
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one `COUNTS_SCHEMA` row per document section, using the tiktoken vocabulary at `ranks_path`.

    `sections` is an array of (name, text) structs, e.g. from `fields` or `line_sections`, whose texts concatenate to
    the document. ``section`` is a zero-based index, and ``start`` and ``end`` are code point offsets. ``n_tokens``
    counts the tokens allocated to the section by `rule`, of which ``n_crossing`` cross a section boundary.
    ``token_share`` instead prorates crossing tokens by character overlap. Both ``n_tokens`` and ``token_share`` sum to
    ``doc_tokens``.

    Null text is treated as empty, and a document without sections gets one unnamed, empty section. Documents are never
    truncated. Duplicate rows and null ids are counted normally, and other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"rule must be one of {', '.join(ALLOCATION_RULES)}, not {rule}"
        )
    get_encoder = broadcast_loader(
        docs_df.sparkSession, ranks_path, lambda content: _SpanEncoder(content, pattern)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_offsets = flat_bytes(batch["sections"].flatten().field("text"))[1]
            doc_sizes = np.diff(
                byte_offsets[
                    sizes_to_offsets(batch["sections"].value_lengths().to_numpy())
                ]
            )
            for row_slice in batch_slices(doc_sizes, _BATCH_BYTES):
                yield _count_batch_tokens(batch[row_slice], get_encoder(), rule)

    typed_sections = sections.cast("array<struct<name string, text string>>")
    sections_df = docs_df.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        typed_sections.alias("sections"),
    )
    nonempty = F.when(F.size("sections") > 0, F.col("sections")).otherwise(
        F.array(F.lit(None))
    )
    sanitized = F.transform(
        nonempty,
        lambda s: _section(s["name"], F.make_valid_utf8(F.concat_ws("", s["text"]))),
    )
    return sections_df.withColumn("sections", sanitized).mapInArrow(
        count_partition_tokens, COUNTS_SCHEMA
    )


class _SpanEncoder:
    """Byte-level BPE encoder. Tokens cover contiguous byte ranges, so offsets can be derived from their lengths."""

    def __init__(self, content: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def token_lengths(self, text: bytes) -> np.ndarray:
        return self._lengths[
            self._encoding.encode_to_numpy(text.decode(), disallowed_special=())
        ]


def _count_batch_tokens(
    batch: pa.RecordBatch, encoder: _SpanEncoder, rule: str
) -> pa.RecordBatch:
    """Count tokens per section for a batch of documents, using cumulative offsets across the batch."""
    sections = batch["sections"].flatten()
    sections_per_doc = batch["sections"].value_lengths().to_numpy()
    data, byte_offsets = flat_bytes(sections.field("text"))
    doc_offsets = sizes_to_offsets(sections_per_doc)
    lengths = [
        encoder.token_lengths(text.tobytes())
        for text in np.split(data, byte_offsets[doc_offsets[1:-1]])
    ]

    # A token that contains only part of a multi-byte character is treated as spanning the whole character.
    char_counts = sizes_to_offsets(data & 0xC0 != 0x80)
    token_offsets = sizes_to_offsets(np.concatenate(lengths))
    starts = char_counts[token_offsets[:-1] + 1] - 1
    ends = char_counts[token_offsets[1:]]
    section_bounds = char_counts[byte_offsets]
    n_tokens, n_crossing, shares = _allocate_tokens(starts, ends, section_bounds, rule)

    doc_indices = np.repeat(np.arange(len(batch)), sections_per_doc)
    doc_char_starts = section_bounds[doc_offsets[doc_indices]]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section": np.arange(len(sections)) - doc_offsets[doc_indices],
            "name": sections.field("name"),
            "start": section_bounds[:-1] - doc_char_starts,
            "end": section_bounds[1:] - doc_char_starts,
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "token_share": shares,
            "doc_tokens": np.array([len(token_lengths) for token_lengths in lengths])[
                doc_indices
            ],
        }
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, ...]:
    """Join token spans to section `bounds` and return each section's token count, crossing count and token share."""
    n_sections = len(bounds) - 1
    first = bounds.searchsorted(starts, "right") - 1
    last = bounds.searchsorted(ends, "left") - 1
    n_contained = np.bincount(first[first == last], minlength=n_sections)

    crossing = np.flatnonzero(first < last)
    sections_per_token = (last - first + 1)[crossing]
    token = np.repeat(crossing, sections_per_token)
    group_starts = sizes_to_offsets(sections_per_token)[:-1]
    section = (
        first[token]
        + np.arange(len(token))
        - np.repeat(group_starts, sections_per_token)
    )
    overlap = np.minimum(ends[token], bounds[section + 1]) - np.maximum(
        starts[token], bounds[section]
    )
    sort_key = {"first": section, "last": -section, "largest": -overlap}[rule]
    n_crossing = np.bincount(
        section[np.lexsort((sort_key, token))[group_starts]], minlength=n_sections
    )
    shares = np.bincount(section, overlap / (ends - starts)[token], n_sections)
    return n_contained + n_crossing, n_crossing, n_contained + shares.astype(np.float64)
