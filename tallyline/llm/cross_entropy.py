"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The target and background language models count word n-grams over all of their texts. To be comparable, they use the same
order and smoothing, the background counts are scaled to the target's size, and they share a vocabulary consisting of
every word in either corpus plus an end-of-sequence (EOS) token. For each model::

    P(w)     = (count(w) + pseudo_count) / (tokens + pseudo_count * size of the vocabulary)
    P(w | h) = (count(h w) + prior * P(w | h without its first word)) / (count(h) + prior)

Scoring is leave-one-out: a document's own n-grams are subtracted from the counts, so it gains nothing from being in the
training data. No n-grams are pruned: the count table is sharded across buckets (see `block_join`) and never collected
in one place. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.llm.block_join import BLOCK_BYTES, Request, join_by_blocks
from tallyline.llm.texts import (
    Words,
    binary_array,
    hashes,
    batch_slices,
    text_batch_slices,
    utf8,
)
from tallyline.llm.varints import pack, unpack

SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_entropy double, background_entropy double, score double"

# Sentinel hashes for the BOS and EOS tokens. Key 0 holds the total token count.
_BEGIN, _END = 1, 2

_BLOCKS_PER_BUCKET = 2
_SCORING_BATCH_TOKENS = 2**16


@dataclass(frozen=True)
class SmoothingSettings:
    """Hyperparameters for both models: the maximum n-gram order and the smoothing weights in the module docstring."""

    order: int = 2
    prior: float = 1000.0
    pseudo_count: float = 0.5

    def __post_init__(self) -> None:
        if min(self.order, self.prior, self.pseudo_count) <= 0:
            raise ValueError(f"order, prior and pseudo_count must be positive: {self}")


@dataclass(frozen=True)
class Listed:
    """A table of any size whose id column selects documents. Null and unknown ids are ignored."""

    ids: DataFrame


def cross_entropy_difference(
    docs_df: DataFrame,
    target: Column | Listed | DataFrame,
    smoothing: SmoothingSettings = SmoothingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's cross-entropy under both models, in bits per token; see `SCORES_SCHEMA`.

    ``score`` is target loss minus background loss, so lower scores mean greater similarity to the target. The
    background corpus is all of `docs_df`. `target` is a predicate on `docs_df` (null is treated as false), a
    `Listed` selecting some of its documents, or a separate DataFrame of texts.

    Tokens are the ASCII-lowercased words plus EOS; a null or empty text is scored on EOS alone. Texts are never
    truncated. Every row is counted and returned, including duplicates and null ids, and other columns are ignored. A
    model with no training text other than the document itself is uniform over the vocabulary. Empty input returns no
    rows.
    """

    def tag_corpus(
        df: DataFrame, doc_id: Column, in_target: Column, in_background: bool
    ) -> DataFrame:
        return df.select(
            doc_id.cast("bigint").alias("doc_id"),
            F.coalesce(in_target, F.lit(False)).alias("in_target"),
            F.lit(in_background).alias("in_background"),
            utf8(text_column).alias("text"),
        )

    corpus_df = tag_corpus(
        docs_df,
        F.col(id_column),
        target if isinstance(target, Column) else F.lit(False),
        True,
    )
    if isinstance(target, DataFrame):
        corpus_df = corpus_df.union(tag_corpus(target, F.lit(None), F.lit(True), False))
    vocab_size = _vocabulary_size(corpus_df, block_bytes)
    metrics.record("cross_entropy.vocabulary", vocab_size)
    return join_by_blocks(
        corpus_df,
        lambda block: _BlockNgrams(block, smoothing.order).counts(),
        _NgramCountBucket,
        lambda block, packed_counts: _score_block(
            block, unpack(packed_counts).reshape(-1, 2), vocab_size, smoothing
        ),
        SCORES_SCHEMA,
        _BLOCKS_PER_BUCKET,
        block_bytes,
        (
            target.ids.select(F.col(id_column).cast("bigint"))
            if isinstance(target, Listed)
            else None
        ),
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))


def _vocabulary_size(corpus_df: DataFrame, block_bytes: int) -> int:
    """Count the distinct words across all texts, plus one for EOS."""

    def hash_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], block_bytes):
                yield pa.record_batch(
                    {
                        "word": hashes(_words(batch["text"][row_slice]).distinct).view(
                            np.int64
                        )
                    }
                )

    return (
        corpus_df.select("text")
        .mapInArrow(hash_distinct_words, "word bigint")
        .distinct()
        .count()
        + 1
    )


class _BlockNgrams:
    """The n-grams of a block, with its texts concatenated and each wrapped in BOS and EOS tokens.

    `keys` holds the distinct n-gram hashes in ascending order. ``slots[n - 1][p]`` is the index into `keys` of the
    n-gram ending at position p. `members` holds per-text membership masks for the target and background corpora.
    """

    def __init__(self, block: pa.RecordBatch, order: int):
        words = _words(block["text"])
        self.bounds = words.bounds + 2 * np.arange(len(words.bounds))
        self.members = [
            block[column].to_numpy(zero_copy_only=False)
            for column in ("in_target", "in_background")
        ]
        if "listed" in block.column_names:
            self.members[0] = block["listed"].to_numpy(zero_copy_only=False)
        boundary_tokens = np.tile(np.array([_BEGIN, _END], np.uint64), len(block))
        tokens = np.insert(
            hashes(words.distinct)[words.slots],
            np.repeat(words.bounds, 2)[1:-1],
            boundary_tokens,
        )

        encoded_by_order, ngrams = [], tokens
        for n in range(1, order + 1):
            if n > 1:
                ngrams = _splitmix64_finalize(np.roll(ngrams, 1)) + tokens
                ngrams[self.bounds[:-1]] = _END + n
            encoded = pa.array(ngrams).dictionary_encode()
            encoded_by_order.append(
                (encoded.dictionary.to_numpy(), encoded.indices.to_numpy())
            )
        all_keys = np.concatenate(
            [np.zeros(1, np.uint64), *(distinct for distinct, _ in encoded_by_order)]
        )
        self.keys, key_idx = np.unique(all_keys, return_inverse=True)
        offsets = np.cumsum([1, *(len(distinct) for distinct, _ in encoded_by_order)])
        self.slots = [
            key_idx[offset:].astype(np.int32)[codes]
            for offset, (_, codes) in zip(offsets, encoded_by_order)
        ]

    def counts(self) -> Request:
        """Build a request with each key's count in the block's target and background texts."""
        counts = np.zeros((len(self.keys), 2), np.int32)
        for corpus_idx, in_corpus in enumerate(self.members):
            token_mask = np.repeat(in_corpus, np.diff(self.bounds))
            counts[0, corpus_idx] = token_mask.sum() - in_corpus.sum()
            for key_idx in self.slots:
                counts[:, corpus_idx] += np.bincount(
                    key_idx[token_mask], minlength=len(self.keys)
                )
        offsets = np.arange(len(self.keys) + 1)
        return Request(
            self.keys,
            binary_array(self.keys.view(np.uint8), 8 * offsets),
            pack(counts.ravel(), 2 * offsets),
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class _NgramCountBucket:
    """Corpus-wide target and background counts for the n-grams in one bucket."""

    def __init__(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._counts = np.empty((0, 2), np.int64)

    def hear(self, keys: np.ndarray, amounts: np.ndarray) -> None:
        encoded = pa.array(
            np.concatenate([self._keys, keys.view(np.uint64)])
        ).dictionary_encode()
        key_idx = encoded.indices.to_numpy()
        counts = np.vstack([self._counts, unpack(amounts).reshape(-1, 2)])
        self._keys = encoded.dictionary.to_numpy()
        self._counts = np.column_stack(
            [np.bincount(key_idx, column).astype(np.int64) for column in counts.T]
        )

    def answer(self, keys: np.ndarray) -> pa.Array:
        key_idx = pc.index_in(keys.view(np.uint64), pa.array(self._keys)).to_numpy()
        return pack(self._counts[key_idx].ravel(), 2 * np.arange(len(key_idx) + 1))


def _score_block(
    block: pa.RecordBatch,
    global_counts: np.ndarray,
    vocab_size: int,
    smoothing: SmoothingSettings,
) -> pa.Table:
    ngrams = _BlockNgrams(block, smoothing.order)
    lengths = np.diff(ngrams.bounds)
    losses = [
        _compute_losses(ngrams, text_slice, global_counts, vocab_size, smoothing)
        for text_slice in batch_slices(lengths, _SCORING_BATCH_TOKENS)
    ]
    target, background = np.hstack(losses) / (lengths - 1)
    scores = {
        "n_tokens": lengths - 1,
        "target_entropy": target,
        "background_entropy": background,
    }
    return pa.table(
        {"doc_id": block["doc_id"], **scores, "score": target - background}
    ).filter(block["in_background"])


def _compute_losses(
    ngrams: _BlockNgrams,
    text_slice: slice,
    global_counts: np.ndarray,
    vocab_size: int,
    smoothing: SmoothingSettings,
) -> np.ndarray:
    """Return the total loss of each text in `text_slice`: row 0 for the target model, row 1 for the background."""
    offsets = ngrams.bounds[text_slice.start : text_slice.stop + 1]
    lengths = np.diff(offsets)
    text_idx = np.repeat(np.arange(len(lengths)), lengths)
    scored_idx = np.delete(np.arange(len(text_idx)), offsets[:-1] - offsets[0])
    key_idx_by_order = [key_idx[offsets[0] : offsets[-1]] for key_idx in ngrams.slots]
    own_counts = [
        _count_occurrences(text_idx * len(ngrams.keys) + key_idx)
        for key_idx in key_idx_by_order
    ]
    corpus_counts = [global_counts[key_idx] for key_idx in key_idx_by_order]
    token_totals = global_counts[0]

    losses = []
    for corpus_idx, in_corpus in enumerate(ngrams.members):
        in_corpus = in_corpus[text_slice]
        counts = [
            corpus[:, corpus_idx] - own * in_corpus[text_idx]
            for corpus, own in zip(corpus_counts, own_counts)
        ]
        remaining_tokens = (token_totals[corpus_idx] - (lengths - 1) * in_corpus)[
            text_idx[scored_idx]
        ]
        # Scaling up the smoothing weights is equivalent to scaling the counts down to the target's size.
        scale = token_totals[corpus_idx] / token_totals[0] if token_totals.all() else 1
        pseudo_count = scale * smoothing.pseudo_count
        prior = scale * smoothing.prior
        probs = (counts[0][scored_idx] + pseudo_count) / (
            remaining_tokens + pseudo_count * vocab_size
        )
        for context_counts, ngram_counts in zip(counts, counts[1:]):
            probs = (ngram_counts[scored_idx] + prior * probs) / (
                context_counts[scored_idx - 1] + prior
            )
        losses.append(np.bincount(text_idx[scored_idx], -np.log2(probs)))
    return np.array(losses)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
