"""Text encoding with the tokenizers library, using a per-word cache to avoid repeated tokenization."""

import json
import operator
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyline.llm.texts import Words, sizes_to_offsets, text_batch_slices

# Maximum cached words per worker. Eviction keeps the earliest entries, which tend to be the most frequent words.
WORD_CACHE_SIZE = 2_000_000

_BATCH_BYTES = 2**13
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Tokenizer steps that encode a word independently of its context and pass runs of a-z to the model unchanged:
# normalisers, pre-tokenizers that drop whitespace and split letters from punctuation, and subsequent pre-tokenizers.
_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_FIRST_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_LATER_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Digits"},
)

# ASCII letters with optional trailing punctuation.
_PLAIN_WORD = r"^([A-Za-z]*)([.,;:!?]*)$"


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer config shows that words are encoded independently, token ids are cached per word and only cache
    misses are tokenized. Otherwise, each text is tokenized in full.
    """

    def __init__(self, tokenizer_json: bytes, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _encodes_by_word(json.loads(tokenizer_json))
        normaliser = self._tokenizer.normalizer
        self._folds_case = (
            normaliser is not None and normaliser.normalize_str("A") == "a"
        )
        self._capacity = remembered_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in an array of UTF-8 byte strings."""
        if not self.by_word:
            return _encode_in_batches(self._encode_texts, texts)
        words = Words.of(texts)
        parts = Words.of(self._respelt(words.distinct.view(pa.string())))
        return words.expand(parts.expand(self._look_up(parts.distinct)))

    def _respelt(self, words: pa.Array) -> pa.Array:
        """Normalise words to reduce cardinality without changing their token ids, e.g. "Word," to "word ,"."""
        if self._folds_case:
            words = pc.if_else(
                pc.match_substring_regex(words, _PLAIN_WORD),
                pc.ascii_lower(words),
                words,
            )
        ends_with_punctuation = pc.match_substring_regex(words, r"[.,;:!?]$")
        split_words = pc.replace_substring_regex(
            words.filter(ends_with_punctuation), _PLAIN_WORD, r"\1 \2"
        )
        return pc.replace_with_mask(words, ends_with_punctuation, split_words)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the input words, which are the smaller side, and probe it with the cached words.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_lower_alpha = pc.match_substring_regex(
            words.take(misses), "^[a-z]+$"
        ).to_numpy(zero_copy_only=False)
        new_ids = (
            _encode_in_batches(
                self._encode_letters, words.take(misses[is_lower_alpha])
            ),
            _encode_in_batches(self._encode_words, words.take(misses[~is_lower_alpha])),
        )
        new_indices = np.append(misses[is_lower_alpha], misses[~is_lower_alpha])
        cache_indices[new_indices] = len(self._words) + np.arange(len(new_indices))
        ids = pa.concat_arrays([self._ids, *new_ids])
        cache_size = len(ids) if len(ids) <= self._capacity else self._capacity * 3 // 4
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.take(new_indices)])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_indices)

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode the words as one string to amortize per-call overhead, then split the token ids by offset."""
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(
            map(operator.itemgetter(0), encoded.offsets), np.int64
        )
        word_offsets = token_starts.searchsorted(
            sizes_to_offsets([len(word) + 1 for word in words])
        )
        return pa.ListArray.from_arrays(word_offsets, np.array(encoded.ids, np.int32))

    def _encode_letters(self, words: list[str]) -> pa.ListArray:
        """Encode a-z words directly with the model, skipping the costly normalisation and pre-tokenization steps."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words], _TOKEN_IDS_TYPE
        )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    batches = (
        texts[row_slice].to_numpy(zero_copy_only=False)
        for row_slice in text_batch_slices(texts, _BATCH_BYTES)
    )
    encoded = (
        encode([text.decode(errors="replace") for text in batch]) for batch in batches
    )
    return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded])


def _encodes_by_word(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _FIRST_PRE_TOKENIZERS)
        and all(matches_any(step, _LATER_PRE_TOKENIZERS) for step in pre_tokenizers[1:])
        and all(
            matches_any(step, _NORMALISERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            re.search(rf"\s|{_PLAIN_WORD}", token["content"])
            for token in config.get("added_tokens", ())
        )
        and not config["model"].get("dropout")
    )
