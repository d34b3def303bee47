"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks that cover it fully. Each chunk's byte embeddings pass through a convolution,
max pooling and a dense layer to produce its features. The features are then mean- and max-pooled across chunks to
predict a single probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyline.llm.texts import sizes_to_offsets, flat_bytes

CHUNK_BYTES = 128
FILTER_WIDTH = 5
# Adjacent chunks overlap so that every filter-width window of bytes is fully contained in one chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1

EMBEDDING_SIZE, FILTERS, FEATURES = 12, 32, 16

# Token id used to pad texts shorter than one chunk.
_PADDING_ID = 256

_CHUNKS_PER_BATCH = 32
_CHUNKS_PER_PASS = 4096

_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05


class Chunks:
    """Overlapping chunks of a batch of texts. Text i's chunks start at ``bounds[i]``; an empty text has one chunk."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flat_bytes(texts)
        self._data = np.append(data, np.uint8(0))
        last_starts = np.maximum(np.diff(text_offsets) - CHUNK_BYTES, 0)
        self.counts = -(-last_starts // CHUNK_STRIDE) + 1
        self.bounds = sizes_to_offsets(self.counts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        # Shift the last chunk back to align with the end of the text.
        relative_starts = np.minimum(
            (np.arange(self.bounds[-1]) - self.bounds[self.owners]) * CHUNK_STRIDE,
            last_starts[self.owners],
        )
        self._starts, self._ends = (
            text_offsets[self.owners] + relative_starts,
            text_offsets[self.owners + 1],
        )

    def symbols(self, chunk_idx: np.ndarray | slice) -> np.ndarray:
        """Return the padded token ids of the selected chunks, one chunk per column."""
        positions = self._starts[chunk_idx] + np.arange(CHUNK_BYTES)[:, None]
        return np.where(
            positions < self._ends[chunk_idx],
            self._data.take(positions, mode="clip"),
            np.intp(_PADDING_ID),
        )


class ByteNetwork(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random hidden layers and a zero output layer, which predicts 0.5 for every text."""
        return cls(
            rng.normal(0, 0.3, (_PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(
                0,
                (FILTER_WIDTH * EMBEDDING_SIZE) ** -0.5,
                (FILTER_WIDTH, EMBEDDING_SIZE, FILTERS),
            ),
            rng.normal(0, FILTERS**-0.5, (FILTERS, FEATURES)),
            np.zeros(FEATURES),
            np.zeros(2 * FEATURES),
            np.zeros(1),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict a probability for each text, using all of its chunks."""
        chunks, tables = Chunks(texts), self._tables()
        feature_sums = np.zeros((len(texts), FEATURES))
        feature_maxima = np.full((len(texts), FEATURES), -np.inf)
        for start in range(0, len(chunks.owners), _CHUNKS_PER_PASS):
            chunk_slice = slice(start, start + _CHUNKS_PER_PASS)
            token_ids = chunks.symbols(chunk_slice)
            batches = np.split(
                token_ids,
                range(_CHUNKS_PER_BATCH, token_ids.shape[1], _CHUNKS_PER_BATCH),
                axis=1,
            )
            features = self._features(
                np.concatenate(
                    [_convolve(tables, batch).max(axis=0) for batch in batches]
                )
            )
            text_idx, text_starts = np.unique(
                chunks.owners[chunk_slice], return_index=True
            )
            feature_sums[text_idx] += np.add.reduceat(features, text_starts)
            feature_maxima[text_idx] = np.maximum(
                feature_maxima[text_idx], np.maximum.reduceat(features, text_starts)
            )
        return self._combine(
            np.hstack([feature_sums / chunks.counts[:, None], feature_maxima])
        )

    def loss_and_gradient(
        self, token_ids: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean log loss and its gradient. Every text must have the same number of chunks in `token_ids`."""
        activations = _convolve(self._tables(), token_ids)
        max_positions = activations.argmax(axis=0)
        maxima = np.take_along_axis(activations, max_positions[None], axis=0)[0]
        features = self._features(maxima).reshape(len(labels), -1, FEATURES)
        pooled = np.hstack([features.mean(axis=1), features.max(axis=1)])
        probs = self._combine(pooled)
        loss = -np.log(np.maximum(np.where(labels, probs, 1 - probs), 1e-300)).mean()

        grad_logits = (probs - labels) / len(labels)
        grad_mean_pool, grad_max_pool = np.split(
            np.outer(grad_logits, self.output)[:, None], 2, axis=2
        )
        is_max = (
            np.arange(features.shape[1])[:, None] == features.argmax(axis=1)[:, None]
        )
        grad_dense = (
            (grad_mean_pool / features.shape[1] + grad_max_pool * is_max)
            * (1 - features**2)
        ).reshape(-1, FEATURES)
        grad_maxima = (grad_dense @ self.dense.T).ravel()
        # Max pooling routes the gradient only to the bytes in each filter's argmax window.
        chunk_idx = np.arange(token_ids.shape[1])[:, None]
        grad_tables = []
        for tap in range(FILTER_WIDTH):
            flat_idx = token_ids[max_positions + tap, chunk_idx] * FILTERS + np.arange(
                FILTERS
            )
            grad_tables.append(
                np.bincount(
                    flat_idx.ravel(), grad_maxima, len(self.embedding) * FILTERS
                ).reshape(-1, FILTERS)
            )
        return loss, ByteNetwork(
            sum(
                grad_table @ tap.T for grad_table, tap in zip(grad_tables, self.filters)
            ),
            self.embedding.T @ np.array(grad_tables),
            maxima.T @ grad_dense,
            grad_dense.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _tables(self) -> np.ndarray:
        """Precompute one lookup table per filter tap, holding each token's contribution to each filter."""
        return (self.embedding @ self.filters).astype(np.float32)

    def _features(self, maxima: np.ndarray) -> np.ndarray:
        return np.tanh(maxima @ self.dense + self.dense_bias)

    def _combine(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((pooled @ self.output + self.output_bias) / 2)


def _convolve(tables: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Return the convolution activations, indexed by (position, chunk, filter)."""
    activations = tables[0].take(token_ids[:CHUNK_STRIDE], axis=0)
    for tap in range(1, FILTER_WIDTH):
        activations += tables[tap].take(token_ids[tap : tap + CHUNK_STRIDE], axis=0)
    return activations


def fit(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ByteNetwork:
    """Train the network with Adam to predict the probability of label 1.

    Each step samples a class-balanced batch of texts and a few random chunks per text. After training, the output bias
    is corrected for the actual class prior. If either class is missing, the network always predicts the smoothed prior.
    """
    rng = np.random.default_rng(seed)
    prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    network = ByteNetwork.untrained(rng)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, rows_by_label)):
        _run_gradient_descent(network, Chunks(texts), rows_by_label, steps, rng)
    return network._replace(output_bias=network.output_bias + prior_log_odds)


def _run_gradient_descent(
    network: ByteNetwork,
    chunks: Chunks,
    rows_by_label: list[np.ndarray],
    steps: int,
    rng: np.random.Generator,
) -> None:
    labels = np.repeat([0.0, 1.0], _TEXTS_PER_STEP // 2)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampled_rows = np.concatenate(
            [rng.choice(rows, _TEXTS_PER_STEP // 2) for rows in rows_by_label]
        )
        text_idx = np.repeat(sampled_rows, _CHUNKS_PER_TEXT)
        token_ids = chunks.symbols(
            rng.integers(chunks.bounds[text_idx], chunks.bounds[text_idx + 1])
        )
        _, grads = network.loss_and_gradient(_permute_alphabets(token_ids, rng), labels)
        learning_rate = _LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)


def _permute_alphabets(token_ids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Augment every second text with a random letter substitution.

    This helps the network learn structure from a few examples instead of memorizing their words.
    """
    substitutions = np.tile(np.arange(_PADDING_ID + 1), (_TEXTS_PER_STEP, 1))
    permutations = rng.permuted(substitutions[::2, :26], axis=1)
    for first_letter in b"Aa":
        substitutions[::2, first_letter : first_letter + 26] = (
            first_letter + permutations
        )
    return substitutions[np.arange(token_ids.shape[1]) // _CHUNKS_PER_TEXT, token_ids]
