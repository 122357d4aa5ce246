"""A small byte-level convolutional network.

Each text is split into overlapping chunks, which are convolved with learned filters and max-pooled.
One hidden layer maps the pooled features to a logit per chunk, and the sigmoid of the mean logit is
the text's probability. Pooling per chunk also lets the network detect missing patterns: a passage
that repeats a single word leaves most filters inactive.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import offsets_from_counts, positions_within_runs
from tallyhouse.llm.training import Adam, sigmoid

CHUNK_BYTES = 128
OVERLAP_BYTES = 8
# Pads texts that are shorter than a chunk. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_FILTER_BYTES = 4
_NUM_FILTERS = 32
_HIDDEN_UNITS = 32
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and each text's chunk count (at least one).

    The last chunk is aligned to the end of its text, so it may overlap the previous one by more.
    """
    padded = [text.ljust(CHUNK_BYTES, bytes([PADDING])) for text in texts]
    lengths = np.array([len(text) for text in padded], np.int64)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    counts = -((OVERLAP_BYTES - lengths) // stride)
    relative_starts = np.minimum(
        positions_within_runs(counts) * stride, np.repeat(lengths - CHUNK_BYTES, counts)
    )
    data = np.frombuffer(b"".join(padded).ljust(CHUNK_BYTES), np.uint8)
    starts = np.repeat(offsets_from_counts(lengths)[:-1], counts) + relative_starts
    return sliding_window_view(data, CHUNK_BYTES)[starts], counts


class ByteConvNet(NamedTuple):
    """The network's parameters. ``filters`` is indexed by offset, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int
    ) -> ByteConvNet:
        """Train on 0/1 labels. If a class is missing, the model predicts the smoothed positive rate.

        Each step samples a batch of texts, oversampling the minority class, then samples random
        chunks from each. The output bias is corrected for the oversampling after training.
        """
        rng = np.random.default_rng(seed)
        network = cls(
            rng.normal(0, 0.2, (_FILTER_BYTES, 256, _NUM_FILTERS)).astype(np.float32),
            rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS + 1, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        class_counts = np.bincount(labels, minlength=2)
        if not class_counts.all():
            network.output_bias[:] = np.log(
                (class_counts[1] + 1) / (class_counts[0] + 1)
            )
            return network
        chunks, counts = split_into_chunks(texts)
        chunk_offsets = offsets_from_counts(counts)
        class_weights = class_counts**-0.5
        sampling_probs = class_weights[labels] / class_weights[labels].sum()
        optimiser = Adam(network, _LEARNING_RATE, steps)
        for batch_indices in rng.choice(
            len(texts), (steps, _TEXTS_PER_STEP), p=sampling_probs
        ):
            text_indices = np.repeat(batch_indices, _CHUNKS_PER_TEXT)
            batch_chunks = chunks[
                chunk_offsets[text_indices] + rng.integers(counts[text_indices])
            ]
            optimiser.step(network.gradients(batch_chunks, labels[batch_indices]))
        network.output_bias[:] += np.log(class_weights[0] / class_weights[1])
        return network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = split_into_chunks(texts)
        pooled = np.empty((len(chunks), self.filters.shape[2]), np.float32)
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._responses(chunks[batch]).max(axis=0)
        _, _, logits = self._head(pooled, chunks)
        return sigmoid(
            np.add.reduceat(logits, offsets_from_counts(counts)[:-1]) / counts
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return each parameter's mean log loss gradient, assuming equal chunk counts per text."""
        feature_maps = self._responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        inputs, activations, logits = self._head(feature_maps.max(axis=0), chunks)
        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        d_preact = np.outer(d_logits, self.output) * (1 - activations**2)
        d_pooled = d_preact @ self.hidden[:-1].T
        d_filters = np.zeros(self.filters.shape)
        for offset, d_weights in enumerate(d_filters):
            byte_values = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(d_weights, (byte_values, np.arange(d_weights.shape[1])), d_pooled)
        d_hidden = inputs.T @ d_preact
        return [
            d_filters,
            d_hidden,
            d_preact.sum(axis=0),
            d_logits @ activations,
            d_logits.sum()[None],
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return feature maps indexed by position, chunk and filter.

        A convolution over one-hot bytes reduces to a sum of table lookups.
        """
        num_positions = CHUNK_BYTES - len(self.filters) + 1
        byte_values = chunks.T.astype(np.intp, order="C")
        feature_maps = self.filters[0].take(byte_values[:num_positions], axis=0)
        for offset in range(1, len(self.filters)):
            feature_maps += self.filters[offset].take(
                byte_values[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _head(self, pooled: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hidden layer inputs, hidden activations and logit for each chunk."""
        inputs = np.column_stack([pooled - 1, (chunks == PADDING).mean(axis=1)])
        activations = np.tanh(inputs @ self.hidden + self.hidden_bias)
        return inputs, activations, activations @ self.output + self.output_bias
