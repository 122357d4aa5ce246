"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    positions_within_runs,
    group_into_lists,
    map_texts,
    utf8_bytes,
)

ALPHABET = ascii_letters + digits + "+/_.=-"

# Symbol 0 represents both characters outside the alphabet and start-of-string padding.
_NUM_SYMBOLS = len(ALPHABET) + 1
_SYMBOL_OF_BYTE = np.array([ALPHABET.find(chr(code)) + 1 for code in range(256)])
# A context's interpolation weight grows with its count, up to a cap. The remaining weight goes to
# the lower-order model.
_SMOOTHING_COUNT = 100
_MAX_INTERPOLATION_WEIGHT = 0.8


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary) for each context and next symbol."""

    order: int
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, order: int = 2) -> RandomnessModel:
        """Fit the model by counting transitions in rows of ``text`` and a boolean ``is_random``.

        Counting runs in Spark. Only the two count tables, whose size is bounded by ``order``, are
        collected to the driver. Rows with a null are ignored. A class without samples falls back
        to the uniform distribution.
        """
        if not 0 <= order <= 2:
            raise ValueError(f"the order must be 0, 1 or 2, not {order}")

        def encode_batch(texts: pa.Array) -> pa.Array:
            string_indices, transition_ids = _encode_transitions(
                utf8_bytes(texts), order
            )
            return group_into_lists(
                pa.array(transition_ids), string_indices, len(texts)
            )

        transition_id = F.explode(
            map_texts(encode_batch, "text", "array<bigint>")
        ).alias("cell")
        labelled = samples.select(
            "text", F.col("is_random").cast("int").alias("kind")
        ).dropna()
        count_table = (
            labelled.select("kind", transition_id)
            .groupBy("kind", "cell")
            .count()
            .toArrow()
        )
        counts = np.zeros((2, _NUM_SYMBOLS ** (order + 1)))
        counts[count_table["kind"].to_numpy(), count_table["cell"].to_numpy()] = (
            count_table["count"].to_numpy()
        )
        ordinary_probs, random_probs = (
            _smooth_probabilities(class_counts.reshape((_NUM_SYMBOLS,) * (order + 1)))
            for class_counts in counts
        )
        return cls(
            order, np.log(random_probs / ordinary_probs).ravel().astype(np.float32)
        )

    def scores(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's log-likelihood ratio in nats. Positive means more likely random."""
        string_indices, transition_ids = _encode_transitions(strings, self.order)
        return np.bincount(
            string_indices, self.log_ratios[transition_ids], len(strings)
        )


def _encode_transitions(
    strings: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's string index and an id encoding the character and its context."""
    lengths = np.array([len(string) for string in strings], np.int64)
    symbols = _SYMBOL_OF_BYTE[np.frombuffer(b"".join(strings), np.uint8)]
    positions = positions_within_runs(lengths)
    transition_ids = symbols.copy()
    for lag in range(1, order + 1):
        transition_ids += (
            np.where(positions >= lag, np.roll(symbols, lag), 0) * _NUM_SYMBOLS**lag
        )
    return np.repeat(np.arange(len(strings)), lengths), transition_ids


def _smooth_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, recursively interpolated with lower orders."""
    lower_order_probs = (
        _smooth_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    totals = counts.sum(axis=-1, keepdims=True)
    weight_per_count = _MAX_INTERPOLATION_WEIGHT / (totals + _SMOOTHING_COUNT)
    return (
        weight_per_count * counts + (1 - weight_per_count * totals) * lower_order_probs
    )
