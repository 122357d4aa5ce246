"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    offsets_from_counts,
    positions_within_runs,
    utf8_bytes,
)

# Alternative sets of word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: the concatenated texts, with ASCII lowercased and separators replaced by spaces.
        starts, ends: each word's byte offsets in ``data``.
        hashes: each word's hash.
        owners: the index of the text containing each word.
        bounds: the index of each text's first word, followed by the total word count.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> Words:
        """Split texts on the ASCII bytes in ``separators``. Texts must not be null."""
        encoded = utf8_bytes(texts)
        translation_table = bytes.maketrans(
            ascii_uppercase.encode() + separators,
            ascii_lowercase.encode() + b" " * len(separators),
        )
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        bounds = np.searchsorted(
            starts, offsets_from_counts([len(text) + 1 for text in encoded])
        )
        text_indices = np.repeat(np.arange(len(encoded)), np.diff(bounds))
        return cls(
            data,
            starts,
            ends,
            _hash_words(data, starts, ends - starts),
            text_indices,
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and ``length``-byte prefix hash of each word at least that long.

        Prefix hashes are bitwise inverted to distinguish them from whole-word hashes.
        """
        indices = np.flatnonzero(self.ends - self.starts >= length)
        return indices, ~_hash_words(
            self.data, self.starts[indices], np.full(len(indices), length)
        )

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram contained in a single text."""
        end_text_indices = self.owners[n - 1 :]
        start_indices = np.flatnonzero(
            self.owners[: len(end_text_indices)] == end_text_indices
        )
        return start_indices, _hash_ngrams(self.hashes, n)[start_indices]

    def shingles(self, n: int) -> list[np.ndarray]:
        """Return each text's n-gram hashes in order.

        A non-empty text with fewer than ``n`` words produces a single shingle.
        """
        counts = self.counts
        shingle_hashes = np.split(
            self.runs(n)[1], np.cumsum(np.maximum(counts - n + 1, 0))
        )[:-1]
        for text_idx in np.flatnonzero((counts > 0) & (counts < n)):
            word_hashes = self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]
            shingle_hashes[text_idx] = _hash_ngrams(word_hashes, len(word_hashes))
        return shingle_hashes


def _hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for offset in range(1, n):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + count]
    return mix64(combined)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte blocks. Most words fit in the first block."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_counts)
    offsets = 8 * (positions_within_runs(tail_counts) + 1)
    tail_blocks = (
        blocks[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    tail_hashes = mix64(mix64(tail_blocks) + offsets.astype(np.uint64))
    hashes[long_word_indices] += np.add.reduceat(
        tail_hashes, offsets_from_counts(tail_counts)[:-1]
    )
    return hashes
