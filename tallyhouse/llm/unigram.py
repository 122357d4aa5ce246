"""Count the tokens of a unigram tokenizer (Kudo, 2018) without materialising them."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import offsets_from_counts, positions_within_runs

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_PAIR_BITS = 20
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48


class UnigramCounter:
    """Counts the tokens in the most likely segmentation of a text.

    If a character bigram occurs in no vocabulary piece, every segmentation has a boundary there.
    Texts are split into words at these boundaries, and each word's token count is cached.

    Args:
        scores: each piece's log probability.
        normalise: normalises a text to match the vocabulary.
        byte_fallback: whether an unknown character counts as one token per UTF-8 byte. Otherwise
            consecutive unknown characters count as a single unknown token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        normalise: Callable[[str], str] = str,
        byte_fallback: bool = False,
    ):
        if not scores or "" in scores:
            raise ValueError("a vocabulary needs pieces, and none may be empty")
        self._normalise = normalise
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._is_piece = np.zeros(sys.maxunicode + 1, bool)
        self._is_piece[[ord(piece) for piece in scores if len(piece) == 1]] = True
        is_within_piece = (
            positions_within_runs(np.array([len(piece) for piece in scores]))[1:] > 0
        )
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        self._may_join[_pair_hashes(_code_points("".join(scores)))[is_within_piece]] = (
            True
        )
        self._known: dict[str, int] = {}

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> UnigramCounter:
        """Load the pieces, scores and normaliser from a serialised SentencePiece model."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = range(len(processor))
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        return cls(scores, processor.normalize, any(map(processor.is_byte, piece_ids)))

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text, excluding special tokens."""
        normalised = [self._normalise(text) for text in texts]
        joined = "".join(normalised)
        text_offsets = offsets_from_counts([len(text) for text in normalised])
        boundaries = self._cuts(_code_points(joined), text_offsets)
        words = _split_at(joined, boundaries).dictionary_encode()
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        get_cached = self._known.get
        counts = [
            get_cached(word) or self._learn(word)
            for word in words.dictionary.to_pylist()
        ]
        token_offsets = offsets_from_counts(
            np.array(counts, np.int64)[words.indices.to_numpy()]
        )
        return np.diff(token_offsets[np.searchsorted(boundaries, text_offsets)])

    def _cuts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the boundaries that no piece or run of unknown characters can span."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[_pair_hashes(code_points)]
        if not self._byte_fallback:
            in_vocab = self._is_piece[code_points]
            is_boundary[1:-1] &= in_vocab[:-1] | in_vocab[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, word: str) -> int:
        count = self._viterbi(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Count tokens by tracking the best score and its count per position, without backtracking.

        The automaton yields the pieces ending at each position longest first, and only a strictly
        better score replaces the current best. Ties therefore favour the longest final piece and
        never an unknown character, matching the reference tokenizers.
        """
        scores, counts, prev_unknown = [0.0], [0], False
        matches = self._pieces.iter(word)
        sentinel = -1, (0, 0.0)
        match_end, (length, score) = next(matches, sentinel)
        for position, character in enumerate(word):
            best_score, count, min_length = -math.inf, 0, 0
            while match_end == position:
                if (total := scores[-length] + score) > best_score:
                    best_score, count = total, counts[-length] + 1
                min_length = length
                match_end, (length, score) = next(matches, sentinel)
            is_unknown = (
                min_length != 1
                and (total := scores[-1] + self._unknown_score) > best_score
            )
            if is_unknown:
                increment = (
                    len(character.encode()) if self._byte_fallback else not prev_unknown
                )
                best_score, count = total, counts[-1] + increment
            prev_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pair_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram. A collision can skip a split but never changes a token count."""
    return (code_points[:-1] * 40_503 + code_points[1:]) & ((1 << _PAIR_BITS) - 1)


def _split_at(text: str, boundaries: np.ndarray) -> pa.Array:
    """Split text at the given code point offsets without creating a Python object per substring."""
    data = text.encode() + b" "
    character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
    offsets = pa.py_buffer(character_starts[boundaries].astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, offsets, pa.py_buffer(data)
    )
