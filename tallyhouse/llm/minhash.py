"""Shingle sets, MinHash signatures, and the signature and Jaccard checks for near duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    offsets_from_counts,
    positions_within_runs,
    map_texts,
    make_struct_array,
)
from tallyhouse.llm.linking import Comparison
from tallyhouse.llm.words import WHITE_SPACE, Words, mix64

# Signatures keep 16 bits of each MinHash value. Collisions can add candidates but never drop one.
_SIGNATURE_DTYPE = np.dtype("<u2")
_SHINGLE_DTYPE = np.dtype("<u8")
# Probability that a pair exactly at the similarity threshold fails the signature check.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-8


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band once in four million times.

    Attributes:
        shingle_words: number of words per shingle. A shorter text yields a single shingle.
        percent: minimum Jaccard similarity, in percent, for two texts to be near duplicates.
        bands, band_rows: the signature has ``bands`` times ``band_rows`` MinHash values.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"sizes must be positive and percent at most 100: {self}")

    def sketch(self, text_col: str) -> Column:
        """Return a struct of each text's ``n_shingles``, ``fingerprint`` and ``signature``.

        The fingerprint and signature are null if the shingle set is empty.
        """

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            non_empty = [shingles for shingles in sets if len(shingles)]
            indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            fingerprints = [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in non_empty
            ]
            signatures = [
                signature.tobytes() for signature in self.signatures(non_empty)
            ]
            return make_struct_array(
                n_shingles=sizes,
                fingerprint=pa.array(fingerprints, pa.binary()).take(indices),
                signature=pa.array(signatures, pa.binary()).take(indices),
            )

        fields = "n_shingles: bigint, fingerprint: binary, signature: binary"
        return map_texts(sketch_batch, text_col, f"struct<{fields}>")

    def packed_set(self, text_col: str) -> Column:
        """Serialize each text's full shingle set into one binary value."""

        def pack_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [shingles.tobytes() for shingles in self.shingle_sets(texts)],
                pa.binary(),
            )

        return map_texts(pack_batch, text_col, "binary")

    def buckets(self, signature_col: str) -> Column:
        """Return an array with one LSH bucket id per signature band."""
        band_bytes = self.band_rows * _SIGNATURE_DTYPE.itemsize
        starts = range(1, self.bands * band_bytes, band_bytes)
        return F.array(
            *(
                F.xxhash64(F.lit(start), F.substring(signature_col, start, band_bytes))
                for start in starts
            )
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        sets = []
        for shingles in Words.of(texts, WHITE_SPACE).shingles(self.shingle_words):
            shingles.sort()
            is_first = np.ones(len(shingles), bool)
            is_first[1:] = shingles[1:] != shingles[:-1]
            sets.append(shingles[is_first].astype(_SHINGLE_DTYPE, copy=False))
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of MinHash values per shingle set. All sets must be non-empty.

        The hash functions are multiply-add-shift, a strongly universal family on 32-bit keys
        (Dietzfelbinger, 1996). The shift preserves order, so it is only applied to the minima.
        """
        num_hashes = self.bands * self.band_rows
        multipliers, addends = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (2, num_hashes), np.uint64
        )
        keys = np.concatenate([np.zeros(0, np.uint64), *sets]) >> 32
        starts = offsets_from_counts([len(shingles) for shingles in sets])[:-1]
        min_hashes = np.empty((num_hashes, len(sets)), np.uint64)
        hashes = np.empty_like(keys)
        for multiplier, addend, row in zip(
            multipliers, addends, min_hashes, strict=True
        ):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            np.minimum.reduceat(hashes, starts, out=row)
        return mix64(min_hashes.T >> 32).astype(_SIGNATURE_DTYPE)

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values, which near duplicates almost always reach."""
        num_hashes = self.bands * self.band_rows
        p = self.percent / 100
        pmf = (
            comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(cdf <= _SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def unpack_shingle_set(payload_col: str) -> Column:
    """Deserialize a :meth:`MinHash.packed_set` value into an array of shingle hashes."""

    def unpack_batch(payloads: pa.Array) -> pa.Array:
        sets = [
            np.frombuffer(payload, _SHINGLE_DTYPE).view(np.int64)
            for payload in payloads.to_pylist()
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    return F.arrow_udf(unpack_batch, "array<bigint>")(payload_col)


def compare_signatures(payloads: Sequence[bytes], least_agreement: int) -> Comparison:
    """Build a comparison matching signatures equal in at least ``least_agreement`` positions."""
    signatures = np.frombuffer(b"".join(payloads), _SIGNATURE_DTYPE).reshape(
        len(payloads), -1
    )

    def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
        is_equal = signatures.take(candidates, axis=0) == signatures[row]
        return is_equal.sum(axis=1, dtype=np.uint16) >= least_agreement

    return is_match


def compare_sets(payloads: Sequence[bytes], percent: int) -> Comparison:
    """Build a comparison matching shingle sets with a Jaccard similarity of at least ``percent``.

    A shingle unique to one row cannot be in any intersection. Dropping these shrinks the sets, and
    the remaining count bounds the overlap, which prunes most dissimilar rows without comparing them.
    """
    sizes = np.array([len(payload) // _SHINGLE_DTYPE.itemsize for payload in payloads])
    all_shingles = np.frombuffer(b"".join(payloads), _SHINGLE_DTYPE)
    _, codes, doc_freqs = np.unique(
        all_shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    shared_counts = np.add.reduceat(
        is_shared, offsets_from_counts(sizes)[:-1], dtype=np.int64
    )
    codes, starts, in_row = (
        codes[is_shared],
        offsets_from_counts(shared_counts),
        np.zeros(len(doc_freqs), bool),
    )

    def meets_threshold(
        overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= percent * (sizes[row] + sizes[candidates] - overlaps)

    def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
        matches = meets_threshold(
            np.minimum(shared_counts[row], shared_counts[candidates]), row, candidates
        )
        if matches.any():
            remaining = candidates[matches]
            counts = shared_counts[remaining]
            row_codes = codes[starts[row] : starts[row + 1]]
            in_row[row_codes] = True
            in_both = in_row[
                codes[
                    np.repeat(starts[remaining], counts) + positions_within_runs(counts)
                ]
            ]
            in_row[row_codes] = False
            overlaps = np.add.reduceat(
                in_both, offsets_from_counts(counts)[:-1], dtype=np.int64
            )
            matches[matches] = meets_threshold(overlaps, row, remaining)
        return matches

    return is_match
