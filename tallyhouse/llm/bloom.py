"""A size-bounded Bloom filter, built with Spark and probed by tasks in vectorized batches."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has between 2**16 and 2**22 64-bit words, so it takes at most 32 MB.
_LEAST_WORD_BITS, _MOST_WORD_BITS = 16, 22
# A hash's low bits select the word. The six bits at each of these offsets select a bit within it.
_BIT_SHIFTS = (40, 48, 56)


def build_filter(hashes: DataFrame, expected_count: int) -> np.ndarray:
    """Build a Bloom filter from one column of about ``expected_count`` well-mixed 64-bit hashes.

    Once the size cap is reached the false positive rate rises, but there are no false negatives.
    """
    hash_column = hashes[0]
    num_words = 1 << min(
        max((4 * expected_count).bit_length(), _LEAST_WORD_BITS), _MOST_WORD_BITS
    )
    bit_indices = (
        F.shiftright(hash_column, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), index)
        for index in bit_indices
    ]
    nonzero_words = (
        hashes.groupBy(hash_column.bitwiseAND(num_words - 1).alias("word"))
        .agg(
            F.bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)).alias("bits")
        )
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def probe_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit hashes that the filter might contain."""
    words = bloom_filter[hashes & (len(bloom_filter) - 1)]
    matches = np.flatnonzero(words)
    for shift in _BIT_SHIFTS:
        matches = matches[
            (words[matches] >> (hashes[matches] >> shift & 63) & 1).astype(bool)
        ]
    return matches
