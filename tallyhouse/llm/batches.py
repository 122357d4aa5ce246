"""Helpers for applying NumPy and Arrow functions to a text column in small slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.session import default_settings

# Intermediate arrays are several times larger than the text; this size keeps them in CPU cache.
_SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 64
_BATCH_BYTES = 2 << 20


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 2 MB within a ``with`` block, unless the session already sets a limit.

    Each batch is copied several times on its way to Python, all outside the Spark-managed heap.
    A text larger than the limit is still passed whole.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    return default_settings(spark, settings)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, treating nulls as empty strings.

    Texts are never split, so a task's memory scales with its longest text, not its input size.
    """

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in _iter_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    boundaries = (
        np.flatnonzero(np.diff(offsets_from_counts(sizes)[:-1] // _SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text, without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = offsets_from_counts(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def group_into_lists(
    values: pa.Array, list_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists, given each value's list index."""
    offsets = offsets_from_counts(
        np.bincount(list_indices, minlength=num_lists)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(list_indices, kind="stable"))
    )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
