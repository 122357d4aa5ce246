"""Count tokens per document."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.unigram import UnigramCounter


def count_tokens(documents: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without a shuffle.

    Null and empty texts have zero tokens. All rows, including duplicates, and all other columns are
    preserved. An existing ``n_tokens`` column is replaced.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(counter.count(texts.to_pylist()))

    return documents.withColumn("n_tokens", map_texts(count_batch, "text", "bigint"))
