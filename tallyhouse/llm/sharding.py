"""Assign documents to shards using weighted rendezvous hashing.

Each key goes to the shard with the highest score, which depends only on the key, the shard and its
weight. Adding or removing a shard therefore only moves keys to or from that shard, and each shard
gets a share of the keys proportional to its weight (Schindelhauer and Schomaker, 2005).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import number_rows
from tallyhouse.operators.skew import repartition_by_sort_order

_FRACTION_BITS = 52


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for ``num_shards`` shards, numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def assign_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so integer width doesn't matter."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("there must be shards, and each needs a positive weight")

    def score_shard(shard: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(shard, key.cast("string")), 64 - _FRACTION_BITS
        )
        uniform = (bits + 0.5) / (1 << _FRACTION_BITS)
        return F.struct((F.log(uniform) / weight).alias("bid"), shard.alias("shard"))

    shard_weights = [float(weight) for weight in weights.values()]
    return F.array_max(
        F.zip_with(F.lit(list(weights)), F.lit(shard_weights), score_shard)
    )["shard"]


def place_rows(
    rows: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving each shard a pseudorandom order. Rows with the same key,
    including null, share a shard and get consecutive slots. Document text doesn't affect placement.
    Existing ``shard`` and ``slot`` columns are replaced; other columns are unchanged.
    """
    sharded_df = _with_shard_assignment(rows.drop("shard", "slot"), weights, key)
    return number_rows(sharded_df, "shard", ["lot", "key"], "slot").select(
        "row.*", "shard", "slot"
    )


def arrange_shards(
    rows: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard``, and sort the rows in the same order as :func:`place_rows`.

    Rows are range-partitioned evenly on that order, so a large shard spans multiple partitions.
    """
    sort_cols = "shard", "lot", "key"
    partitioned_df = repartition_by_sort_order(
        _with_shard_assignment(rows.drop("shard"), weights, key), *sort_cols
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).select("row.*", "shard")


def write_shards(
    rows: DataFrame, path: str, weights: Mapping[int, float], key: str = "doc_id"
) -> None:
    """Write Parquet files partitioned by shard to ``path``, which must not already exist."""
    arrange_shards(rows, weights, key).write.partitionBy("shard").parquet(path)


def _with_shard_assignment(
    rows: DataFrame, weights: Mapping[int, float], key: str
) -> DataFrame:
    return rows.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.xxhash64(F.col(key).cast("string")).alias("lot"),
        assign_shard(F.col(key), weights).alias("shard"),
    )
