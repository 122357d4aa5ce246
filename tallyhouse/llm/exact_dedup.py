"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is keyed by its hash. The directory maps key prefixes to buckets and doubles in size while
any bucket exceeds its capacity. Each bucket covers a key range and is processed by a single task,
which compares texts with the same key byte for byte and resolves hash collisions by chaining. A
text with a unique key needs no comparison, so only its key is shuffled to that task.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import lower_ascii
from tallyhouse.operators.skew import broadcast_or_salted_join, salted_join
from tallyhouse.scratch import ScratchSpace, checkpoint
from tallyhouse.session import shuffle_width

_ENTRY_BYTES = 32
_MIN_BUCKET_BYTES = 1 << 16
# Keys with more rows than this have their duplicates pre-aggregated on the map side.
_HOT_KEY_ROWS = 64
# Keys are uniformly distributed, so a bucket that still overflows this many levels past the
# expected depth holds a very large text.
_EXTRA_DEPTH = 3


def find_exact_duplicates(
    documents: DataFrame,
    index_path: str | None = None,
    *,
    bucket_bytes: int = 64 << 20,
    key_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty.
    The largest ``doc_id`` in each duplicate group is kept. Repeated rows are each counted and each
    get a result. A null id is kept only if its group has no other id. Extra columns are ignored.

    Args:
        index_path: a new folder in which to persist the index, as the Parquet tables ``directory``
            and ``buckets``. If omitted, the index is discarded when this call returns.
        bucket_bytes: the target maximum size of a bucket. A small corpus uses smaller buckets so
            that every task gets one.
        key_bits: the number of hash bits in the key. Fewer bits only lengthen the collision chains.
    """
    if not 1 <= key_bits <= 64:
        raise ValueError(f"a key has 1 to 64 bits, not {key_bits}")
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text")
    )
    keyed = texts.withColumn(
        "key", F.xxhash64("text").bitwiseAND(-1 << (64 - key_bits))
    )
    digest = F.sha2("text", 256).alias("text_sha256")
    with ScratchSpace(spark) as scratch:
        base_path = index_path or scratch.new_path("index")
        size = F.octet_length("text").alias("size")
        probes = scratch.keep(keyed.select("doc_id", "key", digest, size))
        key_stats, metrics = scratch.keep_and_measure(
            _keys(probes), load=F.sum("load"), shared=F.count_if(F.col("rows") > 1)
        )
        duplicate_keys = key_stats.where(F.col("rows") > 1).select("key", "rows")
        candidates = scratch.keep(
            broadcast_or_salted_join(
                keyed, duplicate_keys, ["key"], "inner", metrics["shared"]
            )
        )

        total_bytes = metrics["load"] or 0
        capacity = min(
            bucket_bytes, max(total_bytes // shuffle_width(spark), _MIN_BUCKET_BYTES)
        )
        directory, depth = build_hash_directory(
            key_stats, total_bytes, capacity, scratch
        )
        directory = _write_and_reload(directory, f"{base_path}/directory")
        raw_entries = _build_index_entries(key_stats, candidates).withColumn(
            "slot", _key_prefix(depth)
        )
        bucketed = broadcast_or_salted_join(
            raw_entries, directory, ["slot"], "inner", 1 << depth
        )
        entries = _write_and_reload(
            _chain_collisions(bucketed.repartition("bucket")),
            f"{base_path}/buckets",
            "bucket",
        )

        # All texts under an unchained key were verified equal, so joining on the key is enough.
        unchained = entries.where(F.col("text").isNull()).select(
            "key", "keep_id", "group_size"
        )
        chained = entries.where(F.col("text").isNotNull()).drop("bucket", "link")
        collisions = broadcast_or_salted_join(
            candidates, chained.select("key"), ["key"], "left_semi"
        )
        result_columns = (
            "doc_id",
            "keep_id",
            "group_size",
            F.equal_null("doc_id", "keep_id").alias("kept"),
        )
        matched_by_key = salted_join(probes, unchained, ["key"], "inner").select(
            *result_columns, "text_sha256"
        )
        matched_by_text = salted_join(
            collisions, chained, ["key", "text"], "inner"
        ).select(*result_columns, digest)
        return checkpoint(matched_by_key.unionByName(matched_by_text))


def build_hash_directory(
    key_stats: DataFrame, total_bytes: int, capacity: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the ``slot`` to ``bucket`` mapping and the global depth (the bits in a slot).

    A bucket id is a leading 1 bit followed by the common prefix of its keys, so bucket b splits
    into 2b and 2b + 1. The sizes of all possible buckets are computed in one pass over the keys.
    """
    max_depth = math.ceil(math.log2(max(total_bytes / capacity, 1))) + _EXTRA_DEPTH
    leaf_buckets = key_stats.groupBy(
        (_key_prefix(max_depth) + (1 << max_depth)).alias("finest")
    ).agg(F.sum("load").alias("load"), F.count("*").alias("keys"))
    ancestors = F.array(
        *(F.shiftright("finest", bits) for bits in range(1, max_depth + 1))
    )
    overfull, metrics = scratch.keep_and_measure(
        leaf_buckets.select(F.explode(ancestors).alias("bucket"), "load", "keys")
        .groupBy("bucket")
        .agg(((F.sum("load") > capacity) & (F.sum("keys") > 1)).alias("overfull"))
        .where("overfull"),
        size=F.count("*"),
        last=F.max("bucket"),
    )
    depth = (metrics["last"] or 0).bit_length()
    directory = key_stats.sparkSession.range(1, numPartitions=1).selectExpr(
        "id slot", "id + 1 bucket"
    )
    for _ in range(depth):
        flagged = broadcast_or_salted_join(
            directory, overfull, ["bucket"], "left", metrics["size"]
        )
        doubled = flagged.withColumn("bit", F.explode(F.lit([0, 1])))
        child_bucket = F.when(F.col("overfull"), 2 * F.col("bucket") + F.col("bit"))
        directory = doubled.select(
            (2 * F.col("slot") + F.col("bit")).alias("slot"),
            F.coalesce(child_bucket, "bucket").alias("bucket"),
        )
    return directory, depth


def _key_prefix(num_bits: int) -> Column:
    return (
        F.shiftrightunsigned("key", 64 - num_bits)
        if num_bits
        else F.lit(0).cast("long")
    )


def _keys(probes: DataFrame) -> DataFrame:
    """Return each key's row count, largest id and estimated shuffle size in bytes."""
    num_rows = F.count("*")
    text_bytes = (
        F.when(num_rows == 1, 0)
        .when(num_rows > _HOT_KEY_ROWS, F.max("size"))
        .otherwise(F.sum("size"))
    )
    return probes.groupBy("key").agg(
        num_rows.alias("rows"),
        F.max("doc_id").alias("doc_id"),
        (text_bytes + _ENTRY_BYTES).alias("load"),
    )


def _build_index_entries(key_stats: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the entries to shuffle: key, text (if it must be compared), id and row count."""
    unique_entries = key_stats.where(F.col("rows") == 1).select("key", "doc_id", "rows")
    regular_entries = candidates.where(F.col("rows") <= _HOT_KEY_ROWS).withColumn(
        "rows", F.lit(1)
    )
    hot_key_entries = (
        candidates.where(F.col("rows") > _HOT_KEY_ROWS)
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    )
    return regular_entries.unionByName(hot_key_entries).unionByName(
        unique_entries, allowMissingColumns=True
    )


def _chain_collisions(bucketed: DataFrame) -> DataFrame:
    """Aggregate to one entry per distinct text without an extra shuffle.

    Only entries with a hash collision retain their text.
    """
    entries = bucketed.groupBy("bucket", "key", "text").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("text")
    unbounded_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.select(
        "bucket",
        "key",
        (F.row_number().over(chain_window) - 1).alias("link"),
        "keep_id",
        "group_size",
        F.when(F.count("*").over(unbounded_window) > 1, F.col("text")).alias("text"),
    )


def _write_and_reload(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
