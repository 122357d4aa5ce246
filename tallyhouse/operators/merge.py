"""Merge a batch into a table, for storage formats that have no ``MERGE`` statement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import salted_join
from tallyhouse.session import shuffle_width


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest ``version_column`` value for each key."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = df.groupBy(*key_columns).agg(
        F.max_by(F.struct(*value_columns), version_column).alias("latest")
    )
    return latest.select(*key_columns, "latest.*")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key_columns: Sequence[str],
    version_column: str | None = None,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Upsert a batch, returning one row per key with its ``action``: 'inserted', 'updated' or 'kept'.

    An incoming row replaces the whole stored row, including nulls. With ``version_column``, the
    highest version of a key wins, including the stored row's if it has one, so the result doesn't
    depend on the order in which batches are applied. Without it, incoming keys must be unique.

    Runs as a single aggregation that combines duplicate keys before the shuffle. Fails if ``stored``
    has duplicate keys, since choosing one of the rows would silently lose data.

    With ``in_order``, the shuffle range-partitions by key, ready for writing. There is no map-side
    aggregation in that case, so ``incoming`` should have few rows per key.
    """
    candidates = stored.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    if in_order:
        candidates = candidates.repartitionByRange(
            shuffle_width(stored.sparkSession), *key_columns
        )
    value_columns = [
        name for name in candidates.columns if name not in (*key_columns, "action")
    ]
    precedence = (
        F.struct(version_column, "is_new") if version_column else F.col("is_new")
    )
    stored_count = F.col("stored_rows")
    duplicate_key_message = F.concat(
        F.lit("primary key stored twice: "), F.to_json(F.struct(*key_columns))
    )
    action = (
        F.when(~F.col("winner.is_new"), "kept")
        .when(stored_count == 0, "inserted")
        .otherwise("updated")
    )
    return (
        candidates.groupBy(*key_columns)
        .agg(
            F.max_by(F.struct(*value_columns), precedence).alias("winner"),
            F.count_if(~F.col("is_new")).alias("stored_rows"),
        )
        .where(F.assert_true(stored_count <= 1, duplicate_key_message).isNull())
        .select(*key_columns, "winner.*", action.alias("action"))
        .drop("is_new")
    )


def count_matches(
    stored: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count the ``stored_rows`` and ``batch_rows`` for each join key present on either side."""
    combined = stored.select(*join_keys, F.lit(False).alias("in_batch")).unionByName(
        batch.select(*join_keys, F.lit(True).alias("in_batch"))
    )
    return combined.groupBy(*join_keys).agg(
        F.count_if(~F.col("in_batch")).alias("stored_rows"),
        F.count_if("in_batch").alias("batch_rows"),
    )


def find_matches(
    stored: DataFrame,
    batch: DataFrame,
    join_keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return one row per join key present on both sides. Null keys never match.

    ``offer`` is a struct of the batch row's ``update_columns``. It must not be used when
    ``contested`` is true, which means that multiple batch rows share the key.
    """
    updates = batch.groupBy(*join_keys).agg(
        (F.count("*") > 1).alias("contested"),
        F.min(F.struct(*update_columns)).alias("offer"),
    )
    return updates.join(
        stored.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )


def apply_matches(
    stored: DataFrame, matches: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Update the stored rows from the result of :func:`find_matches`.

    Adds ``action``: 'updated', 'conflict' (matched multiple batch rows, left unchanged) or 'kept'.
    """
    has_conflict = F.col("contested")
    updated_values = {
        name: F.when(~has_conflict, F.col("offer")[name]).otherwise(F.col(name))
        for name in matches.schema["offer"].dataType.fieldNames()
    }
    action = (
        F.when(has_conflict, "conflict")
        .when(~has_conflict, "updated")
        .otherwise("kept")
    )
    merged = salted_join(stored, matches, join_keys, "left").withColumns(
        {**updated_values, "action": action}
    )
    return merged.drop("contested", "offer")
