"""Skew handling for joins and writes where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
typical join here, rows against an aggregate on the same key, does not qualify, so hot keys are
detected up front and salted. Joins without hot keys are left unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_width

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
HOT_KEY_LOAD_SETTING = "spark.tallyhouse.hotKeyLoad"
BROADCAST_ROWS_SETTING = "spark.tallyhouse.broadcastRows"

_DEFAULTS = {
    # Minimum row count for a hot key.
    HOT_KEY_ROWS_SETTING: 15_000,
    # A hot key must also reach this fraction of the average row count per task.
    HOT_KEY_LOAD_SETTING: 0.25,
    BROADCAST_ROWS_SETTING: 500_000,
}

SALT = "_salt"

# The hot key list is sized to fit every key at this load, or at the configured load if higher.
_LEAST_LISTED_LOAD = 0.01
# Expected number of sampled rows for a key at the threshold. Determines the sampling fraction.
_SAMPLED_ROWS_PER_HOT_KEY = 30
# Using several splits per task reduces the imbalance from hash partitioning.
_PIECES_PER_TASK = 4


def _get_setting(rows: DataFrame, name: str) -> float:
    return float(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def get_split_count(rows: DataFrame) -> int:
    """Return the number of splits to distribute hot key rows across."""
    return _PIECES_PER_TASK * shuffle_width(rows.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a DataFrame's hot keys. Falsy if there are none.

    The keys are detected from a sample and affect only data distribution, never the result.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(
        cls, rows: DataFrame, columns: Sequence[str], most_rows: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling the key columns in a single scan.

        ``most_rows`` is an optional upper bound on the row count. The scan is skipped if it is
        below the hot key threshold.
        """
        threshold = _get_setting(rows, HOT_KEY_ROWS_SETTING)
        if most_rows is not None and most_rows < threshold:
            return cls(tuple(columns), ())
        sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        tasks = shuffle_width(rows.sparkSession)
        load = _get_setting(rows, HOT_KEY_LOAD_SETTING)
        # Upper bound: more keys at this load would exceed the total row count.
        max_keys = math.ceil(tasks / max(load, _LEAST_LISTED_LOAD))
        counts = dict(
            rows.select(*columns)
            .sample(fraction=sample_threshold / threshold, seed=0)
            .select(F.xxhash64(*columns).alias("hash"))
            .rollup("hash")
            .count()
            .where(F.col("count") >= sample_threshold)
            .orderBy(F.desc("count"), "hash")
            .take(max_keys + 1)
        )
        # The rollup's grand total row has a null hash and holds the sample size.
        min_count = counts.pop(None, 0) / tasks * load
        return cls(
            tuple(columns), tuple(key for key, n in counts.items() if n >= min_count)
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        return F.xxhash64(*self.columns).isin(*self.hashes) if self else F.lit(False)

    @property
    def join_columns(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.columns, SALT] if self else list(self.columns)

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across all salt values.

        Hashing the partition ID helps distribute exact duplicates too. Unlike a random salt, the
        partition ID and row values are stable across task retries.
        """
        if not self:
            return rows
        bucket = F.pmod(
            F.hash(F.spark_partition_id(), *rows.columns), F.lit(get_split_count(rows))
        )
        return rows.withColumn(SALT, F.when(self.matches(), bucket).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        if not self:
            return rows
        max_salt = F.when(self.matches(), get_split_count(rows) - 1).otherwise(0)
        return rows.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Join on the key columns. Only joins that never emit unmatched ``other`` rows are safe."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be a {how} join")
        return (
            self.salt(rows)
            .join(self.replicate(other), self.join_columns, how)
            .drop(SALT)
        )


def repartition_by_sort_order(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition rows evenly by ``order``, so a large day or file spans several partitions.

    Ties, such as duplicate rows, are broken by input partition ID to keep their existing split.
    """
    return rows.repartitionByRange(
        shuffle_width(rows.sparkSession), *order, F.spark_partition_id()
    )


def salted_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Salt any hot keys in ``rows`` and join to ``other``, which should have few rows per key."""
    return HotKeys.find(rows, on).join(rows, other, how)


def is_broadcastable(rows: DataFrame, row_count: int) -> bool:
    """Return whether :func:`broadcast_or_salted_join` would broadcast ``row_count`` rows."""
    return row_count <= _get_setting(rows, BROADCAST_ROWS_SETTING)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    lookup_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow, usually small lookup table with few rows per key, such as rates.

    Broadcast ``lookup`` if its row count is within the limit, otherwise fall back to a salted
    join. Pass ``lookup_count`` if the row count is already known.
    """
    limit = _get_setting(rows, BROADCAST_ROWS_SETTING)
    if (lookup.count() if lookup_count is None else lookup_count) <= limit:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)
