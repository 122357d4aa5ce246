"""Deduplicated tables written incrementally by streaming micro-batches.

Each micro-batch has its own ``delivery`` subpartition and overwrites it on retry, so writes are
idempotent and can safely be interrupted at any point.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.days import collect_distinct_days
from tallyhouse.session import shuffle_width
from tallyhouse.warehouse.table import DayPartitionedTable, Table, WriteResult

MERGED_FOLDERS_SETTING = "spark.tallyhouse.mergedFolders"

_DEFAULT_MERGED_FOLDERS = 16
_MERGED_FOLDER_PATTERN = re.compile(r"merged_(?P<level>\d+)_(?P<number>\d+)")
_MIN_BUCKETS = 16


class MicroBatchTable(Table):
    """A table subpartitioned by micro-batch ID, stored in the ``delivery`` column."""

    _subpartitions = ("delivery",)

    def add(self, df: DataFrame, batch_id: str) -> WriteResult:
        """Overwrite this micro-batch's subpartitions with ``df``."""
        return self.overwrite(df.withColumn("delivery", F.lit(batch_id)))

    def merge_before(self, batch_id: str) -> None:
        """Compact the accumulated subpartitions of other micro-batches, which must be final.

        By default, 16 subpartitions at one level are merged into one at the next, so both the
        subpartition count and write amplification grow logarithmically with the batch count.
        An interrupted compaction leaves duplicates until the next call, which must precede any read.
        """
        threshold = max(
            int(
                self.spark.conf.get(
                    MERGED_FOLDERS_SETTING, str(_DEFAULT_MERGED_FOLDERS)
                )
            ),
            2,
        )
        merge_id = self.notes("merges").read().get("finished", 0)
        merge_groups = defaultdict(list)
        for partition, name in self.folders():
            if name != batch_id:
                merge_groups[partition, _get_merge_target(name, merge_id)].append(name)
        to_compact = [
            (partition, name)
            for (partition, target), names in merge_groups.items()
            if target in names or len(names) >= threshold
            for name in names
        ]
        if not to_compact:
            return
        targets = {name: _get_merge_target(name, merge_id) for _, name in to_compact}
        partition_path = F.concat_ws(
            "/", F.col(self._partition).cast("string"), "delivery"
        )
        df = self.read().where(
            partition_path.isin(["/".join(values) for values in to_compact])
        )
        self.overwrite(df.replace(targets, subset="delivery").distinct())
        self._drop(
            [
                (partition, name)
                for partition, name in to_compact
                if name != targets[name]
            ]
        )
        self.notes("merges").put({"finished": merge_id + 1})


def _get_merge_target(name: str, merge_id: int) -> str:
    """Return a subpartition's compaction target. Output of the same ``merge_id`` maps to itself."""
    match = _MERGED_FOLDER_PATTERN.fullmatch(name)
    if match and int(match["number"]) == merge_id:
        return name
    level = int(match["level"]) if match else 0
    return f"merged_{level + 1}_{merge_id}"


class Journal(MicroBatchTable, DayPartitionedTable):
    """A journal partitioned for lookups by day."""

    def create(self, columns: str) -> Self:
        return super().create(f"{columns}, delivery string")

    def add_unseen(self, df: DataFrame, batch_id: str) -> list[date]:
        """Write the distinct rows not stored by another micro-batch; return all days in ``df``."""
        days = collect_distinct_days(df, self.time_column)
        existing_df = (
            self.read_days(days)
            .where(F.col("delivery") != batch_id)
            .drop("day", "delivery")
        )
        # Joining on a struct makes the comparison null-safe.
        row_struct = F.struct(*existing_df.columns).alias("row")
        new_df = (
            df.select(row_struct)
            .distinct()
            .join(existing_df.select(row_struct), "row", "left_anti")
        )
        self.add(new_df.select("row.*"), batch_id)
        return days


class KeyedJournal(MicroBatchTable):
    """A journal for lookups by key across any time range.

    It is partitioned by hash bucket of the key. The bucket count is derived from the session's
    shuffle partition count when the table is created and is fixed from then on.
    """

    def __init__(self, spark: SparkSession, name: str, key: Sequence[str]):
        super().__init__(spark, name, "bucket")
        self._key = key

    def create(self, columns: str) -> Self:
        layout = (
            super().create(f"{columns}, bucket int, delivery string").notes("layout")
        )
        if not layout.read():
            layout.put({"buckets": max(shuffle_width(self.spark), _MIN_BUCKETS)})
        return self

    def add(self, df: DataFrame, batch_id: str) -> WriteResult:
        return super().add(df.withColumn("bucket", self._bucket()), batch_id)

    def before(self, batch_id: str) -> DataFrame:
        """Return the rows of all micro-batches except ``batch_id``."""
        return self.read().where(F.col("delivery") != batch_id).drop("delivery")

    def beside(self, df: DataFrame) -> Column:
        """Return a partition-pruning filter for the buckets that the keys in ``df`` hash to."""
        buckets = df.select(self._bucket()).distinct().collect()
        return F.col("bucket").isin([bucket for (bucket,) in buckets])

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._key), F.lit(self.notes("layout").read()["buckets"]))
