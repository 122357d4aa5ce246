"""Shared infrastructure for streaming jobs.

No job sets a watermark, because chargebacks and corrections arrive weeks late and must still be
processed. State that grows with input volume is therefore kept in journals instead of Spark's
state store, and each micro-batch reads only the days or key buckets it affects.

Spark retries interrupted micro-batches, so batch processing must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.scratch import ScratchSpace
from tallyhouse.warehouse.journals import MicroBatchTable


def drop_null_keys(feed: DataFrame) -> DataFrame:
    """Drop rows with a null operation ID, status or timestamp, as staging requires all three.

    The staging streams quarantine such rows. Here, a single one would block its micro-batch.
    """
    return feed.dropna(subset=TRANSACTIONS.key)


@dataclass(frozen=True)
class StreamJob:
    """A stream of changes and the micro-batch handler that writes them.

    Attributes:
        changes: a streaming DataFrame. Aggregations emit only the updated groups.
        apply: writes one micro-batch, which it may read multiple times. It also receives a batch
            ID that is unique and stable across retries.
        journals: tables read only by this job, which compacts their earlier batches as it runs.
    """

    changes: DataFrame
    apply: Callable[[DataFrame, str], object]
    journals: Sequence[MicroBatchTable] = ()

    def start(self, checkpoint_path: str, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from ``checkpoint_path``.

        ``every`` is the trigger interval, such as '1 minute'. If omitted, the query processes all
        available data and stops.
        """
        trigger_options = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self._apply_stored_copy)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )

    def _apply_stored_copy(self, batch_df: DataFrame, epoch_id: int) -> None:
        spark = self.changes.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_id = f"{query_id}_{epoch_id}"
        for journal in self.journals:
            journal.merge_before(batch_id)
        with ScratchSpace(spark) as scratch:
            self.apply(scratch.keep(batch_df), batch_id)
