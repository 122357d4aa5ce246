"""Replay stored rows through a streaming job to rebuild its tables or test it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.streaming.job import StreamJob


class Feed(Protocol):
    def deliver(self, df: DataFrame, /) -> None: ...

    def stream(self) -> DataFrame: ...


def replay(
    df: DataFrame,
    feed: Feed,
    job_factory: Callable[[DataFrame], StreamJob],
    checkpoint_path: str,
    num_batches: int = 3,
    together: Sequence[str] | None = None,
) -> None:
    """Write ``df`` to the feed in batches and run the job after each one.

    Rows are assigned to batches by hash rather than event time, so most arrive late. The job is
    stopped and recreated between batches, recovering state only from its checkpoint and tables.

    Args:
        together: columns to hash. Rows with equal values in them arrive in the same batch.
    """
    assigned_batch = F.pmod(F.xxhash64(*(together or df.columns)), F.lit(num_batches))
    for batch_index in range(num_batches):
        feed.deliver(df.where(assigned_batch == batch_index))
        job_factory(feed.stream()).start(checkpoint_path).awaitTermination()
