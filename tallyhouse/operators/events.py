"""Count start and end events over time, so that running sums give the number of open intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_events(
    counts: DataFrame,
    event_times: Mapping[str, Column],
    at: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count the events of each type, grouped by event time and ``keys``.

    An interval produces only two rows, regardless of its length.

    Args:
        counts: pre-aggregated rows, each weighted by its ``count`` column.
        event_times: the time expression for each event type; null if the event never occurs.
        at: the name of the output time column.
    """
    aggregates = [
        F.sum(F.when(F.col("event") == event_type, F.col("count")).otherwise(0)).alias(
            event_type
        )
        for event_type in event_times
    ]
    return (
        counts.withColumns(dict(event_times))
        .unpivot([*keys, "count"], list(event_times), "event", at)
        .where(F.col(at).isNotNull())
        .groupBy(at, *keys)
        .agg(*aggregates)
    )
