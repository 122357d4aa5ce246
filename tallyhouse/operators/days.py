"""Filter tables to specific days using partition pruning and predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import (
    ColumnOrName,
    consecutive_ranges,
    day_of,
    is_in_days,
)

# Above this many ranges, evaluating the predicates on each row costs more than data skipping saves.
_MAX_PUSHDOWN_RANGES = 32


def collect_distinct_days(df: DataFrame, time_column: ColumnOrName) -> list[date]:
    """Collect the sorted distinct non-null days. The date range, not row count, bounds the result."""
    days = df.select(day_of(time_column).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())


def filter_by_days(
    df: DataFrame, time_column: str, days: Collection[date]
) -> DataFrame:
    """Filter rows to ``days`` with predicates that let the scan skip other days.

    Stored tables are pruned by their ``day`` partitions, and plain files by ``time_column`` ranges.
    """
    if "day" in df.columns:
        return df.where(is_in_days("day", days))
    ranges = consecutive_ranges(days)
    if 0 < len(ranges) <= _MAX_PUSHDOWN_RANGES:
        return df.where(
            reduce(or_, (day_range.covers(time_column) for day_range in ranges))
        )
    return df.where(is_in_days(f"CAST({time_column} AS DATE)", days))
