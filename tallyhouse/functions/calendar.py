"""Date and time helpers for timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time
zone and give incorrect results around daylight saving transitions. These helpers are independent
of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def day_start(day: ColumnOrName | date) -> Column:
    """Return midnight at the start of ``day``."""
    day_col = F.lit(day.isoformat()) if isinstance(day, date) else as_column(day)
    return day_col.cast("timestamp_ntz")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def round_to_second(timestamp: ColumnOrName) -> Column:
    """Round half up to the nearest second. The result may roll over to the next day."""
    # Offsets from 0001-01-01 are never negative, so truncating the fraction always rounds down.
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    seconds = seconds_between(origin - F.expr("INTERVAL '0.5' SECOND"), timestamp)
    return origin + seconds.cast("interval second")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(day_start(date(1970, 1, 1)), timestamp)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return as_column(timestamp) + F.expr(f"INTERVAL '{seconds:d}' SECOND")


def is_in_days(day: str, days: Iterable[date]) -> Column:
    """Check whether the SQL expression ``day`` is in ``days``, without a JVM call per date."""
    literals = ", ".join(f"DATE '{d.isoformat()}'" for d in sorted(days))
    return F.expr(f"{day} IN ({literals})") if literals else F.lit(False)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, open-ended if ``last`` is None."""

    first: date
    last: date | None = None

    def __post_init__(self):
        if self.last is not None and self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    def __contains__(self, day: date) -> bool:
        return self.first <= day and (self.last is None or day <= self.last)

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Build a range predicate on ``timestamp`` that supports Parquet and JDBC pushdown."""
        on_or_after_start = as_column(timestamp) >= day_start(self.first)
        if self.last in (None, date.max):
            return on_or_after_start
        return on_or_after_start & (
            as_column(timestamp) < day_start(self.last + timedelta(days=1))
        )


ALL_DAYS = DayRange(date.min)


def consecutive_ranges(days: Iterable[date]) -> list[DayRange]:
    """Merge ``days`` into the fewest contiguous ranges that cover exactly those days."""
    ranges: list[DayRange] = []
    for day in sorted(set(days)):
        is_consecutive = ranges and day - ranges[-1].last == timedelta(days=1)
        ranges.append(DayRange(ranges.pop().first if is_consecutive else day, day))
    return ranges
