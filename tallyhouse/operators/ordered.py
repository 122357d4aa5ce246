"""Skew-safe window functions: running aggregates, lag and lead over groups of any size.

A window function sorts each group in a single task, which fails when one account or operation
holds a third of a table. Here only non-skewed groups use a plain window. Skewed groups are
range-partitioned into consecutive slices. Each slice is windowed independently and then combined
with a carry-over from the group's other slices, computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import ColumnOrName
from tallyhouse.operators.skew import HotKeys, get_split_count
from tallyhouse.scratch import checkpoint

_GROUP = "_group"
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    Attributes:
        within: evaluates the function over the ordered rows of one slice or a whole group.
        summary: aggregates a slice to a single value, given the rows' sort key.
        carried: computes the carry-over from the ordered summaries of the other slices.
        combine: merges the results of ``within`` and ``carried`` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def running_sum(column: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(column).over(_cumulative_frame(window, 0)),
        summary=lambda sort_key: F.sum(column),
        carried=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda partial, carry: partial + F.coalesce(carry, F.lit(0)),
    )


def running_max(column: ColumnOrName, *, include_current: bool = True) -> WindowMeasure:
    """Compute the cumulative maximum, which is null until a non-null value is seen."""
    return WindowMeasure(
        within=lambda window: F.max(column).over(
            _cumulative_frame(window, 0 if include_current else -1)
        ),
        summary=lambda sort_key: F.max(column),
        carried=lambda summary, window: F.max(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the previous row, or null for a group's first row."""
    return WindowMeasure(
        within=lambda window: F.lag(F.struct(*columns)).over(window),
        summary=lambda sort_key: F.max_by(F.struct(*columns), sort_key),
        carried=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the next row, or null for a group's last row."""
    return WindowMeasure(
        within=lambda window: F.lead(F.struct(*columns)).over(window),
        summary=lambda sort_key: F.min_by(F.struct(*columns), sort_key),
        carried=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def group_size() -> WindowMeasure:
    """Count the rows in the whole group."""
    frame_end = Window.unboundedFollowing
    return WindowMeasure(
        within=lambda window: F.count("*").over(_cumulative_frame(window, frame_end)),
        summary=lambda sort_key: F.count("*"),
        carried=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, frame_end)
        ),
        combine=lambda partial, carry: carry,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ordered groups: ``whole`` holds the non-skewed groups and ``sliced`` the skewed ones."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> OrderedGroups:
        """Group by ``keys`` and sort by ``order``, which must be unique within each group.

        Pass ``hot_keys`` if they can be found more cheaply than by evaluating ``df``.
        """
        hot_keys = HotKeys.find(df, keys) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(tuple(keys), tuple(order), df, None)
        skewed_groups = cls.all_hot(df.where(hot_keys.matches()), keys, order)
        return replace(skewed_groups, whole=df.where(~hot_keys.matches()))

    @classmethod
    def all_hot(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition every group into slices. With no ``keys``, the table is a single group."""
        sliced = df.repartitionByRange(get_split_count(df), *keys, *order).withColumns(
            {
                _GROUP: F.struct(*keys) if keys else F.lit(0),
                _SLICE: F.spark_partition_id(),
            }
        )
        # Every query plan resamples the range boundaries, so checkpoint to keep the slices stable.
        return cls(tuple(keys), tuple(order), None, checkpoint(sliced))

    def measure(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column for each named measure."""
        whole = sliced = None
        if self.whole is not None:
            whole = self._windowed(self.whole, self.keys, measures)
        if self.sliced is not None:
            sliced = self._measure_slices(measures)
        return replace(self, whole=whole, sliced=sliced)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, so that subsequent measures see only those matching ``condition``."""
        whole, sliced = (
            None if part is None else part.where(condition)
            for part in (self.whole, self.sliced)
        )
        return replace(self, whole=whole, sliced=sliced)

    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._parts())

    def aggregate(self, extra_keys: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by the group keys and ``extra_keys``. Non-skewed groups are not reshuffled."""
        aggregated = [
            part.groupBy(*self.keys, *extra_keys).agg(*aggregates)
            for part in self._parts()
        ]
        return reduce(DataFrame.unionByName, aggregated)

    def _parts(self) -> list[DataFrame]:
        return [
            part.drop(_GROUP, _SLICE)
            for part in (self.whole, self.sliced)
            if part is not None
        ]

    def _windowed(
        self, df: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    def _measure_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = self.sliced.groupBy(_GROUP, _SLICE).agg(
            *[
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        carry_columns = [
            measure.carried(F.col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ]
        carry_overs = summaries.select(
            _GROUP, _SLICE, F.struct(*carry_columns).alias("_carried")
        )
        # An explicit partition count stops adaptive query execution from coalescing the slices.
        repartitioned = self.sliced.repartition(
            get_split_count(self.sliced), _GROUP, _SLICE
        )
        partials = self._windowed(repartitioned, [_GROUP, _SLICE], measures)
        combined = {
            name: measure.combine(F.col(name), F.col("_carried")[name]).cast(
                partials.schema[name].dataType
            )
            for name, measure in measures.items()
        }
        # The rows are already partitioned by the join keys, so only the carry-overs are shuffled.
        return (
            partials.join(carry_overs, [_GROUP, _SLICE], "left")
            .withColumns(combined)
            .drop("_carried")
        )
