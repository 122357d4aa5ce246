"""Exact percentiles of integer columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's ``row_count`` and a nearest-rank percentile per entry in ``percentiles``.

    Rows are first counted per distinct value, and only that histogram is sorted. The work per
    group is therefore bounded by the range of the values, such as durations in seconds, rather
    than the row count. Ranks are compared as integers to avoid rounding errors.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_column).rowsBetween(
        Window.unboundedPreceding, 0
    )
    histogram = df.groupBy(*keys, value_column).count()
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(cumulative_window),
            "total": F.sum("count").over(group_window),
        }
    )
    percentile_columns = [
        F.min(
            F.when(
                F.col("rank") * 100 >= F.col("total") * percentile, F.col(value_column)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), *percentile_columns
    )
