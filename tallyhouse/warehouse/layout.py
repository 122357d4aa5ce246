"""Alternative physical layouts for staging tables: bucketed for joins, or compacted by age."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of, is_in_days
from tallyhouse.schemas import TableSpec
from tallyhouse.session import shuffle_width
from tallyhouse.warehouse.table import WriteDistribution, Table

# Target roughly 5 to 250 MB of Parquet per bucket in the largest day partition.
_MIN_ROWS_PER_BUCKET = 100_000
_MAX_ROWS_PER_BUCKET = 5_000_000


def write_clustered(
    df: DataFrame, spec: TableSpec, table_name: str, num_buckets: int | None = None
) -> DataFrame:
    """Write ``df`` to ``table_name``, partitioned by day, bucketed, and sorted by time.

    Joins and aggregations on the table's ``spread_by`` columns then need no shuffle. By default
    the bucket count is derived from the size of the largest day partition.
    """
    dated_df = df.select(*spec.columns, day_of(spec.time_column).alias("day"))
    num_buckets = num_buckets or _compute_bucket_count(dated_df)
    # Match the writer's bucket ID so that each bucket of a day becomes one sorted file.
    bucket_id = F.pmod(F.hash(*spec.spread_by), F.lit(num_buckets))
    (
        dated_df.repartition("day", bucket_id)
        .write.partitionBy("day")
        .bucketBy(num_buckets, *spec.spread_by)
        .sortBy(spec.time_column)
        .saveAsTable(table_name, format="parquet", mode="overwrite", compression="zstd")
    )
    return df.sparkSession.table(table_name)


def _compute_bucket_count(df: DataFrame) -> int:
    """Return a bucket count that targets at most half the average rows per task in each bucket."""
    max_daily_rows, total_rows = (
        df.groupBy("day").count().agg(F.max("count"), F.sum("count")).first()
    )
    target_rows = (total_rows or 0) / shuffle_width(df.sparkSession) / 2
    rows_per_bucket = min(max(target_rows, _MIN_ROWS_PER_BUCKET), _MAX_ROWS_PER_BUCKET)
    return max(2, math.ceil((max_daily_rows or 0) / rows_per_bucket))


def get_age_tier(day: Column, as_of: date, months: int = 3, years: int = 2) -> Column:
    """Return 'day' in the last calendar ``months``, 'month' in the last ``years``, else 'year'."""
    daily_tier_start = F.add_months(F.lit(as_of.replace(day=1)), 1 - months)
    return (
        F.when(day >= daily_tier_start, "day")
        .when(F.year(day) > as_of.year - years, "month")
        .otherwise("year")
    )


def compact_by_age(
    df: DataFrame,
    spec: TableSpec,
    table_name: str,
    as_of: date,
    months: int = 3,
    years: int = 2,
) -> DataFrame:
    """Write ``df`` to ``table_name``, partitioned by day, month or year depending on age.

    Years of history then take dozens of partitions instead of thousands. Files stay sorted by
    time, so a scan for one old day still skips most of its period. A later run rewrites only the
    periods whose rows or tier have changed.

    Raises:
        RuntimeError: if the stored table's row count differs from the input's.
    """
    day = day_of(spec.time_column)
    tier = F.col("tier")
    period_start = (
        F.when(tier == "year", F.trunc(day, "year"))
        .when(tier == "month", F.trunc(day, "month"))
        .otherwise(day)
    )
    archive = Table(
        df.sparkSession, table_name, "period_start", order=[spec.time_column]
    )
    archive.create(f"{spec.schema.toDDL()}, tier string, period_start date")
    tiered_df = df.withColumn("tier", get_age_tier(day, as_of, months, years))
    source_df = tiered_df.withColumn("period_start", period_start)
    source_checksums = _compute_period_checksums(source_df, spec)
    target_checksums = _compute_period_checksums(archive.read(), spec)
    changed_periods = {
        period.period_start for period in source_checksums ^ target_checksums
    }
    archive.replace(
        changed_periods,
        source_df.where(is_in_days("period_start", changed_periods)),
        WriteDistribution.IN_ORDER,
    )
    actual_count = archive.read().count()
    expected_count = sum(period.rows for period in source_checksums)
    if actual_count != expected_count:
        raise RuntimeError(
            f"{table_name} holds {actual_count} rows after compacting {expected_count}"
        )
    return archive.read()


def _compute_period_checksums(df: DataFrame, spec: TableSpec) -> set[Row]:
    """Return each period's tier, row count (``rows``) and order-independent checksum."""
    # Hash each column separately so that the checksum depends on which column is null.
    checksum = F.sum(F.xxhash64(*map(F.xxhash64, spec.columns)).cast("decimal(20,0)"))
    checksums_df = df.groupBy("period_start", "tier").agg(
        F.count("*").alias("rows"), checksum
    )
    return set(checksums_df.collect())
