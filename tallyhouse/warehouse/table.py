"""Parquet tables in the session catalog, updated at partition granularity.

An overwrite stages its files and swaps partitions only after every task has succeeded, so a job
that fails during computation leaves the table unchanged. Swapping multiple partitions is not
atomic, and concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from enum import Enum, auto
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of, is_in_days
from tallyhouse.operators import merge
from tallyhouse.operators.days import collect_distinct_days
from tallyhouse.operators.skew import repartition_by_sort_order
from tallyhouse.session import is_rebalance_skew_split_enabled
from tallyhouse.warehouse.notes import TableMetadata

# Upserts of up to this many days write one file per task and day, avoiding range sampling.
_FEW_DAYS = 2
# Writing tiny day partitions is dominated by file open/close overhead; a few tasks are faster.
_SMALL_DAY_WRITERS = 8


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class WriteDistribution(Enum):
    """How rows are distributed across write tasks."""

    # Write one file for a small partition and split a large one across tasks.
    BY_PARTITION = auto()
    # Range-partition by the table's sort order to keep all tasks busy even with few partitions.
    IN_ORDER = auto()
    # Skip the shuffle for input that is already well distributed.
    AS_THEY_ARE = auto()


class WriteResult(NamedTuple):
    """The partitions affected by a write and the number of rows written."""

    partitions: list
    rows: int


class Table:
    """A managed table, partitioned by one of its columns.

    Writes resolve columns by name. Input columns that are not in the table schema are dropped,
    and only ``optional`` columns may be missing from the input.
    """

    # Additional partition columns, nested under the main one.
    _subpartitions: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partition_column: str,
        order: Sequence[str] = (),
        optional: Collection[str] = (),
    ):
        self.spark = spark
        self.name = name
        self._partition = partition_column
        self._order = order
        self._optional = optional

    def create(self, columns: str) -> Self:
        """Create the table from a DDL column list if it doesn't exist."""
        # As a table option, the overwrite mode applies to all writers regardless of session config.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd',"
            " 'parquet.compression.codec.zstd.level' '1')"
            f" PARTITIONED BY ({', '.join([self._partition, *self._subpartitions])})"
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_latest(self) -> DataFrame:
        """Refresh and read the table, so a long-lived session sees writes by other processes."""
        self.spark.catalog.refreshTable(self.name)
        return self.read()

    def append(self, df: DataFrame) -> WriteResult:
        return self._write(df, WriteDistribution.BY_PARTITION, overwrite=False)

    def overwrite(
        self,
        df: DataFrame,
        distribution: WriteDistribution = WriteDistribution.BY_PARTITION,
    ) -> WriteResult:
        """Overwrite only the partitions present in ``df``."""
        table_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").collect()[0][0]
        if "'partitionoverwritemode' = 'dynamic'" not in table_ddl.lower():
            raise ValueError(
                f"{self.name} lacks the option partitionOverwriteMode 'dynamic',"
                " without which an overwrite would wipe all its partitions"
            )
        return self._write(df, distribution, overwrite=True)

    def replace(
        self,
        partitions: Collection,
        df: DataFrame,
        distribution: WriteDistribution = WriteDistribution.BY_PARTITION,
    ) -> WriteResult:
        """Like :meth:`overwrite`, but also drop any of ``partitions`` that receive no rows."""
        result = self.overwrite(df, distribution)
        self.delete(set(partitions) - set(result.partitions))
        return result

    def delete(self, partitions: Collection) -> None:
        """Drop the given partitions, ignoring any that don't exist."""
        self._drop([(partition,) for partition in partitions])

    def partitions(self) -> list[str]:
        """List the top-level partition values using only catalog metadata."""
        return sorted({partition for partition, *_ in self.folders()})

    def folders(self) -> list[tuple[str, ...]]:
        """List each partition directory as a tuple of its partition and subpartition values."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        paths = (row.partition.split("/") for row in partition_rows)
        return [
            tuple(unquote(segment.partition("=")[2]) for segment in path)
            for path in paths
        ]

    def notes(self, topic: str) -> TableMetadata:
        return TableMetadata(self.spark, self.name, topic)

    def _drop(self, partition_specs: Collection[tuple]) -> None:
        def build_partition_clause(partition_spec: tuple) -> str:
            column_values = zip(
                [self._partition, *self._subpartitions], partition_spec, strict=False
            )
            assignments = ", ".join(
                f"{column} = {to_sql_literal(value)}" for column, value in column_values
            )
            return f"PARTITION ({assignments})"

        if clauses := ", ".join(map(build_partition_clause, partition_specs)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _deal_out(self, df: DataFrame, distribution: WriteDistribution) -> DataFrame:
        if distribution is WriteDistribution.AS_THEY_ARE:
            return df
        if (
            distribution is WriteDistribution.BY_PARTITION
            and is_rebalance_skew_split_enabled(df.sparkSession)
        ):
            return df.hint("rebalance", self._partition)
        sort_columns = [self._partition, *self._subpartitions, *self._order]
        return repartition_by_sort_order(df, *sort_columns).sortWithinPartitions(
            *sort_columns
        )

    def _write(
        self, df: DataFrame, distribution: WriteDistribution, *, overwrite: bool
    ) -> WriteResult:
        missing_columns = set(self._optional) - set(df.columns)
        select_exprs = [
            (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                if field.name in missing_columns
                else field.name
            )
            for field in self.read().schema
        ]
        observation = Observation()
        (
            self._deal_out(df.selectExpr(*select_exprs), distribution)
            .observe(
                observation,
                F.collect_set(self._partition).alias("values"),
                F.count("*").alias("n"),
            )
            .write.insertInto(self.name, overwrite=overwrite)
        )
        # Streaming queries write through a cloned session, which leaves this session's cache stale.
        self.spark.catalog.refreshTable(self.name)
        return WriteResult(sorted(observation.get["values"]), observation.get["n"])


class DayPartitionedTable(Table):
    """A table partitioned by the ``day`` of its time column, which is also its sort key.

    Set ``small_days`` if partition size is independent of traffic, as with rates or totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        time_column: str,
        optional: Collection[str] = (),
        *,
        small_days: bool = False,
    ):
        super().__init__(spark, name, "day", [time_column], optional)
        self.time_column = time_column
        self._small_days = small_days

    def create(self, columns: str) -> Self:
        return super().create(f"{columns}, day date")

    def days(self) -> list[date]:
        return [date.fromisoformat(day) for day in self.partitions()]

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given days. Partition pruning avoids listing or opening any other files."""
        return self.read().where(is_in_days("day", days))

    def rows_per_day(self, days: Collection[date] | None = None) -> dict[date, int]:
        """Return row counts for ``days`` (default: all stored days), reading only file footers."""
        df = self.read() if days is None else self.read_days(days)
        return dict(df.groupBy("day").count().collect())

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        version_column: str | None = None,
        days: Collection[date] | None = None,
    ) -> WriteResult:
        """Upsert ``updates_df`` on ``key_columns``, reading and rewriting only the affected days.

        Assumes few rows per key. If all affected days are already known, pass them as ``days`` to
        avoid an extra scan of the input.
        """
        if self.time_column not in key_columns:
            raise ValueError(
                f"the key must hold {self.time_column} to stay within a day"
            )
        days = (
            collect_distinct_days(updates_df, self.time_column)
            if days is None
            else days
        )
        if not days:
            return WriteResult([], 0)
        existing_df = self.read_latest().where(is_in_days("day", days))
        key_columns = sorted(key_columns, key=lambda name: name != self.time_column)
        use_range_partitioning = len(days) > _FEW_DAYS and not self._small_days
        merged_df = merge.upsert(
            existing_df.drop("day"),
            updates_df.drop("day"),
            key_columns,
            version_column,
            in_order=use_range_partitioning,
        )
        return self.overwrite(merged_df, WriteDistribution.AS_THEY_ARE)

    def _deal_out(self, df: DataFrame, distribution: WriteDistribution) -> DataFrame:
        if self._small_days:
            return df.repartition(_SMALL_DAY_WRITERS, "day")
        return super()._deal_out(df, distribution)

    def _write(
        self, df: DataFrame, distribution: WriteDistribution, *, overwrite: bool
    ) -> WriteResult:
        null_time_error = F.raise_error(
            f"a row without {self.time_column} cannot be stored by day"
        )
        dated_df = df.withColumn(
            "day", F.coalesce(day_of(self.time_column), null_time_error)
        )
        return super()._write(dated_df, distribution, overwrite=overwrite)
