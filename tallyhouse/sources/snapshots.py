"""Read a directory of Parquet snapshots named ``<stage>_<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.calendar import DayRange
from tallyhouse.operators.days import collect_distinct_days
from tallyhouse.operators.skew import repartition_by_sort_order
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec

# Up to this many days, writing one file per task per day is cheaper than shuffling by day.
_FEW_DAYS = 16


@dataclass(frozen=True)
class Snapshots:
    """Snapshots of the transactions and currencies tables at the four ingestion stages."""

    spark: SparkSession
    folder: str

    def source(self, spec: TableSpec) -> DataFrame:
        """Read the source database rows, which have no constraints and sub-second timestamps."""
        return self._read(f"src_{spec.name}", spec.source_schema)

    def days_with_rows(self, spec: TableSpec, days: DayRange) -> list[date]:
        """Return the dates in ``days`` that have source rows."""
        return collect_distinct_days(
            self.source(spec).where(days.covers(spec.time_column)), spec.time_column
        )

    def read_days(self, spec: TableSpec, days: DayRange) -> DataFrame:
        """Read the source rows for ``days``.

        Long ranges are repartitioned by time, which clusters rows by day while spreading
        high-volume days across tasks.
        """
        source_df = self.source(spec).where(days.covers(spec.time_column))
        is_short_range = (
            days.last is not None and (days.last - days.first).days < _FEW_DAYS
        )
        return (
            source_df
            if is_short_range
            else repartition_by_sort_order(source_df, spec.time_column)
        )

    def landed_lines(self, spec: TableSpec) -> DataFrame:
        """Read the raw lines of the landed CSV files."""
        schema = "file_name string, line_no bigint, line_text string"
        return self._read(f"landing_{spec.name}", schema)

    def batch(self, spec: TableSpec) -> DataFrame:
        """Read the rows waiting to be merged."""
        return self._read(f"batch_{spec.name}", spec.batch_schema)

    def staged(self, spec: TableSpec) -> DataFrame:
        """Read the staging table snapshot taken before the next load."""
        return self._read(f"stg_{spec.name}", spec.schema)

    @property
    def transactions(self) -> DataFrame:
        return self.staged(TRANSACTIONS)

    @property
    def rates(self) -> DataFrame:
        return self.staged(CURRENCIES)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
