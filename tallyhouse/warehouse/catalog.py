"""The staging and mart namespaces, their tables, and the associated audit logs."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import CURRENCIES, GLOBAL_METRICS, TRANSACTIONS, TableSpec
from tallyhouse.session import create_small_df
from tallyhouse.warehouse.journals import Journal, KeyedJournal
from tallyhouse.warehouse.table import (
    DayPartitionedTable,
    WriteDistribution,
    Table,
    WriteResult,
    to_sql_literal,
)

logger = logging.getLogger(__name__)

# Optional staging columns that record a row's source and the action taken by the last merge.
LINEAGE_TYPES = {"file_name": "string", "load_id": "bigint", "action": "string"}
# Lineage columns that prevent an older file or batch from overwriting a newer one.
VERSION_COLUMNS = ("file_name", "load_id")

# Staging and mart tables that streaming and sketch jobs may create. A reset drops them.
JOURNALS = (
    "live_metrics_payments",
    "refunds_chargebacks",
    "refunds_transfers",
    "sessions_sightings",
    "watchlist_operations",
)
DERIVED_TABLES = (
    "account_sketches",
    "live_metrics",
    "refunds",
    "revaluations",
    "revaluations_opening_rates",
    "sessions",
    "status_windows",
    "watchlist",
    "watchlist_clock",
)

IMPORT_LOG_COLUMNS = (
    "table_name string, logical_date date, rows_extracted bigint, rows_rejected bigint,"
    " rows_repeated bigint, rows_inserted bigint, rows_matched bigint, rows_before bigint,"
    " rows_after bigint"
)
LOAD_LOG_COLUMNS = (
    "load string, days_written int, rows_before bigint, rows_after bigint"
)
DRAIN_LOG_COLUMNS = (
    "run_no int, table_name string, files_loaded bigint, keys_inserted bigint,"
    " keys_replaced bigint, keys_outdated bigint, files_left bigint, rows_after bigint,"
    " value_sum decimal(38,3), quarantined bigint"
)
REPAIR_LOG_COLUMNS = (
    "load string, days_written int, rows_before bigint, rows_dropped bigint,"
    " rows_quarantined bigint, rows_after bigint"
)
REFRESH_LOG_COLUMNS = "day date, outcome string, mart_rows bigint, faults array<string>"

# Marker stored with the cached row counts during a write. Invalidates them if it never completes.
_WRITE_IN_PROGRESS = "writing"


class LogTable:
    """A small append-only log table. Each entry gets a ``recorded_at`` timestamp."""

    def __init__(self, spark: SparkSession, name: str, columns: str):
        self._spark = spark
        self._name = name
        self._columns = columns
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, recorded_at timestamp) USING parquet"
        )

    def add(self, entries: Sequence[Mapping]) -> None:
        if entries:
            df = create_small_df(self._spark, entries, self._columns).coalesce(1)
            df.withColumn("recorded_at", F.current_timestamp()).write.insertInto(
                self._name
            )

    def read(self) -> DataFrame:
        return self._spark.table(self._name)


class StagingTable(DayPartitionedTable):
    """A staging table and its auxiliary tables, which are created on first use."""

    SIDE_TABLES = (
        "quarantine",
        "batches",
        "imports",
        "loads",
        "drains",
        "repairs",
        "replays",
        "distinct",
    )

    def __init__(self, spark: SparkSession, namespace: str, spec: TableSpec):
        name = f"{namespace}.{spec.name}"
        super().__init__(
            spark, name, spec.time_column, LINEAGE_TYPES, small_days=spec.small_days
        )
        self.spec = spec

    @property
    def quarantine(self) -> Table:
        """Rejected rows as they were received, with a ``reason``.

        Partitioned by ``load``. A rerun overwrites its partition, so it adds no duplicates.
        """
        optional = [*self.spec.columns, "file_name", "load_id", "bad_line"]
        return Table(
            self.spark, f"{self.name}_quarantine", "load", optional=optional
        ).create(
            f"{self.spec.source_schema.toDDL()}, file_name string, load_id bigint,"
            " bad_line string, reason string, load string"
        )

    @property
    def batches(self) -> DayPartitionedTable:
        """Source rows waiting to be merged, partitioned by day."""
        table = DayPartitionedTable(
            self.spark, f"{self.name}_batches", self.time_column
        )
        return table.create(f"{self.spec.source_schema.toDDL()}, load_id bigint")

    @property
    def imports(self) -> LogTable:
        """Audit log with one entry per completed import of a logical date."""
        return LogTable(self.spark, f"{self.name}_imports", IMPORT_LOG_COLUMNS)

    @property
    def loads(self) -> LogTable:
        """Audit log with one entry per completed file or batch load."""
        return LogTable(self.spark, f"{self.name}_loads", LOAD_LOG_COLUMNS)

    @property
    def drains(self) -> LogTable:
        """Audit log with one entry per completed inbox ingestion run."""
        return LogTable(self.spark, f"{self.name}_drains", DRAIN_LOG_COLUMNS)

    @property
    def repairs(self) -> LogTable:
        """Audit log with one entry per completed primary key repair."""
        return LogTable(self.spark, f"{self.name}_repairs", REPAIR_LOG_COLUMNS)

    @property
    def replays(self) -> Table:
        """Outcomes of reprocessing quarantined lines, partitioned by ``replay``."""
        columns = "load string, file_name string, bad_line string, outcome string, replay string"
        return Table(self.spark, f"{self.name}_replays", "replay").create(columns)

    def require_lineage(self, column: str) -> None:
        """Raise if the lineage column is missing, as stale rows could then overwrite newer ones."""
        if column not in self.read().columns:
            raise ValueError(
                f"{self.name} must be initialised with the lineage column {column}"
            )

    def set_aside(self, load_name: str, rejected_df: DataFrame) -> WriteResult:
        """Replace the quarantined rows for ``load_name`` with ``rejected_df``."""
        return self.quarantine.replace(
            [load_name], rejected_df.withColumn("load", F.lit(load_name))
        )

    def set_aside_by_file(
        self, file_names: Collection[str], rejected_df: DataFrame
    ) -> WriteResult:
        """Replace the quarantined rows for these files, treating each file as a separate load."""
        quarantine_df = rejected_df.withColumn(
            "load", F.concat(F.lit("file_"), "file_name")
        )
        return self.quarantine.replace(
            [f"file_{name}" for name in file_names], quarantine_df
        )

    def row_count(self) -> int:
        """Return the table's row count, scanning only days written since the last count.

        Daily counts are cached in the catalog. Every write through this class invalidates the
        counts of the days it touches.
        """
        counts, days = self._noted_counts(), self.days()
        if uncached_days := [day for day in days if str(day) not in counts]:
            daily_counts = self.rows_per_day(uncached_days)
            new_counts = {str(day): daily_counts.get(day, 0) for day in uncached_days}
            self.notes("rows").put(new_counts)
            counts |= new_counts
        return sum(counts[str(day)] for day in days)

    def control_totals(self) -> tuple[int, Decimal]:
        """Return the row count and the sum of the ``measure`` column, to three decimal places.

        Daily sums are cached in thousandths and invalidated together with the daily counts, so
        only days written since the last call are scanned.
        """
        stats, days = self._noted_counts(), self.days()
        if uncached_days := [day for day in days if _sum_key(day) not in stats]:
            measure_sum = F.zeroifnull(
                F.sum(F.col(self.spec.measure).cast("decimal(38,3)"))
            )
            totals_df = (
                self.read_days(uncached_days)
                .groupBy("day")
                .agg(F.count("*"), measure_sum)
            )
            new_stats = dict.fromkeys(
                [*map(str, uncached_days), *map(_sum_key, uncached_days)], 0
            )
            for day, row_count, total in totals_df.collect():
                new_stats |= {
                    str(day): row_count,
                    _sum_key(day): int(Fraction(total) * 1000),
                }
            self.notes("rows").put(new_stats)
            stats |= new_stats
        thousandths = sum(stats[_sum_key(day)] for day in days)
        return sum(stats[str(day)] for day in days), Decimal(f"{thousandths}e-3")

    def revisions(self) -> dict[date, int]:
        """Return each stored day's revision, which changes whenever this class writes that day."""
        stored_revisions = self.notes("revisions").read()
        return {day: stored_revisions.get(str(day), 0) for day in self.days()}

    def record_load(
        self, load_name: str, rows_before: int, write_result: WriteResult
    ) -> None:
        """Log the table's row count before and after a load."""
        entry = {
            "load": load_name,
            "days_written": len(write_result.partitions),
            "rows_before": rows_before,
            "rows_after": self.row_count(),
        }
        self.loads.add([entry])
        logger.info("%s: %s", self.name, entry)

    def _noted_counts(self) -> dict[str, int]:
        counts = self.notes("rows").read()
        if _WRITE_IN_PROGRESS not in counts:
            return counts
        self.notes("rows").forget(counts)
        return {}

    def _write(
        self, df: DataFrame, distribution: WriteDistribution, *, overwrite: bool
    ) -> WriteResult:
        if cached_counts := self._noted_counts():
            self.notes("rows").put({_WRITE_IN_PROGRESS: 1})
        result = super()._write(df, distribution, overwrite=overwrite)
        self.notes("revisions").put(dict.fromkeys(result.partitions, time.time_ns()))
        if cached_counts:
            sum_keys = map(_sum_key, result.partitions)
            self.notes("rows").forget(
                [_WRITE_IN_PROGRESS, *result.partitions, *sum_keys]
            )
        return result


def _sum_key(day: date) -> str:
    return f"sum.{day}"


class Warehouse:
    """Stateless access to the tables in a staging namespace and a mart namespace."""

    def __init__(self, spark: SparkSession, staging: str = "stg", mart: str = "cdm"):
        self.spark = spark
        self.staging_namespace = staging
        self.mart_namespace = mart
        self.transactions = StagingTable(spark, staging, TRANSACTIONS)
        self.currencies = StagingTable(spark, staging, CURRENCIES)
        self.mart = DayPartitionedTable(
            spark,
            f"{mart}.{GLOBAL_METRICS.name}",
            GLOBAL_METRICS.time_column,
            small_days=GLOBAL_METRICS.small_days,
        )

    @property
    def staging_tables(self) -> tuple[StagingTable, StagingTable]:
        return self.transactions, self.currencies

    def staging(self, spec: TableSpec) -> StagingTable:
        return {table.spec.name: table for table in self.staging_tables}[spec.name]

    def derived_name(self, name: str) -> str:
        """Return the qualified name of a table in ``DERIVED_TABLES``."""
        return _get_qualified_name(self.mart_namespace, name, DERIVED_TABLES)

    def derived_table(
        self, name: str, time_column: str, columns: str, *, small_days: bool = False
    ) -> DayPartitionedTable:
        """Return a table in ``DERIVED_TABLES``, creating it from ``columns`` if needed."""
        qualified_name = self.derived_name(name)
        return DayPartitionedTable(
            self.spark, qualified_name, time_column, small_days=small_days
        ).create(columns)

    def journal(self, name: str, time_column: str, columns: str) -> Journal:
        """Return a day-partitioned table in ``JOURNALS``, creating it from ``columns`` if needed."""
        qualified_name = _get_qualified_name(self.staging_namespace, name, JOURNALS)
        return Journal(self.spark, qualified_name, time_column).create(columns)

    def keyed_journal(
        self, name: str, key_columns: Sequence[str], columns: str
    ) -> KeyedJournal:
        """Return a key-bucketed table in ``JOURNALS``, creating it from ``columns`` if needed."""
        qualified_name = _get_qualified_name(self.staging_namespace, name, JOURNALS)
        return KeyedJournal(self.spark, qualified_name, key_columns).create(columns)

    @property
    def refreshes(self) -> LogTable:
        """Audit log with one entry each time a mart day is written, emptied or rejected."""
        return LogTable(self.spark, f"{self.mart.name}_refreshes", REFRESH_LOG_COLUMNS)

    def initialise(
        self,
        location: str | None = None,
        *,
        reset: bool = False,
        lineage: Collection[str] = VERSION_COLUMNS,
    ) -> Warehouse:
        """Create the namespaces, both staging tables and the mart table if they don't exist.

        Args:
            location: base directory for new namespaces; defaults to the session's warehouse path.
            reset: first drop the three tables and all auxiliary, journal and derived tables.
            lineage: the ``LINEAGE_TYPES`` columns to add to newly created staging tables.
                File loads require ``file_name``, and batch upserts require ``load_id``.
        """
        for namespace in (self.staging_namespace, self.mart_namespace):
            location_clause = (
                f" LOCATION {to_sql_literal(f'{location}/{namespace}')}"
                if location
                else ""
            )
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}{location_clause}")
        if reset:
            for name in filter(self.spark.catalog.tableExists, self._table_names()):
                self.spark.sql(f"DROP TABLE {name}")
        lineage_ddl = "".join(f", {name} {LINEAGE_TYPES[name]}" for name in lineage)
        for table in self.staging_tables:
            table.create(table.spec.schema.toDDL() + lineage_ddl)
        self.mart.create(GLOBAL_METRICS.schema.toDDL())
        return self

    def _table_names(self) -> list[str]:
        names = [self.mart.name, f"{self.mart.name}_refreshes"]
        names += map(self.derived_name, DERIVED_TABLES)
        names += [f"{self.staging_namespace}.{name}" for name in JOURNALS]
        for table in self.staging_tables:
            names += [
                table.name,
                *[f"{table.name}_{suffix}" for suffix in table.SIDE_TABLES],
            ]
        return names


def _get_qualified_name(
    namespace: str, name: str, allowed_names: Collection[str]
) -> str:
    if name not in allowed_names:
        raise ValueError(
            f"{name} would outlive a reset, as it is not one of {allowed_names}"
        )
    return f"{namespace}.{name}"
