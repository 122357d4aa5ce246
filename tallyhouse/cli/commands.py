"""Subcommand handlers. The first line of each docstring is used as the command's help text."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse import registry
from tallyhouse.functions.calendar import DayRange
from tallyhouse.jobs import batches, cycles, files, imports, mart, repairs, sketches
from tallyhouse.models import segments
from tallyhouse.models.forecast import volume_forecast
from tallyhouse.reports import audits, metrics, profiles
from tallyhouse.schemas import GLOBAL_METRICS, STAGED_TABLES, TRANSACTIONS
from tallyhouse.scratch import ScratchSpace
from tallyhouse.sources.database import Database
from tallyhouse.sources.extracts import ExtractStore
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.snapshots import Snapshots
from tallyhouse.warehouse import layout
from tallyhouse.warehouse.catalog import StagingTable, Warehouse

logger = logging.getLogger(__name__)


def init(warehouse: Warehouse, options: Namespace) -> None:
    """Create any missing namespaces and tables."""
    warehouse.initialise(options.location, reset=options.reset, lineage=options.lineage)


def run_day(warehouse: Warehouse, options: Namespace) -> mart.CheckedDays:
    """Import a logical date, then refresh the mart for the day before it."""
    with _open_extracts(warehouse, options) as extracts:
        return cycles.run_day(
            warehouse, _build_source(warehouse, options), extracts, options.date
        )


def import_days(warehouse: Warehouse, options: Namespace) -> None:
    """Import a date range into both staging tables, including days already imported."""
    with _open_extracts(warehouse, options) as extracts:
        cycles.import_both_tables(
            warehouse,
            _build_source(warehouse, options),
            extracts,
            _get_day_range(options),
        )


def catch_up(warehouse: Warehouse, options: Namespace) -> None:
    """Import the days in a range that are not yet fully loaded. Safe to interrupt and resume."""
    source = _build_source(warehouse, options)

    def catch_up_table(table: StagingTable) -> None:
        with _open_extracts(warehouse, options) as extracts:
            for progress in imports.catch_up(
                table, source, extracts, _get_day_range(options)
            ):
                logger.info(
                    "%s: %d days %s", table.name, len(progress.days), progress.step
                )

    cycles.run_on_both_tables(warehouse, catch_up_table)


def backfill(warehouse: Warehouse, options: Namespace) -> mart.CheckedDays:
    """Import a date range, then rebuild the mart for it."""
    with _open_extracts(warehouse, options) as extracts:
        return cycles.backfill(
            warehouse,
            _build_source(warehouse, options),
            extracts,
            _get_day_range(options),
        )


def load_files(warehouse: Warehouse, options: Namespace) -> mart.CheckedDays | None:
    """Load CSV files from a landing directory into a staging table."""
    staging = _get_staging_table(warehouse, options)
    landing = LandingFolder(warehouse.spark, staging.spec, options.path)
    write_result = files.load_files(staging, landing, options.name, options.day)
    return (
        mart.refresh_days(warehouse, write_result.partitions)
        if options.refresh
        else None
    )


def upsert(warehouse: Warehouse, options: Namespace) -> mart.CheckedDays | None:
    """Upsert a Parquet batch into a staging table on its primary key. Idempotent."""
    staging = _get_staging_table(warehouse, options)
    write_result = batches.upsert_batch(
        staging, _read_batch(staging, options), options.name
    )
    return (
        mart.refresh_days(warehouse, write_result.partitions)
        if options.refresh
        else None
    )


def merge(warehouse: Warehouse, options: Namespace) -> mart.CheckedDays | None:
    """Merge a Parquet batch of corrections, which may change the status of a staged row."""
    staging = _get_staging_table(warehouse, options)
    # Rate corrections match on the primary key, so merging them is just an upsert.
    job = (
        batches.merge_corrections
        if staging.spec is TRANSACTIONS
        else batches.upsert_batch
    )
    write_result = job(staging, _read_batch(staging, options), options.name)
    return (
        mart.refresh_days(warehouse, write_result.partitions)
        if options.refresh
        else None
    )


def append(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Append the days of a Parquet batch with no primary key violations and report on every day."""
    staging = _get_staging_table(warehouse, options)
    return batches.append_checked_days(
        staging, _read_batch(staging, options), options.name
    )


def repair_keys(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Fix a staging table's primary key violations after a merge and list the removed rows."""
    return repairs.repair_keys(_get_staging_table(warehouse, options))


def replay_quarantine(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Recover quarantined lines with float-formatted integers (e.g. 12.0) and list all outcomes."""
    return repairs.replay_quarantine(_get_staging_table(warehouse, options))


def refresh(warehouse: Warehouse, options: Namespace) -> mart.CheckedDays:
    """Rebuild the mart for the day before a logical date."""
    return mart.refresh_previous_day(warehouse, options.date)


def rebuild(warehouse: Warehouse, options: Namespace) -> mart.CheckedDays:
    """Rebuild the mart from staging for a date range."""
    return mart.refresh_range(warehouse, _get_day_range(options))


def delete_day(warehouse: Warehouse, options: Namespace) -> None:
    """Remove one day from the mart."""
    mart.delete_day(warehouse, options.date)


def publish(warehouse: Warehouse, options: Namespace) -> None:
    """Sync a date range from the mart to an external database."""
    database = _build_database(warehouse, options)
    if options.create:
        database.create(options.target, GLOBAL_METRICS)
    last_day = options.last or max([options.first, *warehouse.mart.days()])
    days = [
        options.first + timedelta(days=n)
        for n in range((last_day - options.first).days + 1)
    ]
    mart.publish_days(warehouse.mart.read(), days, database, options.target)


def sketch(warehouse: Warehouse, options: Namespace) -> None:
    """Write sender account sketches for the staged days in a date range."""
    staging = warehouse.transactions
    days = [day for day in staging.days() if day in _get_day_range(options)]
    sketches.write_sketches(warehouse, staging.read_days(days), days)


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite each staging table as <table>_archive, compacting old days by month and year."""
    for table in warehouse.staging_tables:
        layout.compact_by_age(
            table.read(), table.spec, f"{table.name}_archive", options.date
        )


def cluster(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite each staging table as <table>_clustered: bucketed and sorted by time."""
    for table in warehouse.staging_tables:
        layout.write_clustered(
            table.read(), table.spec, f"{table.name}_clustered", options.buckets
        )


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    job = registry.build_stream_job(options.name, options.path, warehouse)
    job.start(options.checkpoint, options.every).awaitTermination()


def coverage(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compare daily source and staging row counts since a date to find missing days."""
    source = _build_source(warehouse, options)
    days = DayRange(options.date)
    tables = [
        (table.spec, source.read_days(table.spec, days), table.read())
        for table in warehouse.staging_tables
    ]
    return audits.day_coverage(tables, options.date)


def profile(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Profile every column of both source tables per day."""
    return profiles.profile_source(warehouse.spark, options.schema, *options.tables)


def audit_files(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Audit every line of the CSV files in a directory without loading them."""
    spec = STAGED_TABLES[options.table]
    landing = LandingFolder(warehouse.spark, spec, options.path)
    return audits.landing_file_audit(landing.lines(), spec)


def audit_source(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a read-only audit of the source against staging for a date range."""
    staging = _get_staging_table(warehouse, options)
    source_df = _build_source(warehouse, options).read_days(
        staging.spec, _get_day_range(options)
    )
    return registry.SOURCE_AUDITS[options.name](source_df, staging.read(), staging.spec)


def audit_batch(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Preview how a Parquet batch of transactions would change staging."""
    staging = warehouse.transactions
    return registry.BATCH_AUDITS[options.name](
        staging.read(), _read_batch(staging, options)
    )


def audit_mart(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the mart metrics in a date range that differ from values recomputed from staging."""
    days = mart.known_days(warehouse, _get_day_range(options))
    recomputed_df = metrics.global_metrics(
        *[table.read_days(days) for table in warehouse.staging_tables]
    )
    return audits.compare_marts(warehouse.mart.read_days(days), recomputed_df)


def report(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a report on the warehouse tables."""
    return registry.run_report(options.name, warehouse)


def train(warehouse: Warehouse, options: Namespace) -> None:
    """Train a model on the staged operations before a date and save it."""
    model = registry.MODELS[options.name]
    model.train(
        model.prepare(warehouse.transactions.read()), options.date, options.model
    )


def score(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Score the staged operations since a date with a saved model and record evaluation metrics."""
    model = registry.MODELS[options.name]
    return model.score(
        model.prepare(warehouse.transactions.read()), options.date, options.model
    )


def segment(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Segment sender accounts by payment behaviour."""
    transactions = warehouse.transactions.read()
    if options.reuse:
        return segments.assign_segments(
            segments.build_account_profiles(transactions), options.model
        )
    return segments.account_segments(transactions, options.model)


def forecast(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Forecast daily operation volume per currency for two weeks from a date."""
    return volume_forecast(warehouse.transactions.read(), options.date)


def plan(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a job or report on a snapshot directory without modifying the warehouse."""
    return registry.discover_plans()[options.name](warehouse.spark, options.snapshots)


def list_names() -> None:
    """List the available plans, marking those that also run as reports."""
    for name, function in sorted(registry.discover_plans().items()):
        print(
            f"{name}{' (report)' if name in registry.REPORTS else ''}: {summary(function)}"
        )


def summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_day_range(options: Namespace) -> DayRange:
    return DayRange(options.first, options.last)


def _get_staging_table(warehouse: Warehouse, options: Namespace) -> StagingTable:
    return warehouse.staging(STAGED_TABLES[options.table])


def _read_batch(staging: StagingTable, options: Namespace) -> DataFrame:
    return staging.spark.read.schema(staging.spec.batch_schema).parquet(options.path)


def _build_database(warehouse: Warehouse, options: Namespace) -> Database:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(warehouse.spark, options.jdbc_url, properties)


def _build_source(warehouse: Warehouse, options: Namespace) -> imports.Source:
    if options.snapshots:
        return Snapshots(warehouse.spark, options.snapshots)
    tables = dict(zip(STAGED_TABLES, options.jdbc_tables, strict=True))
    return replace(_build_database(warehouse, options), tables=tables)


@contextmanager
def _open_extracts(warehouse: Warehouse, options: Namespace) -> Iterator[ExtractStore]:
    """Yield an extract store at ``--extracts``, or in a temporary directory removed on exit."""
    if options.extracts:
        yield ExtractStore(warehouse.spark, options.extracts)
        return
    with ScratchSpace(warehouse.spark) as scratch:
        yield ExtractStore(
            warehouse.spark, scratch.new_path("extracts"), compressed=True
        )
