"""End-to-end warehouse runs: load both staging tables concurrently, then refresh the mart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import DayRange
from tallyhouse.jobs.batches import upsert_batch
from tallyhouse.jobs.files import load_files
from tallyhouse.jobs.imports import ImportAudit, Source, import_days
from tallyhouse.jobs.mart import (
    MART_LAG,
    CheckedDays,
    refresh_days,
    refresh_previous_day,
    refresh_range,
)
from tallyhouse.operators.days import collect_distinct_days
from tallyhouse.reports.rates import filter_by_quote_currency
from tallyhouse.schemas import CURRENCIES, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import ExtractStore
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.warehouse.catalog import StagingTable, Warehouse

Result = TypeVar("Result")


def run_on_both_tables(
    warehouse: Warehouse, step: Callable[[StagingTable], Result]
) -> list[Result]:
    """Run ``step`` concurrently on the transactions and rates tables, and wait for both results."""
    steps = [partial(step, table) for table in warehouse.staging_tables]
    return run_concurrently(warehouse.spark, *steps)


def import_both_tables(
    warehouse: Warehouse, source: Source, extracts: ExtractStore, days: DayRange
) -> list[ImportAudit]:
    """Import ``days`` into both staging tables."""
    transaction_audits, rate_audits = run_on_both_tables(
        warehouse, lambda table: import_days(table, source, extracts, days)
    )
    return transaction_audits + rate_audits


def run_day(
    warehouse: Warehouse, source: Source, extracts: ExtractStore, logical_date: date
) -> CheckedDays:
    """Run the daily load: import ``logical_date``, then refresh the mart for the previous day."""
    import_both_tables(
        warehouse, source, extracts, DayRange(logical_date, logical_date)
    )
    return refresh_previous_day(warehouse, logical_date)


def backfill(
    warehouse: Warehouse, source: Source, extracts: ExtractStore, days: DayRange
) -> CheckedDays:
    """Import ``days``, then rebuild the mart for that range and the day before it."""
    import_both_tables(warehouse, source, extracts, days)
    return refresh_range(warehouse, DayRange(days.first - MART_LAG, days.last))


def load_files_and_refresh_mart(
    warehouse: Warehouse,
    get_landing_folder: Callable[[TableSpec], LandingFolder],
    load: str | None = None,
) -> CheckedDays:
    """Load the landing files for both tables, then rebuild the affected mart days."""
    write_results = run_on_both_tables(
        warehouse, lambda table: load_files(table, get_landing_folder(table.spec), load)
    )
    return refresh_days(
        warehouse, {day for result in write_results for day in result.partitions}
    )


def upsert_batches_and_refresh_mart(
    warehouse: Warehouse, get_batch: Callable[[TableSpec], DataFrame], load: str
) -> CheckedDays:
    """Upsert late and corrected rows into both tables, then rebuild only the affected mart days.

    Exchange rates affect the mart only when their quote currency is USD.
    """
    transactions_result, _ = run_on_both_tables(
        warehouse, lambda table: upsert_batch(table, get_batch(table.spec), load)
    )
    usd_rates_df = filter_by_quote_currency(
        get_batch(CURRENCIES).dropna(subset=CURRENCIES.key)
    )
    return refresh_days(
        warehouse,
        {*transactions_result.partitions, *collect_distinct_days(usd_rates_df, "day")},
    )
