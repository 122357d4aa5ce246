"""Maintain a table of compact daily sketches of sending accounts that outlives the source rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import day_start
from tallyhouse.reports.estimates import daily_account_sketches
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.table import DayPartitionedTable, WriteResult


def sketches_table(warehouse: Warehouse) -> DayPartitionedTable:
    schema = "date_update timestamp_ntz, currency_code int, sketch binary"
    return warehouse.derived_table(
        "account_sketches", "date_update", schema, small_days=True
    )


def write_sketches(
    warehouse: Warehouse, transactions: DataFrame, days: Collection[date] = ()
) -> WriteResult:
    """Overwrite the sketches for days with payments and delete those for any other ``days``."""
    sketches = daily_account_sketches(transactions).withColumn(
        "date_update", day_start("day")
    )
    return sketches_table(warehouse).replace(days, sketches)
