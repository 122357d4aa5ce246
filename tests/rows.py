"""Helpers for building test data and inspecting results."""

import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import CURRENCIES, TRANSACTIONS
from tallyhouse.warehouse.table import Table


def parse_timestamp(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def timestamp_after_noon(seconds: int) -> str:
    """Return the timestamp string for noon on 2022-10-01 plus ``seconds``."""
    return str(datetime(2022, 10, 1, 12) + timedelta(seconds=seconds))


def make_transaction(
    operation: str | None, time: str | None, status: str | None = "done", **changes
) -> dict:
    """Build a transaction status row that defaults to a dollar payment."""
    return {
        "operation_id": operation,
        "account_number_from": changes.pop("sender", 1),
        "account_number_to": changes.pop("receiver", 2),
        "currency_code": changes.pop("currency", 420),
        "country": "xx",
        "status": status,
        "transaction_type": changes.pop("kind", "sbp_incoming"),
        "amount": 100,
        "transaction_dt": parse_timestamp(time),
        **changes,
    }


def rate(
    time: str | None, currency: int | None, value: str | None, quote=420, **overrides
) -> dict:
    return {
        "date_update": parse_timestamp(time),
        "currency_code": currency,
        "currency_code_with": quote,
        "currency_code_div": None if value is None else Decimal(value),
        **overrides,
    }


def line(operation="a", amount="100", time="2022-10-01 10:00:00", country="xx") -> str:
    return f"{operation},1,2,420,{country},done,sbp_incoming,{amount},{time}"


def write_landing_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text("\r\n".join(lines), encoding="utf-8")
    return str(directory)


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(rows: list[dict], schema: StructType) -> DataFrame:
    return SparkSession.active().createDataFrame(
        create_arrow_table(rows, schema), schema
    )


def transactions(*rows: dict) -> DataFrame:
    return create_df(list(rows), TRANSACTIONS.schema)


def rates(*rows: dict) -> DataFrame:
    return create_df(list(rows), CURRENCIES.schema)


def batch(*rows: dict, spec=TRANSACTIONS) -> DataFrame:
    """Build a batch DataFrame, defaulting each ``load_id`` to the row's 1-based position."""
    rows_with_ids = [
        {"load_id": load_id, **row} for load_id, row in enumerate(rows, start=1)
    ]
    return create_df(rows_with_ids, spec.batch_schema)


def listed(df: DataFrame, *columns: str) -> list:
    """Collect sorted results, nulls first: values if one column is named, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_partition_files(table: Table, day: str) -> list[str]:
    """List a day partition's files. Each write uses new names, so equal lists mean no rewrite."""
    return sorted(path for path in table.read().inputFiles() if f"day={day}" in path)
