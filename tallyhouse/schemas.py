"""Schemas, keys and constraints of the three warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Parquet enforces no constraints, so load jobs check them.

    Attributes:
        schema: the stored schema, with columns in the same order as source files and databases.
        key: the primary key. It always includes ``time_column``, so each key maps to a single day.
        time_column: the timestamp column whose date partitions the table.
        required: non-nullable columns, in validation order.
        spread_by: columns hashed to distribute a day's rows across buckets.
        measure: the numeric column whose sum serves as a control total.
        max_lengths: the maximum length of each string column, in code points.
        source_types: type overrides for columns that have a wider type in the source database.
        small_days: whether daily partitions stay small regardless of transaction volume.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    time_column: str
    required: tuple[str, ...]
    spread_by: tuple[str, ...]
    measure: str
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    source_types: Mapping[str, DataType] = field(default_factory=dict)
    small_days: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The columns that are not part of the primary key."""
        return [name for name in self.columns if name not in self.key]

    @property
    def text_columns(self) -> list[str]:
        return [
            column.name for column in self.schema if column.dataType == StringType()
        ]

    @property
    def source_schema(self) -> StructType:
        """The schema with the source database's column types."""
        stored_types = {column.name: column.dataType for column in self.schema}
        return _build_schema(**{**stored_types, **self.source_types})

    @property
    def batch_schema(self) -> StructType:
        """The schema of a batch. A row with a higher ``load_id`` was loaded later."""
        return StructType([StructField("load_id", LongType()), *self.schema])


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSACTIONS = TableSpec(
    name="transactions",
    schema=_build_schema(
        operation_id=StringType(),
        account_number_from=LongType(),
        account_number_to=LongType(),
        currency_code=IntegerType(),
        country=StringType(),
        status=StringType(),
        transaction_type=StringType(),
        amount=LongType(),
        transaction_dt=TimestampNTZType(),
    ),
    key=("operation_id", "transaction_dt", "status"),
    time_column="transaction_dt",
    required=("operation_id", "status", "transaction_dt"),
    spread_by=("operation_id", "transaction_dt"),
    measure="amount",
    max_lengths={
        "operation_id": 60,
        "country": 30,
        "status": 30,
        "transaction_type": 30,
    },
)

# Join key for matching corrections to existing rows. Status is excluded so it can be corrected.
CORRECTION_KEY = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "transaction_dt",
)

CURRENCIES = TableSpec(
    name="currencies",
    schema=_build_schema(
        date_update=TimestampNTZType(),
        currency_code=IntegerType(),
        currency_code_with=IntegerType(),
        currency_code_div=DecimalType(5, 3),
    ),
    key=("currency_code", "currency_code_with", "date_update"),
    time_column="date_update",
    required=("date_update", "currency_code", "currency_code_with"),
    spread_by=("currency_code",),
    measure="currency_code_div",
    source_types={"currency_code_div": DecimalType(14, 6)},
    small_days=True,
)

STAGED_TABLES = {spec.name: spec for spec in (TRANSACTIONS, CURRENCIES)}

GLOBAL_METRICS = TableSpec(
    name="global_metrics",
    schema=_build_schema(
        date_update=TimestampNTZType(),
        currency_from=IntegerType(),
        amount_total=DecimalType(16, 2),
        cnt_transactions=LongType(),
        avg_transactions_per_account=DecimalType(16, 2),
        cnt_accounts_make_transactions=LongType(),
    ),
    key=("date_update", "currency_from"),
    time_column="date_update",
    required=("date_update", "currency_from", "amount_total", "cnt_transactions"),
    spread_by=("date_update", "currency_from"),
    measure="amount_total",
    small_days=True,
)
