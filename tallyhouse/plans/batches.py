"""Plans that load pending batches into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import batches
from tallyhouse.plans.imports import upserted_sql
from tallyhouse.plans.trial import Sandbox
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec

CORRECTION_KEY_SQL = (
    "operation_id, account_number_from, account_number_to, transaction_dt"
)


def non_null_key_batch_sql(spec: TableSpec) -> str:
    """Build a subquery for the batch rows with no nulls in the primary key."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in spec.key)
    return f"(SELECT * FROM batch_{spec.name} WHERE {key_not_null})"


def batch_upserted_sql(spec: TableSpec) -> str:
    return upserted_sql(spec, non_null_key_batch_sql(spec), "load_id")


def merge_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of exchange rates and return the staging table."""
    sandbox = Sandbox(spark, data_dir, lineage=["load_id", "action"]).with_staged(
        CURRENCIES
    )
    batches.upsert_batch(
        sandbox.warehouse.currencies, sandbox.snapshots.batch(CURRENCIES), "merge"
    )
    return sandbox.staged(CURRENCIES, "action").fillna({"action": "kept"})


MERGE_CURRENCIES_SQL = f"""
SELECT m.* EXCLUDE (load_id),
       if(load_id IS NULL, 'kept', if(s.date_update IS NULL, 'inserted', 'updated')) AS action
FROM {batch_upserted_sql(CURRENCIES)} m
LEFT JOIN stg_currencies s USING (currency_code, currency_code_with, date_update)
"""


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch on operation ID, accounts and timestamp, and return the staging table.

    Status is not part of the merge key, so the merge can correct it.
    """
    sandbox = Sandbox(spark, data_dir, lineage=["load_id", "action"]).with_staged(
        TRANSACTIONS
    )
    batch = sandbox.snapshots.batch(TRANSACTIONS)
    batches.merge_corrections(sandbox.warehouse.transactions, batch, "merge")
    return sandbox.staged(TRANSACTIONS, "action").fillna({"action": "kept"})


MERGE_TRANSACTIONS_SQL = f"""
WITH batch AS (
    SELECT * EXCLUDE (load_id), count(*) OVER (PARTITION BY {CORRECTION_KEY_SQL}) AS rivals
    FROM batch_transactions
)
SELECT *, 'kept' AS action FROM stg_transactions ANTI JOIN batch USING ({CORRECTION_KEY_SQL})
UNION ALL
SELECT *, 'conflict' FROM stg_transactions
SEMI JOIN (SELECT * FROM batch WHERE rivals > 1) USING ({CORRECTION_KEY_SQL})
UNION ALL
SELECT batch.* EXCLUDE (rivals), 'updated'
FROM batch JOIN stg_transactions USING ({CORRECTION_KEY_SQL}) WHERE rivals = 1
UNION ALL
SELECT * EXCLUDE (rivals), 'inserted'
FROM batch ANTI JOIN stg_transactions USING ({CORRECTION_KEY_SQL})
WHERE status IS NOT NULL AND transaction_dt IS NOT NULL
"""


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch on the primary key and return the staging table. The upsert is idempotent."""
    sandbox = Sandbox(spark, data_dir).with_staged(TRANSACTIONS)
    batch = sandbox.snapshots.batch(TRANSACTIONS)
    batches.upsert_batch(sandbox.warehouse.transactions, batch, "upsert")
    return sandbox.staged(TRANSACTIONS, "load_id")


UPSERT_TRANSACTIONS_SQL = f"SELECT * FROM {batch_upserted_sql(TRANSACTIONS)}"


def append_checked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch by day, rejecting any day that would violate the primary key."""
    sandbox = Sandbox(spark, data_dir).with_staged(TRANSACTIONS)
    batch = sandbox.snapshots.batch(TRANSACTIONS)
    return batches.append_checked_days(sandbox.warehouse.transactions, batch, "append")


APPEND_CHECKED_DAYS_SQL = """
WITH batch AS (
    SELECT CAST(transaction_dt AS DATE) AS day, (operation_id, transaction_dt, status) AS key,
           status IS NOT NULL AND transaction_dt IS NOT NULL AS whole,
           count(*) OVER (PARTITION BY operation_id, transaction_dt, status) AS copies,
           s.operation_id IS NOT NULL AS staged
    FROM batch_transactions LEFT JOIN stg_transactions s
    USING (operation_id, transaction_dt, status)
), loads AS (
    SELECT day, count(*) AS batch_rows, count(*) FILTER (NOT whole) AS null_key_rows,
           count(DISTINCT key) FILTER (whole AND copies > 1) AS repeated_keys,
           count(DISTINCT key) FILTER (staged) AS staged_keys,
           null_key_rows + repeated_keys + staged_keys = 0 AS appended
    FROM batch GROUP BY day
)
SELECT *, if(appended, batch_rows, 0) + (
    SELECT count(*) FROM stg_transactions WHERE CAST(transaction_dt AS DATE) = day) AS rows_after
FROM loads
"""
