"""Plans that replay a snapshot through a streaming job and return its output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.batches import (
    UPSERT_TRANSACTIONS_SQL,
    batch_upserted_sql,
    non_null_key_batch_sql,
)
from tallyhouse.plans.files import LOAD_TRANSACTION_FILES_SQL
from tallyhouse.plans.imports import rounded_sql
from tallyhouse.plans.lifecycle import FIRST_REQUESTS_SQL
from tallyhouse.plans.metrics import GLOBAL_METRICS_SQL, payments_with_rates_sql
from tallyhouse.plans.trial import Sandbox
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS
from tallyhouse.streaming import figures, overdue, refunds, sessions, staging
from tallyhouse.streaming.replay import replay


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each transaction file exactly once on arrival and return the staging table."""
    sandbox = Sandbox(spark, data_dir).with_staged(TRANSACTIONS)
    replay(
        sandbox.snapshots.landed_lines(TRANSACTIONS),
        sandbox.landing(TRANSACTIONS),
        lambda parsed_df: staging.load_files(parsed_df, sandbox.warehouse.transactions),
        f"{sandbox.folder}/progress",
        together=["file_name"],
    )
    return sandbox.staged(TRANSACTIONS, "file_name")


STREAM_LOAD_FILES_SQL = LOAD_TRANSACTION_FILES_SQL


def stream_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an out-of-order stream of new and corrected rows and return the staging table."""
    sandbox = Sandbox(spark, data_dir).with_staged(TRANSACTIONS)
    df = sandbox.snapshots.batch(TRANSACTIONS)
    table = sandbox.warehouse.transactions
    sandbox.stream(df, lambda stream_df: staging.upsert_batches(stream_df, table))
    return sandbox.staged(TRANSACTIONS, "load_id")


STREAM_UPSERT_BATCHES_SQL = UPSERT_TRANSACTIONS_SQL


def stream_dedup_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered status rows in the source stream."""
    sandbox = Sandbox(spark, data_dir)
    df = sandbox.snapshots.source(TRANSACTIONS)
    table = sandbox.warehouse.transactions
    sandbox.stream(df, lambda stream_df: staging.deduplicate_stream(stream_df, table))
    return staging.get_deduplicated_table(table).read().select(*TRANSACTIONS.columns)


STREAM_DEDUP_SOURCE_SQL = f"""
SELECT DISTINCT * REPLACE ({rounded_sql("transaction_dt")} AS transaction_dt)
FROM src_transactions WHERE operation_id <> '' AND status <> '' AND transaction_dt IS NOT NULL
"""


def stream_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update mart metrics from a stream, correcting them for late-arriving rows."""
    sandbox = Sandbox(spark, data_dir)
    snapshots = sandbox.snapshots
    warehouse = sandbox.warehouse
    df = snapshots.transactions
    sandbox.stream(
        df,
        lambda stream_df: figures.live_metrics(
            stream_df, lambda: snapshots.rates, warehouse
        ),
    )
    return figures.live_metrics_table(warehouse).read().drop("day")


STREAM_GLOBAL_METRICS_SQL = GLOBAL_METRICS_SQL


def stream_rate_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily USD totals before and after streaming new and corrected exchange rates."""
    sandbox = Sandbox(spark, data_dir).with_staged(CURRENCIES)
    snapshots = sandbox.snapshots
    warehouse = sandbox.warehouse
    rates = snapshots.batch(CURRENCIES)
    sandbox.stream(
        rates,
        lambda stream_df: figures.revalue_totals(
            stream_df, lambda: snapshots.transactions, warehouse
        ),
    )
    totals = figures.get_revaluations_table(warehouse).read()
    return totals.select(
        "day", "currency_from", "total_before", "total_after", "load_id"
    )


def dollar_totals_sql(rates: str) -> str:
    return f"""(
    SELECT day, currency_code, round(sum(value), 2) AS total
    FROM {payments_with_rates_sql(rates=rates)} GROUP BY ALL)"""


STREAM_RATE_REVALUATION_SQL = f"""
WITH streamed AS (
    SELECT CAST(date_update AS DATE) AS day, currency_code, max(load_id) AS load_id
    FROM {non_null_key_batch_sql(CURRENCIES)} WHERE currency_code_with = 420 GROUP BY ALL
)
SELECT day, currency_code AS currency_from, old.total AS total_before, new.total AS total_after,
       load_id
FROM streamed
JOIN {dollar_totals_sql("stg_currencies")} old USING (day, currency_code)
JOIN {dollar_totals_sql(batch_upserted_sql(CURRENCIES))} new USING (day, currency_code)
"""


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw done, blocked and chargeback rows per currency in one-hour sliding windows."""
    sandbox = Sandbox(spark, data_dir)
    df = sandbox.snapshots.source(TRANSACTIONS)
    sandbox.stream(
        df, lambda stream_df: figures.status_windows(stream_df, sandbox.warehouse)
    )
    return figures.get_status_windows_table(sandbox.warehouse).read().drop("day")


STREAM_STATUS_WINDOWS_SQL = """
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_dt)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM src_transactions WHERE transaction_dt IS NOT NULL
)
SELECT window_start, currency_code, count(*) AS status_rows,
       count(*) FILTER (status = 'done') AS done_rows,
       count(*) FILTER (status = 'blocked') AS blocked_rows,
       count(*) FILTER (status = 'chargeback') AS chargeback_rows,
       blocked_rows / nullif(done_rows + blocked_rows, 0) AS blocked_share
FROM windowed GROUP BY window_start, currency_code
"""


def stream_overdue_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect operations in the stream that did not finish within an hour of being queued."""
    sandbox = Sandbox(spark, data_dir)
    df = sandbox.snapshots.transactions
    sandbox.stream(
        df, lambda stream_df: overdue.watch_deadlines(stream_df, sandbox.warehouse)
    )
    return overdue.read_overdue_operations(sandbox.warehouse)


STREAM_OVERDUE_OPERATIONS_SQL = f"""
WITH finishes AS (
    SELECT operation_id, min(transaction_dt) AS finished_dt FROM stg_transactions
    WHERE status IN ('blocked', 'done', 'chargeback') GROUP BY ALL
)
SELECT operation_id, account_number_from, transaction_dt AS queued_dt, finished_dt
FROM {FIRST_REQUESTS_SQL} LEFT JOIN finishes USING (operation_id)
WHERE (finished_dt <= transaction_dt + INTERVAL 1 HOUR) IS NOT TRUE
  AND transaction_dt + INTERVAL 1 HOUR < (SELECT max(transaction_dt) FROM stg_transactions)
"""


def stream_chargeback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each chargeback in the stream to the completed transfer that it refunds, if any."""
    sandbox = Sandbox(spark, data_dir)
    df = sandbox.snapshots.transactions
    sandbox.stream(
        df, lambda stream_df: refunds.match_refunds(stream_df, sandbox.warehouse)
    )
    return refunds.refunds_table(sandbox.warehouse).read().drop("day")


STREAM_CHARGEBACK_MATCH_SQL = """
SELECT c.operation_id, c.transaction_dt AS chargeback_dt, d.transaction_dt AS done_dt,
       c.amount AS chargeback_amount, d.amount AS done_amount,
       date_diff('second', d.transaction_dt, c.transaction_dt) AS delay_seconds
FROM stg_transactions c LEFT JOIN stg_transactions d
  ON d.operation_id = c.operation_id AND d.status = 'done'
 AND d.transaction_dt BETWEEN c.transaction_dt - INTERVAL 30 DAY AND c.transaction_dt
WHERE c.status = 'chargeback'
"""


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's requests in the stream into session windows."""
    sandbox = Sandbox(spark, data_dir)
    df = sandbox.snapshots.transactions
    sandbox.stream(
        df, lambda stream_df: sessions.track_sessions(stream_df, sandbox.warehouse)
    )
    return sessions.read_sessions(sandbox.warehouse)


STREAM_ACCOUNT_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, date_diff('second', lag(transaction_dt) OVER (
        PARTITION BY account_number_from ORDER BY transaction_dt), transaction_dt) AS gap
    FROM stg_transactions WHERE status = 'queued' AND account_number_from > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800)
              OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS burst
    FROM gaps
)
SELECT account_number_from, min(transaction_dt) AS session_start,
       max(transaction_dt) AS session_end, count(*) AS requests,
       count(DISTINCT account_number_to) AS receivers
FROM numbered GROUP BY account_number_from, burst
"""
