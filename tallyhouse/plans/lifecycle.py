"""Plans that analyse the status history of each operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import lifecycle
from tallyhouse.sources.snapshots import Snapshots

STATUSES_SQL = "['queued', 'in_progress', 'blocked', 'done', 'chargeback']"

HISTORIES_SQL = f"""(
    SELECT *, row_number() OVER history AS n, lag(status) OVER history AS from_status,
           lag(transaction_dt) OVER history AS from_dt
    FROM stg_transactions
    WINDOW history AS (
        PARTITION BY operation_id
        ORDER BY transaction_dt, list_position({STATUSES_SQL}, status) NULLS LAST, status))"""


def operation_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status row for each operation."""
    return lifecycle.current_status(Snapshots(spark, data_dir).transactions)


OPERATION_CURRENT_STATUS_SQL = f"""
SELECT * EXCLUDE (n, from_status, from_dt), min(transaction_dt) OVER operation AS first_dt,
       count(*) OVER operation AS status_rows
FROM {HISTORIES_SQL} WINDOW operation AS (PARTITION BY operation_id) QUALIFY n = status_rows
"""


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for point-in-time lookups of an operation's status."""
    return lifecycle.status_intervals(Snapshots(spark, data_dir).transactions)


STATUS_INTERVALS_SQL = f"""
WITH steps AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM from_status)
              OVER (PARTITION BY operation_id ORDER BY n) AS run
    FROM {HISTORIES_SQL}
)
SELECT operation_id, CAST(run AS INTEGER) AS step, status, min(transaction_dt) AS valid_from,
       lead(min(transaction_dt)) OVER (PARTITION BY operation_id ORDER BY run) AS valid_to,
       count(*) AS status_rows
FROM steps GROUP BY operation_id, run, status
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate status transition counts and durations by transaction type."""
    return lifecycle.status_transitions(Snapshots(spark, data_dir).transactions)


STATUS_TRANSITIONS_SQL = f"""
SELECT transaction_type, from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT operation_id) AS operations,
       avg(date_diff('second', from_dt, transaction_dt)) AS avg_seconds,
       max(date_diff('second', from_dt, transaction_dt)) AS max_seconds
FROM {HISTORIES_SQL} GROUP BY ALL
"""


def settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of queued-to-done latency per day and transaction type."""
    return lifecycle.settlement_times(Snapshots(spark, data_dir).transactions)


FIRST_REQUESTS_SQL = """(
    SELECT * FROM stg_transactions WHERE status = 'queued'
    QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt) = 1)"""

SETTLEMENT_TIMES_SQL = f"""
WITH waits AS (
    SELECT *, (
        SELECT date_diff('second', q.transaction_dt, min(d.transaction_dt)) FROM stg_transactions d
        WHERE d.operation_id = q.operation_id AND d.status = 'done'
          AND d.transaction_dt >= q.transaction_dt) AS wait
    FROM {FIRST_REQUESTS_SQL} q
), sorted AS (
    SELECT CAST(transaction_dt AS DATE) AS day, transaction_type, count(*) AS n,
           list(wait ORDER BY wait) AS waits
    FROM waits WHERE wait IS NOT NULL GROUP BY ALL
)
SELECT day, transaction_type, n AS operations, waits[(n * 50 + 99) // 100] AS p50_seconds,
       waits[(n * 95 + 99) // 100] AS p95_seconds, waits[(n * 99 + 99) // 100] AS p99_seconds,
       waits[n] AS max_seconds
FROM sorted
"""


def open_operations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of open operations at the end of each day."""
    return lifecycle.open_operations_daily(Snapshots(spark, data_dir).transactions)


OPEN_OPERATIONS_DAILY_SQL = """
WITH dated AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day FROM stg_transactions
), spans AS (
    SELECT min(day) AS opens,
           min(day) FILTER (status IN ('blocked', 'done', 'chargeback')) AS closes
    FROM dated GROUP BY operation_id
)
SELECT day, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(*) FILTER ((closes <= day) IS NOT TRUE) AS open_at_end,
       count(*) FILTER ((closes <= day) IS NOT TRUE AND opens <= day - 7) AS open_over_week
FROM (SELECT DISTINCT day FROM dated) JOIN spans ON opens <= day GROUP BY day
"""


def operation_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations whose status rows are inconsistent or would distort the mart metrics."""
    return lifecycle.history_faults(Snapshots(spark, data_dir).transactions)


OPERATION_HISTORY_FAULTS_SQL = f"""
WITH rows_so_far AS (
    SELECT *, count(*) FILTER (status = 'done')
              OVER (PARTITION BY operation_id ORDER BY transaction_dt) AS done_so_far
    FROM stg_transactions
), judged AS (
    SELECT operation_id, unnest([
        if(bool_or(NOT list_contains({STATUSES_SQL}, status)), 'unknown_status', NULL),
        if(NOT bool_or(status = 'queued'), 'never_queued', NULL),
        if(max(done_so_far) > 1, 'done_twice', NULL),
        if(min(transaction_dt) FILTER (status = 'done')
           < min(transaction_dt) FILTER (status = 'queued'), 'done_before_queued', NULL),
        if(bool_or(status = 'chargeback' AND done_so_far = 0), 'chargeback_without_done', NULL),
        if(count(*) FILTER (status = 'chargeback') > 1, 'several_chargebacks', NULL),
        if(count(DISTINCT (account_number_from, account_number_to, currency_code,
                           transaction_type)) > 1, 'details_differ', NULL),
        if(count(DISTINCT [amount]) FILTER (status <> 'chargeback') > 1, 'amount_differs', NULL)
    ]) AS fault, min(transaction_dt) AS first_dt, count(*) AS status_rows
    FROM rows_so_far GROUP BY operation_id
)
SELECT * FROM judged WHERE fault IS NOT NULL
"""
