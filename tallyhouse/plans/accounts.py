"""Plans for reports on sender accounts and their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.chargebacks import FIRST_PAYMENTS_SQL
from tallyhouse.plans.metrics import PAYMENTS_SQL
from tallyhouse.reports import accounts, statements
from tallyhouse.sources.snapshots import Snapshots


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders per currency over rolling 1-, 7- and 30-day windows.

    Distinct counts are non-additive, so these cannot be derived from the mart.
    """
    return accounts.rolling_active_accounts(Snapshots(spark, data_dir).transactions)


ROLLING_ACTIVE_ACCOUNTS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT day, currency_code, account_number_from AS account FROM {PAYMENTS_SQL}
)
SELECT d.day, d.currency_code,
       count(DISTINCT account) - count(DISTINCT account) FILTER (v.day < d.day) AS new_accounts,
       count(DISTINCT account) FILTER (v.day = d.day) AS active_1d,
       count(DISTINCT account) FILTER (v.day > d.day - 7) AS active_7d,
       count(DISTINCT account) FILTER (v.day > d.day - 30) AS active_30d,
       count(DISTINCT account) AS accounts_to_date
FROM (SELECT DISTINCT day, currency_code FROM visits) d
JOIN visits v ON v.currency_code IS NOT DISTINCT FROM d.currency_code AND v.day <= d.day
GROUP BY d.day, d.currency_code
"""


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender retention by weekly cohort."""
    return accounts.retention(Snapshots(spark, data_dir).transactions)


ACCOUNT_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT account_number_from AS account, CAST(date_trunc('week', day) AS DATE) AS week,
           min(week) OVER (PARTITION BY account_number_from) AS cohort_week
    FROM {PAYMENTS_SQL}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT account) AS cohort_accounts FROM weeks GROUP BY ALL
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_accounts,
       count(DISTINCT account) AS active_accounts,
       count(DISTINCT account) / cohort_accounts AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3
"""


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by volume per month and currency, with their volume share."""
    return accounts.top_accounts(Snapshots(spark, data_dir).transactions)


TOP_ACCOUNTS_SQL = f"""
WITH volumes AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, currency_code,
           account_number_from, sum(abs(CAST(amount AS DECIMAL(20, 0)))) AS gross_amount,
           count(DISTINCT operation_id) AS operations
    FROM {PAYMENTS_SQL} WHERE amount IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL
)
SELECT month_start, currency_code,
       CAST(row_number() OVER (peers ORDER BY gross_amount DESC, account_number_from) AS INTEGER)
           AS place,
       account_number_from, gross_amount, operations,
       CAST(gross_amount AS DOUBLE) / nullif(sum(gross_amount) OVER peers, 0) AS volume_share
FROM volumes WINDOW peers AS (PARTITION BY month_start, currency_code) QUALIFY place <= 10
"""


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total after each payment, per sender and currency."""
    return statements.running_totals(Snapshots(spark, data_dir).transactions)


ACCOUNT_RUNNING_TOTALS_SQL = f"""
SELECT operation_id, transaction_dt, account_number_from, currency_code, amount,
       row_number() OVER entries AS entry_no,
       sum(CAST(coalesce(amount, 0) AS DECIMAL(20, 0))) OVER entries AS running_total
FROM {PAYMENTS_SQL}
WINDOW entries AS (
    PARTITION BY account_number_from, currency_code ORDER BY transaction_dt, operation_id)
"""


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity metrics for each payment from its sender's prior activity."""
    return statements.velocity(Snapshots(spark, data_dir).transactions)


ACCOUNT_VELOCITY_SQL = f"""
SELECT operation_id, transaction_dt, account_number_from,
       count(*) OVER (sender RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS payments_1h,
       count(*) OVER (sender RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS payments_24h,
       s - max(s) OVER (sender RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS seconds_since_previous,
       rank() OVER (PARTITION BY account_number_from, account_number_to ORDER BY s) = 1
           AS new_receiver
FROM (SELECT *, CAST(epoch(transaction_dt) AS BIGINT) AS s FROM {PAYMENTS_SQL})
WINDOW sender AS (PARTITION BY account_number_from ORDER BY s)
"""


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments sent under different operation IDs."""
    return statements.repeated_payments(Snapshots(spark, data_dir).transactions)


REPEATED_PAYMENTS_SQL = f"""
SELECT operation_id, transaction_dt, account_number_from, currency_code, amount,
       lag(operation_id) OVER alike AS previous_operation_id,
       date_diff('second', lag(transaction_dt) OVER alike, transaction_dt) AS gap_seconds
FROM {FIRST_PAYMENTS_SQL} WHERE amount IS NOT NULL AND currency_code IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_number_from, account_number_to, currency_code, transaction_type, amount
    ORDER BY transaction_dt, operation_id)
QUALIFY gap_seconds <= 60
"""
