"""Plans for chargeback reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.metrics import CHARGEBACKS_SQL, PAYMENTS_SQL
from tallyhouse.reports import chargebacks
from tallyhouse.sources.snapshots import Snapshots

FIRST_PAYMENTS_SQL = f"""(
    SELECT * FROM {PAYMENTS_SQL}
    QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt) = 1)"""


def charged_back_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chargeback count and first chargeback time for each charged-back operation.

    Includes operations that were never paid.
    """
    return chargebacks.charged_back_operations(Snapshots(spark, data_dir).transactions)


CHARGED_BACK_OPERATIONS_SQL = f"""
SELECT operation_id, count(*) AS chargeback_rows, min(chargeback_dt) AS first_chargeback_dt
FROM {CHARGEBACKS_SQL} GROUP BY operation_id
"""


def chargeback_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with a summary of its operation's full chargeback history."""
    return chargebacks.chargeback_flags(Snapshots(spark, data_dir).transactions)


CHARGEBACK_FLAGS_SQL = f"""
SELECT operation_id, transaction_dt, currency_code, amount,
       count(chargeback_dt) AS chargeback_rows, count(chargeback_dt) > 0 AS charged_back,
       min(chargeback_dt) AS first_chargeback_dt
FROM {PAYMENTS_SQL} LEFT JOIN {CHARGEBACKS_SQL} USING (operation_id)
GROUP BY operation_id, transaction_dt, currency_code, amount
"""


def chargeback_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts by which each day's new chargebacks restate prior days in a net mart."""
    return chargebacks.chargeback_restatements(Snapshots(spark, data_dir).transactions)


CHARGEBACK_RESTATEMENTS_SQL = f"""
SELECT CAST(first_chargeback_dt AS DATE) AS chargeback_day,
       CAST(transaction_dt AS DATE) AS payment_day, currency_code,
       count(DISTINCT operation_id) AS operations,
       sum(CAST(amount AS DECIMAL(20, 0))) AS amount_removed
FROM ({CHARGEBACK_FLAGS_SQL}) WHERE payment_day < chargeback_day GROUP BY ALL
"""


def chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chargeback rate of paid operations, with counts by time to chargeback."""
    return chargebacks.chargeback_rates(Snapshots(spark, data_dir).transactions)


CHARGEBACK_RATES_SQL = f"""
WITH delays AS (
    SELECT *, (
        SELECT date_diff('second', p.transaction_dt, min(chargeback_dt)) FROM {CHARGEBACKS_SQL} c
        WHERE c.operation_id = p.operation_id AND chargeback_dt >= p.transaction_dt) AS delay
    FROM {FIRST_PAYMENTS_SQL} p
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, currency_code, transaction_type,
       count(*) AS operations, count(delay) AS charged_back,
       count(*) FILTER (delay <= 86400) AS within_1d,
       count(*) FILTER (delay <= 7 * 86400) AS within_7d,
       count(*) FILTER (delay <= 30 * 86400) AS within_30d,
       count(delay) / count(*) AS chargeback_rate
FROM delays GROUP BY ALL
"""
