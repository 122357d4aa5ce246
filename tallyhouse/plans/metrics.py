"""Plans for the mart metrics and their eligibility and validation rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.days import filter_by_days
from tallyhouse.plans.trial import MART_DAY
from tallyhouse.reports import metrics
from tallyhouse.sources.snapshots import Snapshots

COUNTED_TYPE_SQL = """transaction_type IN (
    'c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing',
    'transfer_incoming', 'transfer_outgoing')"""


def payments_sql(transactions: str = "stg_transactions") -> str:
    return f"""(
    SELECT *, CAST(transaction_dt AS DATE) AS day FROM {transactions}
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND {COUNTED_TYPE_SQL})"""


PAYMENTS_SQL = payments_sql()

# DuckDB uses floating-point division for decimals, so round the ratio with integer arithmetic.
DISTINCT_COUNTS_SQL = """
    count(DISTINCT operation_id) AS cnt_transactions,
    CAST((200 * count(DISTINCT operation_id) + count(DISTINCT account_number_from))
         // (2 * count(DISTINCT account_number_from)) * 0.01 AS DECIMAL(16, 2))
        AS avg_transactions_per_account,
    count(DISTINCT account_number_from) AS cnt_accounts_make_transactions"""


def payments_with_rates_sql(
    payments: str = PAYMENTS_SQL, rates: str = "stg_currencies"
) -> str:
    """Build SQL that left-joins each payment to every same-day USD rate and computes ``value``."""
    return f"""(
    SELECT p.*, r.date_update AS rate_dt, r.currency_code_div,
           CAST(p.amount AS DECIMAL(20, 0)) * coalesce(r.currency_code_div, 1) AS value
    FROM {payments} p
    LEFT JOIN (SELECT * FROM {rates} WHERE currency_code_with = 420) r
      ON r.currency_code = p.currency_code AND CAST(r.date_update AS DATE) = p.day)"""


def metrics_sql(
    payments: str = PAYMENTS_SQL,
    rates: str = "stg_currencies",
    total: str = "sum(value)",
) -> str:
    return f"""
    SELECT CAST(day AS TIMESTAMP) AS date_update, currency_code AS currency_from,
           TRY_CAST(round({total}, 2) AS DECIMAL(16, 2)) AS amount_total, {DISTINCT_COUNTS_SQL}
    FROM {payments_with_rates_sql(payments, rates)} GROUP BY day, currency_code"""


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD totals, operations, senders and operations per sender by day and currency."""
    snapshots = Snapshots(spark, data_dir)
    return metrics.global_metrics(snapshots.transactions, snapshots.rates)


GLOBAL_METRICS_SQL = metrics_sql()


def global_metrics_day(
    spark: SparkSession, data_dir: str, day: date = MART_DAY
) -> DataFrame:
    """Compute mart metrics for one day, pruning other days from the scan."""
    snapshots = Snapshots(spark, data_dir)
    transactions = filter_by_days(snapshots.transactions, "transaction_dt", [day])
    return metrics.global_metrics(
        transactions, filter_by_days(snapshots.rates, "date_update", [day])
    )


GLOBAL_METRICS_DAY_SQL = metrics_sql(
    f"(SELECT * FROM {PAYMENTS_SQL} WHERE day = '{MART_DAY}')"
)


def global_metrics_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mart metrics with totals in dollars instead of cents, rounding only once."""
    snapshots = Snapshots(spark, data_dir)
    return metrics.global_metrics(
        snapshots.transactions, snapshots.rates, minor_digits=2
    )


GLOBAL_METRICS_IN_DOLLARS_SQL = metrics_sql(total="sum(value) * 0.01")


def global_metrics_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mart metrics, summing each payment once per chargeback, to validate a migration."""
    snapshots = Snapshots(spark, data_dir)
    return metrics.global_metrics(
        snapshots.transactions, snapshots.rates, chargebacks="fanout"
    )


CHARGEBACKS_SQL = """(
    SELECT operation_id, transaction_dt AS chargeback_dt
    FROM stg_transactions WHERE status = 'chargeback')"""

GLOBAL_METRICS_FANOUT_SQL = metrics_sql(
    f"(SELECT * FROM {PAYMENTS_SQL} LEFT JOIN {CHARGEBACKS_SQL} USING (operation_id))"
)


def global_metrics_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mart metrics, excluding operations that were ever charged back."""
    snapshots = Snapshots(spark, data_dir)
    return metrics.global_metrics(
        snapshots.transactions, snapshots.rates, chargebacks="exclude"
    )


GLOBAL_METRICS_NET_SQL = metrics_sql(
    f"(SELECT * FROM {PAYMENTS_SQL} ANTI JOIN {CHARGEBACKS_SQL} USING (operation_id))"
)


def validate_mart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days would violate mart constraints or double-count totals, and why."""
    snapshots = Snapshots(spark, data_dir)
    return metrics.validate_mart_days(snapshots.transactions, snapshots.rates)


def duplicate_rate_days_sql(rates: str = "stg_currencies") -> str:
    return f"""(
    SELECT CAST(date_update AS DATE) FROM {rates} WHERE currency_code_with = 420
    GROUP BY CAST(date_update AS DATE), currency_code HAVING count(*) > 1)"""


VALIDATE_MART_DAYS_SQL = f"""
WITH totals AS (
    SELECT day, currency_code, round(sum(value), 2) AS total
    FROM {payments_with_rates_sql()} GROUP BY ALL
), days AS (
    SELECT day, count(*) AS mart_rows, bool_or(currency_code IS NULL) AS null_currency,
           bool_or(total IS NULL) AS null_total,
           coalesce(bool_or(abs(total) >= 100000000000000), false) AS overflow,
           day IN {duplicate_rate_days_sql()} AS repeated_rate
    FROM totals GROUP BY day
)
SELECT *, NOT (null_currency OR null_total OR overflow OR repeated_rate) AS accepted FROM days
"""


def eligible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status rows that the mart counts as payments."""
    return metrics.eligible_transactions(Snapshots(spark, data_dir).transactions)


ELIGIBLE_TRANSACTIONS_SQL = f"""
SELECT operation_id, transaction_dt, strftime(day, '%Y-%m-%d') AS transaction_day,
       currency_code AS currency_from, amount, account_number_from AS account_make_transaction
FROM {PAYMENTS_SQL}
"""


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows dropped by each eligibility filter and the payments left, per day."""
    return metrics.eligibility_funnel(Snapshots(spark, data_dir).transactions)


ELIGIBILITY_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN status <> 'done' THEN 1
        WHEN (account_number_from > 0 AND account_number_to > 0) IS NOT TRUE THEN 2
        WHEN ({COUNTED_TYPE_SQL}) IS NOT TRUE THEN 3
        ELSE 4 END AS stage
    FROM stg_transactions
)
SELECT CAST(transaction_dt AS DATE) AS day, count(*) AS staged_rows,
       count(*) FILTER (stage = 1) AS not_done, count(*) FILTER (stage = 2) AS bad_account,
       count(*) FILTER (stage = 3) AS other_type, count(*) FILTER (stage = 4) AS payments,
       count(*) FILTER (stage = 4 AND amount IS NULL) AS no_amount,
       count(*) FILTER (stage = 4 AND currency_code IS NULL) AS no_currency
FROM judged GROUP BY 1
"""
