"""Plans that build dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.metrics import (
    DISTINCT_COUNTS_SQL,
    GLOBAL_METRICS_SQL,
    PAYMENTS_SQL,
    global_metrics,
)
from tallyhouse.plans.rates import CLOSING_RATES_SQL
from tallyhouse.reports import dashboards
from tallyhouse.sources.snapshots import Snapshots

PAYMENTS_AT_CLOSING_RATE_SQL = f"""(
    SELECT p.*, CAST(date_trunc('month', p.day) AS DATE) AS month_start,
           CAST(amount AS DECIMAL(20, 0)) * coalesce(rate, 1) AS value
    FROM {PAYMENTS_SQL} p LEFT JOIN {CLOSING_RATES_SQL} r
      ON r.day = p.day AND r.currency_code = p.currency_code AND r.currency_code_with = 420)"""


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mart measures by month, by currency and overall, with exact distinct counts."""
    data = Snapshots(spark, data_dir)
    return dashboards.rollup(data.transactions, data.rates)


DASHBOARD_ROLLUP_SQL = f"""
SELECT ['month_currency', 'month', 'currency', 'total'][grouping(month_start, currency_code) + 1]
           AS level,
       month_start, currency_code AS currency_from, round(sum(value), 2) AS amount_total,
       {DISTINCT_COUNTS_SQL}
FROM {PAYMENTS_AT_CLOSING_RATE_SQL}
GROUP BY CUBE (month_start, currency_code) HAVING count(*) > 0
"""


def dashboard_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily share, daily change, and 7-day and month-to-date totals."""
    return dashboards.trends(global_metrics(spark, data_dir))


DASHBOARD_TRENDS_SQL = f"""
WITH mart AS (
    SELECT CAST(date_update AS DATE) AS day, currency_from, amount_total, cnt_transactions
    FROM ({GLOBAL_METRICS_SQL}) WHERE currency_from IS NOT NULL AND amount_total IS NOT NULL
)
SELECT m.day, m.currency_from, m.amount_total, m.cnt_transactions,
       m.cnt_transactions / (SELECT sum(cnt_transactions) FROM mart WHERE day = m.day)
           AS operations_share,
       CAST(m.amount_total - sum(e.amount_total) FILTER (e.day = m.day - 1) AS DECIMAL(18, 2))
           AS amount_change,
       CAST(sum(e.amount_total) FILTER (e.day > m.day - 7) AS DECIMAL(18, 2)) AS amount_7d,
       CAST(sum(e.amount_total) FILTER (e.day >= date_trunc('month', m.day)) AS DECIMAL(18, 2))
           AS amount_month_to_date
FROM mart m JOIN mart e ON e.currency_from = m.currency_from AND e.day <= m.day
GROUP BY m.day, m.currency_from, m.amount_total, m.cnt_transactions
"""


def country_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly USD totals by country of origin and transaction type."""
    data = Snapshots(spark, data_dir)
    return dashboards.country_type_breakdown(data.transactions, data.rates)


COUNTRY_TYPE_BREAKDOWN_SQL = f"""
SELECT month_start, nullif(lower(trim(country, ' ')), '') AS country, transaction_type,
       count(DISTINCT operation_id) AS operations, count(DISTINCT account_number_from) AS senders,
       round(sum(value), 2) AS amount_total
FROM {PAYMENTS_AT_CLOSING_RATE_SQL} GROUP BY 1, 2, 3
"""
