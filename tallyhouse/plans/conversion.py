"""Plans that convert payments between currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.metrics import PAYMENTS_SQL, payments_with_rates_sql
from tallyhouse.plans.rates import CLOSING_RATES_SQL, GOOD_RATES_SQL
from tallyhouse.reports import conversion
from tallyhouse.sources.snapshots import Snapshots


def convert_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to USD at the same-day rate, as the mart does."""
    data = Snapshots(spark, data_dir)
    return conversion.convert_to_dollars(data.transactions, data.rates)


CONVERT_TO_DOLLARS_SQL = f"""
SELECT operation_id, transaction_dt, rate_dt, currency_code, amount,
       CAST(coalesce(currency_code_div, 1) AS DECIMAL(5, 3)) AS rate,
       currency_code_div IS NULL AS rate_defaulted, CAST(value AS DECIMAL(26, 3)) AS amount_usd
FROM {payments_with_rates_sql()}
"""


def convert_at_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to USD at the latest valid rate as of its timestamp."""
    data = Snapshots(spark, data_dir)
    return conversion.convert_at_last_known_rate(data.transactions, data.rates)


CONVERT_AT_LAST_KNOWN_RATE_SQL = f"""
SELECT operation_id, transaction_dt, p.currency_code, amount,
       CAST(if(p.currency_code = 420, 1, currency_code_div) AS DECIMAL(5, 3)) AS rate,
       date_update AS rate_dt,
       CAST(CAST(amount AS DECIMAL(20, 0)) * rate AS DECIMAL(26, 3)) AS amount_usd
FROM {PAYMENTS_SQL} p
ASOF LEFT JOIN (
    SELECT * FROM {GOOD_RATES_SQL} WHERE currency_code_with = 420 AND currency_code <> 420
) r ON p.currency_code = r.currency_code AND p.transaction_dt >= r.date_update
"""


def turnover_in_every_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover in major units of each quote currency."""
    data = Snapshots(spark, data_dir)
    return conversion.turnover_in_every_quote(data.transactions, data.rates)


TURNOVER_IN_EVERY_QUOTE_SQL = f"""
WITH quoted AS (
    SELECT *, unnest((SELECT list(DISTINCT currency_code_with) FROM stg_currencies)) AS quote
    FROM {PAYMENTS_SQL}
)
SELECT p.day, quote AS quote_currency, count(*) AS payments,
       count(*) FILTER (rate IS NULL AND p.currency_code IS DISTINCT FROM quote) AS defaulted,
       round(sum(CAST(amount AS DECIMAL(20, 0)) * coalesce(rate, 1)) * 0.01, 2) AS turnover
FROM quoted p LEFT JOIN {CLOSING_RATES_SQL} r
  ON r.day = p.day AND r.currency_code = p.currency_code AND r.currency_code_with = quote
GROUP BY ALL
"""


def default_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and currencies whose USD total depends on a missing, invalid or duplicate rate."""
    data = Snapshots(spark, data_dir)
    return conversion.default_rate_exposure(data.transactions, data.rates)


DEFAULT_RATE_EXPOSURE_SQL = f"""
WITH day_rates AS (
    SELECT CAST(date_update AS DATE) AS day, currency_code, list(currency_code_div) AS rates
    FROM stg_currencies WHERE currency_code_with = 420 GROUP BY ALL
), judged AS (
    SELECT day, currency_code, amount, CASE
        WHEN currency_code IS NULL THEN 'no_currency'
        WHEN len(rates) > 1 THEN 'several_rates'
        WHEN rates[1] <= 0 THEN 'not_positive'
        WHEN currency_code = 420 THEN NULL
        WHEN rates IS NULL THEN 'no_rate'
        WHEN rates[1] IS NULL THEN 'null_rate' END AS cause
    FROM {PAYMENTS_SQL} LEFT JOIN day_rates USING (day, currency_code)
)
SELECT day, currency_code, cause, count(*) AS payments,
       sum(abs(CAST(amount AS DECIMAL(20, 0)))) AS gross_amount
FROM judged WHERE cause IS NOT NULL GROUP BY ALL
"""
