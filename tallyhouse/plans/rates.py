"""Plans that read only the exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import rates
from tallyhouse.sources.snapshots import Snapshots

GOOD_RATES_SQL = "(SELECT * FROM stg_currencies WHERE currency_code_div > 0)"


def closing_rates_sql(table: str) -> str:
    return f"""(
    SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS day,
           currency_code_div AS rate
    FROM {table}
    QUALIFY row_number() OVER (
        PARTITION BY currency_code, currency_code_with, CAST(date_update AS DATE)
        ORDER BY date_update DESC) = 1)"""


CLOSING_RATES_SQL = closing_rates_sql("stg_currencies")
GOOD_CLOSING_RATES_SQL = closing_rates_sql(GOOD_RATES_SQL)


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one rate per currency pair and day, forward-filling the last valid rate."""
    return rates.daily_rate_calendar(Snapshots(spark, data_dir).rates)


DAILY_RATE_CALENDAR_SQL = f"""
WITH calendar AS (
    SELECT currency_code, currency_code_with, CAST(unnest(generate_series(
        CAST(min(date_update) AS DATE), (SELECT max(date_update) FROM stg_currencies),
        INTERVAL 1 DAY)) AS DATE) AS day
    FROM {GOOD_RATES_SQL} GROUP BY currency_code, currency_code_with
)
SELECT c.*, currency_code_div AS rate, date_update AS rate_dt,
       CAST(day - CAST(date_update AS DATE) AS INTEGER) AS days_stale
FROM calendar c ASOF JOIN {GOOD_RATES_SQL} r
  ON c.currency_code = r.currency_code AND c.currency_code_with = r.currency_code_with
 AND CAST(c.day + 1 AS TIMESTAMP) > r.date_update
"""


def rate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rate with the previous rate and the inverse pair to detect data entry errors."""
    return rates.rate_consistency(Snapshots(spark, data_dir).rates)


RATE_CONSISTENCY_SQL = f"""
SELECT g.*,
       lag(currency_code_div) OVER (
           PARTITION BY g.currency_code, g.currency_code_with ORDER BY date_update
       ) AS previous_rate,
       CAST(currency_code_div AS DOUBLE) / previous_rate - 1 AS relative_change,
       r.rate AS reverse_rate,
       CAST(CAST(currency_code_div AS DECIMAL(12, 3)) * r.rate AS DECIMAL(11, 6)) AS round_trip
FROM {GOOD_RATES_SQL} g LEFT JOIN {GOOD_CLOSING_RATES_SQL} r
  ON r.currency_code = g.currency_code_with AND r.currency_code_with = g.currency_code
 AND r.day = CAST(g.date_update AS DATE)
"""


def cross_rates_to_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive USD cross rates for every currency with a same-day conversion path to USD."""
    return rates.cross_rates(Snapshots(spark, data_dir).rates)


CROSS_RATES_TO_DOLLAR_SQL = f"""
WITH RECURSIVE links AS (
    SELECT * FROM {GOOD_CLOSING_RATES_SQL} WHERE currency_code NOT IN (420, currency_code_with)
), walks(day, code, hops) AS (
    SELECT DISTINCT day, 420, 0 FROM links
    UNION
    SELECT l.day, l.currency_code, hops + 1
    FROM walks w JOIN links l ON l.day = w.day AND l.currency_code_with = w.code
    WHERE hops < (SELECT count(DISTINCT currency_code) FROM links)
), shortest AS (
    SELECT day, code, min(hops) AS hops FROM walks GROUP BY ALL
), chains(day, code, path, rate) AS (
    SELECT DISTINCT day, 420, CAST([] AS INTEGER[]), CAST(1 AS DOUBLE) FROM links
    UNION ALL
    SELECT l.day, l.currency_code, list_prepend(c.code, path), c.rate * l.rate
    FROM chains c JOIN links l ON l.day = c.day AND l.currency_code_with = c.code
    JOIN shortest s ON s.day = l.day AND s.code = l.currency_code AND s.hops = len(path) + 1
)
SELECT day, code AS currency_code, CAST(len(path) AS INTEGER) AS hops, path[1] AS via, rate
FROM chains WHERE code <> 420
QUALIFY row_number() OVER (PARTITION BY day, code ORDER BY path) = 1
"""
