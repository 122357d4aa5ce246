"""Read-only plans that audit source data and batches against staging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.batches import (
    CORRECTION_KEY_SQL,
    UPSERT_TRANSACTIONS_SQL,
    batch_upserted_sql,
)
from tallyhouse.plans.imports import (
    accepted_sql,
    checked_sql,
    extracted_sql,
    rounded_sql,
)
from tallyhouse.plans.metrics import metrics_sql, payments_sql
from tallyhouse.plans.trial import START_DATE
from tallyhouse.reports import audits
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec
from tallyhouse.sources.snapshots import Snapshots

VALUES_SQL = f"({', '.join(TRANSACTIONS.value_columns)})"


def day_coverage(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Compare daily source and staging row counts to identify empty and missed days."""
    data = Snapshots(spark, data_dir)
    tables = [
        (spec, data.source(spec), data.staged(spec))
        for spec in (TRANSACTIONS, CURRENCIES)
    ]
    return audits.day_coverage(tables, start_date)


DAY_COVERAGE_SQL = f"""
WITH seen(table_name, day, staged) AS (
    SELECT 'transactions', CAST(transaction_dt AS DATE), false FROM src_transactions
    UNION ALL SELECT 'transactions', CAST(transaction_dt AS DATE), true FROM stg_transactions
    UNION ALL SELECT 'currencies', CAST(date_update AS DATE), false FROM src_currencies
    UNION ALL SELECT 'currencies', CAST(date_update AS DATE), true FROM stg_currencies
), calendar AS (
    SELECT table_name, CAST(unnest(generate_series(
        DATE '{START_DATE}', (SELECT max(day) FROM seen), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (VALUES ('transactions'), ('currencies')) names(table_name)
)
SELECT table_name, day, count(*) FILTER (NOT staged) AS source_rows,
       count(*) FILTER (staged) AS staged_rows,
       if(staged_rows > 0, 'staged', if(source_rows > 0, 'missed', 'empty')) AS state
FROM calendar LEFT JOIN seen USING (table_name, day) GROUP BY table_name, day
"""


def import_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows an import would quarantine, per table, day and reason."""
    data = Snapshots(spark, data_dir)
    transactions = audits.import_rejections(data.source(TRANSACTIONS), TRANSACTIONS)
    return transactions.unionByName(
        audits.import_rejections(data.source(CURRENCIES), CURRENCIES)
    )


def rejections_sql(spec: TableSpec) -> str:
    extracted = extracted_sql(spec, date.min)
    return f"""
    SELECT '{spec.name}' AS table_name, logical_date, coalesce(reason, 'key_conflict') AS reason,
           count(*) AS rows_rejected
    FROM {checked_sql(spec, extracted)} c
    LEFT JOIN {accepted_sql(spec, extracted, "logical_date")}
    USING (logical_date, {", ".join(spec.key)})
    WHERE c.reason IS NOT NULL OR copies IS NULL GROUP BY 1, 2, 3"""


IMPORT_REJECTIONS_SQL = (
    f"{rejections_sql(TRANSACTIONS)} UNION ALL {rejections_sql(CURRENCIES)}"
)


def transaction_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source keys that would violate the staging primary key.

    Includes keys that collide only after timestamp rounding.
    """
    data = Snapshots(spark, data_dir)
    return audits.key_violations(
        data.source(TRANSACTIONS), data.transactions, TRANSACTIONS
    )


TRANSACTION_KEY_VIOLATIONS_SQL = f"""
WITH keys AS (
    SELECT operation_id, {rounded_sql("transaction_dt")} AS transaction_dt, status,
           count(*) AS source_rows, count(DISTINCT t.transaction_dt) AS source_times,
           count(DISTINCT {VALUES_SQL}) AS versions
    FROM src_transactions t
    WHERE operation_id <> '' AND status <> '' AND t.transaction_dt IS NOT NULL GROUP BY 1, 2, 3
)
SELECT keys.*, s.operation_id IS NOT NULL AS already_staged
FROM keys LEFT JOIN stg_transactions s USING (operation_id, transaction_dt, status)
WHERE source_rows > 1 OR already_staged
"""


def reconcile_source_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and staging by key, and flag the days that must be reimported."""
    data = Snapshots(spark, data_dir)
    return audits.reconcile(data.source(TRANSACTIONS), data.transactions, TRANSACTIONS)


RECONCILE_SOURCE_STAGING_SQL = f"""
WITH source AS (
    SELECT operation_id, transaction_dt, status, list(DISTINCT {VALUES_SQL}) AS offered
    FROM {checked_sql(TRANSACTIONS, "src_transactions")}
    WHERE reason IS NULL OR reason LIKE 'long%' GROUP BY ALL
), staged AS (
    SELECT operation_id, transaction_dt, status, [{VALUES_SQL}] AS held FROM stg_transactions
)
SELECT CAST(transaction_dt AS DATE) AS day, count(*) FILTER (held IS NULL) AS source_only,
       count(*) FILTER (offered IS NULL) AS staging_only,
       count(*) FILTER (offered IS NOT DISTINCT FROM held) AS keys_equal,
       count(*) - source_only - staging_only - keys_equal AS keys_differing,
       source_only + keys_differing > 0 AS needs_import
FROM source FULL JOIN staged USING (operation_id, transaction_dt, status)
GROUP BY day HAVING count(offered) > 0
"""


def merge_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transaction merge, counting matched, conflicting and new batch rows."""
    data = Snapshots(spark, data_dir)
    return audits.merge_match_audit(data.transactions, data.batch(TRANSACTIONS))


MERGE_MATCH_AUDIT_SQL = f"""
WITH judged AS (
    SELECT CAST(transaction_dt AS DATE) AS day, CASE
        WHEN account_number_from IS NULL OR account_number_to IS NULL OR day IS NULL THEN 1
        WHEN hits IS NULL THEN 2
        WHEN count(*) OVER (PARTITION BY {CORRECTION_KEY_SQL}) > 1 THEN 3
        WHEN hits > 1 THEN 4
        ELSE 5 END AS fate
    FROM batch_transactions
    LEFT JOIN (SELECT {CORRECTION_KEY_SQL}, count(*) AS hits FROM stg_transactions GROUP BY ALL)
    USING ({CORRECTION_KEY_SQL})
)
SELECT day, count(*) AS batch_rows, count(*) FILTER (fate = 1) AS null_key,
       count(*) FILTER (fate = 2) AS unmatched, count(*) FILTER (fate = 3) AS contested,
       count(*) FILTER (fate = 4) AS matched_many, count(*) FILTER (fate = 5) AS matched_one,
       (SELECT count(*) FROM stg_transactions WHERE CAST(transaction_dt AS DATE) = day)
           AS staged_rows
FROM judged GROUP BY day
"""


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each staged field that the batch would change."""
    data = Snapshots(spark, data_dir)
    return audits.change_log(data.transactions, data.batch(TRANSACTIONS), TRANSACTIONS)


UPSERT_CHANGE_LOG_SQL = f"WITH new AS ({UPSERT_TRANSACTIONS_SQL})" + "UNION ALL".join(
    f"""
    SELECT operation_id, transaction_dt, status, '{name}' AS column_name,
           CAST(old.{name} AS VARCHAR) AS old_value, CAST(new.{name} AS VARCHAR) AS new_value,
           load_id
    FROM stg_transactions old JOIN new USING (operation_id, transaction_dt, status)
    WHERE old.{name} IS DISTINCT FROM new.{name}
    """ for name in TRANSACTIONS.value_columns
)


def batch_impact_on_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart metrics that pending batches would restate, for review before merging."""
    data = Snapshots(spark, data_dir)
    batches = data.batch(TRANSACTIONS), data.batch(CURRENCIES)
    return audits.mart_impact(data.transactions, data.rates, *batches)


BATCH_IMPACT_ON_MART_SQL = f"""
SELECT CAST(coalesce(old.date_update, new.date_update) AS DATE) AS day,
       coalesce(old.currency_from, new.currency_from) AS currency_from,
       old.amount_total AS total_before, new.amount_total AS total_after,
       old.cnt_transactions AS operations_before, new.cnt_transactions AS operations_after,
       old.cnt_accounts_make_transactions AS accounts_before,
       new.cnt_accounts_make_transactions AS accounts_after
FROM ({metrics_sql()}) old FULL JOIN (
    {metrics_sql(payments_sql(batch_upserted_sql(TRANSACTIONS)), batch_upserted_sql(CURRENCIES))}
) new ON old.date_update = new.date_update
     AND old.currency_from IS NOT DISTINCT FROM new.currency_from
WHERE total_before IS DISTINCT FROM total_after
   OR operations_before IS DISTINCT FROM operations_after
   OR accounts_before IS DISTINCT FROM accounts_after
"""


def late_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far late-arriving rows lag the high-water mark, to size the reload window."""
    return audits.late_rows(
        Snapshots(spark, data_dir).batch(TRANSACTIONS), TRANSACTIONS
    )


LATE_BATCH_ROWS_SQL = """
WITH arrivals AS (
    SELECT transaction_dt,
           greatest(0, date_diff('second', transaction_dt, max(transaction_dt) OVER (
               ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS lateness
    FROM batch_transactions WHERE transaction_dt IS NOT NULL
)
SELECT CAST(transaction_dt AS DATE) AS day, count(*) AS row_count,
       count(*) FILTER (lateness > 0) AS late_rows, count(*) FILTER (lateness > 3600) AS over_hour,
       count(*) FILTER (lateness > 86400) AS over_day, max(lateness) AS max_lateness_seconds
FROM arrivals GROUP BY day
"""
