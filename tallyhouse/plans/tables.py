"""Plans that create the warehouse tables and manage their storage layout."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of
from tallyhouse.plans.trial import Sandbox
from tallyhouse.schemas import CURRENCIES, GLOBAL_METRICS, TRANSACTIONS, TableSpec
from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.warehouse import layout


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse table's columns and its row counts after creation, load and reset."""
    sandbox = Sandbox(spark, data_dir, lineage=())
    warehouse = sandbox.warehouse
    tables = {
        TRANSACTIONS.name: warehouse.transactions,
        CURRENCIES.name: warehouse.currencies,
        GLOBAL_METRICS.name: warehouse.mart,
    }
    report = {
        name: {
            "table_name": name,
            "column_names": ",".join(table.read().drop("day").columns),
        }
        for name, table in tables.items()
    }

    def record_row_counts(stage: str) -> None:
        for name, table in tables.items():
            report[name][stage] = table.read().count()

    record_row_counts("rows_created")
    sandbox.with_staged(TRANSACTIONS, CURRENCIES)
    record_row_counts("rows_loaded")
    warehouse.initialise(sandbox.folder, reset=True, lineage=())
    record_row_counts("rows_reset")
    return create_small_df(
        spark,
        list(report.values()),
        "table_name string, column_names string, rows_created bigint, rows_loaded bigint,"
        " rows_reset bigint",
    )


INIT_WAREHOUSE_SQL = f"""
SELECT table_name, column_names, CAST(0 AS BIGINT) AS rows_created, rows_loaded,
       CAST(0 AS BIGINT) AS rows_reset
FROM (VALUES
    ('transactions', '{",".join(TRANSACTIONS.columns)}', (SELECT count(*) FROM stg_transactions)),
    ('currencies', '{",".join(CURRENCIES.columns)}', (SELECT count(*) FROM stg_currencies)),
    ('global_metrics', '{",".join(GLOBAL_METRICS.columns)}', 0)
) created(table_name, column_names, rows_loaded)
"""


def write_clustered_staging(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 11, 1),
    last_day: date = date(2022, 11, 30),
) -> DataFrame:
    """Write staged transactions partitioned by day, bucketed and sorted, then scan a date range."""
    sandbox = Sandbox(spark, data_dir)
    table_name = f"{sandbox.warehouse.transactions.name}_clustered"
    clustered_df = layout.write_clustered(
        sandbox.snapshots.transactions, TRANSACTIONS, table_name
    )
    return clustered_df.where(F.col("day").between(first_day, last_day))


WRITE_CLUSTERED_STAGING_SQL = """
SELECT *, CAST(transaction_dt AS DATE) AS day FROM stg_transactions
WHERE day BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
"""


def _compact(trial: Sandbox, spec: TableSpec, as_of: date) -> DataFrame:
    table_name = f"{trial.warehouse.staging(spec).name}_archive"
    return (
        layout.compact_by_age(trial.snapshots.staged(spec), spec, table_name, as_of)
        .groupBy(F.lit(spec.name).alias("table_name"), "period_start", "tier")
        .agg(
            F.count_distinct(day_of(spec.time_column)).alias("day_count"),
            F.count("*").alias("row_count"),
            F.min(spec.time_column).alias("first_time"),
            F.max(spec.time_column).alias("last_time"),
        )
    )


def compact_by_age(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 2, 1)
) -> DataFrame:
    """Compact old partitions of both staging tables by month or year and summarise each period."""
    sandbox = Sandbox(spark, data_dir)
    transactions, rates = run_concurrently(
        spark,
        *[
            partial(_compact, sandbox, spec, as_of)
            for spec in (TRANSACTIONS, CURRENCIES)
        ],
    )
    return transactions.unionByName(rates)


COMPACT_BY_AGE_SQL = """
WITH times(table_name, moment) AS (
    SELECT 'transactions', transaction_dt FROM stg_transactions
    UNION ALL SELECT 'currencies', date_update FROM stg_currencies
), tiered AS (
    SELECT *, CASE
        WHEN moment < DATE '2022-01-01' THEN 'year'
        WHEN moment < DATE '2022-12-01' THEN 'month'
        ELSE 'day' END AS tier
    FROM times
)
SELECT table_name, CAST(date_trunc(tier, moment) AS DATE) AS period_start, tier,
       count(DISTINCT CAST(moment AS DATE)) AS day_count, count(*) AS row_count,
       min(moment) AS first_time, max(moment) AS last_time
FROM tiered GROUP BY ALL
"""
