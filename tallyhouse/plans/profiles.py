"""Plan that profiles the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tallyhouse.reports.profiles import profile_source
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec
from tallyhouse.scratch import generate_unique_name
from tallyhouse.sources.snapshots import Snapshots


def profile_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily null counts, distinct counts, ranges and lengths for each source column."""
    snapshots = Snapshots(spark, data_dir)
    view_names = []
    try:
        for spec in (TRANSACTIONS, CURRENCIES):
            view_names.append(generate_unique_name(spec.name))
            snapshots.source(spec).createGlobalTempView(view_names[-1])
        return profile_source(
            spark, spark.conf.get("spark.sql.globalTempDatabase"), *view_names
        )
    finally:
        for view_name in view_names:
            spark.catalog.dropGlobalTempView(view_name)


def column_profile_sql(spec: TableSpec, column: str) -> str:
    numeric_expr = (
        "value" if isinstance(spec.schema[column].dataType, NumericType) else "NULL"
    )
    text_expr = "value" if column in spec.text_columns else "CAST(NULL AS VARCHAR)"
    return f"""
    SELECT '{spec.name}' AS table_name, day, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_values, count(DISTINCT value) AS distinct_values,
           max(alike) AS top_value_rows, count(*) FILTER ({text_expr} = '') AS empty_values,
           min(CAST({numeric_expr} AS DECIMAL(38, 6))) AS min_number,
           max(CAST({numeric_expr} AS DECIMAL(38, 6))) AS max_number, max(length({text_expr})) AS max_length
    FROM (
        SELECT CAST({spec.time_column} AS DATE) AS day, {column} AS value,
               count(value) OVER (PARTITION BY day, value) AS alike
        FROM src_{spec.name})
    GROUP BY day"""


PROFILE_SOURCE_TABLES_SQL = " UNION ALL ".join(
    column_profile_sql(spec, name)
    for spec in (TRANSACTIONS, CURRENCIES)
    for name in spec.columns
)
