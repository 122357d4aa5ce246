"""Daily column profiles of the source tables, for detecting data drift before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.calendar import day_of
from tallyhouse.operators.constraints import bind_by_position
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec


def profile_source(
    spark: SparkSession, schema: str, transactions_table: str, currencies_table: str
) -> DataFrame:
    """Compute :func:`column_profiles` for both catalog tables, matching columns by position."""

    def profile_table(spec: TableSpec, table: str) -> DataFrame:
        source_df = bind_by_position(
            spark.table(f"{schema}.{table}"), spec.source_schema
        )
        return column_profiles(source_df, spec)

    return profile_table(TRANSACTIONS, transactions_table).union(
        profile_table(CURRENCIES, currencies_table)
    )


def column_profiles(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute exact null, distinct and top-value counts and value ranges per day and column.

    Values are not normalized, and rows with a null timestamp are grouped under a null day. All
    columns are profiled in one scan, and counts are partially aggregated before the shuffle, so
    frequent values do not cause skew.
    """
    numeric_columns = [
        field.name for field in spec.schema if isinstance(field.dataType, NumericType)
    ]
    column_name = F.col("column_name")
    value = F.col("value")
    count = F.col("count")
    numeric_value = F.when(
        column_name.isin(numeric_columns), value.cast("decimal(38,6)")
    )
    text_value = F.when(column_name.isin(spec.text_columns), value)
    string_casts = [F.col(name).cast("string") for name in spec.columns]
    return (
        df.select(day_of(spec.time_column).alias("day"), *string_casts)
        .unpivot("day", spec.columns, "column_name", "value")
        .groupBy("day", column_name, value)
        .count()
        .groupBy("day", column_name)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias(
                "top_value_rows"
            ),
            F.sum(F.when(text_value == "", count).otherwise(0)).alias("empty_values"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.max(F.length(text_value)).cast("long").alias("max_length"),
        )
        .select(F.lit(spec.name).alias("table_name"), "*")
    )
