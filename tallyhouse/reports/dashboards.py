"""Aggregate tables for the mart dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of, month_start
from tallyhouse.functions.money import as_decimal, ratio
from tallyhouse.functions.payments import SENDER_COLUMN, payments
from tallyhouse.reports.conversion import with_closing_value


def _build_rollup_keys(month: Column, currency: Column) -> Column:
    """Build the grouping keys for a month and currency at all four rollup levels."""
    null_month = F.lit(None).cast("date")
    null_currency = F.lit(None).cast("int")
    levels = {
        "month_currency": (month, currency),
        "month": (month, null_currency),
        "currency": (null_month, currency),
        "total": (null_month, null_currency),
    }
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("level"),
                month_key.alias("month_start"),
                currency_key.alias("currency_from"),
            )
            for name, (month_key, currency_key) in levels.items()
        ]
    )


def _count_distinct_per_rollup_key(
    payments_df: DataFrame, id_col: str, count_col: str
) -> DataFrame:
    """Compute partial distinct counts of ``id_col`` for all rollup levels, shuffling the IDs once.

    A cube would shuffle every ID once per level. Instead, each ID is reduced to the set of (month,
    currency) pairs it occurs in, and identical sets are counted together before being exploded
    across the levels. The number of months and currency codes bounds the size of each set.
    """
    month_currency_pairs = F.collect_set(
        F.struct(month_start("day").alias("month"), "currency_code")
    )
    rollup_keys = F.transform(
        "footprint", lambda pair: _build_rollup_keys(pair.month, pair.currency_code)
    )
    return (
        payments_df.groupBy(id_col)
        .agg(F.sort_array(month_currency_pairs).alias("footprint"))
        .groupBy("footprint")
        .agg(F.count("*").alias(count_col))
        .select(F.inline(F.array_distinct(F.flatten(rollup_keys))), count_col)
    )


def rollup(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate the mart metrics by month and currency, by each separately, and overall.

    Distinct counts are computed exactly per group, because the mart's daily counts are not additive.
    """
    payments_df = payments(transactions)
    daily_df = payments_df.groupBy("day", "currency_code").agg(
        F.sum(as_decimal("amount")).alias("amount")
    )
    values_df = with_closing_value(daily_df, rates).select(
        F.inline(_build_rollup_keys(month_start("day"), F.col("currency_code"))),
        "value",
    )
    operations_df = _count_distinct_per_rollup_key(
        payments_df, "operation_id", "operations"
    )
    accounts_df = _count_distinct_per_rollup_key(payments_df, SENDER_COLUMN, "accounts")
    return (
        values_df.unionByName(operations_df, allowMissingColumns=True)
        .unionByName(accounts_df, allowMissingColumns=True)
        .groupBy("level", "month_start", "currency_from")
        .agg(
            F.sum("value").cast("decimal(38,2)").alias("amount_total"),
            F.sum("operations").alias("cnt_transactions"),
            ratio(F.sum("operations"), F.sum("accounts")).alias(
                "avg_transactions_per_account"
            ),
            F.sum("accounts").alias("cnt_accounts_make_transactions"),
        )
    )


def trends(mart: DataFrame) -> DataFrame:
    """Compute share of daily operations, day-over-day change, and 7-day and month-to-date totals."""
    daily_df = mart.dropna(subset=["currency_from", "amount_total"]).select(
        day_of("date_update").alias("day"),
        "currency_from",
        "amount_total",
        "cnt_transactions",
    )
    currency_window = Window.partitionBy("currency_from").orderBy(F.unix_date("day"))
    month_window = Window.partitionBy("currency_from", month_start("day")).orderBy(
        "day"
    )
    daily_operations = F.sum("cnt_transactions").over(Window.partitionBy("day"))
    total = F.sum("amount_total")
    amounts = {
        "amount_change": F.col("amount_total")
        - total.over(currency_window.rangeBetween(-1, -1)),
        "amount_7d": total.over(currency_window.rangeBetween(-6, 0)),
        "amount_month_to_date": total.over(month_window),
    }
    return daily_df.select(
        "*",
        (F.col("cnt_transactions") / daily_operations).alias("operations_share"),
        *[amount.cast("decimal(18,2)").alias(name) for name, amount in amounts.items()],
    )


def country_type_breakdown(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute monthly USD totals by country (trimmed and lowercased) and transaction type."""
    country = F.nullif(F.lower(F.trim("country")), F.lit(""))
    return (
        with_closing_value(payments(transactions), rates)
        .withColumns({"month_start": month_start("day"), "country": country})
        .groupBy("month_start", "country", "transaction_type")
        .agg(
            F.count_distinct("operation_id").alias("operations"),
            F.count_distinct(SENDER_COLUMN).alias("senders"),
            F.sum("value").cast("decimal(38,2)").alias("amount_total"),
        )
    )
