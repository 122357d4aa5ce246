"""Data mart metrics by day and currency: USD total, operation count and sender count.

All payments with the same day and currency share an exchange rate, so amounts are aggregated before
conversion. Rates are therefore joined to one row per day and currency, not to individual payments.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of, day_start
from tallyhouse.functions.money import USD_CURRENCY_CODE, as_decimal, rate_or_one, ratio
from tallyhouse.functions.payments import (
    SENDER_COLUMN,
    is_between_customers,
    has_counted_type,
    has_status,
    payments,
)
from tallyhouse.reports.chargebacks import with_chargebacks
from tallyhouse.reports.rates import filter_by_quote_currency

ChargebackRule = Literal["keep", "exclude", "fanout"]

# Validation errors that cause the mart to reject a day.
DAY_VALIDATION_ERRORS = ("null_currency", "null_total", "overflow", "repeated_rate")


def global_metrics(
    transactions: DataFrame,
    rates: DataFrame,
    *,
    chargebacks: ChargebackRule = "keep",
    quote: int = USD_CURRENCY_CODE,
    minor_digits: int = 0,
) -> DataFrame:
    """Compute the mart rows for all days, sorted by day and currency.

    Args:
        chargebacks: 'keep' ignores chargebacks and 'exclude' drops operations that were ever
            charged back. 'fanout' sums a payment once per chargeback, to validate a migration
            from a mart that joins chargebacks without deduplicating them.
        quote: the currency to convert totals to.
        minor_digits: 0 leaves totals in minor units, and 2 converts cents to dollars.
    """
    activity_df = aggregate_daily_activity(
        _get_eligible_payments(transactions, chargebacks)
    )
    converted_df = convert_amounts(
        activity_df, compute_daily_rate_factors(rates, quote)
    )
    if minor_digits:
        converted_df = converted_df.withColumn(
            "value", F.col("value") * Decimal(1).scaleb(-minor_digits)
        )
    return mart_rows(converted_df).orderBy("date_update", "currency_from")


def _get_eligible_payments(
    transactions: DataFrame, chargebacks: ChargebackRule
) -> DataFrame:
    if chargebacks not in ("keep", "exclude", "fanout"):
        raise ValueError(f"unknown chargeback rule: {chargebacks!r}")
    payments_df = payments(transactions).select(
        "operation_id", "day", "currency_code", SENDER_COLUMN, "amount"
    )
    if chargebacks == "keep":
        return payments_df
    flagged_df = with_chargebacks(payments_df, transactions)
    chargeback_count = F.col("chargeback_rows")
    if chargebacks == "exclude":
        return flagged_df.where(chargeback_count == 0)
    return flagged_df.withColumn(
        "amount", as_decimal("amount") * F.greatest(chargeback_count, F.lit(1))
    )


def aggregate_daily_activity(payments_df: DataFrame) -> DataFrame:
    """Sum ``amount`` and count distinct ``operations`` and ``accounts`` by day and currency."""
    return payments_df.groupBy("day", "currency_code").agg(
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"),
        F.count_distinct("operation_id").alias("operations"),
        F.count_distinct(SENDER_COLUMN).alias("accounts"),
    )


def compute_daily_rate_factors(
    rates: DataFrame, quote: int = USD_CURRENCY_CODE
) -> DataFrame:
    """Sum (``factor``) and count (``rate_rows``) the rates into ``quote`` by day and currency.

    The mart counts a payment once per rate on its day, which is equivalent to multiplying it by
    the sum of those rates.
    """
    return (
        filter_by_quote_currency(rates, quote)
        .groupBy("day", "currency_code")
        .agg(
            F.sum(rate_or_one("currency_code_div")).alias("factor"),
            F.count("*").alias("rate_rows"),
        )
    )


def convert_amounts(amounts_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Add ``value``, the exact, unrounded product of ``amount`` and its daily rate factor."""
    return amounts_df.join(factors_df, ["day", "currency_code"], "left").select(
        *amounts_df.columns,
        F.try_multiply("amount", rate_or_one("factor")).alias("value"),
    )


def compute_converted_activity(
    transactions: DataFrame, factors_df: DataFrame
) -> DataFrame:
    """Aggregate all payments by day and currency and add the converted ``value``."""
    return convert_amounts(aggregate_daily_activity(payments(transactions)), factors_df)


def mart_rows(converted_df: DataFrame) -> DataFrame:
    """Map converted daily activity to the mart schema. Totals that overflow become null."""
    return converted_df.select(
        day_start("day").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        F.col("value").try_cast("decimal(16,2)").alias("amount_total"),
        F.col("operations").alias("cnt_transactions"),
        ratio("operations", "accounts").alias("avg_transactions_per_account"),
        F.col("accounts").alias("cnt_accounts_make_transactions"),
    )


def validate_daily_totals(converted_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Validate the totals for each day with payments.

    Returns the ``mart_rows`` count, a flag for each of ``DAY_VALIDATION_ERRORS``, and ``accepted``.
    """
    has_amount = F.col("amount").isNotNull()
    is_null_after_cast = F.col("value").try_cast("decimal(16,2)").isNull()
    daily_checks_df = converted_df.groupBy("day").agg(
        F.count("*").alias("mart_rows"),
        F.bool_or(F.col("currency_code").isNull()).alias("null_currency"),
        F.bool_or(~has_amount).alias("null_total"),
        F.bool_or(has_amount & is_null_after_cast).alias("overflow"),
    )
    max_rate_counts_df = factors_df.groupBy("day").agg(
        F.max("rate_rows").alias("rate_rows")
    )
    return (
        daily_checks_df.join(max_rate_counts_df, "day", "left")
        .withColumn("repeated_rate", F.zeroifnull("rate_rows") > 1)
        .withColumn("accepted", ~F.greatest(*DAY_VALIDATION_ERRORS))
        .drop("rate_rows")
    )


def validate_mart_days(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Report which days the mart would reject and why, without computing distinct counts."""
    factors_df = compute_daily_rate_factors(rates)
    return validate_daily_totals(
        compute_converted_activity(transactions, factors_df), factors_df
    )


def eligible_transactions(transactions: DataFrame) -> DataFrame:
    """Return the rows eligible for the mart, using its column names and sorted by operation."""
    return (
        payments(transactions)
        .select(
            "operation_id",
            "transaction_dt",
            F.col("day").cast("string").alias("transaction_day"),
            F.col("currency_code").alias("currency_from"),
            "amount",
            F.col(SENDER_COLUMN).alias("account_make_transaction"),
        )
        .orderBy("operation_id", "transaction_dt")
    )


def eligibility_funnel(transactions: DataFrame) -> DataFrame:
    """Count, per day, the staged rows dropped by each eligibility rule and the rows remaining."""
    eligibility_rules = {
        "not_done": has_status("done"),
        "bad_account": is_between_customers(),
        "other_type": has_counted_type(),
    }
    first_failed_rule = F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in eligibility_rules.items()
        ]
    )
    is_eligible = F.col("failed").isNull()
    return (
        transactions.withColumn("failed", first_failed_rule)
        .groupBy(day_of("transaction_dt").alias("day"))
        .agg(
            F.count("*").alias("staged_rows"),
            *[
                F.count_if(F.col("failed") == name).alias(name)
                for name in eligibility_rules
            ],
            F.count_if(is_eligible).alias("payments"),
            F.count_if(is_eligible & F.col("amount").isNull()).alias("no_amount"),
            F.count_if(is_eligible & F.col("currency_code").isNull()).alias(
                "no_currency"
            ),
        )
    )
