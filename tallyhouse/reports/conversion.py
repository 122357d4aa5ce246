"""Currency conversion for payments, and detection of totals based on unreliable exchange rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of
from tallyhouse.functions.money import USD_CURRENCY_CODE, as_decimal, rate_or_one
from tallyhouse.functions.payments import payments
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.reports.rates import (
    get_closing_rates,
    filter_valid_rates,
    get_latest_rate_day,
    filter_by_quote_currency,
)

_DAY_AND_CURRENCY = ["day", "currency_code"]


def convert_to_dollars(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each payment to USD at every same-day rate, defaulting to 1, as the mart does."""
    usd_rates_df = filter_by_quote_currency(rates).select(
        *_DAY_AND_CURRENCY, "date_update", "currency_code_div"
    )
    rate = rate_or_one("currency_code_div")
    return broadcast_or_salted_join(
        payments(transactions), usd_rates_df, _DAY_AND_CURRENCY, "left"
    ).select(
        "operation_id",
        "transaction_dt",
        F.col("date_update").alias("rate_dt"),
        "currency_code",
        "amount",
        rate.alias("rate"),
        F.col("currency_code_div").isNull().alias("rate_defaulted"),
        (as_decimal("amount") * rate).alias("amount_usd"),
    )


def with_last_known_rate(payments_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate``, ``rate_dt`` and ``amount_usd`` via an as-of join to the latest valid USD rate.

    Each payment binary-searches a sorted array of the effective rates for its day and currency (at
    most one per second). This avoids shuffling or sorting payments, or joining them to every rate.
    Payments made after the last day in the rates table use that day's array.
    """
    usd_rates_df = filter_by_quote_currency(filter_valid_rates(rates)).where(
        F.col("currency_code") != USD_CURRENCY_CODE
    )
    last_day = get_latest_rate_day(usd_rates_df)
    effective_df = _build_effective_rates(usd_rates_df, last_day)
    event_time = F.col("transaction_dt")
    total_quotes, max_quotes = effective_df.agg(
        F.sum(F.size("quotes")), F.max(F.size("quotes"))
    ).first()
    dated_df = payments_df.withColumns(
        {"rate_day": F.least(day_of(event_time), last_day), "place": F.lit(-1)}
    )
    joined_df = broadcast_or_salted_join(
        dated_df, effective_df, ["rate_day", "currency_code"], "left", total_quotes or 0
    )
    for bit in reversed(range((max_quotes or 0).bit_length())):
        probe_index = F.col("place") + (1 << bit)
        is_published = F.get("quotes", probe_index)["date_update"] <= event_time
        joined_df = joined_df.withColumn(
            "place", F.when(is_published, probe_index).otherwise(F.col("place"))
        )
    quote = F.get("quotes", "place")
    quoted_rate = quote["currency_code_div"]
    rate = F.when(
        F.col("currency_code") == USD_CURRENCY_CODE, rate_or_one(quoted_rate)
    ).otherwise(quoted_rate)
    return joined_df.select(
        *payments_df.columns,
        rate.alias("rate"),
        quote["date_update"].alias("rate_dt"),
        (as_decimal("amount") * rate).alias("amount_usd"),
    )


def _build_effective_rates(usd_rates_df: DataFrame, last_day: Column) -> DataFrame:
    """Collect sorted ``quotes`` per currency and ``rate_day``, including the carried-forward rate."""
    next_rate_day = F.lead("day").over(
        Window.partitionBy("currency_code").orderBy("date_update")
    )
    quotes = F.sort_array(F.collect_list(F.struct("date_update", "currency_code_div")))
    return (
        usd_rates_df.withColumn("until", F.coalesce(next_rate_day, last_day))
        .withColumn("rate_day", F.explode(F.sequence("day", "until")))
        .groupBy("rate_day", "currency_code")
        .agg(quotes.alias("quotes"))
    )


def convert_at_last_known_rate(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each payment at the latest valid USD rate as of its timestamp; null if none exists."""
    columns = ["operation_id", "transaction_dt", "currency_code", "amount"]
    return with_last_known_rate(payments(transactions).select(*columns), rates)


def with_closing_value(payments_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``value``: ``amount`` converted at the day's closing USD rate, which defaults to 1."""
    closing_rates_df = get_closing_rates(filter_by_quote_currency(rates)).select(
        *_DAY_AND_CURRENCY, "rate"
    )
    joined_df = broadcast_or_salted_join(
        payments_df, closing_rates_df, _DAY_AND_CURRENCY, "left"
    )
    return joined_df.withColumn("value", F.col("amount") * rate_or_one("rate")).drop(
        "rate"
    )


def turnover_in_every_quote(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily turnover in major units of every quote currency.

    Only the daily aggregates are exploded per currency, and three-digit codes bound the fan-out.
    """
    quote_currencies = rates.select(F.collect_set("currency_code_with")).scalar()
    closing_rates_df = get_closing_rates(rates).withColumnRenamed(
        "currency_code_with", "quote_currency"
    )
    is_foreign = ~F.col("currency_code").eqNullSafe(F.col("quote_currency"))
    defaulted_count = F.when(
        F.col("rate").isNull() & is_foreign, F.col("payments")
    ).otherwise(0)
    turnover = F.sum(F.col("amount") * rate_or_one("rate")) * Decimal("0.01")
    return (
        payments(transactions)
        .groupBy(*_DAY_AND_CURRENCY)
        .agg(
            F.count("*").alias("payments"), F.sum(as_decimal("amount")).alias("amount")
        )
        .withColumn("quotes", quote_currencies)
        .withColumn("quote_currency", F.explode("quotes"))
        .join(closing_rates_df, [*_DAY_AND_CURRENCY, "quote_currency"], "left")
        .groupBy("day", "quote_currency")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum(defaulted_count).alias("defaulted"),
            turnover.cast("decimal(38,2)").alias("turnover"),
        )
    )


def default_rate_exposure(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the days and currencies with unreliable USD totals, and the gross amount affected."""
    volumes_df = (
        payments(transactions)
        .groupBy(*_DAY_AND_CURRENCY)
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.abs(as_decimal("amount")))
            .cast("decimal(38,0)")
            .alias("gross_amount"),
        )
    )
    daily_rates_df = (
        filter_by_quote_currency(rates)
        .groupBy(*_DAY_AND_CURRENCY)
        .agg(F.count("*").alias("rate_rows"), F.min("currency_code_div").alias("rate"))
    )
    is_foreign = F.col("currency_code") != USD_CURRENCY_CODE
    cause = (
        F.when(F.col("currency_code").isNull(), "no_currency")
        .when(F.col("rate_rows") > 1, "several_rates")
        .when(is_foreign & F.col("rate_rows").isNull(), "no_rate")
        .when(is_foreign & F.col("rate").isNull(), "null_rate")
        .when(F.col("rate") <= 0, "not_positive")
    )
    return (
        volumes_df.join(daily_rates_df, _DAY_AND_CURRENCY, "left")
        .select(*_DAY_AND_CURRENCY, cause.alias("cause"), "payments", "gross_amount")
        .dropna(subset="cause")
    )
