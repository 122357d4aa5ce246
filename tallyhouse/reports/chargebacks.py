"""Chargeback reports: affected payments, rates, timing and restatements of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import SECONDS_PER_DAY, day_of, month_start
from tallyhouse.functions.money import as_decimal
from tallyhouse.functions.payments import has_status, is_payment, payments
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.reports.lifecycle import compute_time_to_next
from tallyhouse.scratch import checkpoint


def charged_back_operations(transactions: DataFrame) -> DataFrame:
    """Return the chargeback count and first chargeback time for each charged-back operation."""
    return (
        transactions.where(has_status("chargeback"))
        .groupBy("operation_id")
        .agg(
            F.count("*").alias("chargeback_rows"),
            F.min("transaction_dt").alias("first_chargeback_dt"),
        )
    )


def with_chargebacks(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``chargeback_rows`` and ``first_chargeback_dt`` for each row's operation.

    Chargebacks arrive weeks late, so ``history_df`` must not be filtered to the days in ``df``.
    """
    chargebacks_df = checkpoint(charged_back_operations(history_df))
    joined_df = broadcast_or_salted_join(df, chargebacks_df, ["operation_id"], "left")
    return joined_df.withColumn("chargeback_rows", F.zeroifnull("chargeback_rows"))


def chargeback_flags(transactions: DataFrame) -> DataFrame:
    """Return one row per payment, enriched with its operation's chargeback details."""
    columns = ["operation_id", "transaction_dt", "currency_code", "amount"]
    return with_chargebacks(
        payments(transactions).select(*columns), transactions
    ).select(
        *columns,
        "chargeback_rows",
        (F.col("chargeback_rows") > 0).alias("charged_back"),
        "first_chargeback_dt",
    )


def chargeback_restatements(transactions: DataFrame) -> DataFrame:
    """Compute how each day's new chargebacks restate earlier days in a mart net of chargebacks."""
    payments_df = payments(transactions).select(
        "operation_id", "day", "currency_code", "amount"
    )
    return (
        with_chargebacks(payments_df, transactions)
        .withColumn("chargeback_day", day_of("first_chargeback_dt"))
        .where(F.col("day") < F.col("chargeback_day"))
        .groupBy("chargeback_day", F.col("day").alias("payment_day"), "currency_code")
        .agg(
            F.count_distinct("operation_id").alias("operations"),
            F.sum(as_decimal("amount")).cast("decimal(38,0)").alias("amount_removed"),
        )
    )


def chargeback_rates(transactions: DataFrame) -> DataFrame:
    """Compute the chargeback rate by the month, currency and type of an operation's first payment."""
    group_cols = ["currency_code", "transaction_type"]
    operations_df = compute_time_to_next(
        transactions, is_payment(), has_status("chargeback"), group_cols
    )
    return (
        operations_df.groupBy(
            month_start(day_of("transaction_dt")).alias("month_start"), *group_cols
        )
        .agg(
            F.count("*").alias("operations"),
            F.count("seconds").alias("charged_back"),
            *[
                F.count_if(F.col("seconds") <= n * SECONDS_PER_DAY).alias(
                    f"within_{n}d"
                )
                for n in (1, 7, 30)
            ],
        )
        .withColumn("chargeback_rate", F.col("charged_back") / F.col("operations"))
    )
