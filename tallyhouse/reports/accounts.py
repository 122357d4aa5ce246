"""Account reports: active accounts, cohort retention and top senders.

Per-account windows run over distinct days or weeks, so the date range bounds their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start, week_start
from tallyhouse.functions.money import as_decimal
from tallyhouse.functions.payments import SENDER_COLUMN, payments
from tallyhouse.operators.events import count_events
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import checkpoint


def rolling_active_accounts(transactions: DataFrame) -> DataFrame:
    """Count exact distinct senders per currency: new, over 1, 7 and 30 days, and to date.

    An account enters a rolling count on each day it pays, and exits when the window expires or on
    its next payment day, whichever comes first. Running sums of these deltas give the distinct
    counts without exploding each payment into one row per day of the window.
    """
    account_window = Window.partitionBy("currency_code", SENDER_COLUMN).orderBy("day")
    activity_df = (
        payments(transactions)
        .select("currency_code", SENDER_COLUMN, "day")
        .distinct()
        .withColumn("is_first", F.lag("day").over(account_window).isNull())
        .withColumn("next_day", F.lead("day").over(account_window))
        .groupBy("currency_code", "day", "next_day", "is_first")
        .count()
    )
    window_days = (7, 30)
    exits = {
        f"left_{n}d": F.least("next_day", F.date_add("day", n)) for n in window_days
    }
    entries = {
        "new_accounts": F.when(F.col("is_first"), F.col("day")),
        "active_1d": F.col("day"),
    }
    daily_df = count_events(
        activity_df, {**entries, **exits}, at="day", keys=["currency_code"]
    )
    cumulative_window = Window.partitionBy("currency_code").orderBy("day")
    active_counts = {
        f"active_{n}d": F.sum(F.col("active_1d") - F.col(f"left_{n}d")).over(
            cumulative_window
        )
        for n in window_days
    }
    return (
        daily_df.withColumns(
            {
                **active_counts,
                "accounts_to_date": F.sum("new_accounts").over(cumulative_window),
            }
        )
        .where(F.col("active_1d") > 0)
        .drop(*exits)
    )


def retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by the week of first payment."""
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every account is active in its cohort's first week, so the maximum count is the cohort size.
    cohort_accounts = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return (
        payments(transactions)
        .select(SENDER_COLUMN, week_start("day").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(SENDER_COLUMN))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_accounts"))
        .withColumn("cohort_accounts", cohort_accounts)
        .select("cohort_week", "weeks_later", "cohort_accounts", "active_accounts")
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_accounts"))
    )


def top_accounts(transactions: DataFrame, places: int = 10) -> DataFrame:
    """Return the top senders per month and currency, with their share of gross volume.

    Senders are ranked by sums alone, so distinct operations are counted only for the top senders.
    """
    group_cols = ["month_start", "currency_code"]
    payments_df = (
        payments(transactions)
        .where(F.col("amount").isNotNull() & F.col("currency_code").isNotNull())
        .withColumn("month_start", month_start("day"))
    )
    gross = (
        F.sum(F.abs(as_decimal("amount"))).cast("decimal(38,0)").alias("gross_amount")
    )
    top_df = checkpoint(
        rank_senders(
            payments_df.groupBy(*group_cols, SENDER_COLUMN).agg(gross),
            group_cols,
            places,
        )
    )
    is_top_n = F.col("place").isNotNull()
    # All other senders are aggregated into one unranked row, so each window partition is small.
    total_volume = (
        F.sum("gross_amount").over(Window.partitionBy(*group_cols)).cast("double")
    )
    return (
        broadcast_or_salted_join(
            payments_df,
            top_df.drop("gross_amount"),
            [*group_cols, SENDER_COLUMN],
            "left",
        )
        .groupBy(
            *group_cols,
            "place",
            F.when(is_top_n, F.col(SENDER_COLUMN)).alias(SENDER_COLUMN),
        )
        .agg(
            gross,
            F.count_distinct(F.when(is_top_n, F.col("operation_id"))).alias(
                "operations"
            ),
        )
        .withColumn("volume_share", F.try_divide("gross_amount", total_volume))
        .where(is_top_n)
    )


def rank_senders(
    volumes_df: DataFrame, group_cols: Sequence[str], places: int
) -> DataFrame:
    """Return the top senders by ``gross_amount`` in each group, with their rank in ``place``.

    The filter directly follows the ranking, so each task keeps only its local top N and a group's
    full set of accounts is never shuffled to a single partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("gross_amount"), SENDER_COLUMN
    )
    return volumes_df.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= places
    )
