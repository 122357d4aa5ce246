"""Reports based on each sender's payment history: running totals, repeated payments and velocity.

The data is skewed: one partner account can send a large share of all payments, and a bulk payout
puts thousands of them in the same second. These reports never sort a hot key in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    seconds_between,
)
from tallyhouse.functions.money import as_decimal
from tallyhouse.functions.payments import (
    RECEIVER_COLUMN,
    SENDER_COLUMN,
    is_payment,
    payments,
)
from tallyhouse.operators.events import count_events
from tallyhouse.operators.ordered import (
    OrderedGroups,
    previous_row,
    running_max,
    running_sum,
)
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.reports.lifecycle import get_earliest_rows
from tallyhouse.scratch import checkpoint

_PAYMENT_ORDER = ("transaction_dt", "operation_id")
_STATEMENT_COLUMNS = (
    "operation_id",
    "transaction_dt",
    SENDER_COLUMN,
    "currency_code",
    "amount",
)

# Lookback window, in seconds, for each rolling payment count.
_LOOKBACKS = {"payments_1h": SECONDS_PER_HOUR, "payments_24h": SECONDS_PER_DAY}


def running_totals(transactions: DataFrame) -> DataFrame:
    """Compute each payment's ``entry_no`` and ``running_total`` per sender and currency."""
    payments_df = payments(transactions).select(*_STATEMENT_COLUMNS)
    return (
        OrderedGroups.of(payments_df, [SENDER_COLUMN, "currency_code"], _PAYMENT_ORDER)
        .measure(
            entry_no=running_sum(F.lit(1)),
            running_total=running_sum(as_decimal(F.zeroifnull("amount"))),
        )
        .rows()
        .withColumn("running_total", F.col("running_total").cast("decimal(38,0)"))
    )


def repeated_payments(transactions: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find payments made shortly after one with the same accounts, currency, type and amount."""
    match_columns = [
        SENDER_COLUMN,
        RECEIVER_COLUMN,
        "currency_code",
        "transaction_type",
        "amount",
    ]
    earliest_payments_df = get_earliest_rows(
        transactions, is_payment(), match_columns
    ).dropna(subset=match_columns)
    hot_keys = HotKeys.find(payments(transactions), match_columns)
    return (
        OrderedGroups.of(earliest_payments_df, match_columns, _PAYMENT_ORDER, hot_keys)
        .measure(before=previous_row(*_PAYMENT_ORDER))
        .rows()
        .select(
            *_STATEMENT_COLUMNS,
            F.col("before.operation_id").alias("previous_operation_id"),
            seconds_between("before.transaction_dt", "transaction_dt").alias(
                "gap_seconds"
            ),
        )
        .where(F.col("gap_seconds") <= within_seconds)
    )


def velocity(transactions: DataFrame) -> DataFrame:
    """Compute velocity metrics for each payment from its sender's strictly earlier payments."""
    payments_df = payments(transactions).select(
        "operation_id",
        "transaction_dt",
        SENDER_COLUMN,
        RECEIVER_COLUMN,
        epoch_seconds("transaction_dt").alias("second"),
    )
    hot_keys = HotKeys.find(payments_df, [SENDER_COLUMN])
    history_df = _compute_non_skewed_sender_history(
        payments_df.where(~hot_keys.matches())
    )
    if hot_keys:
        skewed_payments_df = checkpoint(payments_df.where(hot_keys.matches()))
        history_df = history_df.unionByName(
            _compute_skewed_sender_history(skewed_payments_df)
        )
    return history_df.select(
        "operation_id",
        "transaction_dt",
        SENDER_COLUMN,
        *_LOOKBACKS,
        (F.col("second") - F.col("previous_second")).alias("seconds_since_previous"),
        (F.col("second") == F.col("first_to_receiver")).alias("new_receiver"),
    )


def _compute_non_skewed_sender_history(payments_df: DataFrame) -> DataFrame:
    """Compute sender history columns using window functions and a single shuffle by sender.

    Spark recomputes a sliding frame for every row, so each count is instead the difference of two
    expanding frames, which Spark updates in constant time per row.
    """
    sender_window = Window.partitionBy(SENDER_COLUMN).orderBy("second")

    def build_expanding_window(seconds_ago: int):
        return sender_window.rangeBetween(Window.unboundedPreceding, -seconds_ago)

    rolling_counts = {
        name: F.count("*").over(build_expanding_window(1))
        - F.count("*").over(build_expanding_window(seconds + 1))
        for name, seconds in _LOOKBACKS.items()
    }
    return (
        payments_df.withColumns(rolling_counts)
        .withColumn("previous_second", F.max("second").over(build_expanding_window(1)))
        .withColumn(
            "first_to_receiver",
            F.min("second").over(Window.partitionBy(SENDER_COLUMN, RECEIVER_COLUMN)),
        )
    )


def _compute_skewed_sender_history(payments_df: DataFrame) -> DataFrame:
    """Compute sender history columns using running sums, which can be split across tasks.

    Payments in the same second are added to each rolling count together, then subtracted when they
    fall outside its lookback window.
    """
    second = F.col("second")
    added_count = F.col("entered")
    expiry_events = {
        f"left_{name}": second + seconds + 1 for name, seconds in _LOOKBACKS.items()
    }
    counts_per_second_df = payments_df.groupBy(SENDER_COLUMN, "second").count()
    deltas_df = count_events(
        counts_per_second_df,
        {"entered": second, **expiry_events},
        at="second",
        keys=[SENDER_COLUMN],
    )
    rolling_counts_df = (
        OrderedGroups.all_hot(deltas_df, [SENDER_COLUMN], ["second"])
        .measure(
            previous_second=running_max(
                F.when(added_count > 0, second), include_current=False
            ),
            **{
                name: running_sum(added_count - F.col(f"left_{name}"))
                for name in _LOOKBACKS
            },
        )
        .where(added_count > 0)
        .rows()
        .select(
            SENDER_COLUMN,
            "second",
            "previous_second",
            *[(F.col(name) - added_count).alias(name) for name in _LOOKBACKS],
        )
    )
    first_seen_df = payments_df.groupBy(SENDER_COLUMN, RECEIVER_COLUMN).agg(
        F.min("second").alias("first_to_receiver")
    )
    enriched_df = salted_join(
        payments_df, first_seen_df, [SENDER_COLUMN, RECEIVER_COLUMN], "left"
    )
    return HotKeys.find(payments_df, [SENDER_COLUMN, "second"]).join(
        enriched_df, rolling_counts_df, "left"
    )
