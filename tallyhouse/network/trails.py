"""Trace funds from charged-back payments through the payments that may have forwarded them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import SECONDS_PER_DAY, day_of, add_seconds
from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments
from tallyhouse.network.links import CachedEdges
from tallyhouse.reports.chargebacks import with_chargebacks
from tallyhouse.scratch import ScratchSpace, checkpoint

_PAYMENT_COLUMNS = ("operation_id", "transaction_dt", SENDER_COLUMN, RECEIVER_COLUMN)


def trace_charged_back_funds(transactions: DataFrame, max_hops: int = 5) -> DataFrame:
    """Return the payments reachable from a charged-back payment, with their minimum ``hops``.

    Each hop follows any payment that the previous receiver sends within the next 24 hours.
    """
    all_payments = payments(transactions).select(*_PAYMENT_COLUMNS, "day")
    charged_back = with_chargebacks(all_payments, transactions).where(
        F.col("first_chargeback_dt").isNotNull()
    )
    # An anti join against the visited payments is equivalent, but Spark pushes it below the
    # join with the arrivals, and then shuffles all payments twice per hop.
    is_newly_reached = _follows_arrival(F.col("latest")) & ~_follows_arrival(
        F.col("earlier")
    )
    with ScratchSpace(transactions.sparkSession) as scratch:
        visited = scratch.keep(charged_back.select(*_PAYMENT_COLUMNS)).withColumn(
            "hops", F.lit(0)
        )
        with CachedEdges(all_payments, [SENDER_COLUMN, "day"]) as outgoing:
            for hop in range(1, max_hops + 1):
                forwarded = outgoing.join(_get_daily_arrivals(visited, hop - 1)).where(
                    is_newly_reached
                )
                frontier = scratch.keep(forwarded.select(*_PAYMENT_COLUMNS))
                visited = visited.unionByName(frontier.withColumn("hops", F.lit(hop)))
        return checkpoint(
            visited.groupBy(*_PAYMENT_COLUMNS).agg(F.min("hops").alias("hops"))
        )


def _follows_arrival(arrivals: Column) -> Column:
    """Check whether a payment was sent within 24 hours after one of ``arrivals``. Never null."""
    sent_at = F.col("transaction_dt")
    is_within_window = (arrivals.first_today < sent_at) | (
        arrivals.last_yesterday >= add_seconds(sent_at, -SECONDS_PER_DAY)
    )
    return F.coalesce(is_within_window, F.lit(False))


def _get_daily_arrivals(visited: DataFrame, latest_hop: int) -> DataFrame:
    """Return the first same-day and last previous-day arrival of traced funds per account and day.

    An arrival falls in the 24 hours before a payment if and only if one of these two does. Each
    payment therefore joins to a single row, which avoids a many-to-many join on busy accounts.
    Both timestamps are computed for the ``latest`` hop and for all ``earlier`` hops combined.
    """
    arrived_at = F.col("transaction_dt")
    is_same_day = F.col("days_later") == 0

    def aggregate_arrivals(condition: Column) -> Column:
        return F.struct(
            F.min(F.when(condition & is_same_day, arrived_at)).alias("first_today"),
            F.max(F.when(condition & ~is_same_day, arrived_at)).alias("last_yesterday"),
        )

    return (
        visited.withColumn("days_later", F.explode(F.lit([0, 1])))
        .withColumn("day", F.date_add(day_of(arrived_at), "days_later"))
        .groupBy(F.col(RECEIVER_COLUMN).alias(SENDER_COLUMN), "day")
        .agg(
            aggregate_arrivals(F.col("hops") == latest_hop).alias("latest"),
            aggregate_arrivals(F.col("hops") < latest_hop).alias("earlier"),
        )
    )
