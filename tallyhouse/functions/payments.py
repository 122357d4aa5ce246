"""Business rules for identifying payments and ordering transaction statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of

SENDER_COLUMN = "account_number_from"
RECEIVER_COLUMN = "account_number_to"

# Operation statuses in lifecycle order.
STATUSES = ("queued", "in_progress", "blocked", "done", "chargeback")
TERMINAL_STATUSES = ("blocked", "done", "chargeback")

# Transaction types included in the mart.
COUNTED_TYPES = (
    "c2a_incoming",
    "c2b_partner_incoming",
    "sbp_incoming",
    "sbp_outgoing",
    "transfer_incoming",
    "transfer_outgoing",
)


def has_status(*statuses: str) -> Column:
    """Check whether the status is in ``statuses``. Matching is case- and whitespace-sensitive."""
    return F.col("status").isin(*statuses)


def is_between_customers() -> Column:
    """Check whether both accounts belong to customers. Non-positive numbers are system accounts."""
    return (F.col(SENDER_COLUMN) > 0) & (F.col(RECEIVER_COLUMN) > 0)


def has_counted_type() -> Column:
    return F.col("transaction_type").isin(*COUNTED_TYPES)


def is_payment() -> Column:
    """Check whether a status row is a completed transfer of a counted type between customers."""
    return has_status("done") & is_between_customers() & has_counted_type()


def payments(transactions: DataFrame) -> DataFrame:
    """Filter status rows to payments and add a ``day`` column."""
    return transactions.where(is_payment()).withColumn("day", day_of("transaction_dt"))


def status_rank() -> Column:
    """Return the status's 1-based rank in the operation lifecycle. Unknown statuses rank last."""
    position = F.array_position(F.lit(list(STATUSES)), F.col("status"))
    return F.when(position > 0, position).otherwise(len(STATUSES) + 1).cast("int")


def earliest_time_when(condition: Column) -> Column:
    """Aggregate to the earliest ``transaction_dt`` matching ``condition``, or null if none does."""
    return F.min(F.when(condition, F.col("transaction_dt")))
