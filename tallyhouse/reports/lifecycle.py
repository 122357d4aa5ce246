"""Operation lifecycle reports derived from status history.

Each operation's rows are ordered by timestamp, then status rank, then status name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of, seconds_between
from tallyhouse.functions.payments import (
    TERMINAL_STATUSES,
    RECEIVER_COLUMN,
    SENDER_COLUMN,
    STATUSES,
    earliest_time_when,
    has_status,
    status_rank,
)
from tallyhouse.operators.events import count_events
from tallyhouse.operators.ordered import (
    OrderedGroups,
    group_size,
    next_row,
    previous_row,
    running_sum,
)
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.schemas import TRANSACTIONS

_HISTORY_ORDER = ("transaction_dt", "status_rank", "status")


def get_earliest_rows(
    transactions: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the timestamp and ``columns`` of each operation's first row matching ``condition``."""
    return (
        transactions.where(condition)
        .groupBy("operation_id")
        .agg(F.min(F.struct("transaction_dt", *columns)).alias("first"))
        .select("operation_id", "first.*")
    )


def compute_time_to_next(
    transactions: DataFrame,
    start_condition: Column,
    end_condition: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Return each operation's earliest start row with the ``seconds`` until its next end row.

    End rows in the same second are matched and earlier ones are ignored. ``seconds`` is null if
    there is no match.
    """
    events_df = transactions.where(start_condition | end_condition).select(
        "operation_id", "transaction_dt", end_condition.alias("is_end"), *columns
    )
    is_end = F.col("is_end")
    start_count = F.col("starts")
    seconds = seconds_between("transaction_dt", "after.transaction_dt")
    return (
        OrderedGroups.of(events_df, ["operation_id"], ["transaction_dt", "is_end"])
        .measure(starts=running_sum((~is_end).cast("int")))
        .where(is_end | (start_count == 1))
        .measure(after=next_row("transaction_dt"))
        .where(~is_end)
        .rows()
        .select("operation_id", "transaction_dt", *columns, seconds.alias("seconds"))
    )


def _build_status_histories(transactions: DataFrame, *columns: str) -> OrderedGroups:
    ranked_df = transactions.withColumn("status_rank", status_rank())
    ranked_df = ranked_df.select("operation_id", *_HISTORY_ORDER, *columns)
    return OrderedGroups.of(ranked_df, ["operation_id"], _HISTORY_ORDER)


def current_status(transactions: DataFrame) -> DataFrame:
    """Return the latest row for each operation, with its ``first_dt`` and ``status_rows`` count."""
    return (
        transactions.withColumn("status_rank", status_rank())
        .groupBy("operation_id")
        .agg(
            F.max(F.struct(*_HISTORY_ORDER, *TRANSACTIONS.value_columns)).alias("last"),
            F.min("transaction_dt").alias("first_dt"),
            F.count("*").alias("status_rows"),
        )
        .select("*", "last.*")
        .select(*TRANSACTIONS.columns, "first_dt", "status_rows")
    )


def status_intervals(transactions: DataFrame) -> DataFrame:
    """Collapse consecutive rows with the same status into ``valid_from``/``valid_to`` intervals.

    Each operation's last interval is open-ended.
    """
    one = F.lit(1)
    interval_starts_df = (
        _build_status_histories(transactions)
        .measure(
            before=previous_row("status"),
            position=running_sum(one),
            length=group_size(),
        )
        .where(~F.col("before.status").eqNullSafe(F.col("status")))
        .measure(step=running_sum(one), after=next_row("transaction_dt", "position"))
        .rows()
    )
    next_position = F.coalesce("after.position", F.col("length") + 1)
    return interval_starts_df.select(
        "operation_id",
        F.col("step").cast("int"),
        "status",
        F.col("transaction_dt").alias("valid_from"),
        F.col("after.transaction_dt").alias("valid_to"),
        (next_position - F.col("position")).alias("status_rows"),
    )


def status_transitions(transactions: DataFrame) -> DataFrame:
    """Aggregate the count and duration of status transitions by transaction type."""
    seconds = seconds_between("before.transaction_dt", "transaction_dt")
    # Repeating a transition between different statuses takes at least four rows. Most histories
    # are shorter, so they can skip the distinct count.
    may_recur = (F.col("length") >= 4) | F.col("before.status").eqNullSafe(
        F.col("status")
    )
    operation_count = F.count_if(~may_recur) + F.count_distinct(
        F.when(may_recur, F.col("operation_id"))
    )
    return (
        _build_status_histories(transactions, "transaction_type")
        .measure(before=previous_row("status", "transaction_dt"), length=group_size())
        .rows()
        .withColumn("seconds", seconds)
        .groupBy(
            "transaction_type",
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            operation_count.alias("operations"),
            F.avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def settlement_times(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of queued-to-done seconds by request day and transaction type."""
    settled_df = (
        compute_time_to_next(
            transactions, has_status("queued"), has_status("done"), ["transaction_type"]
        )
        .where(F.col("seconds").isNotNull())
        .withColumn("day", day_of("transaction_dt"))
    )
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    percentiles_df = exact_percentiles(
        settled_df, ["day", "transaction_type"], "seconds", percentiles
    )
    return percentiles_df.withColumnRenamed("row_count", "operations")


def open_operations_daily(transactions: DataFrame, stale_days: int = 7) -> DataFrame:
    """Count open and stale operations at the end of each day with transactions.

    An open operation becomes stale after ``stale_days``. Operations are pre-aggregated by opening
    and closing day, then converted to daily deltas, so the running sums process one row per day
    rather than one per operation.
    """
    interval_counts_df = (
        transactions.groupBy("operation_id")
        .agg(
            day_of(F.min("transaction_dt")).alias("opened"),
            day_of(earliest_time_when(has_status(*TERMINAL_STATUSES))).alias("closed"),
        )
        .groupBy("opened", "closed")
        .count()
    )
    stale_from = F.date_add("opened", stale_days)
    becomes_stale = F.col("closed").isNull() | (F.col("closed") > stale_from)
    events = {
        "opened": F.col("opened"),
        "closed": F.col("closed"),
        "went_stale": F.when(becomes_stale, stale_from),
        "closed_stale": F.when(becomes_stale, F.col("closed")),
    }
    row_counts_df = transactions.groupBy(day_of("transaction_dt").alias("day")).count()
    daily_counts_df = (
        count_events(interval_counts_df, events, at="day")
        .join(row_counts_df, "day", "full")
        .fillna(0)
    )
    running_window = Window.orderBy("day")
    backlog_columns = {
        "open_at_end": F.sum(F.col("opened") - F.col("closed")).over(running_window),
        "open_over_week": F.sum(F.col("went_stale") - F.col("closed_stale")).over(
            running_window
        ),
    }
    return (
        daily_counts_df.withColumns(backlog_columns)
        .where(F.col("count") > 0)
        .select("day", "opened", "closed", *backlog_columns)
    )


def history_faults(transactions: DataFrame) -> DataFrame:
    """Validate status histories, returning one row per operation and failed consistency check."""

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    is_queued, is_done, is_chargeback = (
        has_status(name) for name in ("queued", "done", "chargeback")
    )
    fault_conditions = {
        "unknown_status": F.bool_or(~has_status(*STATUSES)),
        "never_queued": earliest_time_when(is_queued).isNull(),
        "done_twice": F.count_if(is_done) > 1,
        "done_before_queued": earliest_time_when(is_done)
        < earliest_time_when(is_queued),
        "chargeback_without_done": (F.count_if(is_chargeback) > 0)
        & (
            earliest_time_when(is_done).isNull()
            | (earliest_time_when(is_chargeback) < earliest_time_when(is_done))
        ),
        "several_chargebacks": F.count_if(is_chargeback) > 1,
        "details_differ": has_multiple_values(
            F.struct(
                SENDER_COLUMN, RECEIVER_COLUMN, "currency_code", "transaction_type"
            )
        ),
        "amount_differs": has_multiple_values(
            F.when(~is_chargeback, F.struct("amount"))
        ),
    }
    detected_faults = F.array(
        *[F.when(condition, fault) for fault, condition in fault_conditions.items()]
    )
    return (
        transactions.groupBy("operation_id")
        .agg(
            detected_faults.alias("faults"),
            F.min("transaction_dt").alias("first_dt"),
            F.count("*").alias("status_rows"),
        )
        .select(
            "operation_id",
            F.explode("faults").alias("fault"),
            "first_dt",
            "status_rows",
        )
        .where(F.col("fault").isNotNull())
    )
