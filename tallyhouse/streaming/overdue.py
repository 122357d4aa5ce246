"""Monitor the feed for operations that miss their completion deadline."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import SECONDS_PER_HOUR, day_of, add_seconds
from tallyhouse.functions.payments import (
    TERMINAL_STATUSES,
    SENDER_COLUMN,
    earliest_time_when,
    has_status,
)
from tallyhouse.scratch import ScratchSpace
from tallyhouse.streaming.job import StreamJob, drop_null_keys
from tallyhouse.warehouse.catalog import LogTable, Warehouse
from tallyhouse.warehouse.table import DayPartitionedTable

_STATE_COLUMNS = ("operation_id", SENDER_COLUMN, "queued_dt", "finished_dt")


def watchlist_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the table of queued operations with no on-time completion, flagged once overdue."""
    return warehouse.derived_table(
        "watchlist",
        "queued_dt",
        f"operation_id string, {SENDER_COLUMN} bigint, queued_dt timestamp_ntz,"
        " finished_dt timestamp_ntz, overdue boolean",
    )


def read_overdue_operations(warehouse: Warehouse) -> DataFrame:
    """Return the operations that are overdue as of the latest processed event time."""
    return watchlist_table(warehouse).read().where("overdue").select(*_STATE_COLUMNS)


def watch_deadlines(
    feed: DataFrame, warehouse: Warehouse, seconds: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Maintain a watchlist of operations not finished within ``seconds`` of being queued.

    Deadlines are checked against the maximum event time seen so far. A late-arriving event that
    shows an on-time completion removes the operation from the watchlist. A journal stores one
    summary per operation and micro-batch. A day partition is rewritten only if it held or now holds
    an operation from the batch, or if one of its deadlines may have expired.
    """
    watchlist = watchlist_table(warehouse)
    event_time_log = LogTable(
        warehouse.spark,
        warehouse.derived_name("watchlist_clock"),
        "last_dt timestamp_ntz",
    )
    journal = warehouse.keyed_journal(
        "watchlist_operations",
        ["operation_id"],
        f"operation_id string, {SENDER_COLUMN} bigint, queued_dt timestamp_ntz, finished_dt timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        previous_max_time = _get_max_timestamp(event_time_log.read(), "last_dt")
        batch_max_time = _get_max_timestamp(batch_df, "transaction_dt")
        if batch_max_time is None:
            return
        max_event_time = max(previous_max_time or batch_max_time, batch_max_time)
        buckets = journal.add(_summarize_operations(batch_df), batch_id).partitions
        history_df = journal.read().where(F.col("bucket").isin(buckets))
        with ScratchSpace(warehouse.spark) as scratch:
            changes_df, metrics = scratch.keep_and_measure(
                _get_watchlist_changes(history_df, batch_id, seconds),
                old=F.collect_set("old_day"),
                new=F.collect_set("new_day"),
            )
            affected_days = {*metrics["old"], *metrics["new"]}
            if previous_max_time is not None and max_event_time > previous_max_time:
                earliest_pending_day = (
                    previous_max_time - timedelta(seconds=seconds)
                ).date()
                affected_days.update(
                    day for day in watchlist.days() if day >= earliest_pending_day
                )
            unchanged_df = watchlist.read_days(affected_days).join(
                changes_df, "operation_id", "left_anti"
            )
            upserts_df = changes_df.dropna(subset="new_day").select(*_STATE_COLUMNS)
            watchlist_df = unchanged_df.select(*_STATE_COLUMNS).unionByName(upserts_df)
            as_of_time = F.lit(max_event_time.isoformat()).cast("timestamp_ntz")
            is_overdue = add_seconds("queued_dt", seconds) < as_of_time
            watchlist.replace(
                affected_days, watchlist_df.withColumn("overdue", is_overdue)
            )
        event_time_log.add([{"last_dt": max_event_time}])

    required_columns = "operation_id", SENDER_COLUMN, "status", "transaction_dt"
    return StreamJob(
        drop_null_keys(feed).select(*required_columns), process_batch, [journal]
    )


def _summarize_operations(events_df: DataFrame) -> DataFrame:
    """Return the sender and the earliest queued and finished timestamps for each operation."""
    queued_at = F.when(has_status("queued"), F.col("transaction_dt"))
    return (
        events_df.where(has_status("queued", *TERMINAL_STATUSES))
        .groupBy("operation_id")
        .agg(
            F.min_by(SENDER_COLUMN, queued_at).alias(SENDER_COLUMN),
            F.min(queued_at).alias("queued_dt"),
            earliest_time_when(has_status(*TERMINAL_STATUSES)).alias("finished_dt"),
        )
    )


def _get_watchlist_changes(
    history_df: DataFrame, batch_id: str, seconds: int
) -> DataFrame:
    """Return the batch's operations that were on the watchlist or now belong on it.

    ``old_day`` and ``new_day`` are the operation's partitions before and after the batch.
    """
    is_current_batch = F.col("delivery") == batch_id

    def get_watchlist_day(row_filter: Column) -> Column:
        queued_at, finished_at = (
            F.min(F.when(row_filter, F.col(column)))
            for column in ("queued_dt", "finished_dt")
        )
        is_on_time = (finished_at <= add_seconds(queued_at, seconds)).eqNullSafe(True)
        return F.when(~is_on_time, day_of(queued_at))

    return (
        history_df.join(
            history_df.where(is_current_batch).select("operation_id"),
            "operation_id",
            "left_semi",
        )
        .groupBy("operation_id")
        .agg(
            F.min_by(SENDER_COLUMN, "queued_dt").alias(SENDER_COLUMN),
            F.min("queued_dt").alias("queued_dt"),
            F.min("finished_dt").alias("finished_dt"),
            get_watchlist_day(~is_current_batch).alias("old_day"),
            get_watchlist_day(F.lit(True)).alias("new_day"),
        )
        .dropna(how="all", subset=["old_day", "new_day"])
    )


def _get_max_timestamp(df: DataFrame, time_column: str) -> datetime | None:
    return df.agg(F.max(time_column)).first()[0]
