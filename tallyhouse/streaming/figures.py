"""Streaming aggregates: mart metrics, revalued totals and sliding-window status counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_start
from tallyhouse.functions.money import as_decimal
from tallyhouse.functions.payments import SENDER_COLUMN, has_status, payments
from tallyhouse.jobs.batches import apply_batch
from tallyhouse.operators.days import collect_distinct_days, filter_by_days
from tallyhouse.reports.metrics import (
    aggregate_daily_activity,
    compute_daily_rate_factors,
    mart_rows,
    convert_amounts,
)
from tallyhouse.reports.rates import filter_by_quote_currency
from tallyhouse.schemas import GLOBAL_METRICS
from tallyhouse.streaming.job import StreamJob, drop_null_keys
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.table import DayPartitionedTable

_DAY_AND_CURRENCY = ["day", "currency_code"]


def live_metrics_table(warehouse: Warehouse) -> DayPartitionedTable:
    schema_ddl = GLOBAL_METRICS.schema.toDDL()
    return warehouse.derived_table(
        "live_metrics", "date_update", schema_ddl, small_days=True
    )


def live_metrics(
    feed: DataFrame, get_current_rates: Callable[[], DataFrame], warehouse: Warehouse
) -> StreamJob:
    """Maintain exact mart metrics, reading only the days affected by each micro-batch.

    Streaming aggregations do not support exact distinct counts, so a journal stores each day's
    payments with only the required columns. Payments are deduplicated against the journal, so
    nothing is double-counted even if the whole feed is replayed from a new checkpoint.
    """
    required_columns = (
        "operation_id",
        "transaction_dt",
        "currency_code",
        SENDER_COLUMN,
        "amount",
    )
    payments_df = payments(drop_null_keys(feed)).select(*required_columns)
    table = live_metrics_table(warehouse)
    journal = warehouse.journal(
        "live_metrics_payments", "transaction_dt", payments_df.schema.toDDL()
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        activity_df = aggregate_daily_activity(
            journal.read_days(journal.add_unseen(batch_df, batch_id))
        )
        table.overwrite(
            mart_rows(
                convert_amounts(
                    activity_df, compute_daily_rate_factors(get_current_rates())
                )
            )
        )

    return StreamJob(payments_df, process_batch, [journal])


def get_status_windows_table(warehouse: Warehouse) -> DayPartitionedTable:
    return warehouse.derived_table(
        "status_windows",
        "window_start",
        "window_start timestamp_ntz, currency_code int, status_rows bigint, done_rows bigint,"
        " blocked_rows bigint, chargeback_rows bigint, blocked_share double",
        small_days=True,
    )


def status_windows(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Count raw feed rows per currency in one-hour windows that slide every 15 minutes.

    State is one row per window and currency, regardless of input volume.
    """
    tracked_statuses = ("done", "blocked", "chargeback")
    done_or_blocked_count = F.col("done_rows") + F.col("blocked_rows")
    windows_df = (
        feed.groupBy(
            F.window("transaction_dt", "1 hour", "15 minutes"), "currency_code"
        )
        .agg(
            F.count("*").alias("status_rows"),
            *[
                F.count_if(has_status(status)).alias(f"{status}_rows")
                for status in tracked_statuses
            ],
        )
        .withColumn("window_start", F.col("window.start"))
        .withColumn(
            "blocked_share", F.try_divide("blocked_rows", done_or_blocked_count)
        )
        .drop("window")
    )
    table = get_status_windows_table(warehouse)
    return StreamJob(
        windows_df,
        lambda batch_df, _: table.upsert(batch_df, ["window_start", "currency_code"]),
    )


def get_revaluations_table(warehouse: Warehouse) -> DayPartitionedTable:
    return warehouse.derived_table(
        "revaluations",
        "date_update",
        "date_update timestamp_ntz, currency_from int, total_before decimal(38,2),"
        " total_after decimal(38,2), load_id bigint",
        small_days=True,
    )


def revalue_totals(
    feed: DataFrame,
    get_current_transactions: Callable[[], DataFrame],
    warehouse: Warehouse,
) -> StreamJob:
    """Upsert streamed exchange rates into staging and revalue the affected daily dollar totals.

    The first run snapshots the current rates as the baseline for ``total_before``. Each micro-batch
    aggregates the currently staged payments for its own days, plus any day with a streamed rate
    that previously had no payments or has been modified since it was last aggregated.
    """
    rates_table = warehouse.currencies
    totals_table = get_revaluations_table(warehouse)
    rates_table.require_lineage("load_id")
    baseline_name = warehouse.derived_name("revaluations_opening_rates")
    compute_daily_rate_factors(rates_table.read()).write.saveAsTable(
        baseline_name, format="parquet", mode="ignore"
    )
    total = F.col("value").cast("decimal(38,2)")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        apply_batch(rates_table, batch_df, batch_id)
        streamed_rates_df = filter_by_quote_currency(
            rates_table.read().dropna(subset="load_id")
        )
        staged_revisions = warehouse.transactions.revisions()
        processed_revisions = totals_table.notes("summed").read()
        up_to_date_days = {
            day
            for day in totals_table.days()
            if processed_revisions.get(str(day)) == staged_revisions.get(day, 0)
        }
        affected_days = (
            set(collect_distinct_days(streamed_rates_df, "day")) - up_to_date_days
        ).union(collect_distinct_days(filter_by_quote_currency(batch_df), "day"))
        payments_df = payments(
            filter_by_days(get_current_transactions(), "transaction_dt", affected_days)
        )
        totals_df = payments_df.groupBy(*_DAY_AND_CURRENCY).agg(
            F.sum(as_decimal("amount")).alias("amount")
        )
        latest_loads_df = streamed_rates_df.groupBy(*_DAY_AND_CURRENCY).agg(
            F.max("load_id").alias("load_id")
        )
        baseline_df = convert_amounts(
            totals_df.join(latest_loads_df, _DAY_AND_CURRENCY),
            warehouse.spark.table(baseline_name),
        )
        affected_df = baseline_df.withColumn("total_before", total).drop("value")
        revalued_df = convert_amounts(
            affected_df,
            compute_daily_rate_factors(rates_table.read_days(affected_days)),
        ).select(
            day_start("day").alias("date_update"),
            F.col("currency_code").alias("currency_from"),
            "total_before",
            total.alias("total_after"),
            "load_id",
        )
        totals_table.replace(affected_days, revalued_df)
        totals_table.notes("summed").put(
            {day: staged_revisions.get(day, 0) for day in affected_days}
        )

    return StreamJob(feed, process_batch)
