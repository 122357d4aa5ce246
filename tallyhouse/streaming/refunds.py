"""Match each chargeback in the feed to the completed transfer it refunds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    SECONDS_PER_DAY,
    day_of,
    epoch_seconds,
    seconds_between,
)
from tallyhouse.functions.payments import has_status
from tallyhouse.operators.days import collect_distinct_days, filter_by_days
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import ScratchSpace
from tallyhouse.streaming.job import StreamJob, drop_null_keys
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.journals import KeyedJournal
from tallyhouse.warehouse.table import DayPartitionedTable

_JOURNAL_COLUMNS = "operation_id string, transaction_dt timestamp_ntz, amount bigint"


def refunds_table(warehouse: Warehouse) -> DayPartitionedTable:
    return warehouse.derived_table(
        "refunds",
        "chargeback_dt",
        "operation_id string, chargeback_dt timestamp_ntz, done_dt timestamp_ntz,"
        " chargeback_amount bigint, done_amount bigint, delay_seconds bigint",
    )


def pair_refunds(
    chargebacks: DataFrame, done_df: DataFrame, within_days: int
) -> DataFrame:
    """Join each chargeback to its operation's ``done`` rows from the preceding ``within_days``.

    The range join bins timestamps into periods of that length, so a chargeback is compared only
    with rows in its own period and the previous one.
    """
    window_seconds = within_days * SECONDS_PER_DAY
    period = F.floor(epoch_seconds("chargeback_dt") / window_seconds)
    binned_chargebacks_df = _select_chargeback_columns(chargebacks).withColumn(
        "period", F.explode(F.array(period - 1, period))
    )
    transfers_df = done_df.select(
        "operation_id",
        F.col("transaction_dt").alias("done_dt"),
        F.col("amount").alias("done_amount"),
        F.floor(epoch_seconds("transaction_dt") / window_seconds).alias("period"),
    )
    return (
        broadcast_or_salted_join(
            transfers_df, binned_chargebacks_df, ["operation_id", "period"], "inner"
        )
        .withColumn("delay_seconds", seconds_between("done_dt", "chargeback_dt"))
        .where(F.col("delay_seconds").between(0, window_seconds))
        .drop("period")
    )


def match_refunds(
    feed: DataFrame, warehouse: Warehouse, within_days: int = 30
) -> StreamJob:
    """Maintain the :func:`pair_refunds` matches, plus a null-padded row per unmatched chargeback.

    Either side may arrive first, so each has a journal. An incoming row is looked up only in the
    matching bucket of the other side's journal, on the days within its join window, and only new
    matches are computed. The feed must not contain duplicate status rows.
    """
    table = refunds_table(warehouse)
    transfer_journal, chargeback_journal = (
        warehouse.keyed_journal(name, ["operation_id"], _JOURNAL_COLUMNS)
        for name in ("refunds_transfers", "refunds_chargebacks")
    )

    def read_candidates(
        journal: KeyedJournal, events_df: DataFrame, direction: int
    ) -> DataFrame:
        offsets = [timedelta(days=direction * n) for n in range(within_days + 1)]
        days = {
            day + offset
            for day in collect_distinct_days(events_df, "transaction_dt")
            for offset in offsets
        }
        return filter_by_days(
            journal.read().where(journal.beside(events_df)), "transaction_dt", days
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        done_df = batch_df.where(has_status("done"))
        chargebacks_df = batch_df.where(has_status("chargeback"))
        transfer_journal.add(done_df, batch_id)
        chargeback_journal.add(chargebacks_df, batch_id)
        prior_chargebacks_df = read_candidates(chargeback_journal, done_df, 1).where(
            F.col("delivery") != batch_id
        )
        updates_df = (
            pair_refunds(
                chargebacks_df,
                read_candidates(transfer_journal, chargebacks_df, -1),
                within_days,
            )
            .unionByName(pair_refunds(prior_chargebacks_df, done_df, within_days))
            .unionByName(
                _select_chargeback_columns(chargebacks_df), allowMissingColumns=True
            )
        )
        with ScratchSpace(warehouse.spark) as scratch:
            updates_df, metrics = scratch.keep_and_measure(
                updates_df, on=F.collect_set(day_of("chargeback_dt"))
            )
            existing_df = table.read_days(metrics["on"]).drop("day")
            table.overwrite(
                _drop_superseded_unmatched_rows(
                    existing_df.unionByName(updates_df).distinct()
                )
            )

    filtered_df = drop_null_keys(feed).where(has_status("done", "chargeback"))
    required_columns = "operation_id", "transaction_dt", "status", "amount"
    return StreamJob(
        filtered_df.select(*required_columns),
        process_batch,
        [transfer_journal, chargeback_journal],
    )


def _select_chargeback_columns(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.selectExpr(
        "operation_id", "transaction_dt AS chargeback_dt", "amount AS chargeback_amount"
    )


def _drop_superseded_unmatched_rows(refunds_df: DataFrame) -> DataFrame:
    """Drop the null-padded rows of chargebacks that now have a matching transfer."""
    join_keys = ["operation_id", "chargeback_dt"]
    matched_df = refunds_df.where(F.col("done_dt").isNotNull())
    unmatched_df = refunds_df.where(F.col("done_dt").isNull())
    matched_keys_df = matched_df.select(*join_keys).distinct()
    return matched_df.unionByName(
        unmatched_df.join(matched_keys_df, join_keys, "left_anti")
    )
