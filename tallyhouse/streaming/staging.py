"""Streaming ingestion into staging: file loads, upserts and source feed deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import round_to_second
from tallyhouse.jobs.batches import apply_batch
from tallyhouse.jobs.files import apply_files
from tallyhouse.operators.constraints import null_reason
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.catalog import StagingTable
from tallyhouse.warehouse.journals import Journal


def load_files(parsed_df: DataFrame, staging: StagingTable) -> StreamJob:
    """Load each file from ``LandingFolder.stream`` once.

    For each key, the row with the greatest file name is kept.
    """
    staging.require_lineage("file_name")
    return StreamJob(parsed_df, partial(apply_files, staging))


def upsert_batches(feed: DataFrame, staging: StagingTable) -> StreamJob:
    """Upsert new and corrected rows.

    For each key, the row with the highest ``load_id`` is kept, regardless of arrival order.
    """
    staging.require_lineage("load_id")
    return StreamJob(feed, partial(apply_batch, staging))


def get_deduplicated_table(staging: StagingTable) -> Journal:
    """Return the output table of :func:`deduplicate_stream`. Unlike in staging, keys may repeat."""
    table = Journal(staging.spark, f"{staging.name}_distinct", staging.time_column)
    return table.create(staging.spec.source_schema.toDDL())


def deduplicate_stream(feed: DataFrame, staging: StagingTable) -> StreamJob:
    """Round timestamps to the second, deduplicate rows, and quarantine rows with incomplete keys.

    Duplicates share a timestamp, so each micro-batch is compared only with stored rows for the same
    days. This removes arbitrarily late duplicates without keeping a copy of every row as state.
    """
    output_table = get_deduplicated_table(staging)
    time_column = staging.time_column
    rejection_reason = null_reason(staging.spec, or_empty=True)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        invalid_df = batch_df.withColumn("reason", rejection_reason).dropna(
            subset="reason"
        )
        valid_df = batch_df.where(rejection_reason.isNull()).withColumn(
            time_column, round_to_second(time_column)
        )
        run_concurrently(
            staging.spark,
            lambda: output_table.add_unseen(valid_df, batch_id),
            lambda: staging.set_aside(batch_id, invalid_df),
        )

    return StreamJob(feed, process_batch)
