"""Load a typed batch into staging by upserting, merging corrections or appending.

Each job reads and writes only the day partitions present in the batch. ``load`` identifies the run
in the quarantine and the load log. A run overwrites the rejected rows of any earlier run with the
same name, so use a unique name for each batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of
from tallyhouse.operators.constraints import find_key_violations, null_reason
from tallyhouse.operators.days import collect_distinct_days, filter_by_days
from tallyhouse.operators.merge import (
    apply_matches,
    find_matches,
    get_latest_per_key,
    count_matches,
)
from tallyhouse.operators.skew import salted_join
from tallyhouse.schemas import CORRECTION_KEY
from tallyhouse.scratch import ScratchSpace, checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse.catalog import StagingTable
from tallyhouse.warehouse.table import WriteDistribution, WriteResult

logger = logging.getLogger(__name__)


def apply_batch(staging: StagingTable, batch: DataFrame, load: str) -> WriteResult:
    """Upsert on the primary key and quarantine rows with a null key column.

    For each key, the row with the highest ``load_id`` is kept, both within and across batches,
    regardless of arrival order.
    """
    staging.require_lineage("load_id")
    key = staging.spec.key
    reject_reason = null_reason(staging.spec)
    rejected_df = batch.withColumn("reason", reject_reason).dropna(subset="reason")
    valid_df = batch.where(reject_reason.isNull())
    latest_df = get_latest_per_key(valid_df, key, "load_id")
    write_result, _ = run_concurrently(
        staging.spark,
        lambda: staging.upsert(
            latest_df,
            key,
            "load_id",
            collect_distinct_days(valid_df, staging.time_column),
        ),
        lambda: staging.set_aside(load, rejected_df),
    )
    return write_result


def upsert_batch(staging: StagingTable, batch: DataFrame, load: str) -> WriteResult:
    """Run :func:`apply_batch` and log the table's row count before and after."""
    row_count_before = staging.row_count()
    write_result = apply_batch(staging, batch, load)
    staging.record_load(load, row_count_before, write_result)
    return write_result


def merge_corrections(
    staging: StagingTable, batch: DataFrame, load: str
) -> WriteResult:
    """Merge transactions on operation, accounts and timestamp, allowing status corrections.

    If multiple batch rows match a staged row, it is left unchanged and the batch rows are
    quarantined. Unmatched rows are inserted unless they have a null primary key column.

    This merge can create duplicate primary keys, and a rerun reinserts rows with a null account.
    Key violations are reported in the quarantine under ``<load>_keys`` and block further loads of
    the affected days until ``repair_keys`` has run. Prefer :func:`upsert_batch` unless statuses
    need correcting.
    """
    spec = staging.spec
    row_count_before, days = run_concurrently(
        staging.spark,
        staging.row_count,
        lambda: collect_distinct_days(batch, spec.time_column),
    )
    target_df = staging.read_days(days).drop("day", "action")
    update_columns = [name for name in spec.columns if name not in CORRECTION_KEY]
    is_ambiguous = F.col("contested")
    reject_reason = F.when(is_ambiguous, "contested_match").when(
        is_ambiguous.isNull(), null_reason(spec)
    )
    with ScratchSpace(staging.spark) as scratch:
        matches_df = scratch.keep(
            find_matches(target_df, batch, CORRECTION_KEY, update_columns)
        )
        merged_df = apply_matches(target_df, matches_df, CORRECTION_KEY)
        joined_df = salted_join(batch, matches_df.drop("offer"), CORRECTION_KEY, "left")
        valid_unmatched_df = joined_df.where(
            is_ambiguous.isNull() & null_reason(spec).isNull()
        )
        inserts_df = valid_unmatched_df.withColumn("action", F.lit("inserted"))
        rejected_df = joined_df.withColumn("reason", reject_reason).dropna(
            subset="reason"
        )
        output_df = merged_df.unionByName(inserts_df, allowMissingColumns=True)
        write_result, _ = run_concurrently(
            staging.spark,
            lambda: staging.overwrite(output_df, WriteDistribution.IN_ORDER),
            lambda: staging.set_aside(load, rejected_df),
        )
    violations_df = find_key_violations(
        staging.read_days(write_result.partitions), spec
    )
    violation_count, _ = run_concurrently(
        staging.spark,
        lambda: staging.set_aside(f"{load}_keys", violations_df).rows,
        lambda: staging.record_load(load, row_count_before, write_result),
    )
    if violation_count:
        logger.warning(
            "%s now holds %d repeated or null primary keys",
            staging.name,
            violation_count,
        )
    return write_result


def append_checked_days(
    staging: StagingTable, batch: DataFrame, load: str
) -> DataFrame:
    """Append each day of the batch in full, skipping any day that would violate the primary key.

    The violating keys are quarantined.

    Returns:
        One row per day in the batch, with its validation counts, whether it was ``appended``, and
        the day's resulting row count in ``rows_after``.
    """
    spec = staging.spec
    days = collect_distinct_days(batch, spec.time_column)
    batch_row_count = F.col("batch_rows")
    null_key_reason = null_reason(spec)
    is_duplicate = null_key_reason.isNull() & (batch_row_count > 1)
    is_already_staged = null_key_reason.isNull() & (F.col("stored_rows") > 0)
    reject_reason = F.coalesce(
        null_key_reason,
        F.when(is_duplicate, "repeated_key").when(is_already_staged, "staged_key"),
    )
    with ScratchSpace(staging.spark) as scratch:
        key_counts_df = count_matches(staging.read_days(days), batch, spec.key).where(
            batch_row_count > 0
        )
        checked_keys_df = scratch.keep(
            key_counts_df.withColumn("reason", reject_reason)
        )
        staging.set_aside(load, checked_keys_df.dropna(subset="reason"))
        daily_summary_df = checkpoint(
            checked_keys_df.groupBy(day_of(spec.time_column).alias("day")).agg(
                F.sum(batch_row_count).alias("batch_rows"),
                F.sum(
                    F.when(null_key_reason.isNull(), 0).otherwise(batch_row_count)
                ).alias("null_key_rows"),
                F.count_if(is_duplicate).alias("repeated_keys"),
                F.count_if(is_already_staged).alias("staged_keys"),
                (F.count("reason") == 0).alias("appended"),
            )
        )
    staging.append(
        filter_by_days(
            batch,
            spec.time_column,
            collect_distinct_days(daily_summary_df.where("appended"), "day"),
        )
    )
    row_counts_df = (
        staging.read_days(days).groupBy("day").agg(F.count("*").alias("rows_after"))
    )
    return checkpoint(
        daily_summary_df.join(row_counts_df, "day", "left").fillna({"rows_after": 0})
    )
