"""Load CSV files from the landing zone into staging.

Later files supersede earlier ones: for each key, the row with the greatest ``file_name`` is kept,
both within and across loads, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.screening import ValidationResult, validate_rows
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import Inbox, LandingFolder
from tallyhouse.warehouse.catalog import StagingTable
from tallyhouse.warehouse.table import WriteResult

MALFORMED_LINE = "malformed_line"


def get_malformed_lines(
    parsed: DataFrame, fallback_reason: Column | None = None
) -> DataFrame:
    """Return the lines to quarantine: those that failed to parse or have a ``fallback_reason``."""
    reason = F.when(F.col("bad_line").isNotNull(), MALFORMED_LINE).otherwise(
        fallback_reason
    )
    return parsed.where(reason.isNotNull()).withColumn("reason", reason)


def apply_files(staging: StagingTable, parsed: DataFrame, load: str) -> WriteResult:
    """Upsert the rows of complete files and quarantine malformed or rejected rows under ``load``.

    ``parsed`` is read several times, so it should be materialized.
    """
    with ScratchSpace(staging.spark) as scratch:
        validation = _validate_files(parsed, staging.spec, scratch)
        return _write_validated(staging, validation, partial(staging.set_aside, load))


def load_files(
    staging: StagingTable,
    landing: LandingFolder,
    load: str | None = None,
    day: date | None = None,
) -> WriteResult:
    """Load the files in ``landing`` and log the table's row count before and after.

    Args:
        load: the load name for quarantined rows. By default they are quarantined per file.
        day: load only the files named for this day. Nothing is loaded if there are none.
    """
    rows_before = staging.row_count()
    with ScratchSpace(staging.spark) as scratch:
        file_names = F.collect_set("file_name")
        parsed, metrics = scratch.keep_and_measure(landing.read(day), files=file_names)
        quarantine_by_file = partial(staging.set_aside_by_file, metrics["files"])
        quarantine_fn = partial(staging.set_aside, load) if load else quarantine_by_file
        result = _write_validated(
            staging, _validate_files(parsed, staging.spec, scratch), quarantine_fn
        )
    staging.record_load(load or f"files of {day or 'all days'}", rows_before, result)
    return result


def ingest_inbox(staging: StagingTable, inbox: Inbox) -> None:
    """Load and remove all pending files in ``inbox``, and log the run in the ``drains`` ledger.

    A file is removed only after its accepted and rejected rows are written, and reloading it is
    idempotent, so a run can be interrupted safely. Files that arrive mid-run wait for the next run.
    """
    pending = inbox.waiting()
    file_names = pending.file_names()
    key_counts = {"keys_inserted": 0, "keys_replaced": 0, "keys_outdated": 0}
    if file_names:
        with ScratchSpace(staging.spark) as scratch:
            validation = _validate_files(
                scratch.keep(pending.read()), staging.spec, scratch
            )
            action_counts = (
                classify_upsert_keys(staging, validation)
                .groupBy("fate")
                .count()
                .collect()
            )
            key_counts |= {f"keys_{action}": count for action, count in action_counts}
            _write_validated(
                staging, validation, partial(staging.set_aside_by_file, file_names)
            )
    inbox.remove(pending)
    ledger = staging.drains
    (row_count, value_sum), quarantined_count, previous_runs, remaining_files = (
        run_concurrently(
            staging.spark,
            staging.control_totals,
            staging.quarantine.read().count,
            ledger.read().count,
            inbox.waiting().file_names,
        )
    )
    run = {
        "run_no": previous_runs + 1,
        "table_name": staging.spec.name,
        "files_loaded": len(file_names),
    }
    totals = {
        "rows_after": row_count,
        "value_sum": value_sum,
        "quarantined": quarantined_count,
    }
    ledger.add([{**run, **key_counts, "files_left": len(remaining_files), **totals}])


def classify_upsert_keys(
    staging: StagingTable, validation: ValidationResult
) -> DataFrame:
    """Return each accepted key with its ``last_file`` and its upsert action in ``fate``.

    The action is 'inserted', 'replaced', or 'outdated' if the staged row has a greater file name.
    ``staged_file`` holds the file name of the staged row, if there is one.
    """
    key = staging.spec.key
    incoming = validation.accepted.groupBy(*key).agg(
        F.max("file_name").alias("last_file")
    )
    staged = staging.read_days(validation.days).selectExpr(
        *key, "file_name AS staged_file", "day"
    )
    action = (
        F.when(F.col("day").isNull(), "inserted")
        .when(F.col("staged_file") > F.col("last_file"), "outdated")
        .otherwise("replaced")
    )
    return (
        incoming.join(staged, list(key), "left").withColumn("fate", action).drop("day")
    )


def _validate_files(
    parsed: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> ValidationResult:
    # A malformed line has no key, so it is rejected in the same pass as the other invalid rows.
    validation = validate_rows(parsed, spec, "file_name", scratch)
    return validation._replace(
        rejected=get_malformed_lines(validation.rejected, F.col("reason"))
    )


def _write_validated(
    staging: StagingTable,
    validation: ValidationResult,
    quarantine_fn: Callable[[DataFrame], WriteResult],
) -> WriteResult:
    staging.require_lineage("file_name")
    accepted, rejected, days = validation
    result, _ = run_concurrently(
        staging.spark,
        lambda: staging.upsert(
            accepted.drop("copies"), staging.spec.key, "file_name", days
        ),
        lambda: quarantine_fn(rejected),
    )
    return result
