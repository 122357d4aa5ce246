"""Import daily data from the source: extract to CSV, load as a batch, validate, and upsert.

Multiple days are imported in one pass, with the same result as importing them one at a time in
ascending order. Each step overwrites its own previous output, so every step is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import DayRange, day_of, is_in_days, day_start
from tallyhouse.jobs.screening import ValidationResult, validate_rows
from tallyhouse.operators.constraints import KEY_HOUR, repartition_by_key_range
from tallyhouse.operators.days import collect_distinct_days, filter_by_days
from tallyhouse.operators.skew import repartition_by_sort_order
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import ExtractStore
from tallyhouse.warehouse.catalog import StagingTable
from tallyhouse.warehouse.table import WriteDistribution, WriteResult

logger = logging.getLogger(__name__)


class Source(Protocol):
    """A source of daily data: a ``Database`` or a directory of ``Snapshots``."""

    def days_with_rows(self, spec: TableSpec, days: DayRange) -> list[date]: ...

    def read_days(self, spec: TableSpec, days: DayRange) -> DataFrame: ...


@dataclass(frozen=True)
class ImportAudit:
    """Row counts for one day. Rejected, repeated, inserted and matched rows sum to extracted."""

    table_name: str
    logical_date: date
    rows_extracted: int
    rows_rejected: int
    rows_repeated: int
    rows_inserted: int
    rows_matched: int
    rows_before: int
    rows_after: int


class Progress(NamedTuple):
    """A completed catch-up step and the days it covered."""

    step: Literal["extracted", "merged", "finished"]
    days: list[date]


def import_days(
    staging: StagingTable, source: Source, extracts: ExtractStore, days: DayRange
) -> list[ImportAudit]:
    """Import the source rows for ``days`` and log each day. Days without rows are skipped."""
    extracted_days = extracts.write(staging.spec, source.read_days(staging.spec, days))
    audits = merge_extracts(staging, extracts, extracted_days)
    _finalize_import(staging, audits)
    return audits


def catch_up(
    staging: StagingTable,
    source: Source,
    extracts: ExtractStore,
    days: DayRange,
    days_per_step: int = 14,
) -> Iterator[Progress]:
    """Backfill the ``days`` not yet logged as finished, yielding progress after each step.

    The import runs lazily as the iterator is consumed. If it is interrupted, a new call resumes
    from the persisted state and reprocesses at most ``days_per_step`` days.
    """
    spec = staging.spec
    finished_days = set(collect_distinct_days(staging.imports.read(), "logical_date"))
    pending_days = [
        day for day in source.days_with_rows(spec, days) if day not in finished_days
    ]
    for start in range(0, len(pending_days), days_per_step):
        step_days = pending_days[start : start + days_per_step]
        source_df = source.read_days(spec, DayRange(step_days[0], step_days[-1]))
        extracted_days = extracts.write(
            spec, filter_by_days(source_df, spec.time_column, step_days)
        )
        yield Progress("extracted", extracted_days)
        audits = merge_extracts(staging, extracts, extracted_days)
        yield Progress("merged", extracted_days)
        _finalize_import(staging, audits)
        yield Progress("finished", extracted_days)


def stage_batches(staging: StagingTable, df: DataFrame) -> WriteResult:
    """Assign each row a ``load_id`` and overwrite the batches for the days in ``df``.

    The input should already be grouped by day. IDs are generated in the write task, so they stay
    unique even if a task is retried. They are not consecutive and are stable only once written.
    """
    with_ids = df.withColumn("load_id", F.monotonically_increasing_id() + 1)
    return staging.batches.overwrite(with_ids, WriteDistribution.AS_THEY_ARE)


def stage_source(staging: StagingTable, source_df: DataFrame, load: str) -> WriteResult:
    """Stage source rows as batches, quarantining those with a null ID or timestamp."""
    required_columns = (staging.spec.key[0], staging.time_column)
    reason = F.coalesce(
        *[F.when(F.col(name).isNull(), f"null_{name}") for name in required_columns]
    )
    staging.set_aside(
        load, source_df.withColumn("reason", reason).dropna(subset="reason")
    )
    valid_df = source_df.where(reason.isNull())
    return stage_batches(
        staging, repartition_by_sort_order(valid_df, staging.time_column)
    )


def merge_extracts(
    staging: StagingTable, extracts: ExtractStore, days: Collection[date]
) -> list[ImportAudit]:
    """Load the extracts for ``days`` and upsert their accepted rows.

    Rounding can move a row into the next day, so two extracts may share a key; the later extract
    takes precedence. So does a day that is reimported alone, so reimport the next day with it.
    """
    if not days:
        return []
    spark, spec = staging.spark, staging.spec
    rows_before, _ = run_concurrently(
        spark,
        staging.row_count,
        lambda: stage_batches(staging, extracts.read(spec, days)),
    )
    batch = staging.batches.read_days(days).withColumnRenamed("day", "logical_date")
    is_large_batch = len(days) > 1 and not spec.small_days
    quarantine = staging.quarantine
    loads = [day.isoformat() for day in days]
    with ScratchSpace(spark) as scratch:
        validation = validate_rows(
            batch, spec, "logical_date", scratch, in_ranges=is_large_batch
        )
        to_quarantine = validation.rejected.withColumn(
            "load", F.col("logical_date").cast("string")
        )
        quarantine.replace(loads, to_quarantine)
        rejected = quarantine.read().where(F.col("load").isin(loads))
        return _upsert_and_audit(staging, rejected, validation, rows_before)


def _upsert_and_audit(
    staging: StagingTable,
    rejected: DataFrame,
    validation: ValidationResult,
    rows_before: int,
) -> list[ImportAudit]:
    """Upsert a batch's accepted rows and return audits of its accepted and quarantined rows.

    Each day's matched count is persisted before the merge. If the run stops before the day is
    logged, the retry finds all keys already staged and uses that count to tell how many were new.
    """
    spec = staging.spec
    daily_counts = _count_by_logical_date(staging, rejected, validation)
    match_store = staging.notes("matched")
    saved_matches = match_store.read()
    current_matches = {
        row.logical_date: row.accepted_keys - row.new_keys for row in daily_counts
    }
    matched_counts = {
        day: min(n, saved_matches.get(str(day), n))
        for day, n in current_matches.items()
    }
    match_store.put(matched_counts)
    staging.upsert(
        validation.accepted.drop("copies"), spec.key, "logical_date", validation.days
    )
    logger.info(
        "%s had %d rows and has %d", staging.name, rows_before, staging.row_count()
    )
    already_inserted = sum(current_matches.values()) - sum(matched_counts.values())
    return _build_audits(
        spec.name, daily_counts, matched_counts, rows_before - already_inserted
    )


def _count_by_logical_date(
    staging: StagingTable, rejected: DataFrame, validation: ValidationResult
) -> list[Row]:
    """Count rejected rows, accepted rows, accepted keys and new keys per logical date.

    A key can already exist only if its day is staged, and two logical dates can share a key only
    at midnight. All other keys must be new, so they are counted with the rows and not shuffled.
    """
    time_column = staging.time_column
    staged_days = set(validation.days) & set(staging.days())
    keys = validation.accepted.withColumn("day", day_of(time_column)).withColumn(
        "in_doubt",
        is_in_days("day", staged_days) | (F.col(time_column) == day_start("day")),
    )
    new_keys = _find_new_keys(
        keys.where("in_doubt"), staging.read_days(staged_days), staging.spec
    )
    count_columns = ["rejected", "accepted_rows", "accepted_keys", "new_keys"]
    return (
        rejected.selectExpr("CAST(load AS DATE)", "1", "0", "0", "0")
        .union(
            keys.selectExpr("logical_date", "0", "copies", "1", "IF(in_doubt, 0, 1)")
        )
        .union(new_keys.selectExpr("logical_date", "0", "0", "0", "1"))
        .toDF("logical_date", *count_columns)
        .groupBy("logical_date")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .collect()
    )


def _find_new_keys(
    incoming: DataFrame, staged: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the incoming keys that are not yet staged, each with its earliest ``logical_date``."""
    keys = incoming.select(*spec.key, "logical_date").unionByName(
        staged.select(*spec.key, F.lit(True).alias("staged")), allowMissingColumns=True
    )
    return (
        repartition_by_key_range(keys, spec)
        .groupBy(*spec.key, KEY_HOUR)
        .agg(
            F.min("logical_date").alias("logical_date"),
            F.count("staged").alias("staged"),
        )
        .where(F.col("staged") == 0)
        .select(*spec.key, "logical_date")
    )


def _build_audits(
    table_name: str,
    daily_counts: list[Row],
    matched_counts: Mapping[date, int],
    row_count: int,
) -> list[ImportAudit]:
    """Build one audit per logical date, as if the dates had been merged in ascending order."""
    audits = []
    for counts in sorted(daily_counts):
        rows_inserted = counts.accepted_keys - matched_counts[counts.logical_date]
        audits.append(
            ImportAudit(
                table_name=table_name,
                logical_date=counts.logical_date,
                rows_extracted=counts.rejected + counts.accepted_rows,
                rows_rejected=counts.rejected,
                rows_repeated=counts.accepted_rows - counts.accepted_keys,
                rows_inserted=rows_inserted,
                rows_matched=matched_counts[counts.logical_date],
                rows_before=row_count,
                rows_after=row_count + rows_inserted,
            )
        )
        row_count += rows_inserted
    return audits


def _finalize_import(staging: StagingTable, audits: list[ImportAudit]) -> None:
    """Delete the batches, then log the audits. Order matters: logging marks a day as finished."""
    staging.batches.delete([audit.logical_date for audit in audits])
    staging.imports.add([asdict(audit) for audit in audits])
    staging.notes("matched").forget([audit.logical_date for audit in audits])
    for audit in audits:
        logger.info("%s", audit)
