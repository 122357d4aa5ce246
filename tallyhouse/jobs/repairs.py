"""Repair jobs that fix primary key violations and replay quarantined lines."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.records import parse_lines
from tallyhouse.jobs.files import (
    MALFORMED_LINE,
    classify_upsert_keys,
    get_malformed_lines,
)
from tallyhouse.jobs.screening import validate_rows
from tallyhouse.operators.constraints import (
    KEY_CONFLICT,
    conform,
    find_key_violations,
    null_reason,
)
from tallyhouse.operators.days import collect_distinct_days
from tallyhouse.operators.skew import broadcast_or_salted_join, salted_join
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import ScratchSpace, checkpoint, generate_unique_name
from tallyhouse.warehouse.catalog import VERSION_COLUMNS, StagingTable
from tallyhouse.warehouse.table import WriteDistribution, Table

_UNRECOVERED_OUTCOMES = ("malformed", "rejected")


def repair_keys(
    staging: StagingTable, days: Collection[date] | None = None
) -> DataFrame:
    """Fix primary key violations on ``days`` (all by default) and log the run in ``repairs``.

    Exact duplicates are reduced to one row. Rows with conflicting values or a null key column are
    quarantined in full before removal. Each repair uses a unique load name because the quarantine
    then holds the only copy of those rows. Days without violations are not rewritten.

    Returns:
        The removed rows, with their ``outcome``: 'null_key', 'copy' or 'conflict'.
    """
    spec = staging.spec
    load = generate_unique_name("repair")
    rows_before = staging.row_count()
    staged = staging.read() if days is None else staging.read_days(days)
    affected_days = collect_distinct_days(
        find_key_violations(staged, spec), spec.time_column
    )
    outcome = F.col("outcome")
    with ScratchSpace(staging.spark) as scratch:
        classified = _mark_rows_to_remove(
            staging.read_days(affected_days), spec, scratch
        )
        removed = checkpoint(classified.where(outcome.isNotNull()))
        reason = F.coalesce(null_reason(spec), F.lit(KEY_CONFLICT))
        to_quarantine = removed.where(outcome != "copy").withColumn("reason", reason)
        quarantine_result = staging.set_aside(load, to_quarantine)
        staging.replace(
            affected_days,
            classified.where(outcome.isNull()),
            WriteDistribution.IN_ORDER,
        )
    log_entry = {
        "load": load,
        "days_written": len(affected_days),
        "rows_before": rows_before,
        "rows_dropped": removed.where(outcome == "copy").count(),
        "rows_quarantined": quarantine_result.rows,
        "rows_after": staging.row_count(),
    }
    staging.repairs.add([log_entry])
    return removed.select(*spec.columns, outcome)


def _mark_rows_to_remove(
    df: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Set ``outcome`` on each row to remove, keeping the latest version among duplicates."""
    with_ids = scratch.keep(df.withColumn("row_id", F.monotonically_increasing_id()))
    values = F.struct(*spec.value_columns)
    version_columns = [name for name in VERSION_COLUMNS if name in df.columns]
    key_stats = with_ids.groupBy(*spec.key).agg(
        F.count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("conflict"),
        F.max_by("row_id", F.struct(*version_columns, "row_id")).alias("staying_id"),
    )
    duplicate_keys, key_count = scratch.keep_and_count(
        key_stats.where(F.col("copies") > 1)
    )
    outcome = (
        F.when(null_reason(spec).isNotNull(), "null_key")
        .when(F.col("conflict"), "conflict")
        .when(F.col("row_id") != F.col("staying_id"), "copy")
    )
    joined = broadcast_or_salted_join(
        with_ids, duplicate_keys, spec.key, "left", key_count
    )
    return joined.select(*df.columns, outcome.alias("outcome"))


def replay_quarantine(staging: StagingTable) -> DataFrame:
    """Reprocess quarantined malformed lines, this time accepting integers written like ``12.0``.

    A recovered row never overwrites one with an equal or greater file name. Its line is removed
    from quarantine only after staging is written, so an interrupted replay is safe to rerun.

    Returns:
        The rows appended to the ``replays`` table: each line's ``file_name``, ``bad_line`` and
        ``outcome``. 'malformed' and 'rejected' lines stay quarantined; 'superseded', 'replaced'
        and 'inserted' lines are released.
    """
    staging.require_lineage("file_name")
    spec = staging.spec
    replay_id = generate_unique_name("replay")
    rows_before = staging.row_count()
    quarantine = staging.quarantine
    replays = staging.replays
    malformed = quarantine.read().where(F.col("reason") == MALFORMED_LINE)
    lines = malformed.selectExpr(
        "load", "file_name", "bad_line AS line", "bad_line AS line_text"
    )
    file_name = F.col("file_name")
    join_keys = ["file_name", *spec.key]
    is_superseded = (F.col("staged_file") >= file_name) | (
        F.col("last_file") > file_name
    )
    outcome = (
        F.when(F.col("bad_line").isNotNull(), "malformed")
        .when(F.col("reason").isNotNull() | F.col("fate").isNull(), "rejected")
        .otherwise(F.col("fate"))
    )
    with ScratchSpace(staging.spark) as scratch:
        parsed = scratch.keep(parse_lines(lines, spec, point_zero=True))
        validation = validate_rows(
            parsed.where(F.col("bad_line").isNull()), spec, "file_name", scratch
        )
        candidates = validation.accepted.join(
            classify_upsert_keys(staging, validation), list(spec.key)
        )
        action = (
            F.when(is_superseded, "superseded").otherwise(F.col("fate")).alias("fate")
        )
        candidates = scratch.keep(candidates.select(*spec.columns, "file_name", action))
        joined = salted_join(
            conform(parsed, spec),
            candidates.select(*join_keys, "fate"),
            join_keys,
            "left",
        )
        classified = joined.withColumns({"outcome": outcome, "bad_line": F.col("line")})
        replays.append(classified.withColumn("replay", F.lit(replay_id)))
        recovered = candidates.where(F.col("fate") != "superseded").drop("fate")
        result = staging.upsert(recovered, spec.key, "file_name")
    replayed = replays.read().where(F.col("replay") == replay_id)
    _release_from_quarantine(quarantine, replayed)
    staging.record_load(replay_id, rows_before, result)
    return replayed.select("file_name", "bad_line", "outcome")


def _release_from_quarantine(quarantine: Table, replayed: DataFrame) -> None:
    """Remove recovered lines by rewriting the affected loads with their remaining entries."""
    is_unrecovered = F.col("outcome").isin(*_UNRECOVERED_OUTCOMES)
    loads = [
        row.load
        for row in replayed.where(~is_unrecovered).select("load").distinct().collect()
    ]
    other_rejects = quarantine.read().where(F.col("reason") != MALFORMED_LINE)
    remaining = other_rejects.unionByName(
        get_malformed_lines(replayed.where(is_unrecovered)), allowMissingColumns=True
    )
    quarantine.replace(loads, remaining.where(F.col("load").isin(loads)))
