"""Validate incoming rows and split them into rows to stage and rows to quarantine."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of
from tallyhouse.operators.constraints import (
    collapse_in_ranges,
    collapse_keys,
    conform,
    mark_key_conflicts,
)
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import ScratchSpace


class ValidationResult(NamedTuple):
    """The result of row validation.

    Attributes:
        accepted: one conformed row per key and delivery, with its occurrence count in ``copies``.
        rejected: all other rows with their original values and a rejection ``reason``.
        days: the distinct days of the accepted rows.
    """

    accepted: DataFrame
    rejected: DataFrame
    days: list[date]


def validate_rows(
    df: DataFrame,
    spec: TableSpec,
    delivery_column: str,
    scratch: ScratchSpace,
    *,
    in_ranges: bool = False,
) -> ValidationResult:
    """Check column constraints, then deduplicate by key per ``delivery_column`` (a day or file).

    Exact duplicates count once. Rows that share a key but differ are all rejected, because there is
    no way to tell which is correct. ``in_ranges`` samples the input first to reduce shuffle and
    storage, which pays off when the input is large and cheap to reread.
    """
    metadata_columns = [name for name in df.columns if name not in spec.columns]
    conformed = conform(df, spec)
    has_conflict = F.col("conflict")
    deduplicate = collapse_in_ranges if in_ranges else collapse_keys
    deduplicated, metrics = scratch.keep_and_measure(
        deduplicate(
            conformed.where(F.col("reason").isNull()), spec, within=[delivery_column]
        ),
        conflicts=F.count_if(has_conflict),
        days=F.collect_set(F.when(~has_conflict, day_of(spec.time_column))),
    )
    validated = mark_key_conflicts(
        conformed, deduplicated, [delivery_column, *spec.key], metrics["conflicts"]
    )
    return ValidationResult(
        accepted=deduplicated.where(~has_conflict).drop("conflict"),
        rejected=validated.dropna(subset="reason").select(
            *metadata_columns, "received.*", "reason"
        ),
        days=sorted(metrics["days"]),
    )


def write_validation_results(
    validated: DataFrame, input_count: int, path: str
) -> DataFrame:
    """Write rows to the new directory ``path`` in one pass, partitioned into passed and quarantined.

    Returns:
        The rows of both partitions, read back from ``path``.

    Raises:
        RuntimeError: if the number of rows written differs from ``input_count``.
    """
    verdict = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    labelled = validated.withColumn("verdict", verdict)
    labelled.write.partitionBy("verdict").parquet(path)
    output_df = validated.sparkSession.read.schema(labelled.schema).parquet(path)
    output_count = output_df.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{path} holds {output_count} rows, but {input_count} were checked"
        )
    return output_df.drop("verdict")
