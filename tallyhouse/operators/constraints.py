"""Validate a table's column and key constraints using DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.calendar import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    round_to_second,
)
from tallyhouse.operators.skew import HotKeys, broadcast_or_salted_join
from tallyhouse.schemas import TableSpec

KEY_CONFLICT = "key_conflict"
KEY_HOUR = "_hour"


def bind_by_position(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to ``schema`` by position, ignoring the source column names."""
    if len(rows.columns) != len(schema):
        raise ValueError(f"expected {len(schema)} columns, found {rows.columns}")
    renamed = rows.toDF(*schema.fieldNames())
    return renamed.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def null_reason(spec: TableSpec, *, or_empty: bool = False) -> Column:
    """Return ``null_<column>`` for the first required column that is null, or null if none is.

    With ``or_empty``, empty strings count as null, as they do in source rows.
    """
    normalised = _empty_as_null(spec) if or_empty else {}
    values = {name: normalised.get(name, F.col(name)) for name in spec.required}
    return F.coalesce(
        *[F.when(value.isNull(), f"null_{name}") for name, value in values.items()]
    )


def _empty_as_null(spec: TableSpec) -> dict[str, Column]:
    return {name: F.nullif(F.col(name), F.lit("")) for name in spec.text_columns}


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalise rows to the table's precision and validate its column constraints.

    Empty strings become null, timestamps are rounded to seconds and rates to their stored scale;
    nothing is trimmed or truncated. Adds ``reason``, the first violated constraint or null, and
    ``received``, a struct of the original values.
    """
    received = F.col("received")
    casts = {
        name: F.col(name).try_cast(spec.schema[name].dataType)
        for name in spec.source_types
    }
    length_checks = [
        F.when(F.length(name) > limit, f"long_{name}")
        for name, limit in spec.max_lengths.items()
    ]
    overflow_checks = [
        F.when(F.col(name).isNull() & received[name].isNotNull(), "rate_overflow")
        for name in spec.source_types
    ]
    # Round timestamps last so that a filter on the reason doesn't have to evaluate the rounding.
    return (
        rows.withColumn("received", F.struct(*spec.columns))
        .withColumns({**_empty_as_null(spec), **casts})
        .withColumn(
            "reason", F.coalesce(null_reason(spec), *length_checks, *overflow_checks)
        )
        .withColumn(spec.time_column, round_to_second(spec.time_column))
    )


def collapse_keys(
    rows: DataFrame, spec: TableSpec, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key and ``within``, adding a ``copies`` count and a ``conflict`` flag.

    Duplicates are identical if and only if their min and max are equal, treating nulls as equal.
    Both are partially aggregated map-side, so each task shuffles only one row per key.
    """
    values = F.struct(*spec.value_columns)
    return (
        rows.groupBy(*within, *spec.key)
        .agg(
            F.min(values).alias("low"),
            F.max(values).alias("high"),
            F.count("*").alias("copies"),
        )
        .withColumn("conflict", F.col("low") != F.col("high"))
        .select(*within, *spec.key, "low.*", "copies", "conflict")
    )


def repartition_by_key_range(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition by key range, where a range is one hour of an operation or currency pair.

    Unlike hashing the full key, this co-locates an operation's rows, so they compress much better
    both in this shuffle and downstream. With few rows per key, hourly ranges are small, so no
    sampling pass is needed to find boundaries. Grouping by the key and the added ``KEY_HOUR`` needs
    no further shuffle.
    """
    return _with_hour(rows, spec).repartition(*_range_columns(spec))


def _with_hour(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumn(
        KEY_HOUR, F.floor(epoch_seconds(spec.time_column) / SECONDS_PER_HOUR)
    )


def _range_columns(spec: TableSpec) -> list[str]:
    return [*spec.key[: spec.key.index(spec.time_column)], KEY_HOUR]


def collapse_in_ranges(
    rows: DataFrame, spec: TableSpec, within: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`collapse_keys`, but with a smaller shuffle, for input that is cheap to rescan.

    Hot ranges are partitioned by the full key and still partially aggregated before the shuffle.
    """
    rows = _with_hour(rows, spec)
    hot_ranges = HotKeys.find(rows, _range_columns(spec))
    non_skewed = repartition_by_key_range(rows.where(~hot_ranges.matches()), spec)
    deduplicated = collapse_keys(non_skewed, spec, [*within, KEY_HOUR]).drop(KEY_HOUR)
    return (
        deduplicated.unionByName(
            collapse_keys(rows.where(hot_ranges.matches()), spec, within)
        )
        if hot_ranges
        else deduplicated
    )


def mark_key_conflicts(
    conformed: DataFrame,
    deduplicated: DataFrame,
    join_keys: Sequence[str],
    conflict_count: int | None = None,
) -> DataFrame:
    """Set ``reason`` to ``key_conflict`` on the otherwise valid rows of each conflicting key.

    Args:
        deduplicated: the result of :func:`collapse_keys` on the valid rows.
        conflict_count: the number of conflicting keys, if known.
    """
    conflicting_keys = deduplicated.where("conflict").select(*join_keys, "conflict")
    return (
        broadcast_or_salted_join(
            conformed, conflicting_keys, join_keys, "left", conflict_count
        )
        .withColumn(
            "reason", F.coalesce("reason", F.when(F.col("conflict"), KEY_CONFLICT))
        )
        .select(*conformed.columns)
    )


def check_columns_and_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply :func:`conform` and also set ``reason`` on rows that share a key but differ in value."""
    conformed = conform(rows, spec)
    deduplicated = collapse_keys(conformed.where(F.col("reason").isNull()), spec)
    return mark_key_conflicts(conformed, deduplicated, spec.key)


def find_key_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary keys that contain a null or are duplicated, each with a ``reason``."""
    reason = F.coalesce(null_reason(spec), F.when(F.col("count") > 1, "repeated_key"))
    key_counts = rows.groupBy(*spec.key).count()
    return key_counts.select(*spec.key, reason.alias("reason")).dropna(subset="reason")
