"""Data quality audits for staging loads: missing data, key collisions and pending changes.

Staging holds years of data while a load spans days, so comparisons filter staging to those days.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    DayRange,
    day_of,
    seconds_between,
)
from tallyhouse.functions.records import is_skipped, parse_lines
from tallyhouse.operators.constraints import (
    KEY_CONFLICT,
    collapse_keys,
    conform,
    null_reason,
)
from tallyhouse.operators.days import collect_distinct_days, filter_by_days
from tallyhouse.operators.merge import get_latest_per_key, count_matches, upsert
from tallyhouse.operators.ordered import OrderedGroups, running_max
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.reports.metrics import global_metrics
from tallyhouse.reports.rates import filter_by_quote_currency
from tallyhouse.schemas import (
    CORRECTION_KEY,
    CURRENCIES,
    GLOBAL_METRICS,
    TRANSACTIONS,
    TableSpec,
)
from tallyhouse.scratch import checkpoint


def _filter_to_load_days(
    staged: DataFrame, load_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Filter staged rows to the days present in ``load_df``."""
    days = collect_distinct_days(load_df, spec.time_column)
    return filter_by_days(staged, spec.time_column, days).select(*spec.columns)


def _normalize_source_keys(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the source rows with a complete key, conformed to staging precision."""
    return conform(source.where(null_reason(spec, or_empty=True).isNull()), spec)


def day_coverage(
    tables: Iterable[tuple[TableSpec, DataFrame, DataFrame]], start_date: date
) -> DataFrame:
    """Count source and staged rows for every day since ``start_date`` and flag missed days.

    Args:
        tables: one (spec, source DataFrame, staged DataFrame) tuple per table.
    """
    tables = list(tables)
    tagged_dfs = [
        df.where(DayRange(start_date).covers(spec.time_column)).select(
            F.lit(spec.name).alias("table_name"),
            day_of(spec.time_column).alias("day"),
            F.lit(is_staged).alias("is_staged"),
        )
        for spec, source, staged in tables
        for df, is_staged in ((source, False), (staged, True))
    ]
    counts_df = checkpoint(
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "day")
        .agg(
            F.count_if(~F.col("is_staged")).alias("source_rows"),
            F.count_if("is_staged").alias("staged_rows"),
        )
    )
    date_spine_df = (
        counts_df.agg(F.max("day").alias("last_day"))
        .select(F.explode(F.sequence(F.lit(start_date), "last_day")).alias("day"))
        .withColumn(
            "table_name", F.explode(F.lit([spec.name for spec, _, _ in tables]))
        )
    )
    state = (
        F.when(F.col("staged_rows") > 0, "staged")
        .when(F.col("source_rows") > 0, "missed")
        .otherwise("empty")
    )
    return (
        date_spine_df.join(counts_df, ["table_name", "day"], "left")
        .fillna(0)
        .withColumn("state", state)
    )


def extract_profile(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute daily control totals for verifying the integrity of an extract."""
    null_flags = [F.col(name).isNull().cast("int") for name in spec.columns]
    lengths = [F.zeroifnull(F.length(name)) for name in spec.text_columns]
    day = day_of(spec.time_column).alias("day")
    return df.groupBy(F.lit(spec.name).alias("table_name"), day).agg(
        F.count("*").alias("row_count"),
        F.sum(sum(null_flags)).alias("null_values"),
        F.sum(sum(lengths, F.lit(0))).alias("text_length"),
        F.min(spec.time_column).alias("first_time"),
        F.max(spec.time_column).alias("last_time"),
    )


def landing_file_audit(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count skipped, malformed, parsed, duplicate and wrong-day lines per landing file."""
    line_counts_df = (
        lines_df.groupBy("file_name", "line_text")
        .count()
        .withColumn("skip", is_skipped(spec))
    )
    skipped = F.col("skip")
    line_count = F.col("count")
    parsed = ~skipped & F.col("bad_line").isNull()
    matches_file_date = F.contains("file_name", day_of(spec.time_column).cast("string"))
    count_exprs = {
        "line_count": line_count,
        "skipped": F.when(skipped, line_count),
        "malformed": F.when(~skipped & ~parsed, line_count),
        "parsed": F.when(parsed, line_count),
        "repeated": F.when(parsed, line_count - 1),
        "off_day": F.when(parsed & ~matches_file_date.eqNullSafe(True), line_count),
    }
    return (
        parse_lines(line_counts_df, spec)
        .groupBy(F.lit(spec.name).alias("table_name"), "file_name")
        .agg(
            *[
                F.sum(F.zeroifnull(expr)).alias(name)
                for name, expr in count_exprs.items()
            ]
        )
    )


def import_rejections(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that an import would quarantine, by logical date and reason."""
    dated_df = source.withColumn("logical_date", day_of(spec.time_column))
    conformed_df = conform(dated_df.dropna(subset="logical_date"), spec)
    return (
        collapse_keys(conformed_df, spec, within=["logical_date", "reason"])
        .withColumn(
            "reason", F.coalesce("reason", F.when(F.col("conflict"), KEY_CONFLICT))
        )
        .dropna(subset="reason")
        .groupBy(F.lit(spec.name).alias("table_name"), "logical_date", "reason")
        .agg(F.sum("copies").alias("rows_rejected"))
    )


def key_violations(source: DataFrame, staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Find source keys that a plain append would duplicate, after rounding timestamps to seconds.

    ``source_times`` > 1 means rounding caused the collision, and ``versions`` > 1 means the values
    conflict. Keys are counted first so that full rows are compared only for duplicate keys.
    """
    normalized_df = _normalize_source_keys(source, spec)
    violations_df = checkpoint(
        count_matches(
            _filter_to_load_days(staged, normalized_df, spec), normalized_df, spec.key
        )
        .select(
            *spec.key, "batch_rows", (F.col("stored_rows") > 0).alias("already_staged")
        )
        .where(F.col("batch_rows") + F.col("already_staged").cast("int") > 1)
    )
    received = F.col("received")
    is_duplicate = F.col("batch_rows") > 1
    count_exprs = {
        "source_rows": F.count("*"),
        "source_times": F.count_distinct(received[spec.time_column]),
        "versions": F.count_distinct(
            F.struct(*[received[name] for name in spec.value_columns])
        ),
    }
    duplicates_df = (
        broadcast_or_salted_join(
            normalized_df, violations_df.where(is_duplicate), spec.key, "inner"
        )
        .groupBy(*violations_df.columns)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    single_row_keys_df = violations_df.where(~is_duplicate).withColumns(
        dict.fromkeys(count_exprs, F.lit(1))
    )
    return duplicates_df.unionByName(single_row_keys_df).select(
        *spec.key, *count_exprs, "already_staged"
    )


def reconcile(source: DataFrame, staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Reconcile source and staging by key, and flag the days that need to be reimported."""
    normalized_df = _normalize_source_keys(source, spec).select(*spec.columns)
    combined_df = normalized_df.withColumn("is_staged", F.lit(False)).unionByName(
        _filter_to_load_days(staged, normalized_df, spec).withColumn(
            "is_staged", F.lit(True)
        )
    )
    values = F.struct(*spec.value_columns)
    keys_df = combined_df.groupBy(*spec.key).agg(
        F.bool_or(~F.col("is_staged")).alias("in_source"),
        F.bool_or("is_staged").alias("in_staging"),
        (F.min(values) == F.max(values)).alias("agree"),
    )
    in_both = F.col("in_source") & F.col("in_staging")
    return (
        keys_df.groupBy(day_of(spec.time_column).alias("day"))
        .agg(
            F.count_if(~F.col("in_staging")).alias("source_only"),
            F.count_if(~F.col("in_source")).alias("staging_only"),
            F.count_if(in_both & F.col("agree")).alias("keys_equal"),
            F.count_if(in_both & ~F.col("agree")).alias("keys_differing"),
        )
        .withColumn("needs_import", F.col("source_only") + F.col("keys_differing") > 0)
    )


def merge_match_audit(staged: DataFrame, batch: DataFrame) -> DataFrame:
    """Preview a merge of corrections by counting batch rows per day and match outcome."""
    matches_df = count_matches(
        _filter_to_load_days(staged, batch, TRANSACTIONS), batch, CORRECTION_KEY
    )
    stored_rows = F.col("stored_rows")
    batch_rows = F.col("batch_rows")
    outcomes = {
        "null_key": F.greatest(*[F.col(name).isNull() for name in CORRECTION_KEY]),
        "unmatched": stored_rows == 0,
        "contested": batch_rows > 1,
        "matched_many": stored_rows > 1,
        "matched_one": F.lit(True),
    }
    outcome = F.coalesce(
        *[F.when(condition, name) for name, condition in outcomes.items()]
    )
    return (
        matches_df.withColumn("fate", outcome)
        .groupBy(day_of("transaction_dt").alias("day"))
        .agg(
            F.sum(batch_rows).alias("batch_rows"),
            *[
                F.sum(F.when(F.col("fate") == name, batch_rows).otherwise(0)).alias(
                    name
                )
                for name in outcomes
            ],
            F.sum(stored_rows).alias("staged_rows"),
        )
    )


def change_log(staged: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Return old and new values, as strings, for each field that upserting ``batch`` would change."""
    latest_df = get_latest_per_key(batch.dropna(subset=spec.key), spec.key, "load_id")
    existing_df = _filter_to_load_days(staged, batch, spec).select(
        *spec.key, F.struct(*spec.value_columns).alias("old")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in spec.value_columns
    ]
    return (
        latest_df.join(existing_df, list(spec.key))
        .where(F.col("old") != F.struct(*spec.value_columns))
        .select(*spec.key, F.inline(F.array(*comparisons)), "load_id")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def mart_impact(
    transactions: DataFrame,
    rates: DataFrame,
    transaction_batch: DataFrame,
    rate_batch: DataFrame,
) -> DataFrame:
    """Return before and after values of the mart metrics that upserting both batches would change."""
    days = {
        *collect_distinct_days(transaction_batch, "transaction_dt"),
        *collect_distinct_days(filter_by_quote_currency(rate_batch), "day"),
    }

    def preview_upsert(
        staged: DataFrame, batch: DataFrame, spec: TableSpec
    ) -> list[DataFrame]:
        before_df = filter_by_days(staged, spec.time_column, days).select(*spec.columns)
        incoming_df = filter_by_days(
            batch.dropna(subset=spec.key), spec.time_column, days
        )
        return [before_df, upsert(before_df, incoming_df, spec.key, "load_id")]

    old_transactions, new_transactions = preview_upsert(
        transactions, transaction_batch, TRANSACTIONS
    )
    old_rates, new_rates = preview_upsert(rates, rate_batch, CURRENCIES)
    return compare_marts(
        global_metrics(old_transactions, old_rates),
        global_metrics(new_transactions, new_rates),
    )


def compare_marts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the days and currencies where two marts differ, with the metrics from both.

    Metrics are null on the side where the row is missing.
    """
    combined_df = before_df.select(
        *GLOBAL_METRICS.columns, F.lit("before").alias("side")
    ).union(after_df.select(*GLOBAL_METRICS.columns, F.lit("after")))
    metrics = {
        "total": "amount_total",
        "operations": "cnt_transactions",
        "accounts": "cnt_accounts_make_transactions",
    }
    pivot_exprs = [
        F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{name}_{side}")
        for name, column in metrics.items()
        for side in ("before", "after")
    ]
    unchanged = [
        F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in metrics
    ]
    return (
        combined_df.groupBy(day_of("date_update").alias("day"), "currency_from")
        .agg(*pivot_exprs)
        .where(~F.least(*unchanged))
    )


def late_rows(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarize late-arriving rows per day, relative to the maximum event time loaded before them."""
    time_col = spec.time_column
    arrivals_df = batch.select("load_id", time_col).where(F.col(time_col).isNotNull())
    lateness = F.col("lateness")
    return (
        OrderedGroups.all_hot(arrivals_df, keys=[], order=["load_id"])
        .measure(newest=running_max(time_col))
        .rows()
        .withColumn("lateness", seconds_between(time_col, "newest"))
        .groupBy(day_of(time_col).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lateness > 0).alias("late_rows"),
            F.count_if(lateness > SECONDS_PER_HOUR).alias("over_hour"),
            F.count_if(lateness > SECONDS_PER_DAY).alias("over_day"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )
