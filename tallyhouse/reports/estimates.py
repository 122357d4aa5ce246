"""Low-cost approximate aggregations that shuffle bounded-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start, week_start
from tallyhouse.functions.money import ratio
from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments

# 2^14 HyperLogLog registers take 16 kB and give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# This KLL sketch size keeps the rank error within about 0.02% of the row count.
_QUANTILE_SKETCH_SIZE = 16_384
_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Tracking this many accounts keeps each count's error within about 0.02% of the row count.
_TRACKED_ACCOUNTS = 10_000
# Table-wide sketches are merged in two stages, so no task receives a sketch from every other task.
_MERGE_BUCKETS = 256


def _build_hll_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(column), _DISTINCT_SKETCH_BITS)


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)


def approximate_metrics(transactions: DataFrame) -> DataFrame:
    """Preview the mart's counts using approximate distinct counts of operations and accounts."""
    return (
        payments(transactions)
        .groupBy("day", F.col("currency_code").alias("currency_from"))
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_estimate(_build_hll_sketch("operation_id")).alias(
                "est_transactions"
            ),
            F.hll_sketch_estimate(_build_hll_sketch(SENDER_COLUMN)).alias(
                "est_accounts"
            ),
        )
        .withColumn(
            "est_transactions_per_account", ratio("est_transactions", "est_accounts")
        )
    )


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of senders per day and currency, small enough to keep indefinitely."""
    payments_df = payments(transactions)
    return payments_df.groupBy("day", "currency_code").agg(
        _build_hll_sketch(SENDER_COLUMN).alias("sketch")
    )


def roll_up_account_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct senders per week, per month and overall."""
    grains = {
        "week": week_start("day"),
        "month": month_start("day"),
        "all": F.lit(None).cast("date"),
    }
    # An unmerged sketch uses an estimator that depends on row order. A union, even with itself,
    # switches to an order-independent one, so duplicate or reordered days give the same result.
    merged_sketch = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    return (
        sketches.withColumns(grains)
        .unpivot(
            ["day", "currency_code", "sketch"], list(grains), "grain", "period_start"
        )
        .groupBy("grain", "period_start", "currency_code")
        .agg(
            F.count_distinct("day").alias("active_days"),
            F.hll_sketch_estimate(merged_sketch).alias("est_accounts"),
        )
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate percentiles of payment amounts per currency and transaction type.

    Unlike ``percentile_approx``, the KLL sketch stores amounts as integers, so even very large
    results are actual payment amounts with no loss of precision.
    """
    group_cols = ["currency_code", "transaction_type"]
    amounts_df = (
        payments(transactions)
        .where(F.col("amount").isNotNull())
        .select(*group_cols, "amount")
    )
    partial_sketches_df = (
        _with_merge_bucket(amounts_df)
        .groupBy(*group_cols, "lane")
        .agg(
            F.count("*").alias("payments"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.kll_sketch_agg_bigint("amount", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(_QUANTILES.values()))
    )
    return partial_sketches_df.groupBy(*group_cols).agg(
        F.sum("payments").alias("payments"),
        F.min("min_amount").alias("min_amount"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max("max_amount").alias("max_amount"),
    )


def heavy_accounts(transactions: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters: accounts that send, or receive, at least ``share`` of all status rows.

    The threshold is 90% of ``share``, so that sketch error cannot cause false negatives.
    """
    if not 0.003 <= share <= 1:
        raise ValueError("the sketch resolves shares from 0.003 to 1")
    threshold = 0.9 * share
    accounts_df = (
        transactions.select(
            F.col(SENDER_COLUMN).alias("sender"),
            F.col(RECEIVER_COLUMN).alias("receiver"),
        )
        .unpivot([], ["sender", "receiver"], "side", "account")
        .where(F.col("account").isNotNull())
    )
    partial_sketches_df = (
        _with_merge_bucket(accounts_df)
        .groupBy("side", "lane")
        .agg(
            F.count("*").alias("side_rows"),
            F.expr(f"approx_top_k_accumulate(account, {_TRACKED_ACCOUNTS})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches_df = partial_sketches_df.groupBy("side").agg(
        F.sum("side_rows").alias("side_rows"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_ACCOUNTS})").alias("sketch"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})")
    return merged_sketches_df.select(
        "side", F.inline(top_k).alias("account_number", "est_rows"), "side_rows"
    ).where(F.col("est_rows") >= threshold * F.col("side_rows"))
