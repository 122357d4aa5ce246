"""Compute per-sender payment anomaly scores for manual review.

Each payment is compared with the sender's other payments (leave-one-out), so it cannot bias its own
baseline. Statistics for senders with few payments are smoothed towards the global baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.payments import SENDER_COLUMN, payments
from tallyhouse.operators.skew import HotKeys, broadcast_or_salted_join
from tallyhouse.reports.conversion import with_last_known_rate
from tallyhouse.scratch import checkpoint

# Weight of the global prior, as a pseudo-count of the sender's payments.
_PRIOR_PAYMENTS = 5
# Variance floor, so a change of about 10% isn't anomalous even if a sender's amount never varies.
_MIN_VARIANCE = 0.01
_HOURS_PER_BAND = 3
_NUM_BANDS = 24 // _HOURS_PER_BAND


def unusual_payments(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each payment with its anomaly ``score``, its three components and a ``reason``.

    Each component is a non-negative surprisal (negative log-likelihood) given the sender's history:
    one for the amount within its currency, one for the currency and one for the time of day.
    ``reason`` names the largest component. ``amount_usd`` is the exposure at the last known
    exchange rate.
    """
    columns = [
        "operation_id",
        "transaction_dt",
        SENDER_COLUMN,
        "currency_code",
        "amount",
    ]
    payments_df = payments(transactions).select(
        *columns,
        # Wrap the currency in a struct to make the join key null-safe.
        F.struct("currency_code").alias("currency"),
        F.log1p(F.abs(F.col("amount").cast("double"))).alias("size"),
        F.floor(F.hour("transaction_dt") / _HOURS_PER_BAND).cast("int").alias("band"),
    )
    sender_stats = _compute_payer_stats(payments_df, [SENDER_COLUMN]).withColumnRenamed(
        "habits", "own"
    )
    global_stats = checkpoint(
        _compute_payer_stats(payments_df, []).withColumnRenamed("habits", "common")
    )
    joined_df = HotKeys.find(payments_df, [SENDER_COLUMN, "currency"]).join(
        payments_df, sender_stats, "inner"
    )
    surprisals = {
        "amount": _amount_surprisal(),
        "currency": _categorical_surprisal(
            F.col("own.payments"), F.col("common.payments")
        ),
        "hour": _categorical_surprisal(
            F.get("own.bands", "band"), F.get("common.bands", "band")
        ),
    }
    components = {name: F.col(f"{name}_surprise") for name in surprisals}
    max_component = F.greatest(*components.values())
    scored_df = (
        broadcast_or_salted_join(joined_df, global_stats, ["currency"], "inner")
        .select(
            *columns,
            *[expr.alias(f"{name}_surprise") for name, expr in surprisals.items()],
        )
        .withColumn("score", sum(components.values()))
        .withColumn(
            "reason",
            F.coalesce(
                *[
                    F.when(components[name] == max_component, name)
                    for name in components
                ]
            ),
        )
    )
    return with_last_known_rate(scored_df, rates).drop("rate", "rate_dt")


def _compute_payer_stats(payments_df: DataFrame, payer_cols: list[str]) -> DataFrame:
    """Aggregate payment counts and sums into a ``habits`` struct per payer and currency.

    Empty ``payer_cols`` gives global statistics. The window spans all of a payer's currencies.
    """
    band_cols = [f"band_{band}" for band in range(_NUM_BANDS)]
    payer_window = Window.partitionBy(*payer_cols)
    aggregated_df = payments_df.groupBy(*payer_cols, "currency").agg(
        F.count("*").alias("payments"),
        F.count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        F.sum(F.col("size") ** 2).alias("square_sum"),
        *[
            F.count_if(F.col("band") == band).alias(name)
            for band, name in enumerate(band_cols)
        ],
    )
    stats = F.struct(
        "payments",
        "sizes",
        "size_sum",
        "square_sum",
        F.sum("payments").over(payer_window).alias("all_payments"),
        F.array(*[F.sum(name).over(payer_window) for name in band_cols]).alias("bands"),
    )
    return aggregated_df.select(*payer_cols, "currency", stats.alias("habits"))


def _categorical_surprisal(sender_count: Column, global_count: Column) -> Column:
    """Return the smoothed surprisal of a category from its sender and global counts."""
    prior = _PRIOR_PAYMENTS * global_count / F.col("common.all_payments")
    return F.log(
        (F.col("own.all_payments") - 1 + _PRIOR_PAYMENTS) / (sender_count - 1 + prior)
    )


def _amount_surprisal() -> Column:
    """Return half the squared z-score of the log amount, or 0 if the amount is null."""
    log_amount = F.col("size")

    def smoothed_mean(sum_field: str, current_value: Column) -> Column:
        prior = _PRIOR_PAYMENTS * F.try_divide(f"common.{sum_field}", "common.sizes")
        leave_one_out_sum = F.col(f"own.{sum_field}") - current_value
        return (leave_one_out_sum + prior) / (F.col("own.sizes") - 1 + _PRIOR_PAYMENTS)

    mean = smoothed_mean("size_sum", log_amount)
    variance = F.greatest(
        smoothed_mean("square_sum", log_amount**2) - mean**2, F.lit(_MIN_VARIANCE)
    )
    return F.zeroifnull((log_amount - mean) ** 2 / (2 * variance))
