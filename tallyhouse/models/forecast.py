"""Forecast the data mart's daily operation counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_start
from tallyhouse.functions.payments import payments
from tallyhouse.scratch import checkpoint

# The trend saturates at about this many days, limiting the leverage of distant observations.
_TREND_DAYS = 120
# Ridge penalties for the intercept, the trend, each weekday and each day of the month.
_PENALTIES = np.array([1e-6, 0.05] + [1e-4] * 7 + [0.4] * 31)
# A residual of this size, on the square root of relative volume, halves a day's weight.
_OUTLIER_THRESHOLD = 0.4
_NEWTON_STEPS = 60


def volume_forecast(
    transactions: DataFrame,
    start_date: date,
    days: int = 14,
    half_life_days: float = 35,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` operations per currency for ``days`` from ``start_date``.

    Low-volume currencies are too noisy to estimate their own weekly seasonality or trend, so the
    total is forecast and then allocated by each currency's share. Both the total and the shares use
    the full history, exponentially weighted with a half-life of ``half_life_days``.
    """
    horizon = [start_date + timedelta(days=n) for n in range(days)]
    daily_counts = checkpoint(
        payments(transactions)
        .where(F.col("currency_code").isNotNull())
        .where(F.col("transaction_dt") < day_start(start_date + timedelta(days=days)))
        .groupBy(F.col("currency_code").alias("currency_from"), "day")
        .agg(F.count_distinct("operation_id").alias("actual"))
    )
    history_df = daily_counts.where(F.col("day") < start_date)
    totals = dict(sorted(history_df.groupBy("day").sum("actual").collect()))
    latest_date = max(totals, default=start_date)
    weighted_total = sum(
        n * 0.5 ** ((latest_date - day).days / half_life_days)
        for day, n in totals.items()
    )
    # Use decimals so the sum doesn't depend on aggregation order.
    decay = F.pow(0.5, F.date_diff(F.lit(latest_date), "day") / half_life_days).cast(
        "decimal(16,15)"
    )
    weighted_count = F.sum(F.col("actual") * decay).cast("double")
    predicted_totals = F.lit(forecast_totals(totals, horizon, half_life_days))
    return (
        history_df.groupBy("currency_from")
        .agg((weighted_count / max(weighted_total, 1)).alias("share"))
        .select("*", F.posexplode(predicted_totals).alias("days_ahead", "expected"))
        .withColumn("day", F.date_add(F.lit(start_date), "days_ahead"))
        .join(daily_counts, ["currency_from", "day"], "left")
        .select(
            "currency_from",
            "day",
            F.zeroifnull("actual").alias("actual"),
            (F.col("share") * F.col("expected")).alias("forecast"),
        )
    )


def forecast_totals(
    totals: Mapping[date, int], horizon: Sequence[date], half_life_days: float = 35
) -> list[float]:
    """Forecast daily totals using robust Poisson regression, treating missing days as 0.

    The model has a trend, weekday effects and day-of-month effects, which capture paydays. Fitting
    starts from the weekday medians and downweights outliers, so outages are not extrapolated but
    weekdays with consistently zero volume are. Totals are normalised by their mean, so doubling the
    input exactly doubles the forecast.
    """
    if not any(totals.values()):
        return [0.0] * len(horizon)
    origin = horizon[0]
    history_dates = [
        origin - timedelta(days=n + 1) for n in range((origin - min(totals)).days)
    ]

    def build_design_matrix(days: Sequence[date]) -> np.ndarray:
        trend = np.tanh([(day - origin).days / _TREND_DAYS for day in days])
        weekdays = np.eye(7)[[day.weekday() for day in days]]
        days_of_month = np.eye(31)[[day.day - 1 for day in days]]
        return np.column_stack([np.ones(len(days)), trend, weekdays, days_of_month])

    features = build_design_matrix(history_dates)
    decay = 0.5 ** (np.arange(len(history_dates)) / half_life_days)
    counts = np.array([totals.get(day, 0) for day in history_dates])
    mean = max(np.average(counts, weights=decay), counts.max() * np.finfo(float).eps)
    observed = counts / mean
    coefficients = np.zeros(len(_PENALTIES))
    medians = [
        _weighted_median(observed, decay * is_weekday) for is_weekday in features.T[2:9]
    ]
    coefficients[2:9] = np.log(np.add(medians, 0.01))
    for _ in range(_NEWTON_STEPS):
        fitted = np.exp(features @ coefficients)
        weights = decay / (
            1 + ((np.sqrt(observed) - np.sqrt(fitted)) / _OUTLIER_THRESHOLD) ** 4
        )
        gradient = (
            features.T @ (weights * (observed - fitted)) - _PENALTIES * coefficients
        )
        step = np.linalg.solve(
            features.T * (weights * fitted) @ features + np.diag(_PENALTIES), gradient
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return (mean * np.exp(build_design_matrix(horizon) @ coefficients)).tolist()


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]
