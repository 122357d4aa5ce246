"""Plans that train on historical rows and score later ones. Models are saved to a new directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import anomalies, forecast, risk, segments, settlement
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.scratch import generate_temp_path
from tallyhouse.sources.snapshots import Snapshots


def chargeback_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 12, 1)
) -> DataFrame:
    """Predict the chargeback probability of each newly paid operation."""
    transactions = Snapshots(spark, data_dir).transactions
    return risk.chargeback_risk(
        transactions, cutoff, generate_temp_path(spark, "chargeback_risk")
    )


def block_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the probability that each newly queued request in the source will be blocked."""
    snapshots = Snapshots(spark, data_dir)
    model_dir = generate_temp_path(spark, "block_risk")
    return risk.block_risk(
        snapshots.transactions, snapshots.source(TRANSACTIONS), cutoff, model_dir
    )


def settlement_time_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 12, 1)
) -> DataFrame:
    """Return the predicted and actual settlement time of each newly queued operation."""
    transactions = Snapshots(spark, data_dir).transactions
    model_dir = generate_temp_path(spark, "settlement")
    return settlement.settlement_time_estimate(transactions, cutoff, model_dir)


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2022, 12, 15)
) -> DataFrame:
    """Return a two-week forecast of daily operation counts per currency, alongside actuals."""
    return forecast.volume_forecast(Snapshots(spark, data_dir).transactions, first_day)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments by payment behaviour."""
    transactions = Snapshots(spark, data_dir).transactions
    return segments.account_segments(
        transactions, generate_temp_path(spark, "segments")
    )


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment by how anomalous its amount, currency and hour are for its sender."""
    snapshots = Snapshots(spark, data_dir)
    return anomalies.unusual_payments(snapshots.transactions, snapshots.rates)
