"""Plans that use approximate aggregations to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.sketches import sketches_table, write_sketches
from tallyhouse.plans.trial import Sandbox
from tallyhouse.reports import estimates
from tallyhouse.sources.snapshots import Snapshots


def approx_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mart's counts cheaply, using approximate operation and account counts."""
    return estimates.approximate_metrics(Snapshots(spark, data_dir).transactions)


def account_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per week, per month and overall from stored daily sketches."""
    sandbox = Sandbox(spark, data_dir)
    write_sketches(sandbox.warehouse, sandbox.snapshots.transactions)
    return estimates.roll_up_account_sketches(sketches_table(sandbox.warehouse).read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of payment amounts per currency and type, for setting limits."""
    return estimates.amount_quantiles(Snapshots(spark, data_dir).transactions)


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that dominate traffic as senders or receivers."""
    return estimates.heavy_accounts(Snapshots(spark, data_dir).transactions)
