"""Plans that analyse the graph of payments between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.network import communities, components, rank, trails
from tallyhouse.plans.metrics import CHARGEBACKS_SQL, PAYMENTS_SQL
from tallyhouse.sources.snapshots import Snapshots


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph."""
    return components.account_components(Snapshots(spark, data_dir).transactions)


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by centrality, based on the payment traffic that flows towards them."""
    return rank.account_rank(Snapshots(spark, data_dir).transactions)


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected accounts, such as households or fraud rings."""
    return communities.account_communities(Snapshots(spark, data_dir).transactions)


def trace_charged_back_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the downstream payments that may have forwarded charged-back funds."""
    return trails.trace_charged_back_funds(Snapshots(spark, data_dir).transactions)


TRACE_CHARGED_BACK_FUNDS_SQL = f"""
WITH RECURSIVE paid AS (
    SELECT operation_id, transaction_dt, account_number_from, account_number_to
    FROM {PAYMENTS_SQL}
), trails AS (
    SELECT *, 0 AS hops FROM paid SEMI JOIN {CHARGEBACKS_SQL} USING (operation_id)
    UNION
    SELECT p.*, hops + 1 FROM trails t JOIN paid p
      ON p.account_number_from = t.account_number_to AND p.transaction_dt > t.transaction_dt
     AND p.transaction_dt <= t.transaction_dt + INTERVAL 1 DAY
    WHERE hops < 5
)
SELECT * EXCLUDE (hops), min(hops) AS hops FROM trails GROUP BY ALL
"""
