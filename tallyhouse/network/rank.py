"""Rank accounts by weighted PageRank on the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.network.links import CachedEdges, iterate, build_transfer_edges
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.scratch import ScratchSpace, checkpoint

# Virtual node holding the score to redistribute uniformly. No payment has this account number.
_POOL_NODE_ID = 0


def account_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each account's PageRank ``score``, weighted by payment count, and ``payers`` count.

    Dangling nodes (accounts with no outgoing payments) redistribute their score uniformly, which
    normally requires a global sum between iterations. Routing that score through a virtual pool
    node makes each iteration a single join and aggregation, so several can run as one job.
    """
    spark = transactions.sparkSession
    with ScratchSpace(spark) as scratch:
        edges = scratch.keep(build_transfer_edges(transactions))
        accounts = scratch.keep(_compute_account_stats(edges))
        with CachedEdges(
            scratch.keep(_compute_transition_weights(edges, accounts, damping)),
            ["source"],
        ) as transitions:

            def propagate_scores(scores: DataFrame, _: int) -> DataFrame:
                contributions = transitions.join(scores).groupBy(
                    F.col("target").alias("source")
                )
                return contributions.agg(
                    F.sum(F.col("score") * F.col("share")).alias("score")
                )

            # All score starts in the pool; one extra iteration initialises the accounts uniformly.
            initial_scores = spark.sql(
                f"SELECT {_POOL_NODE_ID}L AS source, 1D AS score"
            )
            scores = iterate(initial_scores, propagate_scores, iterations + 1, scratch)
        ranked = accounts.join(scores.toDF("account_number", "score"), "account_number")
        return checkpoint(ranked.select("account_number", "score", "payers"))


def _compute_account_stats(edges: DataFrame) -> DataFrame:
    """Count each account's ``sent`` payments and distinct ``payers``."""
    endpoint_stats = F.expr(
        "array(struct(source AS account_number, payments AS sent, 0L AS payers),"
        " struct(target AS account_number, 0L AS sent, 1L AS payers))"
    )
    totals = [F.sum(name).alias(name) for name in ("sent", "payers")]
    return edges.select(F.inline(endpoint_stats)).groupBy("account_number").agg(*totals)


def _compute_transition_weights(
    edges: DataFrame, accounts: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of each source's score that each target receives per iteration.

    The pool holds the score to redistribute next, so it is updated in the same iteration as the
    accounts. It receives all score that reaches dangling nodes, plus ``1 - damping`` of the rest.
    """
    senders = accounts.select(F.col("account_number").alias("source"), "sent")
    payment_transitions = salted_join(edges, senders, ["source"], "inner").select(
        "source", "target", (damping * F.col("payments") / F.col("sent")).alias("share")
    )
    teleport_weights = accounts.select(
        F.col("account_number").alias("target"),
        F.when(F.col("sent") == 0, 1.0).otherwise(1 - damping).alias("spread"),
    )
    from_pool = teleport_weights.withColumns(
        {
            "source": F.lit(_POOL_NODE_ID).cast("long"),
            "share": F.lit(1 / max(accounts.count(), 1)),
        }
    )
    to_accounts = (
        HotKeys.find(edges, ["target"])
        .join(payment_transitions, teleport_weights, "inner")
        .unionByName(from_pool)
    )
    to_pool = to_accounts.groupBy("source").agg(
        F.lit(_POOL_NODE_ID).cast("long").alias("target"),
        F.sum(F.col("share") * F.col("spread")).alias("share"),
    )
    return to_accounts.drop("spread").unionByName(to_pool)
