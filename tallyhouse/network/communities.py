"""Detect communities of densely connected accounts, such as households or rings."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.network.links import (
    CachedEdges,
    add_reverse_edges,
    iterate,
    assign_group_ids,
    build_transfer_edges,
)
from tallyhouse.operators.skew import salted_join
from tallyhouse.scratch import ScratchSpace, checkpoint

# Accounts with more counterparties than this are treated as businesses and down-weighted.
_MAX_PERSONAL_COUNTERPARTIES = 20
# Votes are scaled to integers so that ties don't depend on summation order.
_VOTES_PER_PAYMENT = 1_000_000
# One in this many accounts skips each step. With fully synchronous updates, pairs would oscillate.
_SKIP_UPDATE_ONE_IN = 4


def account_communities(transactions: DataFrame, steps_per_check: int = 7) -> DataFrame:
    """Return each account's ``community`` (its lowest account number) and ``community_size``.

    ``inside_share`` is the fraction of the account's payments to and from other accounts that stay
    within its community. It is null if the account only has self-payments.

    Uses label propagation (Raghavan, Albert and Kumara, 2007): accounts repeatedly join the
    community with which they exchange the most payments. Votes from high-degree accounts, such as
    merchants and payroll accounts, are down-weighted so that the graph doesn't collapse into a
    single community. The result is deterministic.

    Runs until the labels converge, which is checked every ``steps_per_check`` steps.
    """
    with ScratchSpace(transactions.sparkSession) as scratch:
        edges = scratch.keep(
            add_reverse_edges(build_transfer_edges(transactions))
            .groupBy("source", "target")
            .agg(F.sum("payments").alias("payments"))
        )
        weighted_edges = scratch.keep(_build_vote_weights(edges))
        initial_labels = weighted_edges.where("source = target").select(
            "source", F.col("source").alias("label")
        )
        with CachedEdges(weighted_edges, ["source"]) as cached_edges:
            labels = _propagate_until_converged(
                cached_edges, initial_labels, steps_per_check, scratch
            )
            members = scratch.keep(
                _with_intra_community_share(cached_edges.join(labels))
            )
        columns = ["account_number", "community", "community_size", "inside_share"]
        return checkpoint(assign_group_ids(members, "community").select(*columns))


def _propagate_until_converged(
    edges: CachedEdges, labels: DataFrame, steps_per_check: int, scratch: ScratchSpace
) -> DataFrame:
    """Propagate labels until updating every account would change none of them."""
    step_counter = count(1)

    def step(current_labels: DataFrame, _: int) -> DataFrame:
        should_update = (
            F.pmod(
                F.xxhash64("target", F.lit(next(step_counter))),
                F.lit(_SKIP_UPDATE_ONE_IN),
            )
            > 0
        )
        return _update_labels(edges.join(current_labels), should_update)

    while True:
        labels = iterate(labels, step, steps_per_check, scratch)
        next_labels = _update_labels(edges.join(labels), F.lit(True))
        if next_labels.join(labels, ["source", "label"], "left_anti").isEmpty():
            return labels


def _build_vote_weights(edges: DataFrame) -> DataFrame:
    """Weight each edge in ``votes`` and give each account a one-vote self-loop to break ties."""
    degrees = edges.groupBy("source").agg(F.count("*").alias("partners"))
    degree_penalty = F.greatest(
        F.col("partners") / _MAX_PERSONAL_COUNTERPARTIES, F.lit(1)
    )
    # With one weight per source, each individual update raises a global objective, so labels converge.
    votes = F.col("payments") * F.ceil(_VOTES_PER_PAYMENT / degree_penalty)
    neighbour_edges = salted_join(
        edges.where("source != target"), degrees, ["source"], "inner"
    )
    self_loops = degrees.selectExpr(
        "source", "source AS target", "0L AS payments", "1L AS votes"
    )
    return neighbour_edges.select(
        "source", "target", "payments", votes.alias("votes")
    ).unionByName(self_loops)


def _update_labels(labelled_edges: DataFrame, should_update: Column) -> DataFrame:
    """Return the label with the most votes per account. Skipped accounts keep their label."""
    # Break ties deterministically with a fractional vote derived from the label's hash.
    tie_breaker = F.hash("label") / 2**33
    return (
        labelled_edges.where(should_update | (F.col("source") == F.col("target")))
        .groupBy("target", "label")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(F.col("target").alias("source"))
        .agg(F.max_by("label", F.col("votes") + tie_breaker).alias("label"))
    )


def _with_intra_community_share(labelled_edges: DataFrame) -> DataFrame:
    intra_community_payments = F.sum(F.when(F.col("is_own"), F.col("payments")))
    return (
        labelled_edges.groupBy("target", "label")
        .agg(
            F.sum("payments").alias("payments"),
            F.expr("bool_or(source = target) AS is_own"),
        )
        .groupBy(F.col("target").alias("account_number"))
        .agg(
            F.max_by("label", "is_own").alias("label"),
            F.try_divide(intra_community_payments, F.sum("payments")).alias(
                "inside_share"
            ),
        )
    )
