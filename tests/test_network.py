"""Test the graph algorithms against reference implementations and synthetic communities."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments
from tallyhouse.network.communities import account_communities
from tallyhouse.network.components import account_components
from tallyhouse.network.rank import account_rank
from tallyhouse.network.trails import trace_charged_back_funds
from tallyhouse.scratch import ScratchSpace
from tallyhouse.sources.snapshots import Snapshots
from tests.rows import (
    timestamp_after_noon,
    listed,
    get_query_plan,
    transactions,
    make_transaction,
)


def build_transactions_from_edges(edges: list[tuple]):
    rows = [
        make_transaction(str(i), "2022-10-01", sender=src, receiver=dst)
        for i, (src, dst) in enumerate(edges)
    ]
    return transactions(*rows)


@pytest.fixture(params=["made up", "snapshot"])
def network(request, spark, data_dir):
    if request.param == "snapshot":
        return Snapshots(spark, str(data_dir / "sf0.01")).transactions
    request.getfixturevalue("as_if_large")
    chain = list(pairwise(Random(0).sample(range(100, 140), 40)))
    hub = (
        [(7, n) for n in range(200, 220)]
        + [(n, 7) for n in range(215, 240)]
        + [(7, 200)] * 5
    )
    corner_cases = [(3, 3), (4, 5), (5, 4), (2**63 - 1, 5), (4, 0), (-1, 7), (None, 3)]
    return build_transactions_from_edges(chain + hub + corner_cases)


def test_connected_components_match_union_find(network):
    components: dict[int, set[int]] = {}
    for edge in listed(payments(network), SENDER_COLUMN, RECEIVER_COLUMN):
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    expected = sorted(
        (account, min(members), len(members)) for account, members in components.items()
    )
    assert listed(account_components(network)) == expected


def test_pagerank_matches_numpy_power_iteration(network):
    edges = listed(payments(network), SENDER_COLUMN, RECEIVER_COLUMN)
    accounts, indices = np.unique(edges, return_inverse=True)
    num_accounts = len(accounts)
    weights = np.zeros((num_accounts, num_accounts))
    np.add.at(weights, tuple(indices.reshape(-1, 2).T), 1)
    out_degrees = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, weights / np.maximum(out_degrees, 1), 1 / num_accounts
    )
    scores = np.full(num_accounts, 1 / num_accounts)
    for _ in range(20):
        scores = 0.15 / num_accounts + 0.85 * scores @ transition_matrix

    actual_accounts, actual_scores, payer_counts = zip(
        *listed(account_rank(network)), strict=True
    )

    assert list(actual_accounts) == accounts.tolist()
    assert list(actual_scores) == pytest.approx(scores.tolist(), rel=1e-10)
    assert list(payer_counts) == (weights > 0).sum(axis=0).tolist()


def test_shared_hub_does_not_merge_communities(spark, as_if_large):
    cliques = [range(start, start + 4) for start in range(100, 300, 10)]
    clique_edges = [pair for members in cliques for pair in combinations(members, 2)]
    hub_edges = [(account, 1) for members in cliques for account in members]

    actual = listed(
        account_communities(
            build_transactions_from_edges(clique_edges + hub_edges * 2 + [(5, 5)])
        )
    )

    labels = {account: label for account, label, _, _ in actual}
    clique_labels = [{labels[account] for account in members} for members in cliques]
    assert [len(label_set) for label_set in clique_labels] == [1] * len(cliques)
    assert len(set.union(*clique_labels)) == len(cliques)
    assert (5, 5, 1, None) in actual


def test_communities_have_high_modularity_and_correct_statistics(spark, data_dir):
    transactions_df = Snapshots(spark, str(data_dir / "sf0.01")).transactions
    all_edges = listed(payments(transactions_df), SENDER_COLUMN, RECEIVER_COLUMN)
    edges = [(src, dst) for src, dst in all_edges if src != dst]

    actual = listed(account_communities(transactions_df))

    labels = {account: label for account, label, _, _ in actual}
    sizes = Counter(labels.values())
    degrees = Counter(node for edge in edges for node in edge)
    internal_degrees = Counter(
        node for src, dst in edges if labels[src] == labels[dst] for node in (src, dst)
    )
    assert set(labels) == {node for edge in all_edges for node in edge}
    for account, label, size, share in actual:
        assert label <= account and labels[label] == label and size == sizes[label]
        assert share == (
            pytest.approx(internal_degrees[account] / degrees[account])
            if degrees[account]
            else None
        )
    volumes = Counter(labels[node] for node in degrees.elements())
    null_model_share = sum(
        (volume / degrees.total()) ** 2 for volume in volumes.values()
    )
    assert internal_degrees.total() / degrees.total() - null_model_share > 0.3


def test_converged_communities_are_unchanged_by_extra_iterations(spark, data_dir):
    transactions_df = Snapshots(spark, str(data_dir / "sf0.001")).transactions
    converged_df, extra_steps_df = (
        account_communities(transactions_df, steps_per_check=n) for n in (2, 42)
    )
    assert listed(converged_df) == listed(extra_steps_df)


def test_trace_follows_strictly_later_payments_within_one_day_per_hop(spark):
    def make_payment(operation_id: str, time: str, sender: int, receiver: int) -> dict:
        return make_transaction(
            operation_id, f"2022-10-{time}", sender=sender, receiver=receiver
        )

    transactions_df = transactions(
        make_payment("start", "01 12:00:00", 1, 2),
        make_transaction("start", "2022-12-01", "chargeback"),
        make_payment("same second", "01 12:00:00", 2, 9),
        make_payment("a day later", "02 12:00:00", 2, 3),
        make_payment("too late", "02 12:00:01", 2, 9),
        make_payment("onward", "02 12:00:01", 3, 4),
        make_payment("too far", "02 12:00:02", 4, 5),
    )
    actual = listed(
        trace_charged_back_funds(transactions_df, max_hops=2), "hops", "operation_id"
    )
    assert actual == [(0, "start"), (1, "a day later"), (2, "onward")]


def test_each_hop_checkpoints_only_new_payments_without_shuffling_them(
    spark, as_if_large, monkeypatch
):
    plans = []
    checkpointed_ids = []
    original_keep = ScratchSpace.keep

    def spy_keep(scratch, df):
        plans.append(get_query_plan(df))
        checkpointed_df = original_keep(scratch, df)
        checkpointed_ids.append(listed(checkpointed_df, "operation_id"))
        return checkpointed_df

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    transactions_df = transactions(
        make_transaction("start", timestamp_after_noon(0), sender=1, receiver=2),
        make_transaction("start", "2022-12-01", "chargeback"),
        make_transaction("slow", timestamp_after_noon(50), sender=2, receiver=4),
        make_transaction("detour", timestamp_after_noon(10), sender=2, receiver=3),
        make_transaction("sooner", timestamp_after_noon(20), sender=3, receiver=4),
        make_transaction("between", timestamp_after_noon(30), sender=4, receiver=5),
        make_transaction("after both", timestamp_after_noon(60), sender=4, receiver=5),
    )
    actual = listed(
        trace_charged_back_funds(transactions_df, max_hops=3), "hops", "operation_id"
    )

    assert checkpointed_ids == [
        ["start"],
        ["detour", "slow"],
        ["after both", "sooner"],
        ["between"],
    ]
    assert actual == [
        (hops, operation_id)
        for hops, ids in enumerate(checkpointed_ids)
        for operation_id in ids
    ]
    assert not any("hashpartitioning(operation_id" in plan for plan in plans[1:])
