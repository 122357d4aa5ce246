"""Find the connected components of the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments
from tallyhouse.network.links import add_reverse_edges, assign_group_ids
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import ScratchSpace, checkpoint


def account_components(transactions: DataFrame) -> DataFrame:
    """Return each account's ``component`` (its lowest account number) and ``component_size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each pass merges every
    account into the one with the lowest hash among itself and its neighbours. The graph shrinks by
    a constant factor regardless of topology, so long chains need only a logarithmic number of
    passes, and the total cost is a small multiple of the first pass.
    """
    with ScratchSpace(transactions.sparkSession) as scratch:

        def materialise_edges(edges: DataFrame) -> tuple[DataFrame, int]:
            materialised, metrics = scratch.keep_and_measure(edges, size=F.count("*"))
            return materialised, metrics["size"]

        edges, edge_count = materialise_edges(
            _to_undirected_edges(payments(transactions), SENDER_COLUMN, RECEIVER_COLUMN)
        )
        passes: list[tuple[DataFrame, HotKeys]] = []
        while edge_count or not passes:
            labels = scratch.keep(_assign_min_hash_labels(edges, seed=len(passes)))
            passes.append(
                (labels, HotKeys.find(labels, ["label"], most_rows=2 * edge_count))
            )
            edges, edge_count = materialise_edges(
                _contract_edges(edges, edge_count, labels)
            )
        return checkpoint(
            assign_group_ids(scratch.keep(_resolve_final_labels(passes)), "component")
        )


def _to_undirected_edges(
    df: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    endpoints = source_column, target_column
    return df.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _assign_min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each account with the lowest-hash account among itself and its neighbours."""
    source_hash, target_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("source", "target")
    )
    candidate = F.when(source_hash <= target_hash, F.col("source")).otherwise(
        F.col("target")
    )
    return (
        add_reverse_edges(edges)
        .groupBy(F.col("source").alias("account_number"))
        .agg(F.min_by(candidate, F.least(source_hash, target_hash)).alias("label"))
    )


def _contract_edges(edges: DataFrame, edge_count: int, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, dropping self-loops and duplicate edges."""
    labelled_edges = edges
    for endpoint in ("source", "target"):
        hot_keys = HotKeys.find(edges, [endpoint], most_rows=edge_count)
        labelled_edges = hot_keys.join(
            labelled_edges, labels.toDF(endpoint, f"{endpoint}_label"), "inner"
        )
    cross_label_edges = labelled_edges.where(
        F.col("source_label") != F.col("target_label")
    )
    return _to_undirected_edges(cross_label_edges, "source_label", "target_label")


def _resolve_final_labels(passes: list[tuple[DataFrame, HotKeys]]) -> DataFrame:
    """Compose the label mappings of all passes, from the last (smallest) back to the first."""
    final_labels, _ = passes[-1]
    for labels, hot_keys in reversed(passes[:-1]):
        joined = hot_keys.join(
            labels, final_labels.toDF("label", "later_label"), "left"
        )
        final_labels = joined.select(
            "account_number", F.coalesce("later_label", "label").alias("label")
        )
    return final_labels
