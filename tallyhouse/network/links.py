"""Shared graph utilities for building edges, caching them and running iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments
from tallyhouse.operators.skew import SALT, HotKeys, salted_join
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import default_settings, shuffle_width

# Periodic checkpoints keep query plans short and limit recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 7
# Lets all iterations reuse the same generated classes, so they are compiled and warmed up once.
_CODEGEN_REUSE_CONF = {"spark.sql.codegen.useIdInClassName": "false"}


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Count the ``payments`` from each ``source`` account to each ``target`` account."""
    endpoints = F.col(SENDER_COLUMN).alias("source"), F.col(RECEIVER_COLUMN).alias(
        "target"
    )
    return (
        payments(transactions).groupBy(*endpoints).agg(F.count("*").alias("payments"))
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_columns = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    both_directions_sql = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    return edges.select(F.inline(F.expr(both_directions_sql)), *attribute_columns)


def assign_group_ids(members: DataFrame, id_column: str) -> DataFrame:
    """Replace each account's ``label`` with its group's ID (lowest account number) and size."""
    groups = members.groupBy("label").agg(
        F.min("account_number").alias(id_column),
        F.count("*").alias(f"{id_column}_size"),
    )
    return salted_join(members, groups, ["label"], "inner").drop("label")


class CachedEdges:
    """Context manager that caches edges for repeated joins.

    Hot keys are salted, and the rows are partitioned, sorted and cached, so each iteration shuffles
    and sorts only the other side. The cache is only an optimisation: lost partitions are recomputed.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._hubs = HotKeys.find(rows, on)
        num_partitions = shuffle_width(rows.sparkSession)
        join_keys = self._hubs.join_columns
        self._rows = (
            self._hubs.salt(rows)
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
        )

    def __enter__(self) -> CachedEdges:
        # The cache must be materialised for later query plans to see its partitioning.
        self._rows.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the cached edges with ``lookup``, which must have one row per join key."""
        replicated = self._hubs.replicate(lookup).hint("merge")
        return self._rows.join(replicated, self._hubs.join_columns).drop(SALT)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    iterations: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Repeatedly apply ``step(state, iteration)`` and return the materialised final state."""
    with default_settings(state.sparkSession, _CODEGEN_REUSE_CONF):
        for iteration in range(1, iterations + 1):
            state = step(state, iteration)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                state = scratch.keep(state)
    return state
