"""Find connected components within groups of any size without enumerating all pairs.

Each task runs a graph traversal over a block of rows and compares only against unvisited rows, so
n similar rows take about n comparisons and produce n - 1 edges.

A group too large for one task is hash-partitioned into blocks, with a few anchor rows replicated to
every block. Rows that reach the same anchor are connected, and the largest such component is the
group's core. This resolves a large group of near-duplicates in one linear pass. Only rows outside
the core are then compared with the other blocks, one block pair per task, so connectivity is
preserved and task size stays bounded.

A group with many rows outside its core is called scattered. Comparing its blocks pairwise would
take quadratic work, so the caller can supply a fallback for such groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import shuffle_width

# Given a row index and candidate indices in a block, returns which candidates match that row.
Comparison = Callable[[int, np.ndarray], np.ndarray]
# Builds a Comparison from the payloads of a block's rows.
Matcher = Callable[[Sequence[bytes]], Comparison]

_NUM_ANCHORS = 16
_ROWS_PER_BATCH = 10_000
_ROOTS_SCHEMA = pa.schema({"group": pa.int64(), "node": pa.int64(), "root": pa.int64()})


@dataclass(frozen=True)
class BlockingConfig:
    """Settings for partitioning groups into blocks. They don't affect connectivity.

    Attributes:
        rows, bytes: the target block size.
        outside_core: a group with more blocks than this outside its core is treated as scattered.
    """

    rows: int = 1024
    bytes: int = 8 << 20
    outside_core: int = 3

    def needed(self, num_rows: Column, payload_bytes: Column) -> Column:
        """Return the number of blocks required for a group of this size."""
        return F.greatest(
            F.ceil(num_rows / self.rows), F.ceil(payload_bytes / self.bytes)
        )


def find_spanning_edges(
    members: DataFrame,
    matcher: Matcher,
    config: BlockingConfig,
    scratch: ScratchSpace,
    scattered_fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges that span exactly the connected components of each group.

    Args:
        members: rows of ``group`` and ``node``, both bigint, and a binary ``payload``.
        scattered_fallback: computes the edges for scattered groups. Its input rows also have a
            ``label`` (a node they are known to be connected to) and their group's ``core`` label.
    """
    members = scratch.keep(members.withColumn("size", F.length("payload")))
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("rows"),
        config.needed(F.count("*"), F.sum("size")).alias("blocks"),
    )
    large_groups, num_large_groups = scratch.keep_and_count(
        group_sizes.where(F.col("blocks") > 1)
    )
    block_rows = _assign_blocks(
        broadcast_or_salted_join(
            members, large_groups, ["group"], "left", num_large_groups
        )
    )
    roots = _connect_within_blocks(block_rows, matcher)
    if not num_large_groups:
        return roots.select("node", "root")

    roots = scratch.keep(roots)
    large_group_roots = broadcast_or_salted_join(
        roots, large_groups, ["group"], "left_semi", num_large_groups
    )
    labels, num_labelled = scratch.keep_and_count(
        large_group_roots.groupBy("group", "node").agg(F.min("root").alias("label"))
    )
    labelled = broadcast_or_salted_join(
        members, labels, ["group", "node"], "inner", num_labelled
    )
    is_scattered = F.lit(scattered_fallback is not None) & (
        F.col("outer_blocks") > config.outside_core
    )
    cores, metrics = scratch.keep_and_measure(
        _find_cores(labelled, config),
        scattered=F.count_if(is_scattered),
        paired=F.count_if(~is_scattered),
    )
    unresolved = broadcast_or_salted_join(
        labelled, cores, ["group"], "inner", num_large_groups
    )
    edges = roots.select("node", "root")
    if metrics["paired"]:
        block_pairs = _pair_blocks(unresolved.where(~is_scattered))
        edges = edges.union(
            _connect_within_blocks(block_pairs, matcher).select("node", "root")
        )
    if metrics["scattered"]:
        edges = edges.union(scattered_fallback(unresolved.where(is_scattered)))
    return edges


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each row to one block of its group and replicate anchor rows to all of its blocks."""
    num_blocks, num_rows = (F.coalesce(name, F.lit(1)) for name in ("blocks", "rows"))
    num_anchors = F.least(F.lit(_NUM_ANCHORS), F.ceil(num_rows / num_blocks))
    is_anchor = (num_blocks > 1) & (
        F.pmod(F.xxhash64("node", "group"), num_rows) < num_anchors
    )
    assigned_block = F.array(F.pmod(F.xxhash64("node"), num_blocks))
    return members.select(
        "group",
        F.explode(
            F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
                assigned_block
            )
        ).alias("block"),
        is_anchor.alias("leads"),
        F.col("node").alias("label"),
        "payload",
    )


def _find_cores(labelled: DataFrame, config: BlockingConfig) -> DataFrame:
    """Find the core (most frequent label) of each group that has multiple labels.

    Also computes the number of blocks needed for the rows inside and outside the core.
    """
    per_label = labelled.groupBy("group", "label").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    per_group = per_label.groupBy("group").agg(
        F.max(F.struct("rows", "size", "label")).alias("core"),
        F.sum("rows").alias("rows"),
        F.sum("size").alias("size"),
    )
    core_rows = F.col("core.rows")
    core_bytes = F.col("core.size")
    return per_group.where(F.col("rows") > core_rows).select(
        "group",
        F.col("core.label").alias("core"),
        config.needed(core_rows, core_bytes).alias("inner_blocks"),
        config.needed(F.col("rows") - core_rows, F.col("size") - core_bytes).alias(
            "outer_blocks"
        ),
    )


def _pair_blocks(unresolved: DataFrame) -> DataFrame:
    """Pair each non-core block with itself and every other block, skipping core-to-core pairs."""
    num_inner = F.col("inner_blocks")
    num_outer = F.col("outer_blocks")
    in_core = F.col("label") == F.col("core")
    node_hash = F.xxhash64("node")
    block_id = F.when(in_core, num_outer + F.pmod(node_hash, num_inner)).otherwise(
        F.pmod(node_hash, num_outer)
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_inner) - 1
    )
    pair_id = F.least(block_id, "partner") * (num_outer + num_inner) + F.greatest(
        block_id, "partner"
    )
    return unresolved.withColumn("partner", F.explode(partner_ids)).select(
        "group", pair_id.alias("block"), in_core.alias("leads"), "label", "payload"
    )


def _connect_within_blocks(df: DataFrame, matcher: Matcher) -> DataFrame:
    """Map each label to the first label of its connected component within each block."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
        )
        buffer = []
        for (group, _), block in groupby(records, key=lambda record: record[:2]):
            *_, labels, payloads = zip(*block, strict=True)
            roots = merge_connected_labels(np.array(labels), matcher(payloads))
            buffer += [
                {"group": group, "node": node, "root": root}
                for node, root in roots.items()
            ]
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _ROOTS_SCHEMA)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _ROOTS_SCHEMA)

    # Cost isn't proportional to data size, so fix the partition count to prevent AQE coalescing.
    return (
        df.repartition(shuffle_width(df.sparkSession), "group", "block")
        .sortWithinPartitions("group", "block", F.desc("leads"), "label")
        .select("group", "block", "label", "payload")
        .mapInArrow(find_roots, "group bigint, node bigint, root bigint")
    )


def merge_connected_labels(labels: np.ndarray, compare: Comparison) -> dict[int, int]:
    """Map each label to the first label in its component. Rows that share a label are connected."""
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    roots = unique_labels.copy()
    visited = np.zeros(len(unique_labels), bool)
    unvisited = np.arange(len(labels))
    frontier: list[int] = []
    while len(unvisited):
        if frontier:
            discovered = unvisited[compare(frontier.pop(), unvisited)]
        else:
            discovered = unvisited[:1]
            root = labels[unvisited[0]]
        if len(discovered):
            roots[label_indices[discovered]], visited[label_indices[discovered]] = (
                root,
                True,
            )
            newly_visited = visited[label_indices[unvisited]]
            frontier += unvisited[newly_visited].tolist()
            unvisited = unvisited[~newly_visited]
    return dict(zip(unique_labels.tolist(), roots.tolist(), strict=True))
