"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import ScratchSpace


def find_star_components(
    links: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return a (``node``, ``root``) row for each non-root node, and the number of such rows.

    A component's root is its smallest node. ``links`` is a two-column edge list. Both steps
    preserve connectivity without increasing the edge count, and converge to one star per component
    in O(log^2 n) iterations. Neighbours are aggregated to their minimum rather than collected, so
    there is no limit on a node's degree.
    """
    node_cols = links.columns
    edges = links.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = edges.where(F.col("high") != F.col("low"))
    while True:
        edges = scratch.keep(edges.distinct())
        min_neighbours, metrics = scratch.keep_and_measure(
            _find_min_neighbours(edges),
            size=F.count("*"),
            inner=F.count_if(F.col("degree") > 1),
        )
        min_neighbours = min_neighbours.select("node", "root")
        if not metrics["inner"]:
            return min_neighbours, metrics["size"]
        edges = _small_star(
            _large_star(edges, min_neighbours, metrics["size"]), metrics["size"]
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the degree and minimum neighbour of each node that has a smaller neighbour."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    neighbour_stats = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("root"), F.count("*").alias("degree")
    )
    return neighbour_stats.where(F.col("root") < F.col("node"))


def _large_star(
    edges: DataFrame, min_neighbours: DataFrame, num_high_nodes: int
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = broadcast_or_salted_join(
        edges, min_neighbours.toDF("low", "root"), ["low"], "left", num_high_nodes
    )
    return joined_df.select("high", F.coalesce("root", "low").alias("low"))


def _small_star(edges: DataFrame, num_high_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("root"))
    new_high = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = broadcast_or_salted_join(
        edges, min_neighbours, ["high"], "inner", num_high_nodes
    )
    return joined_df.select(new_high.alias("high"), F.col("root").alias("low"))
