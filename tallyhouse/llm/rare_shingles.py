"""Prefix filtering of shingle sets on their rarest shingles (Xiao et al., WWW 2008).

Order all shingles by ascending document frequency. In each of two similar sets, the whole overlap
lies at or after their first common shingle. At a Jaccard similarity of t, the overlap is at least t
of the larger set and 2t / (1 + t) of the smaller, so that shingle is in a short prefix of both.
Texts that only share a template have their own content in the prefix and never become candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import ScratchSpace


def find_candidate_edges(
    shingle_sets: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate edges that connect all sets with a similarity of at least ``percent``.

    The edges may include false positives. Nodes that share a prefix shingle are linked to the
    lowest of them, which avoids enumerating all pairs.

    Args:
        shingle_sets: rows of ``node``, its distinct ``shingles`` and a ``label``. Nodes with the
            same label are already known to be connected and need no edge.
    """
    postings = shingle_sets.select(
        "node",
        "label",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles, num_shingles = scratch.keep_and_count(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    max_overlap = F.col("onward").cast("long")
    set_size = F.col("size").cast("long")
    prefixes = scratch.keep(
        broadcast_or_salted_join(
            postings, shared_shingles, ["shingle"], "inner", num_shingles
        )
        .withColumn("onward", F.row_number().over(frequency_window))
        .where(100 * max_overlap >= percent * set_size)
        .withColumn(
            "as_smaller", (100 + percent) * max_overlap >= 2 * percent * set_size
        )
        .select("node", "label", "shingle", "as_smaller")
    )
    is_candidate = F.bool_or("as_smaller") & (F.min("label") < F.max("label"))
    candidate_shingles, num_shingles = scratch.keep_and_count(
        prefixes.groupBy("shingle")
        .agg(F.min("node").alias("lowest"), is_candidate.alias("could_link"))
        .where("could_link")
    )
    return broadcast_or_salted_join(
        prefixes, candidate_shingles, ["shingle"], "inner", num_shingles
    ).select("node", "lowest")
