"""Near-duplicate detection with MinHash LSH.

1. Sketch every text in a single scan. Texts with identical shingle sets become one node.
2. Group nodes that share a signature band into LSH buckets.
3. Compare full signatures within buckets. The connected components are candidate clusters.
4. Compare full shingle sets within candidate clusters, so each set is fetched once, however many
   buckets it is in. The connected components of the verified edges are the near-duplicate groups.

Most texts are in no candidate cluster, so only their sketch is used after the first scan.

Texts that share a template create oversized buckets without being near duplicates. Such a bucket is
added whole to a candidate cluster, which is then split by exact prefix filtering on rare shingles
before sets are compared.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import small_arrow_batches
from tallyhouse.llm.columns import ROW_KEY_COLUMN, build_row_key
from tallyhouse.llm.linking import BlockingConfig, find_spanning_edges
from tallyhouse.llm.minhash import (
    MinHash,
    compare_sets,
    compare_signatures,
    unpack_shingle_set,
)
from tallyhouse.llm.rare_shingles import find_candidate_edges
from tallyhouse.llm.rows import apply_copy_counts
from tallyhouse.llm.stars import find_star_components
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import ScratchSpace, checkpoint


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    blocks: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are split on ASCII whitespace, with A to Z lowercased. Each connected component is
    identified by its lowest ``doc_id``, and the rows with that id are kept. A null or wordless text
    has no shingles and matches nothing. Rows with a duplicate id are each evaluated on their own
    text. Null ids sort last. Extra columns are ignored.
    """
    assignments = _assign_components(documents, minhash, blocks)
    doc_id = F.col(ROW_KEY_COLUMN)["doc_id"]
    component_id = F.col("first")["doc_id"]
    return assignments.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    blocks: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return exactly one row, unchanged, per component of :func:`find_near_duplicates`.

    The row with the component's lowest id is kept. If several rows share that id, only one is kept.
    """
    is_representative = (F.col(ROW_KEY_COLUMN) == F.col("first")).cast("long")
    assignments_by_key = _assign_components(documents, minhash, blocks).groupBy(
        ROW_KEY_COLUMN
    )
    copy_counts = assignments_by_key.agg(
        F.count("*").alias("rows"), F.max(is_representative).alias("copies")
    )
    return apply_copy_counts(documents, build_row_key("text"), copy_counts)


def _assign_components(
    documents: DataFrame, minhash: MinHash, blocks: BlockingConfig
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and its component's lowest row key as ``first``."""
    texts = documents.select(build_row_key("text"), "text")
    with ScratchSpace(documents.sparkSession) as scratch, small_arrow_batches(
        documents.sparkSession
    ):
        sketched = texts.select(ROW_KEY_COLUMN, minhash.sketch("text").alias("sketch"))
        sketches = scratch.keep(sketched.select(ROW_KEY_COLUMN, "sketch.*"))
        nodes = scratch.keep(_deduplicate_shingle_sets(sketches))

        signature_comparator = partial(
            compare_signatures, least_agreement=minhash.least_agreement
        )
        buckets = _build_lsh_buckets(nodes, minhash, scratch)
        candidate_edges = find_spanning_edges(
            buckets, signature_comparator, blocks, scratch, _link_to_core
        )
        candidates, num_rows = _get_component_members(
            nodes.select("node", ROW_KEY_COLUMN),
            *find_star_components(candidate_edges, scratch),
        )

        candidate_texts = broadcast_or_salted_join(
            texts, candidates, [ROW_KEY_COLUMN], "inner", num_rows
        ).dropDuplicates(["node"])
        full_sets = candidate_texts.select(
            "group", "node", minhash.packed_set("text").alias("payload")
        )
        verified_edges = _find_verified_edges(
            full_sets, minhash.percent, blocks, scratch
        )

        representatives, num_rows = scratch.keep_and_count(
            _get_component_representatives(
                nodes, *find_star_components(verified_edges, scratch)
            )
        )
        assignments = broadcast_or_salted_join(
            sketches.drop("signature"),
            representatives,
            ["fingerprint"],
            "left",
            num_rows,
        )
        return checkpoint(
            assignments.select(
                ROW_KEY_COLUMN,
                "n_shingles",
                F.coalesce("first", ROW_KEY_COLUMN).alias("first"),
            )
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with a node id and its lowest row key."""
    return (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "signature")
        .agg(F.min(ROW_KEY_COLUMN).alias(ROW_KEY_COLUMN), F.count("*").alias("rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_lsh_buckets(
    nodes: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return the nodes and signatures in multi-node buckets, deduplicating identical buckets."""
    bucketed = nodes.select(
        "node", F.explode(minhash.buckets("signature")).alias("group")
    )
    shared_buckets, num_rows = scratch.keep_and_count(
        bucketed.groupBy("group")
        .agg(
            F.count("*").alias("nodes"),
            F.min("node").alias("lowest"),
            F.bit_xor(F.xxhash64("node")).alias("digest"),
        )
        .where(F.col("nodes") > 1)
        .groupBy("nodes", "lowest", "digest")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members, num_rows = scratch.keep_and_count(
        broadcast_or_salted_join(
            bucketed, shared_buckets, ["group"], "left_semi", num_rows
        )
    )
    signatures = nodes.select("node", F.col("signature").alias("payload"))
    return broadcast_or_salted_join(signatures, members, ["node"], "inner", num_rows)


def _link_to_core(scattered: DataFrame) -> DataFrame:
    return scattered.select("node", F.col("core").alias("root"))


def _find_verified_edges(
    shingle_sets: DataFrame, percent: int, blocks: BlockingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return edges spanning the exact Jaccard similarity components in each candidate cluster."""
    set_comparator = partial(compare_sets, percent=percent)

    def split_and_link(scattered: DataFrame) -> DataFrame:
        nodes = scratch.keep(scattered.select("node", "label", "payload"))
        unpacked = nodes.withColumn("shingles", unpack_shingle_set("payload"))
        stars = find_star_components(
            find_candidate_edges(unpacked, percent, scratch), scratch
        )
        subclusters, _ = _get_component_members(nodes.drop("label"), *stars)
        return find_spanning_edges(subclusters, set_comparator, blocks, scratch)

    return find_spanning_edges(
        shingle_sets, set_comparator, blocks, scratch, split_and_link
    )


def _get_component_members(
    nodes: DataFrame, stars: DataFrame, num_leaves: int
) -> tuple[DataFrame, int]:
    """Return all leaves and roots with their root as ``group``, and an upper bound on the count."""
    groups = stars.toDF("node", "group").union(stars.select("root", "root").distinct())
    return (
        broadcast_or_salted_join(nodes, groups, ["node"], "inner", 2 * num_leaves),
        2 * num_leaves,
    )


def _get_component_representatives(
    nodes: DataFrame, stars: DataFrame, num_leaves: int
) -> DataFrame:
    """Map each fingerprint to its component's lowest row key, omitting single-row components."""
    members, max_members = _get_component_members(
        nodes.select("node", ROW_KEY_COLUMN), stars, num_leaves
    )
    per_group = members.groupBy("group").agg(F.min(ROW_KEY_COLUMN).alias("first"))
    per_node = broadcast_or_salted_join(
        members, per_group, ["group"], "inner", num_leaves
    ).select("node", "first")
    return (
        broadcast_or_salted_join(
            nodes.drop("signature"), per_node, ["node"], "left", max_members
        )
        .where(F.col("first").isNotNull() | (F.col("rows") > 1))
        .select("fingerprint", F.coalesce("first", ROW_KEY_COLUMN).alias("first"))
    )
