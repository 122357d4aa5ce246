import random
import re
from itertools import combinations, count, islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.linking import (
    BlockingConfig,
    merge_connected_labels,
    find_spanning_edges,
)
from tallyhouse.llm.minhash import MinHash, compare_sets
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.rare_shingles import find_candidate_edges
from tallyhouse.llm.stars import find_star_components
from tallyhouse.scratch import ScratchSpace
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    make_document_rows,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
    words,
)


def shingle_set(text: str | None) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(texts: list) -> list[tuple]:
    shingle_sets = list(enumerate(map(shingle_set, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    roots = find_connected_components(range(len(texts)), edges)
    return [(i, len(shingles), roots[i], roots[i] == i) for i, shingles in shingle_sets]


def make_near_duplicate_texts() -> list:
    """Generate near-threshold copies, a transitive chain, and shared-passage, short and empty texts."""
    rng = random.Random(0)
    base_words = words(120, 1)
    chain_words = words(400, 2)
    texts = [None, "", " ", "one two", "ONE\ttwo", "one two three", "É", "é"]
    for variant in range(120):
        edit_positions = rng.sample(range(120), rng.randint(0, 4))
        texts.append(
            " ".join(
                f"x{variant}" if i in edit_positions else w
                for i, w in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 300, 10)]
    texts += [
        f"{generate_text(70, 3)} {generate_text(rng.randint(5, 40), 10 + n)}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert to_multiset(
        find_near_duplicates(create_df(spark, make_document_rows(texts)))
    ) == to_multiset(deduplicate_brute_force(texts))


def test_groups_exceeding_block_size_match_brute_force(spark, as_if_large):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicates(
        create_df(spark, make_document_rows(texts)),
        blocks=BlockingConfig(rows=24, bytes=12_000),
    )
    assert to_multiset(result_df) == to_multiset(deduplicate_brute_force(texts))


def test_sparse_groups_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    config = BlockingConfig(rows=24, outside_core=0)
    result_df = find_near_duplicates(
        create_df(spark, make_document_rows(texts)), blocks=config
    )
    assert to_multiset(result_df) == to_multiset(deduplicate_brute_force(texts))


def cluster_by_rare_shingles(spark, shingle_sets: list[set]) -> dict:
    rows = [
        (node, node, sorted(shingles)) for node, shingles in enumerate(shingle_sets)
    ]
    with ScratchSpace(spark) as scratch:
        labelled_df = create_df(
            spark, rows, "node bigint, label bigint, shingles array<bigint>"
        )
        return find_connected_components(
            range(len(shingle_sets)),
            find_candidate_edges(labelled_df, 75, scratch).collect(),
        )


def test_rare_shingle_filter_has_no_false_negatives(spark):
    shingle_ids, shingle_sets = count(), []
    for overlap_size, *unique_sizes in product(range(1, 25), range(6), range(6)):
        overlap = set(islice(shingle_ids, overlap_size))
        shingle_sets += [
            overlap.union(islice(shingle_ids, size)) for size in unique_sizes
        ]
    roots = cluster_by_rare_shingles(spark, shingle_sets)
    pairs = {
        i: (shingle_sets[i], shingle_sets[i + 1])
        for i in range(0, len(shingle_sets), 2)
    }
    match_indices = [
        i for i, (a, b) in pairs.items() if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert len(match_indices) > 100 and all(roots[i + 1] == i for i in match_indices)


def test_sets_sharing_only_a_template_are_not_candidates(spark):
    shingle_sets = [
        {*range(100), *range(100 * n, 100 * n + 17 + n % 50)} for n in range(1, 500)
    ]
    roots = cluster_by_rare_shingles(spark, [*shingle_sets, shingle_sets[7] | {-1}])
    assert {node: root for node, root in roots.items() if node != root} == {
        len(shingle_sets): 7
    }


def test_large_duplicate_group_needs_few_comparisons_per_row(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(payloads):
        values = np.array(payloads)

        def matches(index, candidates):
            comparisons.add(len(candidates))
            return values[candidates] == values[index]

        return matches

    payload = (
        F.when(F.col("id") < 2, F.lit(b"odd"))
        .otherwise(F.lit(b"usual"))
        .alias("payload")
    )
    members_df = spark.range(20_000).select(
        F.expr("0L group"), F.expr("id node"), payload
    )
    with ScratchSpace(spark) as scratch:
        edges_df = find_spanning_edges(
            members_df, make_matcher, BlockingConfig(rows=500), scratch
        )
        components_df, _ = find_star_components(edges_df, scratch)
        assert dict(components_df.groupBy("root").count().collect()) == {
            0: 1,
            2: 19_997,
        }
    assert comparisons.value < 10 * 20_000


def test_finds_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(200), 200)
    edges = list(zip(path_nodes, path_nodes[1:])) + [(500, n) for n in range(300, 700)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with ScratchSpace(spark) as scratch:
        components_df, row_count = find_star_components(
            create_df(spark, edges * 2, "a bigint, b bigint"), scratch
        )
        actual = components_df.collect()
    assert dict(actual) == {node: root for node, root in roots.items() if node != root}
    assert row_count == len(actual)


@pytest.mark.parametrize("shift, linked", [(10, True), (11, False)])
def test_jaccard_threshold_is_inclusive(shift, linked):
    tokens = [f"w{number}" for number in range(100)]
    shingle_sets = MinHash().shingle_sets(
        pa.array([" ".join(tokens[i : i + 74]) for i in (0, shift)])
    )
    roots = merge_connected_labels(
        np.array([1, 2]),
        compare_sets([shingles.tobytes() for shingles in shingle_sets], 75),
    )
    assert (roots[2] == 1) == linked


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash()
    token_lists = [[f"{n}w{i}" for i in range(84)] for n in range(300)]
    texts = pa.array(
        [" ".join(tokens[i : i + 74]) for tokens in token_lists for i in (0, 10)]
    )
    signatures = minhash.signatures(minhash.shingle_sets(texts))
    hash_matches = signatures[::2] == signatures[1::2]
    band_matches = hash_matches.reshape(300, minhash.bands, minhash.band_rows).all(
        axis=2
    )
    assert hash_matches.mean() == pytest.approx(0.75, abs=0.01)
    assert (
        band_matches.mean() == pytest.approx(0.75**4, abs=0.02)
        and band_matches.any(axis=1).all()
    )
    assert hash_matches.sum(axis=1).min() > minhash.least_agreement > 80


def test_edge_case_rows_are_grouped_by_their_own_text(spark):
    rows = EDGE_CASE_ROWS + [
        (950, LONG_TEXT + " end", "a"),
        (951, generate_text(30, 1), "a"),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(create_df(spark, rows), "kept")
    ).drop("n_shingles")
    canonical_rows = [
        (n, n, True) for n in (901, 902, 903, None, 904, 905, 905, 905, 906, 951)
    ]
    assert to_multiset(result_df) == to_multiset(
        [*canonical_rows, (950, 904, False), (None, 951, False)]
    )


def test_keeps_one_unchanged_row_per_group(spark):
    documents = with_conflicting_columns(
        create_df(
            spark,
            EDGE_CASE_ROWS + [(950, generate_text(30, 3).upper() + " x", "b")] * 2,
        )
    )
    deduplicated_df = drop_near_duplicates(
        documents.union(documents.withColumn("doc_id", F.lit(999)))
    )
    assert to_multiset(deduplicated_df.where("doc_id != 999")) == to_multiset(
        documents.where("doc_id != 999").distinct()
    )
    assert to_multiset(
        deduplicated_df.where("doc_id IS NULL").select("text")
    ) == to_multiset([(None,)])
    blank_or_null_id_texts = [(None,), ("",), (" \t\n",), (generate_text(30, 1),)]
    assert to_multiset(
        deduplicated_df.where("doc_id = 999").select("text")
    ) == to_multiset(blank_or_null_id_texts)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    result_df = queries.near_duplicate_groups(spark, str(dataset_dir))
    assert to_multiset(result_df) == run_reference_sql(
        queries.NEAR_DUPLICATE_GROUPS_SQL, dataset_dir
    )
