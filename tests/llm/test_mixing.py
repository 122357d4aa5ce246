import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import cube
from tallyhouse.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    with_conflicting_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(60)
    sizes = np.concatenate([rng.integers(0, 900, 50), [7] * 10])
    samples = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(1000)]
    )
    assert cube.is_fractional(samples).sum(axis=1).max() <= cube.LANDING_UNITS
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.min() == 0 and samples.max() == 1
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.06)


def test_landing_phase_minimizes_total_size_error():
    probabilities = np.array([1, 0, 0.5, 0.5, 0.5, 0.5])
    sizes = np.array([9, 9, 100, 60, 50, 10])
    sample = cube.run_landing_phase(probabilities, sizes, np.random.default_rng(0))
    assert sample.tolist() in ([1, 0, 1, 0, 0, 1], [1, 0, 0, 1, 1, 0])


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, as_if_large):
    sources = ["b", None, "B", "😀", "￮", "a", "a"]
    weights = assign_cyclic_weights(
        create_df(spark, [(1, "", source) for source in sources]), (5, 2, 1)
    )
    assert dict(weights.collect()) == {"B": 5, "a": 2, "b": 1, "￮": 5, "😀": 2, None: 1}


def test_shortfall_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 30, "c": 60, None: 100, "unweighted": 20, "wordless": 0}
    documents = create_df(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    weights = [
        ("a", 5.0),
        ("b", 2.0),
        ("c", 1.0),
        (None, 1.0),
        (None, 0.5),
        ("wordless", 3.0),
    ]
    plan_df = plan_mix(
        documents, create_df(spark, weights, WEIGHTS_SCHEMA), MixConfig(volume=1.5)
    ).orderBy("doc_id")
    assert [row.target for row in plan_df.collect()] == pytest.approx(
        [20, 60, 100, 150, 0, 0]
    )


def test_token_and_document_counts_are_balanced_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), "aabc"[n % 4]) for n in range(2400)
    ]
    documents = create_df(spark, rows)
    config = MixConfig(volume=1.2, block_rows=60)
    weights = create_df(spark, [("a", 1.0), ("b", 1.0), ("c", 0.5)], WEIGHTS_SCHEMA)
    plan_df = plan_mix(documents, weights, config)
    by_source = plan_df.groupBy("source_size", "target")
    totals_df = by_source.agg(F.sum("taken"), F.avg("copies"), F.count("*"))
    for (
        source_size,
        target,
        sampled_tokens,
        avg_copies,
        doc_count,
    ) in totals_df.collect():
        assert (
            abs(sampled_tokens - target) < 0.002 * target
            and abs(avg_copies - target / source_size) * doc_count <= 1
        )
    assert set(to_multiset(plan_df.select("copies"))) == {
        (0,),
        (1,),
        (2,),
    } and plan_df.count() == len(rows)
    assert to_multiset(plan_df) == to_multiset(
        plan_mix(documents.repartition(5), weights, config)
    )


def test_edge_case_rows_are_unchanged_and_match_planned_copy_counts(spark):
    documents = with_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS + [(7, "a b c", "many")] * 90), "taken"
    )
    weights = create_df(
        spark, [("a", 1.0), ("b", 900.0), ("many", 3.0), ("ü", None)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(documents, weights)
    mixed_df = mix_sources(documents, weights)
    planned_counts_df = (
        plan_df.groupBy("doc_id").agg(F.sum("copies").alias("n")).where("n > 0")
    )
    assert to_multiset(mixed_df.groupBy("doc_id").count()) == to_multiset(
        planned_counts_df
    )
    assert plan_df.count() == 100 and 90 < dict(planned_counts_df.collect())[7] < 180
    assert set(to_multiset(mixed_df)) <= set(to_multiset(documents))


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, (1,))).count() == 0
