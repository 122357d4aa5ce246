import zlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    arrange_shards,
    equal_shard_weights,
    place_rows,
    assign_shard,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    make_document_rows,
    with_conflicting_columns,
)


def count_shard_moves(spark, old_weights: dict, new_weights: dict) -> dict:
    shards_df = spark.range(20_000).select(
        *(assign_shard(F.col("id"), weights) for weights in (old_weights, new_weights))
    )
    return {
        (old, new): count
        for (old, new), count in to_multiset(shards_df).items()
        if old != new
    }


def assert_contiguous_slots(sharded_df) -> None:
    for _, slots in sharded_df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = to_multiset(
        spark.range(40_000).select(assign_shard(F.col("id"), {3: 1, 8: 2, 9: 5}))
    )
    assert [counts[(shard,)] for shard in (3, 8, 9)] == pytest.approx(
        [5e3, 1e4, 2.5e4], rel=0.05
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    move_counts = count_shard_moves(
        spark, equal_shard_weights(9), equal_shard_weights(10)
    )
    assert {new for _, new in move_counts} == {9}
    assert sum(move_counts.values()) == pytest.approx(2000, rel=0.1)


def test_removing_shard_reassigns_only_its_rows(spark):
    assert set(count_shard_moves(spark, {0: 1, 1: 2, 2: 1}, {0: 1, 2: 1})) == {
        (1, 0),
        (1, 2),
    }


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive weight"):
        assign_shard(F.lit(1), weights)


def test_assigns_contiguous_slots_to_edge_case_rows_and_preserves_columns(
    spark, as_if_large
):
    documents = with_conflicting_columns(
        create_df(
            spark,
            EDGE_CASE_ROWS + make_document_rows("t" * 200) + [(None, "x", "a")] * 99,
        )
    )
    sharded_df = place_rows(
        documents.withColumn("slot", F.lit("old")), equal_shard_weights(4)
    )
    assert_contiguous_slots(sharded_df)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(documents)
    assert len(to_multiset(sharded_df.select("doc_id", "shard"))) == len(
        to_multiset(documents.select("doc_id"))
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    documents = create_df(spark, make_document_rows("t" * 300))
    weights = equal_shard_weights(2)
    write_shards(documents, str(tmp_path / "out"), weights)
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    written_ids = [
        row.doc_id for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    expected_df = place_rows(documents, weights).where("shard = 1").orderBy("slot")
    assert (
        written_ids == [row.doc_id for row in expected_df.collect()] and len(files) > 1
    )


@pytest.mark.parametrize("operator", [place_rows, arrange_shards])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_df(spark, []), equal_shard_weights(3)).count() == 0


def test_query_reports_sizes_checksums_and_resharding(spark, tmp_path):
    rows = EDGE_CASE_ROWS + make_document_rows("t" * 500)
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = queries.shard_placement(spark, str(tmp_path))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert to_multiset(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == to_multiset(expected)
    assert set(
        to_multiset(sharded_df.where("grown_shard != shard").select("grown_shard"))
    ) == {(40,)}
    assert_contiguous_slots(sharded_df)
