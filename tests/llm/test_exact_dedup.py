from collections import defaultdict
from hashlib import sha256

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    make_document_rows,
    run_reference_sql,
    with_conflicting_columns,
)

TEXTS = [
    "Hello",
    "hELLO",
    "hello ",
    "Éa",
    "ÉA",
    "éa",
    "k",
    "\N{KELVIN SIGN}",
    LONG_TEXT + ".",
]
ROWS = EDGE_CASE_ROWS + make_document_rows(
    TEXTS + ["Crowd", "crowd"] * 100 + [f"t{n % 150}" for n in range(200)]
)


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        expected += [
            (
                member_id,
                keep_id,
                len(ids),
                member_id == keep_id,
                sha256(text).hexdigest(),
            )
            for member_id in ids
        ]
    return expected


def test_edge_cases_match_brute_force(spark):
    result_df = find_exact_duplicates(
        with_conflicting_columns(create_df(spark, ROWS), "keep_id", "bucket")
    )
    assert to_multiset(result_df) == to_multiset(deduplicate_brute_force(ROWS))


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    spark, as_if_large, tmp_path
):
    result_df = find_exact_duplicates(
        create_df(spark, ROWS), str(tmp_path / "index"), key_bits=5
    )
    assert to_multiset(result_df) == to_multiset(deduplicate_brute_force(ROWS))
    chains_df = spark.read.parquet(str(tmp_path / "index/buckets")).select(
        "key", "link"
    )
    assert (
        max(to_multiset(chains_df).values()) == 1
        and chains_df.where("link > 3").count() > 0
    )


def test_hash_directory_doubles_and_only_overflowing_buckets_split(spark, tmp_path):
    rows = make_document_rows(
        [f"text {number}" for number in range(400)] + ["heavy " * 200] * 2
    )
    find_exact_duplicates(
        create_df(spark, rows), str(tmp_path / "index"), bucket_bytes=2500
    )
    directory = dict(spark.read.parquet(str(tmp_path / "index/directory")).collect())
    global_depth = len(directory).bit_length() - 1
    local_depths = {bucket.bit_length() - 1 for bucket in directory.values()}
    assert sorted(directory) == list(range(1 << global_depth))
    assert max(local_depths) == global_depth > min(local_depths) >= 3
    entries = spark.read.parquet(str(tmp_path / "index/buckets")).collect()
    assert all(
        directory[entry.key % 2**64 >> 64 - global_depth] == entry.bucket
        for entry in entries
    )
    assert (
        len(entries) == 401
        and max(to_multiset((e.bucket,) for e in entries).values()) <= 2500 / 32
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_df(spark, [])).count() == 0


def test_rejects_zero_key_bits(spark):
    with pytest.raises(ValueError, match="bits"):
        find_exact_duplicates(create_df(spark, []), key_bits=0)


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    result_df = queries.exact_duplicate_groups(spark, str(dataset_dir))
    assert to_multiset(result_df) == run_reference_sql(
        queries.EXACT_DUPLICATE_GROUPS_SQL, dataset_dir
    )
