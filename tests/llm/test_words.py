import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.bloom import build_filter, probe_filter
from tallyhouse.llm.training import sample_labelled_texts
from tallyhouse.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words, mix64
from tests.llm.corpus import to_multiset, create_df, make_document_rows, generate_text

TEXTS = st.lists(st.text("aaaaaAbÉé1 \t\n,\x00\xa0", max_size=60), max_size=6)


@pytest.mark.parametrize(
    "separators, word",
    [
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@given(texts=TEXTS, width=st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(separators, word, texts, width):
    pairs = set()
    shingle_hashes = Words.of(pa.array(texts, pa.string()), separators).shingles(width)
    for text, hashes in zip(texts, shingle_hashes, strict=True):
        tokens = re.findall(word, text.replace("A", "a"))
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        pairs |= set(
            zip([tuple(tokens[i : i + width]) for i in starts], hashes, strict=True)
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    base = "abcdefgh" + "ijklmnop" + "qrstuvwx" + "y"
    variants = [base[:i] + "0" + base[i + 1 :] for i in range(len(base))]
    variants += [base, base + "\x00", "abcdefgh" + "qrstuvwx" + "ijklmnop" + "y"]
    assert len(set(Words.of(pa.array(variants), WHITE_SPACE).hashes)) == len(variants)


def test_invalid_utf8_reaches_tasks_as_replacement_characters(spark):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    round_trip_col = map_texts(
        lambda texts: pa.array(texts.to_pylist()), "text", "string"
    )
    assert invalid_df.select(round_trip_col).first()[0] == "a\N{REPLACEMENT CHARACTER}b"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(100_000, dtype=np.uint64)).view(np.int64)
    bloom_filter = build_filter(
        spark.createDataFrame(pa.table({"hash": hashes[:20_000]})), 20_000
    )
    matched_indices = probe_filter(bloom_filter, hashes)
    assert (
        matched_indices[:20_000].tolist() == list(range(20_000))
        and len(matched_indices) < 20_050
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    texts = [generate_text(20, seed) for seed in range(100)]
    documents = create_df(spark, make_document_rows(texts * 2))
    labels = documents.select("doc_id", F.lit(1).alias("good"))
    row_limited = to_multiset(
        sample_labelled_texts(documents, labels, "good", 30, 10**6)
    )
    byte_limited = to_multiset(
        sample_labelled_texts(documents.repartition(7), labels, "good", 30, 1000)
    )
    assert len(row_limited) == row_limited.total() == 30 and byte_limited < row_limited
    assert 800 < sum(len(text.encode()) for _, text, _ in byte_limited) <= 1000
