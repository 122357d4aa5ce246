import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.unigram import UnigramCounter
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, with_conflicting_columns

# Use a small alphabet and integer scores so that ties and unknown characters are frequent.
VOCABULARIES = st.dictionaries(
    st.text("abé▁", min_size=1, max_size=4),
    st.integers(-4, -1).map(float),
    min_size=1,
    max_size=14,
)
TEXTS = st.lists(st.text("aabbé▁?😀", max_size=25), max_size=5)


@given(scores=VOCABULARIES, texts=TEXTS, byte_fallback=st.booleans())
@settings(deadline=None, max_examples=400, derandomize=True)
def test_counts_match_reference_unigram_tokenizer(scores, texts, byte_fallback):
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{code:02X}>", 0.0) for code in range(256)),
    ]
    tokenizer = Unigram([*reserved_tokens, *scores.items()], 0, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback=byte_fallback).count(texts)
    assert counts.tolist() == [len(tokenizer.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert UnigramCounter(scores).count(["abcd"]).tolist() == [3]
    assert UnigramCounter(scores | {"abc": -1.5}).count(["abcd"]).tolist() == [2]


def test_rejects_empty_vocabulary():
    with pytest.raises(ValueError, match="needs pieces"):
        UnigramCounter({})


def test_counts_tokens_in_edge_case_rows_and_preserves_columns(spark):
    counter = UnigramCounter({"aa": -1.0}, byte_fallback=True)
    rows = [*EDGE_CASE_ROWS, (1, "a" * 200_001, "a")]
    documents = with_conflicting_columns(create_df(spark, rows), "n_tokens")
    result_df = count_tokens(documents, counter)
    expected = [len((text or "").replace("aa", "a").encode()) for _, text, _ in rows]
    assert [row.n_tokens for row in result_df.collect()] == expected
    assert result_df.columns == documents.columns
    assert count_tokens(documents.limit(0), counter).count() == 0


def test_query_matches_reference_tokenizer_with_public_vocabulary(spark, data_dir):
    processor = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    pieces = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(len(processor))
    ]
    tokenizer = Unigram(pieces, 0, True)
    dataset_dir = str(data_dir / "sf0.01")
    expected = {
        row.doc_id: len(tokenizer.tokenize(processor.normalize(row.text)))
        for row in queries.read_table(spark, dataset_dir, "documents").collect()
    }
    assert dict(queries.token_counts(spark, dataset_dir).collect()) == expected
