import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.convnet import OVERLAP_BYTES, ByteConvNet, split_into_chunks
from tallyhouse.llm.quality import fit_quality, score_quality
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def network() -> ByteConvNet:
    # Synthetic training data that alternates low-quality text and prose.
    texts = [
        separator.join(words(60, seed)).encode()
        for seed in range(30)
        for separator in ("## ", " ")
    ]
    return ByteConvNet.fit(texts, np.array([0, 1] * 30), steps=30, seed=0)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_every_overlap_sized_window_is_contained_in_a_chunk(length):
    text = np.random.default_rng(length).integers(0, 200, length, np.uint8).tobytes()
    chunks, counts = split_into_chunks([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and text_chunks
    assert all(
        any(text[i : i + OVERLAP_BYTES] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_gradients_match_finite_differences(network):
    float64_network = network._replace(
        filters=network.filters.astype(float), output=network.output / 10
    )
    texts = [generate_text(15, seed).encode() for seed in range(4)]
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - float64_network.probabilities(texts))).mean()

    for params, gradient in zip(
        float64_network, float64_network.gradients(split_into_chunks(texts)[0], labels)
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), params.shape)
        base_loss = compute_loss()
        original_value = params[max_index]
        params[max_index] += 1e-3
        numerical_gradient = (compute_loss() - base_loss) / 1e-3
        params[max_index] = original_value
        assert numerical_gradient == pytest.approx(gradient[max_index], rel=0.05)


def test_end_of_long_text_affects_score(network):
    clean_text, junk_text = generate_text(3000, 1), "## ".join(words(9000, 2))
    clean_score, mixed_score = network.probabilities(
        [clean_text.encode(), (clean_text + junk_text).encode()]
    )
    assert clean_score > 0.9 and mixed_score < 0.5


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    scores_df = queries.quality_scores(spark, dataset_dir)
    held_out_df = scores_df.where("held_out").join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.97
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]


def test_scores_edge_case_rows_and_preserves_columns(spark, network):
    documents = with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS), "score")
    rows = score_quality(documents, network).collect()
    assert [tuple(row[:3]) for row in rows] == EDGE_CASE_ROWS
    assert all(
        0 <= row.score <= 1 and row[3:-2] == tuple(CONFLICTING_COLUMNS) for row in rows
    )
    assert rows[0].score == pytest.approx(rows[1].score)
    assert score_quality(documents.limit(0), network).count() == 0


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(901, 1), (None, 0), (905, None)], 2 / 3)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    documents = with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    scores_df = score_quality(
        documents, fit_quality(documents, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert scores_df.select(F.min("score"), F.max("score")).first() == pytest.approx(
        (score, score)
    )
