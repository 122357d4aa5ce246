import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.ordinal import OrdinalModel, SparseRows
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults used as test data, in order of increasing severity.
INSULTS = [[], ["grumpf", "snarb"], ["blorx", "quazz"], ["xythrag", "ölgrak"]]


def graded_text(seed: int) -> str:
    rng, tokens = random.Random(seed), words(40, seed)
    if insults := INSULTS[seed % 4]:
        tokens.insert(rng.randrange(40), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    documents = with_conflicting_columns(
        create_df(
            spark, make_document_rows(map(graded_text, range(400))) + EDGE_CASE_ROWS
        )
    )
    labels = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (None, 3),
        (901, 0),
        (902, None),
    ]
    return fit_toxicity(documents, create_df(spark, labels * 2, LABELS_SCHEMA))


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.random((20_000, 3)) < 0.3
    weights = [2, 1, 0]
    thresholds = [0.5, 1.5, 3]
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(*matrix.nonzero(), np.ones(matrix.sum()), matrix.shape)
    fitted_model = OrdinalModel.fit(features, 10 * grades, penalty=0.01)
    assert fitted_model.grades.tolist() == [0, 10, 20, 30]
    assert fitted_model.weights == pytest.approx(weights, abs=0.1)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_distinguishes_four_grades_on_unseen_texts(spark, model):
    unseen_df = create_df(
        spark, make_document_rows(map(graded_text, range(1000, 1200)))
    )
    rows = score_toxicity(unseen_df, model).collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in rows]) > 0.95
    assert np.mean([abs(row.severity - row.doc_id % 4) for row in rows]) < 0.15
    assert all(row.toxic == (row.grade > 0) for row in rows)


def test_detects_insults_regardless_of_case_quotes_suffix_or_position(spark, model):
    texts = [
        "“ÖLGRAK”!",
        "you xythrags",
        generate_text(2000, 5) + " xythrag",
        "a fine day",
    ]
    assert [
        row.text
        for row in drop_toxic(
            create_df(spark, make_document_rows(texts)), model
        ).collect()
    ] == ["a fine day"]


@pytest.mark.parametrize("stem", ["zorb", "balokizu"])
def test_learns_shared_stem_from_words_seen_once(spark, stem):
    texts = [
        generate_text(40, seed) + f" {stem}{seed}" * (seed % 4 == 0)
        for seed in range(400)
    ]
    documents = create_df(spark, make_document_rows(texts))
    labels = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    clean_df = drop_toxic(
        documents.where("doc_id >= 300"), fit_toxicity(documents, labels)
    )
    assert {row.doc_id for row in clean_df.collect()} == {
        n for n in range(300, 400) if n % 4
    }


def test_scores_edge_case_rows_and_preserves_values(spark, model):
    documents = with_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS), "severity", "toxic"
    )
    rows = score_toxicity(documents, model).collect()
    assert [tuple(row[:3]) for row in rows] == EDGE_CASE_ROWS and rows[
        0
    ].severity == rows[1].severity
    assert to_multiset(drop_toxic(documents, model)) == to_multiset(documents)
    assert score_toxicity(documents.limit(0), model).count() == 0


def test_keeps_clean_rows_sharing_an_id_with_toxic_rows(spark, model):
    clean_rows = [(1, "a fine day", "a"), (None, "a fine day", None), (None, None, "a")]
    toxic_rows = [(1, "you xythrag", "a"), (None, "you xythrag", None)]
    assert to_multiset(
        drop_toxic(create_df(spark, (clean_rows + toxic_rows) * 2), model)
    ) == to_multiset(clean_rows * 2)


@pytest.mark.parametrize("labels, grade", [([], 0), ([(905, 2)], 2)])
def test_flags_no_rows_with_fewer_than_two_grades(spark, labels, grade):
    documents = create_df(spark, EDGE_CASE_ROWS)
    scores_df = score_toxicity(
        documents, fit_toxicity(documents, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert set(to_multiset(scores_df.select("severity", "grade", "toxic"))) == {
        (grade, grade, False)
    }


def test_held_out_documents_are_graded_accurately(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    held_out_df = (
        queries.toxicity_grades(spark, dataset_dir).where("held_out").drop("toxic")
    )
    labelled_df = held_out_df.join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").avg("grade").collect())
    assert positive_rates[0] < 0.005 and positive_rates[1] > 0.85
