"""Score document toxicity using ordinal regression on terms (words and word stems).

Terms can only increase severity, so adding friendly words can't offset abuse. Text length may
reduce it slightly, because a single match is weaker evidence in a long text than in a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    group_into_lists,
    map_texts,
    small_arrow_batches,
    make_struct_array,
)
from tallyhouse.llm.columns import build_row_key
from tallyhouse.llm.ordinal import OrdinalModel, SparseRows
from tallyhouse.llm.rows import drop_rejected_rows
from tallyhouse.llm.training import sample_labelled_texts
from tallyhouse.llm.words import NOT_ALPHANUMERIC, Words
from tallyhouse.scratch import ScratchSpace

# Non-ASCII whitespace, punctuation and symbols.
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
# Inflected forms share a prefix, but its length in bytes varies by word.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio for higher severity, in nats, for a term to qualify as a feature.
_MIN_EVIDENCE = 2.0
# Also require a minimum odds ratio, since frequent terms pass the test above with tiny effects.
_MIN_ODDS_RATIO = 2.0


class ToxicityModel(NamedTuple):
    """A vocabulary of sorted term hashes and an ordinal regression on term and length features."""

    vocabulary: np.ndarray
    regression: OrdinalModel


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_rows: int = 30_000,
    max_bytes: int = 128 << 20,
    max_features: int = 4096,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit a toxicity model on ordinal integer severity grades, such as 0 to 3 or binary labels.

    The training sample is limited to ``max_rows`` full texts and ``max_bytes`` in total, and stays
    on the executors. Spark selects the ``max_features`` terms most associated with high grades, and
    only their counts are collected to the driver for fitting. Null labels are ignored. With fewer
    than two distinct grades, the model always predicts the observed grade, or 0 if there is none.

    Args:
        documents: rows with ``doc_id`` and ``text``.
        labels: rows with ``doc_id`` and the grade in the column named by ``label``.
        penalty: regularisation strength for the weights, relative to the summed log loss.
    """
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch, small_arrow_batches(spark):
        sample_df = scratch.keep(
            sample_labelled_texts(documents, labels, label, max_rows, max_bytes)
        )
        vocabulary = _select_informative_terms(sample_df, max_features)

        def extract_features(texts: pa.Array) -> pa.Array:
            matrix = _build_features(texts, vocabulary)
            entries = make_struct_array(
                column=matrix.columns.astype(np.int32), value=matrix.values
            )
            return group_into_lists(entries, matrix.rows, len(texts))

        features_col = map_texts(
            extract_features, "text", "array<struct<column: int, value: double>>"
        )
        table = sample_df.select("draw", "label", features_col.alias("cells")).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    feature_lists = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = feature_lists.value_parent_indices().to_numpy()
    features = SparseRows(
        rows, columns.astype(np.intp), values, (len(table), len(vocabulary) + 1)
    )
    return ToxicityModel(
        vocabulary, OrdinalModel.fit(features, table["label"].to_numpy(), penalty)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full ``text`` of each document, without a shuffle.

    Adds or replaces ``severity`` (the expected grade), ``grade`` (the median grade) and ``toxic``
    (whether the median exceeds the lowest grade). Null text is scored as an empty string. All rows,
    including duplicates, and all other columns are preserved.
    """
    scored_df = documents.withColumn("severity", _build_toxicity_column(model))
    return scored_df.withColumns(
        {name: F.col("severity")[name] for name in ("severity", "grade", "toxic")}
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that :func:`score_toxicity` classifies as toxic, leaving the rest unchanged.

    Scoring runs once, eagerly, and is not repeated by later actions on the result.
    """
    toxic_keys = documents.where(_build_toxicity_column(model)["toxic"]).select(
        build_row_key("text")
    )
    with small_arrow_batches(documents.sparkSession):
        return drop_rejected_rows(documents, build_row_key("text"), toxic_keys)


def _build_toxicity_column(model: ToxicityModel) -> Column:
    grades = model.regression.grades.astype(np.int32)

    def score_batch(texts: pa.Array) -> pa.Array:
        exceedance_probs = model.regression.chances_above(
            _build_features(texts, model.vocabulary)
        )
        median_idx = (exceedance_probs > 0.5).sum(axis=1)
        expected = grades[0] + exceedance_probs @ np.diff(grades)
        return make_struct_array(
            severity=expected, grade=grades[median_idx], toxic=median_idx > 0
        )

    return map_texts(
        score_batch, "text", "struct<severity: double, grade: int, toxic: boolean>"
    )


def _hash_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the term hashes, the text index of each term, and the word count of each text."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    words = Words.of(normalised, NOT_ALPHANUMERIC)
    word_indices, stem_hashes = zip(*map(words.stems, _STEM_BYTES), strict=True)
    hashes = pa.array(np.concatenate([words.hashes, *stem_hashes]).view(np.int64))
    text_indices = np.concatenate(
        [words.owners, words.owners[np.concatenate(word_indices)]]
    )
    return hashes, text_indices, words.counts


def _select_informative_terms(sample_df: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the terms most associated with exceeding any grade threshold."""
    grade_counts = sorted(sample_df.groupBy("label").count().collect())
    if len(grade_counts) < 2:
        return np.zeros(0, np.int64)

    def compute_llr(grade: int) -> Column:
        """Return the log-likelihood ratio of term rate vs. base rate, reliable for rare terms too."""
        base_rate = sum(n for label, n in grade_counts if label > grade) / sum(
            n for _, n in grade_counts
        )
        term_rate = F.avg((F.col("label") > grade).cast("double"))
        llr_below = F.zeroifnull(
            (1 - term_rate) * F.log((1 - term_rate) / (1 - base_rate))
        )
        meets_odds_ratio = term_rate * (
            1 - base_rate
        ) >= _MIN_ODDS_RATIO * base_rate * (1 - term_rate)
        return F.when(
            meets_odds_ratio,
            F.count("*") * (term_rate * F.log(term_rate / base_rate) + llr_below),
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        term_hashes, text_indices, _ = _hash_terms(texts)
        return group_into_lists(term_hashes, text_indices, len(texts))

    distinct_terms = F.array_distinct(map_texts(hash_batch, "text", "array<bigint>"))
    max_llr = F.array_max(
        F.array(*(compute_llr(grade) for grade, _ in grade_counts[:-1]))
    )
    top_terms = (
        sample_df.select("label", F.explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(max_llr.alias("evidence"))
        .where(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_features)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _build_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Build sublinear term frequency features, plus a last column that decreases with length."""
    term_hashes, text_indices, word_counts = _hash_terms(texts)
    vocab_indices = (
        pc.index_in(term_hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    in_vocab = vocab_indices >= 0
    num_features = len(vocabulary) + 1
    flat_indices, term_counts = np.unique(
        text_indices[in_vocab] * num_features + vocab_indices[in_vocab],
        return_counts=True,
    )
    return SparseRows(
        np.concatenate([flat_indices // num_features, np.arange(len(texts))]),
        np.concatenate(
            [flat_indices % num_features, np.full(len(texts), num_features - 1)]
        ),
        np.concatenate([1 + np.log(term_counts), -np.log1p(word_counts / 100)]),
        (len(texts), num_features),
    )
