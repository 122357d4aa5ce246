"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, utf8_bytes
from tallyhouse.llm.convnet import ByteConvNet
from tallyhouse.llm.training import sample_labelled_texts


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    steps: int = 300,
    seed: int = 0,
) -> ByteConvNet:
    """Train a classifier that separates high-quality (1) from low-quality (0) texts.

    The network is trained on the driver on a sample of whole texts, limited to ``max_rows`` rows
    and ``max_bytes`` in total. Labels other than 0 and 1, including null, are ignored. Unless both
    classes are present, all texts get the same score, which is 0.5 if there are no examples at all.

    Args:
        documents: rows with ``doc_id`` and ``text``.
        labels: rows with ``doc_id`` and the column named by ``label``.
    """
    valid_labels = labels.where(F.col(label).cast("int").isin(0, 1))
    sample = sample_labelled_texts(
        documents, valid_labels, label, max_rows, max_bytes
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return ByteConvNet.fit(
        utf8_bytes(sample["text"]), sample["label"].to_numpy(), steps, seed
    )


def score_quality(documents: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, without a shuffle.

    The score depends only on the text, and null is scored as the empty string. All rows, including
    duplicates, are preserved with their other columns. An existing ``score`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(utf8_bytes(texts)))

    return documents.withColumn("score", map_texts(score_batch, "text", "double"))
