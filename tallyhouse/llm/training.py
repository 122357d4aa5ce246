"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import sanitize_text


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample full texts as (``draw``, ``text``, ``label``), up to ``max_rows`` and ``max_bytes``.

    Texts are selected in order of their hash, ``draw``, so the sample is independent of
    partitioning. Rows are deduplicated by text and label. Rows with a null id or label, and texts
    larger than half of ``max_bytes``, are excluded.
    """
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    candidates = (
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .distinct()
        .join(valid_labels, "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
        .where(F.col("size") <= max_bytes // 2)
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    # The window and the broadcast each hold at most ``max_rows`` narrow rows.
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(F.col("size") < 0).orderBy("draw", "label")
    )
    sample_keys = candidates.withColumn("so_far", cumulative_bytes).where(
        F.col("so_far") <= max_bytes
    )
    sample_df = texts.join(F.broadcast(sample_keys), ["doc_id", "draw"])
    return sample_df.select("draw", "text", "label").distinct()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam (Kingma and Ba, 2015), with linear learning rate decay to zero over ``steps`` steps."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rates = np.linspace(learning_rate, 0, steps, endpoint=False)
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimisation step, updating the parameters in place."""
        step_size = self._rates[self._taken]
        self._taken += 1
        step_size *= np.sqrt(1 - 0.95**self._taken) / (1 - 0.9**self._taken)
        states = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for parameter, gradient, first_moment, second_moment in states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
