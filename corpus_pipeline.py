"""Build a sharded training mix from raw documents: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the full output of the previous one. That output is materialized before the
next stage starts, so losing an executor only reruns that executor's tasks.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import mix_sources, assign_cyclic_weights
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.queries import MIX_CONFIG, NUM_SHARDS, SOURCE_WEIGHTS, read_table
from tallyhouse.llm.sharding import arrange_shards, equal_shard_weights
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.scratch import ScratchSpace, generate_temp_path
from tallyhouse.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, fit_toxicity(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. A document keeps its id and appears at most twice."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and arrange the rows by shard."""
    return arrange_shards(docs, equal_shard_weights(NUM_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir`` and return the result, stored in the session's shared directory.

    Extra columns pass through unchanged, and empty input produces empty output. Null text is
    treated as empty text, which never counts as a duplicate or as contaminated. Duplicate rows
    are reduced to one before mixing.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    output_path = generate_temp_path(spark, "corpus")
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        docs = last_stage(spark, docs, sf_dir)
        docs.write.parquet(output_path)
    return spark.read.schema(docs.schema).parquet(output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which receives one subfolder per shard"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.partitionBy("shard").parquet(
        arguments.output
    )
