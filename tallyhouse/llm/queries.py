"""Queries that run each corpus operator with its production parameters on Parquet tables.

The input directory holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). The SQL constants are DuckDB
reference queries for the expected results.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.markov import RandomnessModel
from tallyhouse.llm.mixing import MixConfig, plan_mix, assign_cyclic_weights
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.secret_scan import (
    RANDOM_KIND,
    RULES,
    bootstrap_samples,
    scan_secrets,
)
from tallyhouse.llm.sharding import equal_shard_weights, place_rows, assign_shard
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.llm.unigram import UnigramCounter

MIX_CONFIG = MixConfig(volume=1.5, max_copies=2)
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
TOKENIZER_FILE = "piece_bpe_32k.model"

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_quality(
        documents, read_table(spark, sf_dir, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected severity and toxicity, training without held-out labels."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, sf_dir, "labels").where(~_is_held_out())
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", "severity", "grade", "toxic", _is_held_out())


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT one, other
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, sf_dir, "documents")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's placement among 40 equal shards, and its shard if one more is added.

    ``size`` is the text's byte length plus 16 bytes of record overhead. ``law`` records that the
    shard assignment depends only on the key.
    """
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = assign_shard(
        F.col("doc_id"), equal_shard_weights(NUM_SHARDS + 1)
    )
    return place_rows(records, equal_shard_weights(NUM_SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_BENCHMARK_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_BENCHMARK_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_BENCHMARK_WORDS_SQL} AS w, least(len(w), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest(list_transform(
        range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS passage
    FROM items WHERE n > 0),
stretches AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS first, unnest(list_transform(
        range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS passage
    FROM (SELECT doc_id, w, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM texts)),
hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(first, first + n)) AS word
    FROM stretches JOIN windows USING (n, passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words, count(DISTINCT item) AS items,
           array_to_string(list_sort(list(DISTINCT item)), ',') AS listed
    FROM hit_words GROUP BY 1)
SELECT doc_id, len(w) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def token_counts(
    spark: SparkSession, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens using a SentencePiece vocabulary as a unigram model.

    ``model_file`` defaults to ``TOKENIZER_FILE`` in the directory given by the TOKENIZER_DIR
    environment variable.
    """
    path = (
        Path(model_file)
        if model_file
        else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    counter = UnigramCounter.from_sentencepiece(path.read_bytes())
    counted = count_tokens(read_table(spark, sf_dir, "documents"), counter)
    return counted.select("doc_id", "n_tokens")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_text(read_table(spark, sf_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, marking the document with the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWER_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule matches, and all ``spans``.

    A span covers the full match, so an assignment's span includes the variable name.
    """
    documents = read_table(spark, sf_dir, "documents")
    scanned = scan_secrets(documents, RandomnessModel.fit(bootstrap_samples(documents)))

    def count_findings(kind: str) -> Column:
        findings = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(findings).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%s:%s", span.kind, span.match_start, span.end
            ),
        )
        return F.array_join(formatted, ",")

    rule_spans = F.filter("secrets", lambda span: span.kind != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_findings(rule.kind) for rule in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings(RANDOM_KIND),
    )
