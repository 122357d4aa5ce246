"""Detect secrets in documents using regex rules for known formats and a randomness model."""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.markov import RandomnessModel


class Rule(NamedTuple):
    """A regex whose one capture group is a secret if at least ``least_length`` characters long."""

    kind: str
    pattern: str
    least_length: int


# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 18),
    Rule("hex", r"([0-9a-f]{16,})", 16),
)
RANDOM_KIND = "random"

_CANDIDATE_RULE = Rule(RANDOM_KIND, r"([A-Za-z0-9+/_-]{16,}={0,2})", 16)
_SPAN_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "score": "double",
        "match_start": "int64",
    }
)


def scan_secrets(
    documents: DataFrame, model: RandomnessModel, threshold: float = 8.0
) -> DataFrame:
    """Add a ``secrets`` column with the findings in the full ``text``, without a shuffle.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the model's
    ``score``; the secret itself is not copied. Each of ``RULES`` reports its leftmost
    non-overlapping matches regardless of score. Any other run of 16 or more key-like characters is
    reported as ``random`` if it scores at least ``threshold`` nats. Findings are ordered by start,
    then by rule.

    ``match_start`` is the offset of the full match. For an assignment it points to the name, while
    ``start`` points to the value. Sorting by either gives the same order.

    Null and empty texts have no findings. All rows, including duplicates, are preserved with their
    other columns. An existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[dict]] = [[] for _ in range(len(texts))]
        for rule in (*RULES, _CANDIDATE_RULE):
            # Prefilter with Arrow, which rejects most texts far faster than Python's regex engine.
            matching_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            )
            for index in matching_indices.to_pylist():
                spans = _find_rule_matches(texts[index].as_py(), rule, model)
                if rule.kind == RANDOM_KIND:
                    above_threshold = [
                        span for span in spans if span["score"] >= threshold
                    ]
                    spans = _filter_uncovered_spans(above_threshold, findings[index])
                findings[index] = sorted(
                    findings[index] + spans, key=lambda span: span["start"]
                )
        return pa.array(findings, pa.list_(_SPAN_TYPE))

    fields = (
        "kind: string, start: bigint, end: bigint, score: double, match_start: bigint"
    )
    return documents.withColumn(
        "secrets", map_texts(scan_batch, "text", f"array<struct<{fields}>>")
    )


def _find_rule_matches(text: str, rule: Rule, model: RandomnessModel) -> list[dict]:
    matches = re.finditer(rule.pattern, text, re.ASCII)
    valid_matches = [match for match in matches if len(match[1]) >= rule.least_length]
    scores = model.scores([match[1].encode() for match in valid_matches])
    return [
        {
            "kind": rule.kind,
            "start": match.start(1),
            "end": match.end(1),
            "score": score,
            "match_start": match.start(),
        }
        for match, score in zip(valid_matches, scores.tolist(), strict=True)
    ]


def _filter_uncovered_spans(spans: list[dict], known_spans: list[dict]) -> list[dict]:
    """Return the spans not contained in any of ``known_spans``, which must be sorted by start."""
    starts = [span["start"] for span in known_spans]
    max_ends = list(accumulate((span["end"] for span in known_spans), max, initial=0))
    return [
        span
        for span in spans
        if max_ends[bisect_right(starts, span["start"])] < span["end"]
    ]


def bootstrap_samples(documents: DataFrame, sample_size: int = 400) -> DataFrame:
    """Generate synthetic labelled samples for :meth:`RandomnessModel.fit`.

    What counts as non-random depends on the corpus's languages, so negative samples are built by
    joining words from about ``sample_size`` hash-sampled texts in common identifier styles. The
    positive samples are digests of the same phrases, encoded in common key alphabets.
    """
    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(documents.count(), 1)))
    texts = (
        documents.where(hash_bucket < sample_size)
        .select(sanitize_text("text").alias("text"))
        .distinct()
    )
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\pL\pN])[A-Za-z]+(?![\pL\pN])"), 0
    )
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(3))
    triples = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, 3), " ")
    )
    phrases = (
        texts.select(words.alias("words"))
        .where(F.size("words") > 0)
        .select(F.explode(triples).alias("phrase"))
    )
    sample_pair = F.array(_format_as_identifier(F.col("phrase")), _key(F.col("phrase")))
    samples = phrases.select(F.posexplode(sample_pair).alias("is_random", "text"))
    return samples.select("text", F.col("is_random").cast("boolean"))


def _format_as_identifier(phrase: Column) -> Column:
    lowercase = F.lower(phrase)
    numeric_suffix = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    styles = [
        F.translate(lowercase, " ", separator) for separator in ("", "_", "-", "/")
    ]
    styles += [
        F.translate(F.initcap(phrase), " ", ""),
        F.translate(F.upper(phrase), " ", "_"),
        F.concat_ws("_", F.translate(lowercase, " ", "-"), numeric_suffix),
    ]
    return _choose_by_hash(styles, phrase)


def _key(phrase: Column) -> Column:
    hex_digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/=", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    encodings += [base62, F.upper(base62), F.lower(base62)]
    return F.substring(_choose_by_hash(encodings, phrase), -32, 32)


def _choose_by_hash(choices: list[Column], hash_key: Column) -> Column:
    return F.elt(
        F.pmod(F.xxhash64(hash_key), F.lit(len(choices))).cast("int") + 1, *choices
    )
