"""Detect benchmark contamination in documents using a prefix-filtered set containment join.

Each benchmark item is split into sliding word windows, each represented as a set of shingles with
their offsets. A document span of the same length matches a window if it has enough of those
shingles at the same offsets. If up to m shingles may be missing, a match must include at least one
of any m + 1, so only the m + 1 rarest in the corpus (the prefix) are joined. Exact matching needs
just one.

The corpus is scanned twice, to count shingles and to probe, and is never shuffled. A Bloom filter
selects candidate shingles, each emitted with the surrounding words needed to verify a match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    group_into_lists,
    map_texts,
    small_arrow_batches,
    make_struct_array,
)
from tallyhouse.llm.bloom import build_filter, probe_filter
from tallyhouse.llm.columns import (
    ROW_KEY_COLUMN,
    lower_ascii,
    build_row_key,
    sanitize_text,
)
from tallyhouse.llm.rows import drop_rejected_rows
from tallyhouse.llm.words import NOT_ALPHANUMERIC, Words
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.scratch import ScratchSpace, checkpoint

# Matches words in lowercased text, using the same delimiters as NOT_ALPHANUMERIC.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for contamination detection.

    Attributes:
        window_words: sliding window size in words. A shorter item forms a single window.
        contained_percent: minimum percentage of a window's shingles that a span must contain.
            100 requires a word-for-word match.
        hit_percent: minimum percentage of a document's words that must fall in matched spans
            for it to be flagged as contaminated.
    """

    window_words: int = 13
    shingle_words: int = 4
    contained_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.contained_percent <= 100
        ):
            raise ValueError(
                f"shingles must fit a window, and 1 to 100% of them count: {self}"
            )

    def needed(self, num_shingles: Column) -> Column:
        """Return the minimum number of shingles a span must share with a window to match it."""
        return F.ceil(num_shingles * self.contained_percent / 100)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return contamination results for each document row.

    The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and
    ``contaminated``. ``spans`` holds the merged matches as zero-based, end-exclusive word ranges.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null texts in either table have no words. Every document row gets a result, including duplicates
    and rows with a null id. Duplicate benchmark items count once. Items with a null id still match
    but are omitted from ``item_ids``. An empty benchmark flags nothing. Extra columns are ignored.

    Args:
        documents: rows with ``doc_id`` and ``text``.
        benchmark: rows with ``item_id`` and ``text``; it may be of any size.
    """
    results = _compute_contamination(documents, benchmark, config)
    return results.select(
        F.col(ROW_KEY_COLUMN)["doc_id"].alias("doc_id"), *results.columns[1:]
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    contaminated = _compute_contamination(documents, benchmark, config).where(
        "contaminated"
    )
    return drop_rejected_rows(documents, build_row_key("text"), contaminated)


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    texts = documents.select(build_row_key("text"), "text")
    with ScratchSpace(documents.sparkSession) as scratch, small_arrow_batches(
        documents.sparkSession
    ):
        windows = scratch.keep(_build_windows(benchmark, config.window_words))
        shingles, metrics = scratch.keep_and_measure(
            _build_shingles(windows, config.shingle_words),
            size=F.count("*"),
            widths=F.collect_set(F.least("length", F.lit(config.shingle_words))),
        )
        widths = sorted({config.shingle_words, *metrics["widths"]})

        prefilter = _ShinglePrefilter(shingles, metrics["size"], widths)
        doc_stats = scratch.keep(
            texts.select(ROW_KEY_COLUMN, prefilter.census().alias("of")).select(
                ROW_KEY_COLUMN, "of.*"
            )
        )
        prefixes, num_rows = scratch.keep_and_count(
            _select_prefix_shingles(shingles, doc_stats, config)
        )

        probes = _ShinglePrefilter(prefixes, num_rows, widths).probes(config)
        probes, num_rows = scratch.keep_and_count(
            texts.select(ROW_KEY_COLUMN, F.inline(probes))
        )
        candidates = HotKeys.find(probes, ["shingle"], num_rows).join(
            probes, prefixes, "inner"
        )
        matches, num_rows = scratch.keep_and_count(
            _verify_candidates(candidates, config)
        )

        item_matches = HotKeys.find(matches, ["window"], num_rows).join(
            matches, windows, "inner"
        )
        doc_matches = salted_join(
            doc_stats.select(ROW_KEY_COLUMN, "n_words"),
            _aggregate_matches(item_matches),
            [ROW_KEY_COLUMN],
            "left",
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        is_contaminated = (n_hit > 0) & (
            100 * n_hit >= config.hit_percent * F.col("n_words")
        )
        array_columns = [
            F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
        ]
        columns = (
            ROW_KEY_COLUMN,
            "n_words",
            n_hit.alias("n_hit"),
            *array_columns,
            is_contaminated.alias("contaminated"),
        )
        return checkpoint(doc_matches.select(*columns))


def _build_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with window words joined by spaces."""
    words = F.regexp_extract_all(
        lower_ascii(sanitize_text("text")), F.lit(_WORD_PATTERN), 0
    )
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_shingles(windows: DataFrame, width: int) -> DataFrame:
    """Explode each distinct ``window`` into ``length`` (in words), ``offset`` and ``shingle``."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes_per_text = Words.of(texts, NOT_ALPHANUMERIC).shingles(width)
        return pa.array(
            [hashes.view(np.int64) for hashes in hashes_per_text], pa.list_(pa.int64())
        )

    exploded = F.posexplode(map_texts(hash_shingles, "window", "array<bigint>")).alias(
        "offset", "shingle"
    )
    length = F.size(F.split("window", " ")).alias("length")
    return windows.select("window").distinct().select("window", length, exploded)


def _select_prefix_shingles(
    shingles: DataFrame, doc_stats: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's prefix (its rarest shingles), dropping those absent from the corpus."""
    counts = (
        doc_stats.select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    with_counts = salted_join(shingles, counts, ["shingle"], "left")
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    num_shingles = F.greatest(F.col("length") - config.shingle_words + 1, F.lit(1))
    in_prefix = (
        F.row_number().over(rarest_first)
        <= num_shingles - config.needed(num_shingles) + 1
    )
    flagged = with_counts.withColumn("joined", in_prefix & F.col("count").isNotNull())
    return flagged.where("joined").select(*shingles.columns)


class _ShinglePrefilter:
    """Bloom filter that selects the corpus shingles that may match the given benchmark shingles."""

    def __init__(self, shingles: DataFrame, num_shingles: int, widths: list[int]):
        bloom_filter = build_filter(shingles.select("shingle"), num_shingles)
        self._filter = shingles.sparkSession.sparkContext.broadcast(bloom_filter)
        self._widths = widths

    def census(self) -> Column:
        """Return each text's ``n_words`` and candidate ``shingles``, one entry per occurrence."""

        def compute_stats(texts: pa.Array) -> pa.Array:
            words = Words.of(texts, NOT_ALPHANUMERIC)
            starts, _, hashes = self._sift(words)
            candidates = group_into_lists(
                pa.array(hashes), words.owners[starts], len(texts)
            )
            return make_struct_array(n_words=words.counts, shingles=candidates)

        return map_texts(
            compute_stats, "text", "struct<n_words: bigint, shingles: array<bigint>>"
        )

    def probes(self, config: OverlapConfig) -> Column:
        """Return each candidate ``shingle`` with its ``position`` and surrounding ``context``.

        The context covers every word that a matching window could span. ``lead`` is the number of
        words in the context before the shingle.
        """

        def build_probes(texts: pa.Array) -> pa.Array:
            words = Words.of(texts, NOT_ALPHANUMERIC)
            starts, widths, hashes = self._sift(words)
            text_indices = words.owners[starts]
            # A narrower shingle covers an entire benchmark item, so it needs no extra context.
            padding = np.where(
                widths == config.shingle_words, config.window_words - widths, 0
            )
            low = np.maximum(starts - padding, words.bounds[text_indices])
            high = np.minimum(starts + widths + padding, words.bounds[text_indices + 1])
            byte_ranges = zip(
                words.starts[low].tolist(), words.ends[high - 1].tolist(), strict=True
            )
            contexts = [
                b" ".join(words.data[start:end].split()) for start, end in byte_ranges
            ]
            candidates = make_struct_array(
                shingle=hashes,
                position=starts - words.bounds[text_indices],
                lead=(starts - low).astype(np.int32),
                context=pa.array(contexts, pa.string()),
            )
            return group_into_lists(candidates, text_indices, len(texts))

        fields = "shingle: bigint, position: bigint, lead: int, context: string"
        return map_texts(build_probes, "text", f"array<struct<{fields}>>")

    def _sift(self, words: Words) -> np.ndarray:
        """Return a 3 x N array of start word index, width and hash for each candidate shingle."""
        candidates = []
        for width in self._widths:
            starts, hashes = words.runs(width)
            hashes = hashes.view(np.int64)
            hits = probe_filter(self._filter.value, hashes)
            candidates.append([starts[hits], np.full(len(hits), width), hashes[hits]])
        return np.concatenate(candidates, axis=1)


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the ``start`` and ``end`` of each span verified to match its candidate ``window``."""
    length = F.col("length")
    context_offset = F.col("lead") - F.col("offset")
    tokenized = candidates.withColumn("context", F.split("context", " "))
    # Position and length filter: the window, aligned on its shingle, must fit within the text.
    in_bounds = tokenized.where(
        (context_offset >= 0) & (context_offset + length <= F.size("context"))
    )
    span = F.slice("context", F.greatest(context_offset, F.lit(0)) + 1, length)
    is_match = F.array_join(span, " ") == F.col("window")
    if config.contained_percent < 100:
        width = F.least(length, F.lit(config.shingle_words))
        words = F.split("window", " ")
        matching_positions = F.filter(
            F.sequence(F.lit(1), length - width + 1),
            lambda pos: F.slice(span, pos, width) == F.slice(words, pos, width),
        )
        is_match |= F.size(matching_positions) >= config.needed(length - width + 1)
    start = F.col("position") - F.col("offset")
    return in_bounds.where(is_match).select(
        ROW_KEY_COLUMN, "window", start.alias("start"), (start + length).alias("end")
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches per document into item ids, merged spans and a matched word count.

    Starts and ends are sorted independently. A merged span closes wherever the next start is
    greater than the current end.
    """
    per_document = matches.groupBy(ROW_KEY_COLUMN).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.collect_set(F.struct("start", "end")).alias("stretches"),
    )
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda pos, i: F.coalesce(F.get(ends, i - 1) < pos, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda pos, i: F.coalesce(F.get(starts, i + 1) > pos, F.lit(True))
    )
    spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return (
        per_document.withColumn("starts", F.sort_array("stretches.start"))
        .withColumn("ends", F.sort_array("stretches.end"))
        .select(ROW_KEY_COLUMN, "item_ids", spans.alias("spans"))
        .withColumn("n_hit", n_hit)
    )
