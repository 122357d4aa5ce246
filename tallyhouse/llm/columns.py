"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY_COLUMN = "row"


def sanitize_text(text: Column | str) -> Column:
    """Return valid UTF-8 text, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # For pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def build_row_key(*content_columns: str) -> Column:
    """Build a compact key for joining results back to documents: the ID and a content hash.

    Unlike ``doc_id`` alone, it is never null and distinguishes different texts that share an ID.
    It sorts by ID, with nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("nameless"),
        F.col("doc_id"),
        F.xxhash64(F.array(*(F.xxhash64(name) for name in content_columns))).alias(
            "content"
        ),
    ).alias(ROW_KEY_COLUMN)
