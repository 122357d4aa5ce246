"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_small_df

SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ba de ki lo mu na pe ri so tu ve wa zé ño".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rows key size group node copies weight document label count lot first words".split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


LONG_TEXT = generate_text(120_000, seed=99)
# Covers nulls in every column; empty, blank and very long text; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\n", "a"),
    (None, generate_text(30, 1), "b"),
    (None, None, None),
    (904, LONG_TEXT, "b"),
    (905, generate_text(30, 2), "a"),
    (905, generate_text(30, 2), "a"),
    (905, generate_text(30, 3), "a"),
    (906, "Ünï\x00cödé 😀 İ K", "ü"),
]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_small_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns, "odd.name")
        }
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_reference_sql(sql: str, data_dir: Path) -> Counter:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return to_multiset(connection.sql(sql).fetchall())
