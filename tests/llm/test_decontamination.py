import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    make_document_rows,
    run_reference_sql,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_WORDS = [f"q{number}" for number in range(20)]


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(
    rows: list[tuple], items: list[tuple]
) -> list[tuple]:
    expected = []
    for doc_id, text, _ in rows:
        tokens = split(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item_tokens in (
            (item_id, split(text)) for item_id, text in items if split(text)
        ):
            ngram_size = min(len(item_tokens), 13)
            ngrams = {
                tuple(item_tokens[i : i + ngram_size])
                for i in range(len(item_tokens) - ngram_size + 1)
            }
            for i in range(len(tokens)):
                if tuple(tokens[i : i + ngram_size]) in ngrams:
                    matched_positions.update(range(i, i + ngram_size))
                    matched_ids.add(item_id)
        item_ids = tuple(sorted(matched_ids - {None}))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                item_ids,
                tuple(sorted(matched_positions)),
                is_contaminated,
            )
        )
    return expected


def collect_contamination_rows(
    documents, benchmark, config=OverlapConfig()
) -> list[tuple]:
    return [
        (
            *row[:3],
            tuple(row.item_ids),
            tuple(pos for span in row.spans for pos in range(*span)),
            row[-1],
        )
        for row in find_contamination(documents, benchmark, config).collect()
    ]


def test_edge_cases_match_brute_force(spark):
    passage = " ".join(QUESTION_WORDS[:13])
    items = [
        (1, " ".join(QUESTION_WORDS)),
        (10, passage),
        (10, passage),
        (2, "Solo!"),
        (3, "é two"),
    ]
    items += [
        (4, "a b c d"),
        (5, "a b c d e f"),
        (6, None),
        (7, "?!"),
        (None, "no name"),
    ]
    texts = [
        " ".join(QUESTION_WORDS[:12]),
        ",\n".join(QUESTION_WORDS[3:18]).upper(),
        f"{passage} {passage}",
    ]
    texts += [
        passage + " x" * 247,
        passage + " x" * 248,
        f"{LONG_TEXT} {passage}",
        "solo_SOLO",
    ]
    texts += [
        "É two é two",
        "a b c d e",
        "b c d e f",
        "no name",
        " ".join(reversed(QUESTION_WORDS)),
    ]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, passage, "a"), (905, passage, "a")] * 2
    )
    documents = with_conflicting_columns(create_df(spark, rows))
    benchmark = with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    assert to_multiset(collect_contamination_rows(documents, benchmark)) == to_multiset(
        find_contamination_brute_force(rows, items)
    )


def test_high_frequency_tokens_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    rows = make_document_rows(
        " ".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(60)
    )
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(8, 25)))) for n in range(25)]
    actual = collect_contamination_rows(
        create_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert to_multiset(actual) == to_multiset(
        find_contamination_brute_force(rows, items)
    )


def test_lower_containment_threshold_tolerates_any_single_substitution(spark):
    ngram = QUESTION_WORDS[:13]
    one_edit_texts = [
        " ".join(ngram[:i] + ["other"] + ngram[i + 1 :]) for i in range(13)
    ]
    two_edit_text = " ".join(ngram).replace("q4", "other").replace("q9", "other")
    benchmark = create_df(spark, [(1, " ".join(ngram))], BENCHMARK_SCHEMA)
    documents = create_df(spark, make_document_rows([*one_edit_texts, two_edit_text]))
    actual = sorted(
        collect_contamination_rows(
            documents, benchmark, OverlapConfig(contained_percent=60)
        )
    )
    assert [row[2] for row in actual] == [13] * 13 + [0]


def test_only_contaminated_rows_are_dropped(spark):
    contaminated_rows = [
        (905, " ".join(QUESTION_WORDS), "a"),
        (None, " ".join(QUESTION_WORDS), None),
    ] * 2
    benchmark = create_df(spark, [(1, " ".join(QUESTION_WORDS))], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(
        with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS + contaminated_rows)),
        benchmark,
    )
    assert to_multiset(clean_df) == to_multiset(
        with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), (make_document_rows(["a b"]), [])]
)
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    assert collect_contamination_rows(
        create_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    ) == find_contamination_brute_force(rows, items)


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    result_df = queries.benchmark_overlap(spark, str(dataset_dir))
    assert to_multiset(result_df) == run_reference_sql(
        queries.BENCHMARK_OVERLAP_SQL, dataset_dir
    )
    assert result_df.where("contaminated").count() > 0
