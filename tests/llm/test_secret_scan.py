"""Tests for secret scanning. All keys and passwords are synthetic test data."""

import random
import re
from hashlib import sha256
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.markov import RandomnessModel
from tallyhouse.llm.secret_scan import bootstrap_samples, scan_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    make_document_rows,
    with_conflicting_columns,
)

SAMPLES_SCHEMA = "text string, is_random boolean"
FAKE_SECRET = "q7Zp0XvK3mRb9TfLw2YhN8cD"
SECRET_NAME_PATTERN = """internationalization getUserAccountName MAXIMUM_RETRY_COUNT /usr/local/share/fonts
    state-of-the-art-results test_parse_header_2024 AbstractSingletonProxyFactory""".split()
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def scan_brute_force(doc_id: int | None, text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in BASE_RULES]
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark, data_dir) -> RandomnessModel:
    documents = queries.read_table(spark, str(data_dir / "sf0.01"), "documents")
    return RandomnessModel.fit(bootstrap_samples(documents))


@pytest.mark.parametrize(
    "alphabet", [ascii_letters + digits, ascii_uppercase + digits, "0123456789ABCDEF"]
)
def test_unseen_random_strings_score_high_and_identifiers_low(model, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=24)).encode() for _ in range(500)]
    assert (model.scores(keys) >= 8).mean() > 0.97
    assert model.scores([name.encode() for name in SECRET_NAME_PATTERN]).max() < 8


def test_model_learns_character_transitions_from_labels(spark):
    samples = [
        ("ab" * 50, False),
        ("aabb" * 25, True),
        (None, True),
        ("b" * 900, None),
    ] * 20
    fitted_model = RandomnessModel.fit(create_df(spark, samples, SAMPLES_SCHEMA))
    assert np.sign(fitted_model.scores([b"abababab", b"", b"aabbaabb"])).tolist() == [
        -1,
        0,
        1,
    ]


def test_model_adds_only_secrets_missed_by_rules(spark, model):
    text = f"😀 {FAKE_SECRET} secret: '{FAKE_SECRET}' {' '.join(SECRET_NAME_PATTERN)} token=aaaaaaaaaaaa"
    (row,) = scan_secrets(create_df(spark, make_document_rows([text])), model).collect()
    actual = [(span.kind, text[span.start : span.end]) for span in row.secrets]
    assert actual == [
        ("random", FAKE_SECRET),
        ("assign", FAKE_SECRET),
        ("assign", "a" * 12),
    ]


def test_scans_edge_case_rows_and_preserves_columns(spark, model):
    documents = with_conflicting_columns(
        create_df(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} {FAKE_SECRET}", "a")]),
        "secrets",
    )
    result_df = scan_secrets(documents, model)
    assert [len(row.secrets) for row in result_df.collect()] == [0] * len(
        EDGE_CASE_ROWS
    ) + [1]
    assert result_df.columns == documents.columns


@pytest.mark.parametrize("count", [0, 1500])
def test_query_matches_reference_rules(spark, tmp_path, count):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "to\N{KELVIN SIGN}en",
    ]
    fragments += ["secret=", "="]
    fragments += [
        " ",
        ": ",
        '"',
        "'",
        "\n",
        "😀",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "f",
        "-/+._",
        "zzzzzz",
    ]
    rng = random.Random(0)
    rows = (
        make_document_rows("".join(rng.choices(fragments, k=120)) for _ in range(count))
        + EDGE_CASE_ROWS[:count]
    )
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.secret_findings(spark, str(tmp_path)).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        scan_brute_force(*row[:2]) for row in rows
    )
    assert not count or all(
        any(row[f"n_{kind}"] for row in actual) for kind in BASE_RULES
    )
    for row in actual:
        rule_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert sha256(rule_spans.encode()).hexdigest() == row.base_sha256


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    text = "😀 Token = '0123456789abcdef' password=eleven_long"
    create_df(spark, make_document_rows([text])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.spans == "assign:2:27,hex:11:27"
    assert row.base_sha256 == sha256(b"assign:2:27,hex:11:27").hexdigest()
