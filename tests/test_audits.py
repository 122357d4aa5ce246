"""Test source and batch audits against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tallyhouse.reports import audits
from tallyhouse.reports.profiles import column_profiles
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS
from tallyhouse.session import create_small_df
from tests.rows import (
    timestamp_after_noon,
    parse_timestamp,
    batch,
    line,
    listed,
    rate,
    rates,
    transactions,
    make_transaction,
)

pytestmark = pytest.mark.usefixtures("spark")

NOON = timestamp_after_noon(0)
FIRST = date(2022, 10, 1)


@pytest.fixture
def staged():
    rows = [
        make_transaction(name, NOON, country=None)
        for name in ("equal", "changed", "gone")
    ]
    return transactions(
        *rows,
        make_transaction("changed", NOON, "queued"),
        make_transaction("old", "2022-09-01"),
    )


@pytest.fixture
def source():
    return transactions(
        make_transaction("equal", f"{NOON}.499", country=""),
        make_transaction("changed", NOON, country=None),
        make_transaction("changed", NOON, country=None, amount=None),
        *[
            make_transaction("carried", f"2022-10-01 23:59:59.{fraction}")
            for fraction in (5, 5, 9)
        ],
        *[make_transaction("", NOON)] * 2,
        make_transaction("timeless", None),
    )


def test_coverage_lists_every_day_up_to_the_latest_in_any_table(source, staged):
    rates_df = rates(rate("2022-10-03", 430, "1"))
    tables = (TRANSACTIONS, source, staged), (CURRENCIES, rates_df, rates())
    actual = listed(audits.day_coverage(tables, FIRST))
    assert [(table, day.day, *rest) for table, day, *rest in actual] == [
        ("currencies", 1, 0, 0, "empty"),
        ("currencies", 2, 0, 0, "empty"),
        ("currencies", 3, 1, 0, "missed"),
        ("transactions", 1, 8, 4, "staged"),
        ("transactions", 2, 0, 0, "empty"),
        ("transactions", 3, 0, 0, "empty"),
    ]


def test_detects_key_collisions_after_rounding_or_with_staging(source, staged):
    assert listed(audits.key_violations(source, staged, TRANSACTIONS)) == [
        ("carried", parse_timestamp("2022-10-02"), "done", 3, 2, 1, False),
        ("changed", parse_timestamp(NOON), "done", 2, 1, 2, True),
        ("equal", parse_timestamp(NOON), "done", 1, 1, 1, True),
    ]


def test_key_reconciles_only_if_all_source_rows_match(source, staged):
    actual = listed(audits.reconcile(source, staged, TRANSACTIONS))
    assert actual == [(FIRST, 0, 2, 1, 1, True), (date(2022, 10, 2), 1, 0, 0, 0, True)]


def test_rejection_counts_include_duplicates(source):
    assert listed(audits.import_rejections(source, TRANSACTIONS)) == [
        ("transactions", FIRST, "key_conflict", 2),
        ("transactions", FIRST, "null_operation_id", 2),
    ]


def test_profile_distinguishes_empty_string_from_null_and_keeps_null_day(source):
    profiles = {
        row[1:3]: row[3:] for row in listed(column_profiles(source, TRANSACTIONS))
    }
    assert len(profiles) == 2 * 9
    assert profiles[FIRST, "country"] == (8, 2, 2, 5, 1, None, None, 2)
    assert profiles[FIRST, "amount"] == (8, 1, 1, 7, 0, 100, 100, None)
    assert profiles[FIRST, "transaction_dt"] == (8, 0, 4, 4, 0, None, None, None)
    assert profiles[None, "transaction_dt"] == (1, 1, 0, 0, 0, None, None, None)


def test_merge_audit_counts_each_row_in_one_match_category(staged):
    rows = [
        make_transaction(name, NOON)
        for name in ("equal", "changed", "gone", "gone", "new", "new")
    ]
    rows += [
        make_transaction("equal", NOON, sender=None),
        make_transaction("timeless", None),
    ]
    actual = listed(audits.merge_match_audit(staged, batch(*rows)))
    assert actual == [(None, 1, 1, 0, 0, 0, 0, 0), (FIRST, 7, 1, 2, 2, 1, 1, 4)]


def test_change_log_compares_only_latest_row_per_staged_key(staged):
    batch_df = batch(
        make_transaction("equal", NOON, amount=1),
        make_transaction("equal", NOON, country=None),
        make_transaction("changed", NOON, amount=-5),
        make_transaction("new", NOON),
    )
    assert listed(audits.change_log(staged, batch_df, TRANSACTIONS)) == [
        ("changed", parse_timestamp(NOON), "done", "amount", "100", "-5", 3),
        ("changed", parse_timestamp(NOON), "done", "country", None, "xx", 3),
    ]


def test_mart_impact_applies_both_batches_and_reports_changed_days(staged):
    transaction_batch = batch(make_transaction("new", NOON, amount=1))
    rate_batch = batch(rate(NOON, 420, "0.5"), spec=CURRENCIES)
    impact_df = audits.mart_impact(staged, rates(), transaction_batch, rate_batch)
    columns = (
        "day",
        "total_before",
        "total_after",
        "operations_before",
        "operations_after",
    )
    assert listed(impact_df, *columns) == [(FIRST, 300, Decimal("150.5"), 3, 4)]


def test_lateness_is_measured_from_max_previously_loaded_event_time():
    delays = [
        SECONDS_PER_DAY + 9,
        0,
        0,
        SECONDS_PER_HOUR,
        SECONDS_PER_HOUR + 1,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
    ]
    batch_df = batch(
        make_transaction("timeless", None),
        *[make_transaction("a", timestamp_after_noon(-seconds)) for seconds in delays],
    )
    actual = listed(audits.late_rows(batch_df, TRANSACTIONS))
    assert actual == [
        (date(2022, 9, 30), 3, 2, 2, 1, SECONDS_PER_DAY + 1),
        (FIRST, 4, 2, 1, 0, SECONDS_PER_HOUR + 1),
    ]


def test_landing_audit_classifies_lines_as_skipped_malformed_or_parsed(spark):
    # The last line is deliberately truncated.
    lines = [",".join(TRANSACTIONS.columns), "", line(), line(), line(time="")]
    lines += [line(time="2022-09-30 23:59:59.9"), line()[:9]]
    records = [{"file_name": "2022-10-01.csv", "line_text": text} for text in lines]
    lines_df = create_small_df(spark, records, "file_name string, line_text string")
    actual = listed(audits.landing_file_audit(lines_df, TRANSACTIONS))
    assert actual == [("transactions", "2022-10-01.csv", 7, 2, 1, 4, 1, 2)]
