"""Tests for operation lifecycle reports against manually calculated results."""

from datetime import date

import pytest

from tallyhouse.reports import lifecycle
from tests.rows import (
    timestamp_after_noon,
    parse_timestamp,
    listed,
    transactions,
    make_transaction,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def retried():
    """Return an operation queued twice, later requeued, with a tie on its latest timestamp."""
    return transactions(
        make_transaction("a", timestamp_after_noon(90), "Done", amount=None),
        make_transaction("a", timestamp_after_noon(90), "done"),
        make_transaction("a", timestamp_after_noon(50), "queued", kind=None),
        make_transaction("a", timestamp_after_noon(10), "in_progress"),
        make_transaction("a", timestamp_after_noon(10), "queued"),
        make_transaction("a", timestamp_after_noon(0), "queued"),
    )


def test_current_status_returns_latest_row_and_preserves_nulls(retried):
    actual = listed(
        lifecycle.current_status(retried), "status", "amount", "first_dt", "status_rows"
    )
    assert actual == [("Done", None, parse_timestamp(timestamp_after_noon(0)), 6)]


def test_reentering_status_starts_new_interval(retried):
    queued_at, in_progress_at, requeued_at, done_at = (
        parse_timestamp(timestamp_after_noon(seconds)) for seconds in (0, 10, 50, 90)
    )
    assert listed(lifecycle.status_intervals(retried)) == [
        ("a", 1, "queued", queued_at, in_progress_at, 2),
        ("a", 2, "in_progress", in_progress_at, requeued_at, 1),
        ("a", 3, "queued", requeued_at, done_at, 1),
        ("a", 4, "done", done_at, done_at, 1),
        ("a", 5, "Done", done_at, None, 1),
    ]


def test_status_transitions_count_each_row_once_under_its_transaction_type(retried):
    queued_df = transactions(
        *[
            make_transaction("b", timestamp_after_noon(seconds), "queued")
            for seconds in (0, 1, 5)
        ]
    )
    assert listed(lifecycle.status_transitions(retried.union(queued_df))) == [
        (None, "in_progress", "queued", 1, 1, 40, 40),
        ("sbp_incoming", None, "queued", 2, 2, None, None),
        ("sbp_incoming", "done", "Done", 1, 1, 0, 0),
        ("sbp_incoming", "queued", "done", 1, 1, 40, 40),
        ("sbp_incoming", "queued", "in_progress", 1, 1, 0, 0),
        ("sbp_incoming", "queued", "queued", 3, 2, 5, 10),
    ]


def test_settlement_percentiles_use_nearest_rank():
    settlement_seconds = {str(seconds): seconds for seconds in range(20)} | {
        "tie": 3,
        "too early": -1,
    }
    rows = [
        make_transaction(operation_id, timestamp_after_noon(0), "queued", kind=None)
        for operation_id in [*settlement_seconds, "never done"]
    ]
    rows += [
        make_transaction(operation_id, timestamp_after_noon(seconds))
        for operation_id, seconds in settlement_seconds.items()
    ]
    rows += [
        make_transaction("19", timestamp_after_noon(500)),
        make_transaction("never queued", timestamp_after_noon(500)),
    ]
    actual = listed(lifecycle.settlement_times(transactions(*rows)))
    assert actual == [(date(2022, 10, 1), None, 21, 9, 18, 19, 19)]


def test_backlog_age_uses_calendar_days_and_closed_operations_do_not_reopen():
    transactions_df = transactions(
        make_transaction("stuck", "2022-10-01 23:59:59", "queued"),
        make_transaction("slow", "2022-10-01", "queued"),
        make_transaction("instant", "2022-10-01", "blocked"),
        make_transaction("instant", "2022-10-07", "queued"),
        make_transaction("young", "2022-10-08", "DONE"),
        make_transaction("slow", "2022-10-14"),
    )
    assert [
        (day.day, *counts)
        for day, *counts in listed(lifecycle.open_operations_daily(transactions_df))
    ] == [
        (1, 3, 1, 2, 0),
        (7, 0, 0, 2, 0),
        (8, 1, 0, 3, 2),
        (14, 0, 1, 2, 1),
    ]


def test_history_faults_detects_each_violation_independently_and_ignores_valid_history():
    def make_history(
        operation_id: str, *events: tuple[int, str], **last_row_overrides
    ) -> list[dict]:
        rows = [
            make_transaction(operation_id, timestamp_after_noon(seconds), status)
            for seconds, status in events
        ]
        return [*rows[:-1], rows[-1] | last_row_overrides]

    payment_events = (0, "queued"), (0, "done")
    invalid_histories = [
        make_history("amount_differs", *payment_events, amount=None),
        make_history(
            "chargeback_without_done", (0, "queued"), (1, "chargeback"), (2, "done")
        ),
        make_history("details_differ", *payment_events, currency_code=None),
        make_history("done_before_queued", (0, "done"), (1, "queued")),
        make_history("done_twice", *payment_events, (1, "done")),
        make_history("never_queued", (0, "done")),
        make_history(
            "several_chargebacks", *payment_events, (1, "chargeback"), (2, "chargeback")
        ),
        make_history("unknown_status", *payment_events, (1, "done ")),
    ]
    valid_history = make_history(
        "sound", *payment_events, (0, "chargeback"), amount=1, country=None
    )
    actual = listed(
        lifecycle.history_faults(transactions(*sum(invalid_histories, valid_history)))
    )
    expected_row_counts = {
        rows[0]["operation_id"]: len(rows) for rows in invalid_histories
    }
    assert actual == [
        (violation, violation, parse_timestamp(timestamp_after_noon(0)), row_count)
        for violation, row_count in expected_row_counts.items()
    ]
