"""Test chargeback reports against hand-computed results."""

from datetime import date

import pytest

from tallyhouse.functions.calendar import SECONDS_PER_DAY
from tallyhouse.reports import chargebacks
from tests.rows import (
    timestamp_after_noon,
    parse_timestamp,
    listed,
    transactions,
    make_transaction,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def history():
    return transactions(
        make_transaction("twice", "2022-10-01 10:00:00", amount=-30),
        make_transaction("twice", "2022-10-01 11:00:00", amount=-40),
        make_transaction("twice", "2022-10-09", "chargeback"),
        make_transaction("twice", "2022-10-05", "chargeback", sender=None, amount=1),
        make_transaction("blank", "2022-10-01", currency=None, amount=None),
        make_transaction("blank", "2022-10-05", "chargeback"),
        make_transaction("same day", "2022-10-01 10:00:00"),
        make_transaction("same day", "2022-10-01", "chargeback"),
        make_transaction("unpaid", "2022-10-05", "chargeback"),
        make_transaction("sound", "2022-10-01"),
        make_transaction("sound", "2022-10-05", "Chargeback"),
    )


def test_charged_back_operations_include_paid_and_unpaid(history):
    assert listed(chargebacks.charged_back_operations(history)) == [
        ("blank", 1, parse_timestamp("2022-10-05")),
        ("same day", 1, parse_timestamp("2022-10-01")),
        ("twice", 2, parse_timestamp("2022-10-05")),
        ("unpaid", 1, parse_timestamp("2022-10-05")),
    ]


def test_each_payment_is_flagged_once(history):
    columns = (
        "operation_id",
        "amount",
        "chargeback_rows",
        "charged_back",
        "first_chargeback_dt",
    )
    assert listed(chargebacks.chargeback_flags(history), *columns) == [
        ("blank", None, 1, True, parse_timestamp("2022-10-05")),
        ("same day", 100, 1, True, parse_timestamp("2022-10-01")),
        ("sound", 100, 0, False, None),
        ("twice", -40, 2, True, parse_timestamp("2022-10-05")),
        ("twice", -30, 2, True, parse_timestamp("2022-10-05")),
    ]


def test_restatements_use_first_chargeback_and_only_affect_earlier_days(history):
    days = date(2022, 10, 5), date(2022, 10, 1)
    actual = listed(chargebacks.chargeback_restatements(history))
    assert actual == [(*days, None, 1, None), (*days, 420, 1, -70)]


def test_chargeback_window_bounds_are_inclusive():
    delays = [
        -1,
        0,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        7 * SECONDS_PER_DAY,
        7 * SECONDS_PER_DAY + 1,
        30 * SECONDS_PER_DAY,
        30 * SECONDS_PER_DAY + 1,
    ]
    rows = [
        make_transaction(str(delay), timestamp_after_noon(0), currency=None)
        for delay in delays
    ]
    rows += [
        make_transaction(str(delay), timestamp_after_noon(delay), "chargeback")
        for delay in delays
    ]
    rows += [
        make_transaction("0", "2022-11-01"),
        make_transaction("0", "2022-12-01", "chargeback"),
    ]
    actual = listed(chargebacks.chargeback_rates(transactions(*rows)))
    assert actual == [(date(2022, 10, 1), None, "sbp_incoming", 8, 7, 2, 4, 6, 0.875)]
