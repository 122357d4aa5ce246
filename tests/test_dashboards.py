"""Test dashboard tables against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.reports import dashboards, metrics
from tests.rows import listed, rate, rates, transactions, make_transaction

pytestmark = pytest.mark.usefixtures("spark")

OCTOBER = date(2022, 10, 1)
NOVEMBER = date(2022, 11, 1)


def test_rollup_counts_distinct_per_group_and_rounds_once():
    transactions_df = transactions(
        make_transaction("a", "2022-10-01", currency=430, amount=1),
        make_transaction("b", "2022-10-02", currency=None, amount=None),
        make_transaction("a", "2022-11-01", currency=430, amount=1),
        make_transaction("c", "2022-11-02", currency=430, amount=-5, sender=7),
    )
    rates_by_time = {
        "2022-10-01": "9",
        "2022-10-01 23:00:00": "0.005",
        "2022-11-01": "0.005",
    }
    rates_df = rates(*[rate(time, 430, value) for time, value in rates_by_time.items()])
    assert listed(dashboards.rollup(transactions_df, rates_df)) == [
        ("currency", None, None, None, 1, 1, 1),
        ("currency", None, 430, Decimal("-4.99"), 2, 1, 2),
        ("month", OCTOBER, None, Decimal("0.01"), 2, 2, 1),
        ("month", NOVEMBER, None, -5, 2, 1, 2),
        ("month_currency", OCTOBER, None, None, 1, 1, 1),
        ("month_currency", OCTOBER, 430, Decimal("0.01"), 1, 1, 1),
        ("month_currency", NOVEMBER, 430, -5, 2, 1, 2),
        ("total", None, None, Decimal("-4.99"), 3, Decimal("1.5"), 2),
    ]


def test_trends_use_calendar_windows_across_gaps_and_month_boundaries():
    amounts = {"2022-10-26": 1, "2022-10-31": 20, "2022-11-01": 300, "2022-11-02": 4000}
    rows = [
        make_transaction(day, day, amount=amount) for day, amount in amounts.items()
    ]
    rows += [make_transaction(name, "2022-11-02", currency=430) for name in "abc"]
    rows += [
        make_transaction("d", "2022-11-02", currency=None),
        make_transaction("e", "2022-11-02", currency=440, amount=None),
    ]
    mart = metrics.global_metrics(transactions(*rows), rates())
    assert [row[1:] for row in listed(dashboards.trends(mart))] == [
        (420, 1, 1, 1, None, 1, 1),
        (420, 20, 1, 1, None, 21, 21),
        (420, 300, 1, 1, 280, 321, 300),
        (420, 4000, 1, 0.25, 3700, 4320, 4300),
        (430, 300, 3, 0.75, None, 300, 300),
    ]


def test_country_normalisation_only_lowercases_and_trims_spaces():
    countries = {"a": " PERÚ ", "b": "perú", "c": "perú\t", "d": " ", "e": None}
    rows = [
        make_transaction(name, "2022-10-01", country=country)
        for name, country in countries.items()
    ]
    rows += [make_transaction("a", "2022-10-31", country="Perú", sender=7, amount=None)]
    rates_df = rates(rate("2022-10-01", 420, "0.5"))
    assert listed(dashboards.country_type_breakdown(transactions(*rows), rates_df)) == [
        (OCTOBER, None, "sbp_incoming", 2, 1, 100),
        (OCTOBER, "perú", "sbp_incoming", 2, 2, 100),
        (OCTOBER, "perú\t", "sbp_incoming", 1, 1, 50),
    ]


def test_eligibility_funnel_excludes_row_at_first_failed_rule():
    day = "2022-10-01"
    transactions_df = transactions(
        make_transaction("not done", day, "Done", sender=0, kind=None),
        make_transaction("no sender", day, sender=None, kind=None),
        make_transaction("technical", day, receiver=0),
        make_transaction("no type", day, kind=None, amount=None),
        make_transaction("not counted", day, kind="c2b_partner_outgoing"),
        make_transaction("blank", day, amount=None, currency=None),
        make_transaction("no currency", day, currency=None),
        make_transaction("sound", day),
        make_transaction("waiting", "2022-11-01", "queued"),
    )
    actual = listed(metrics.eligibility_funnel(transactions_df))
    assert actual == [(OCTOBER, 8, 1, 2, 2, 3, 1, 2), (NOVEMBER, 1, 1, 0, 0, 0, 0, 0)]
