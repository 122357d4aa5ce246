"""Test exchange rate reports and currency conversion against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.reports import conversion
from tallyhouse.reports.rates import daily_rate_calendar, rate_consistency
from tests.rows import (
    parse_timestamp,
    listed,
    rate,
    rates,
    transactions,
    make_transaction,
)

pytestmark = pytest.mark.usefixtures("spark")

MORNING = "2022-10-01 08:00:00"
EVENING = "2022-10-01 20:00:00"


@pytest.fixture
def quotes():
    """Return two rates for 430, a null for 440, zero for 450, and no same-day USD rate for 460."""
    return rates(
        rate(MORNING, 430, "2"),
        rate(EVENING, 430, "0.005"),
        rate(MORNING, 440, None),
        rate(MORNING, 450, "0"),
        rate("2022-09-30", 460, "7"),
        rate(MORNING, 420, "3", quote=460),
    )


@pytest.fixture
def paid():
    rows = [
        make_transaction(str(code), MORNING, currency=code, amount=-100)
        for code in range(420, 470, 10)
    ]
    return transactions(
        *rows, make_transaction("blank", MORNING, currency=None, amount=None)
    )


def test_payment_joins_to_every_same_day_usd_rate(paid, quotes):
    columns = "currency_code", "rate_dt", "rate", "rate_defaulted", "amount_usd"
    assert listed(conversion.convert_to_dollars(paid, quotes), *columns) == [
        (None, None, 1, True, None),
        (420, None, 1, True, -100),
        (430, parse_timestamp(MORNING), 2, False, -200),
        (430, parse_timestamp(EVENING), Decimal("0.005"), False, Decimal("-0.5")),
        (440, parse_timestamp(MORNING), 1, True, -100),
        (450, parse_timestamp(MORNING), 0, False, 0),
        (460, None, 1, True, -100),
    ]


def test_turnover_uses_closing_rates_and_rounds_half_away_from_zero(paid, quotes):
    assert listed(conversion.turnover_in_every_quote(paid, quotes)) == [
        (date(2022, 10, 1), 420, 6, 3, Decimal("-3.01")),
        (date(2022, 10, 1), 460, 6, 4, -7),
    ]


def test_default_rate_exposure_reports_one_cause_per_total_and_skips_usd(paid, quotes):
    assert [
        row[1:] for row in listed(conversion.default_rate_exposure(paid, quotes))
    ] == [
        (None, "no_currency", 1, None),
        (430, "several_rates", 1, 100),
        (440, "null_rate", 1, 100),
        (450, "not_positive", 1, 100),
        (460, "no_rate", 1, 100),
    ]


def test_last_valid_rate_is_forward_filled_to_end_of_calendar(quotes):
    calendar_df = daily_rate_calendar(
        quotes.union(rates(rate("2022-10-03", 430, "-1")))
    )
    oct_1, oct_2, oct_3 = (date(2022, 10, day) for day in (1, 2, 3))
    filled_df = calendar_df.where("currency_code = 430")
    assert listed(filled_df, "day", "rate", "rate_dt", "days_stale") == [
        (oct_1, Decimal("0.005"), parse_timestamp(EVENING), 0),
        (oct_2, Decimal("0.005"), parse_timestamp(EVENING), 1),
        (oct_3, Decimal("0.005"), parse_timestamp(EVENING), 2),
    ]
    assert listed(calendar_df.groupBy("currency_code").count()) == [
        (420, 3),
        (430, 3),
        (460, 4),
    ]


def test_rate_is_compared_with_previous_valid_rate_and_closing_reverse_rate():
    forward_rates = (
        rate("2022-01-01", 430, "4"),
        rate("2022-09-30", 430, "0"),
        rate(MORNING, 430, "5"),
    )
    reverse_rates = rate(MORNING, 420, "0.125", quote=430), rate(
        EVENING, 420, "0.25", quote=430
    )
    assert [
        row[3:]
        for row in listed(rate_consistency(rates(*forward_rates, *reverse_rates)))
    ] == [
        (4, None, None, None, None),
        (0.125, None, None, 5, 0.625),
        (5, 4, 0.25, 0.25, 1.25),
        (0.25, 0.125, 1, 5, 1.25),
    ]
