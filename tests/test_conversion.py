"""Test as-of currency conversion and cross rates against hand-computed results."""

import pytest

from tallyhouse.reports.conversion import convert_at_last_known_rate
from tallyhouse.reports.rates import cross_rates
from tests.rows import (
    timestamp_after_noon,
    listed,
    rate,
    rates,
    transactions,
    make_transaction,
)


def test_conversion_uses_latest_valid_rate_as_of_payment_time(spark):
    rates_df = rates(
        rate("2022-10-02 10:00:00", 430, "2"),
        rate("2022-10-02 15:00:00", 430, "3"),
        rate("2022-10-03", 430, "0"),
        rate("2022-10-04", 430, None),
        rate("2022-10-05 12:00:00", 430, "5"),
        rate("2022-10-01", 430, "9", quote=440),
        rate("2022-10-01", 420, "9"),
    )
    expected = {
        "2022-10-01 12:00:00": None,
        "2022-10-02 09:59:59": None,
        "2022-10-02 10:00:00": 2,
        "2022-10-02 15:00:00": 3,
        "2022-10-04 12:00:00": 3,
        "2022-10-05 11:59:59": 3,
        "2030-01-01 00:00:00": 5,
    }
    other_currency_rows = [
        make_transaction(str(code), "2022-10-02", currency=code)
        for code in (420, 440, None)
    ]
    transactions_df = transactions(
        *[make_transaction(time, time, currency=430) for time in expected],
        *other_currency_rows,
    )
    actual = listed(
        convert_at_last_known_rate(transactions_df, rates_df), "operation_id", "rate"
    )
    assert actual == [*expected.items(), ("420", 1), ("440", None), ("None", None)]


def test_conversion_handles_thousands_of_intraday_rates(spark):
    ticks = [
        rate(timestamp_after_noon(10 * n), 430, f"{1 + n / 1000:.3f}")
        for n in range(4096)
    ]
    offsets = [-1, 0, 9, 10, *range(17, 41_000, 997), 40_949, 40_950, 90_000]
    transactions_df = transactions(
        *[
            make_transaction(str(offset), timestamp_after_noon(offset), currency=430)
            for offset in offsets
        ]
    )
    actual = listed(
        convert_at_last_known_rate(transactions_df, rates(*ticks)),
        "transaction_dt",
        "rate",
    )
    expected = [
        ticks[min(offset // 10, 4095)]["currency_code_div"] for offset in offsets[1:]
    ]
    assert [value for _, value in actual] == [None, *expected]


def test_cross_rate_uses_shortest_path_and_breaks_ties_by_lowest_code(spark):
    rates_by_pair = {
        (430, 420): "2",
        (440, 420): "3",
        (450, 440): "5",
        (450, 430): "7",
        (450, 410): "9",
        (410, 450): "0.5",
        (420, 460): "1",
        (470, 420): "0",
    }
    rates_df = rates(
        *[
            rate("2022-10-01", code, value, quote)
            for (code, quote), value in rates_by_pair.items()
        ]
    )
    assert listed(cross_rates(rates_df).drop("day")) == [
        (410, 3, 450, pytest.approx(7)),
        (430, 1, 420, 2),
        (440, 1, 420, 3),
        (450, 2, 430, pytest.approx(14)),
    ]
